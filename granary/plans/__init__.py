"""Named queries over the warehouse tables; each takes (spark, data_dir) and returns a DataFrame."""
