"""Reusable DataFrame operators: cleaning, joins, ranking, ordering, reshaping, windows, tables."""
