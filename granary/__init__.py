"""granary: batch warehouse analytics on Spark DataFrames.

The library cleans ragged text records, lands them in typed Parquet, ORC or text
tables (partitioned or bucketed), and answers filter, join, aggregate, window and
top-N questions over them. Every job is a Spark plan built from the public
DataFrame and SQL APIs; Python code only runs inside tasks where a built-in
expression cannot state the work.
"""

__version__ = "0.1.0"
