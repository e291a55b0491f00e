"""Readers and writers: Parquet inputs, delimited text, ORC/Parquet conversion, loads and snapshots."""
