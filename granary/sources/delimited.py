"""Delimited text without quoting: write values unchanged, read them back exactly.

Warehouse text files use one separator character between fields, ``\\N`` for
NULL, and nothing else: no header, quotes or escapes, and empty strings stay
empty. Spark's CSV reader cannot keep an empty field distinct from NULL, so
reading splits each line instead; writing joins the fields into one text
column. A value containing the separator or a line break cannot be written
faithfully and fails the job rather than being altered.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"
DEFAULT_SEPARATOR = "\u0001"


def _field_text(col: str, sep: str) -> Column:
    c = F.col(col).cast("string")
    bad = c.contains(sep) | c.contains("\n") | c.contains("\r")
    checked = F.when(bad, F.raise_error(F.lit(f"value of {col} holds the separator or a line break")))
    checked = checked.when(c == NULL_TOKEN, F.raise_error(F.lit(f"a value of {col} reads as the mark for NULL")))
    return F.coalesce(checked.otherwise(c), F.lit(NULL_TOKEN))


def to_lines(df: DataFrame, sep: str = DEFAULT_SEPARATOR) -> DataFrame:
    """One ``value`` string per row: the fields joined by ``sep``, NULL written as ``\\N``."""
    return df.select(F.concat_ws(sep, *[_field_text(c, sep) for c in df.columns]).alias("value"))


def write_delimited(
    df: DataFrame, path: str, sep: str = DEFAULT_SEPARATOR, compression: str | None = None, mode: str = "errorifexists"
) -> None:
    """Write ``df`` as delimited text files below ``path``."""
    writer = to_lines(df, sep).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def parse_lines(lines: DataFrame, columns: list[tuple[str, str]], sep: str = DEFAULT_SEPARATOR, value_col: str = "value") -> DataFrame:
    """Typed columns from delimited lines; ``\\N`` and missing fields are NULL."""
    fields = F.split(F.col(value_col), re.escape(sep), -1)
    cols = []
    for i, (name, typ) in enumerate(columns):
        raw = F.get(fields, i)
        val = F.when(raw == F.lit(NULL_TOKEN), F.lit(None)).otherwise(raw)
        cols.append((val if typ == "string" else val.try_cast(typ)).alias(name))
    keep = [c for c in lines.columns if c != value_col]
    return lines.select(*keep, *cols)


def read_delimited(spark: SparkSession, path: str, columns: list[tuple[str, str]], sep: str = DEFAULT_SEPARATOR) -> DataFrame:
    """Read delimited text files (compressed or not) with a fixed schema."""
    return parse_lines(spark.read.text(path), columns, sep)


def declare_delimited_table(spark: SparkSession, table: str, path: str, columns: list[tuple[str, str]], sep: str) -> None:
    """Declare a catalog table over delimited files: an external text table plus a typed view.

    ``<table>_lines`` is the external table of raw lines; ``table`` is a view
    over it with the fixed schema, so the files are queried in place. The
    separator must be a single ASCII character.
    """
    if len(sep) != 1 or ord(sep) > 127:
        raise ValueError("the separator must be one ASCII character")
    spark.sql(f"CREATE TABLE {table}_lines (value STRING) USING text LOCATION '{path}'")
    fields = f"split(value, concat('\\\\Q', chr({ord(sep)}), '\\\\E'), -1)"
    cols = []
    for i, (name, typ) in enumerate(columns):
        raw = f"get({fields}, {i})"
        val = f"CASE WHEN {raw} = '\\\\N' THEN NULL ELSE {raw} END"
        cols.append(f"{val if typ == 'string' else f'try_cast({val} AS {typ})'} AS {name}")
    spark.sql(f"CREATE VIEW {table} AS SELECT {', '.join(cols)} FROM {table}_lines")
