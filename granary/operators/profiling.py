"""Profiles of whole tables, column by column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values of so many bytes or more are counted by as many bytes of their SHA-256 digest, so that
#: tasks hold and send little for each. Shorter ones are kept, and never equal a digest.
DIGEST_BYTES = 16


def _as_text(column: Column, typ: str) -> Column:
    """A value as text that differs where the value does; -0.0 counts as 0.0."""
    return (column + F.lit(0.0)).cast("string") if typ in ("double", "float") else column.cast("string")


def _values(frame: DataFrame, first: int) -> DataFrame:
    """Every value of a table with its column's number, counted from ``first``, and every whole row with the next number."""
    text = [_as_text(F.col(f"`{c}`"), typ) for c, typ in frame.dtypes]
    row = F.to_json(F.struct(*(value.alias(f"c{i}") for i, value in enumerate(text))))
    cells = [F.struct(F.lit(number).alias("number"), value.alias("value")) for number, value in enumerate([*text, row], first)]
    return frame.select(F.inline(F.array(*cells)))


def _short(value: Column) -> Column:
    """A few bytes that differ where the text does."""
    digest = F.unhex(F.substring(F.sha2(value, 256), 1, 2 * DIGEST_BYTES))
    return F.when(F.octet_length(value) < DIGEST_BYTES, value.cast("binary")).otherwise(digest)


def _orphans(tables: Mapping[str, DataFrame], child: tuple[str, str], parent: tuple[str, str]) -> DataFrame:
    """How many rows of ``child`` (table and column) hold a value that ``parent`` lacks."""
    held = tables[child[0]].groupBy(F.col(child[1]).alias("value")).agg(F.count("*").alias("n")).where("value is not null")
    lost = held.join(tables[parent[0]].select(F.col(parent[1]).alias("value")), "value", "left_anti")
    return lost.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_orphans")).select(F.lit(child[0]).alias("table_name"), F.lit(child[1]).alias("column_name"), "n_orphans")


def profile_tables(tables: Mapping[str, DataFrame], references: Mapping[tuple[str, str], tuple[str, str]]) -> DataFrame:
    """One row per table and column: its rows, repeats, NULLs, distinct values, stray spaces and lost references.

    ``references`` maps (table, column) to the (table, column) that it refers to; for others
    ``n_orphans`` is NULL, as is ``n_untrimmed`` for columns that aren't text. All tables are
    read once for the counts: equal values, and equal rows, are combined before the one
    shuffle that their number needs, so neither frequent values nor piles of copies gather.
    Columns hold plain values: numbers, text, dates or times.
    """
    spark = next(iter(tables.values())).sparkSession
    columns, values = [], []
    for table, frame in tables.items():
        values.append(_values(frame, len(columns)))
        # Whole rows follow their table's columns, without a name.
        columns += [(len(columns) + i, table, c, typ == "string") for i, (c, typ) in enumerate([*frame.dtypes, (None, None)])]
    listed = spark.createDataFrame(columns, "number int, table_name string, column_name string, is_text boolean")
    untrimmed = F.startswith("value", F.lit(" ")) | F.endswith("value", F.lit(" "))
    distinct = reduce(DataFrame.unionByName, values).groupBy("number", untrimmed.alias("untrimmed"), _short(F.col("value")).alias("value")).agg(F.count("*").alias("n"))
    counts = distinct.groupBy("number").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.sum(F.when(F.col("untrimmed"), F.col("n"))).alias("n_untrimmed"),
    )
    # One row per column is left from here on.
    repeats = F.when(F.col("column_name").isNull(), F.col("n_rows") - F.col("n_distinct"))
    out = listed.join(counts, "number", "left").withColumn("n_repeated", F.max(repeats).over(Window.partitionBy("table_name")))
    out = out.where("column_name is not null")
    lost = [_orphans(tables, child, parent) for child, parent in references.items()]
    none = F.lit(0).cast("bigint")
    out = out.join(reduce(DataFrame.unionByName, lost), ["table_name", "column_name"], "left") if lost else out.withColumn("n_orphans", F.lit(None).cast("bigint"))
    filled = {name: F.coalesce(name, none) for name in ("n_rows", "n_repeated", "n_null", "n_distinct")}
    filled["n_untrimmed"] = F.when(F.col("is_text"), F.coalesce("n_untrimmed", none))
    return out.select("table_name", "column_name", *(value.alias(name) for name, value in filled.items()), "n_orphans")
