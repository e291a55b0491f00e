"""Reshaping: cross-tabulation, folding groups into strings or sets, exploding lists and maps.

All of these are built-in expressions. Folding uses ``collect_list`` or
``collect_set``; ``collect_set`` de-duplicates map-side, so a group's state is
bounded by its distinct values, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crosstab_counts(df: DataFrame, group: Sequence[str], column: str, values: dict[str, str]) -> DataFrame:
    """One count column per listed value: ``values`` maps output name -> matched value.

    Matching is exact; other values and NULL count nowhere; absent values give 0.
    """
    aggs = [F.count_if(F.col(column) == F.lit(v)).cast("bigint").alias(name) for name, v in values.items()]
    return df.groupBy(*group).agg(*aggs)


def fold_sorted(df: DataFrame, group: Sequence[str | Column], value: str, sep: str, out: str) -> DataFrame:
    """Join each group's non-NULL values with ``sep``, sorted ascending (repeats kept)."""
    return df.groupBy(*group).agg(F.array_join(F.array_sort(F.collect_list(value)), sep).alias(out))


def distinct_sorted(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Each group's distinct non-NULL values as a sorted array (empty when none)."""
    return df.groupBy(*group).agg(F.array_sort(F.collect_set(value)).alias(out))


def explode_with_position(df: DataFrame, keep: Sequence[str], items: Column, pos: str = "pos", value: str = "item") -> DataFrame:
    """One row per list item beside the ``keep`` columns, with its 0-based position.

    NULL lists give no rows; an empty list gives none either.
    """
    return df.select(*keep, F.posexplode(items).alias(pos, value))


def regroup_in_order(exploded: DataFrame, key: Sequence[str], pos: str, value: str, sep: str, out: str) -> DataFrame:
    """Rebuild delimited lists from exploded items, in their original positions."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(value).alias("v"))))
    return exploded.groupBy(*key).agg(F.array_join(F.transform(pairs, lambda s: s["v"]), sep).alias(out))


def fold_to_map(df: DataFrame, key: Sequence[str], map_key: str, map_value: str, out: str = "m") -> DataFrame:
    """Per group, a map from ``map_key`` to the largest ``map_value`` (NULL loses to any number).

    Entries are reduced to one per (group, map key) first, so the map never
    sees a duplicate key.
    """
    best = df.where(F.col(map_key).isNotNull()).groupBy(*key, map_key).agg(F.max(map_value).alias("_v"))
    return best.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct(map_key, "_v"))).alias(out))


def explode_map(df: DataFrame, keep: Sequence[str], column: str) -> DataFrame:
    """One row per map entry, as ``key`` and ``value`` columns."""
    return df.select(*keep, F.explode(column).alias("key", "value"))
