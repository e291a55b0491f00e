"""Plumbing for user-written functions: scalar, aggregate and table functions.

* Scalar functions are registered as SQL functions (``CREATE FUNCTION ...
  RETURN expr``), so they are inlined into the plan and run as generated JVM
  code, and can be dropped again.
* Aggregates follow the map-reduce shape: a ``partial`` step per partition and
  key (map-side combine), then a ``merge``/``finish`` step per key over at most
  one partial row per partition. No group is ever held whole in one task.
* Table functions (one row in, many out) are Python UDTFs evaluated with Arrow
  batches beside each input row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udtf


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str, temporary: bool = True) -> None:
    """Register ``name(params) RETURNS returns RETURN body`` for SQL queries."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(f"CREATE {kind} {name}({params}) RETURNS {returns} RETURN {body}")


def drop_sql_function(spark: SparkSession, name: str, temporary: bool = True) -> None:
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(f"DROP {kind} IF EXISTS {name}")


@dataclass(frozen=True)
class UserAggregate:
    """A decomposable aggregate written by a user.

    ``partial(values) -> tuple`` summarises a Series of one key's values in one
    partition; ``merge(states_frame) -> tuple`` combines partial states (one
    row each, columns named as ``state_schema``); ``finish(state) -> tuple``
    turns the merged state into the result columns of ``result_schema``.
    """

    state_schema: str
    result_schema: str
    partial: Callable[[pd.Series], tuple]
    merge: Callable[[pd.DataFrame], tuple]
    finish: Callable[[tuple], object]


def _state_names(schema: str) -> list[str]:
    return [part.strip().split()[0] for part in schema.split(",")]


def _nulls_as_none(frame: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    """pandas groups NULL keys under NaN; turn them back into None for Arrow."""
    for c in cols:
        frame[c] = frame[c].astype(object).where(frame[c].notna(), None)
    return frame


def apply_user_aggregate(df: DataFrame, keys: Sequence[str], value: str, agg: UserAggregate) -> DataFrame:
    """Evaluate ``agg`` over ``value`` per group of ``keys`` (NULL keys form groups)."""
    keys = list(keys)
    state_cols = _state_names(agg.state_schema)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    partial_schema = f"{key_schema}, {agg.state_schema}"

    def combine_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for pdf in batches:
            for k, grp in pdf.groupby(keys, dropna=False, sort=False):
                k = k if isinstance(k, tuple) else (k,)
                parts.append((*k, *agg.partial(grp[value])))
        if not parts:
            return
        frame = pd.DataFrame(parts, columns=keys + state_cols)
        rows = []
        for k, grp in frame.groupby(keys, dropna=False, sort=False):
            k = k if isinstance(k, tuple) else (k,)
            rows.append((*k, *agg.merge(grp[state_cols])))
        yield _nulls_as_none(pd.DataFrame(rows, columns=keys + state_cols), keys)

    def finish_group(pdf: pd.DataFrame) -> pd.DataFrame:
        state = agg.merge(pdf[state_cols])
        row = {k: [pdf[k].iloc[0]] for k in keys}
        for name, v in zip(_state_names(agg.result_schema), agg.finish(state)):
            row[name] = [v]
        return _nulls_as_none(pd.DataFrame(row), keys)

    partials = df.select(*keys, value).mapInPandas(combine_partition, partial_schema)
    return partials.groupBy(*keys).applyInPandas(finish_group, f"{key_schema}, {agg.result_schema}")


def _mean_partial(values: pd.Series) -> tuple:
    v = values.dropna()
    return (float(v.sum()), int(v.count()))


def _mean_merge(states: pd.DataFrame) -> tuple:
    return (float(states["total"].sum()), int(states["n"].sum()))


def _mean_finish(state: tuple) -> tuple:
    total, n = state
    return (n, None if n == 0 else total / n)


# Mean of the non-NULL values, with their count: (n, mean), mean NULL when n is 0.
MEAN = UserAggregate("total double, n bigint", "n bigint, mean double", _mean_partial, _mean_merge, _mean_finish)


@udtf(returnType="genre: string", useArrow=True)
class SplitList:
    """Table function: one row per item of a comma-separated list.

    Items are trimmed of surrounding white space and empty items are skipped;
    repeats are kept. A NULL list yields nothing.
    """

    def eval(self, items: str | None):
        if items is None:
            return
        for item in items.split(","):
            item = item.strip(" \t\n\r\x0b\x0c")
            if item:
                yield (item,)
