"""Distribution and local sorting, plus reports that prove the layout.

``sort_runs`` splits rows into n sorted runs, ``distribute_sort`` sends equal
keys to one partition and sorts each partition by another column, and
``cluster_by`` does both with one column. None of them sorts globally: each is
one shuffle plus a per-partition sort.

``partition_report`` counts each partition's rows and its inversions (pairs out
of order) exactly while its Arrow batches stream past; its memory grows with
distinct sort values, not rows. ``key_layout_report`` tells per key where its rows
lie and whether they are sorted, and holds one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_runs(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """``n`` separately sorted runs of roughly equal size."""
    return df.repartition(n).sortWithinPartitions(*order)


def distribute_sort(df: DataFrame, n: int, key: str, order: list[Column]) -> DataFrame:
    """Equal ``key`` values in one partition; each partition sorted by ``order``."""
    return df.repartition(n, F.col(key)).sortWithinPartitions(*order)


def cluster_by(df: DataFrame, n: int, key: str) -> DataFrame:
    """Distribute and sort by the same column (NULL first)."""
    return distribute_sort(df, n, key, [F.col(key).asc_nulls_first()])


def count_inversions(values: np.ndarray) -> int:
    """Pairs i < j with values[i] > values[j], for an integer array, in O(n log^2 n)."""
    a = np.asarray(values, dtype=np.int64)
    n = len(a)
    if n < 2 or bool(np.all(a[1:] >= a[:-1])):
        return 0
    a = a - a.min()
    m = int(a.max()) + 1
    total = 0
    width = 1
    idx = np.arange(n)
    while width < n:
        block = idx // width
        pair = block // 2
        is_left = block % 2 == 0
        keys = pair * m + a
        left_keys = keys[is_left]
        right_keys = keys[~is_left]
        right_pairs = pair[~is_left]
        if len(right_keys):
            left_start = right_pairs * 2 * width
            left_len = np.minimum(width, n - left_start)
            not_greater = np.searchsorted(left_keys, right_keys, side="right") - (left_start // (2 * width)) * width
            total += int((left_len - not_greater).sum())
        a = np.sort(keys) - pair * m
        width *= 2
    return total


def null_first_ranks(s: pd.Series) -> np.ndarray:
    """Integer ranks that order values ascending with NULL first (ties share a rank)."""
    ranks = s.rank(method="dense", na_option="keep")
    return ranks.fillna(0).to_numpy(dtype=np.int64)


class InversionCounter:
    """Exact count of out-of-order pairs (ascending, NULL first) over a stream of batches.

    Earlier values are kept as sorted runs of distinct values with counts and
    merged log-structured style, so memory grows with the number of distinct
    values seen, not with the number of rows.
    """

    def __init__(self) -> None:
        self.total = 0
        self.rows = 0
        self._nonnull = 0
        self._runs: list[tuple[np.ndarray, np.ndarray]] = []

    def _greater(self, xs: np.ndarray) -> int:
        """How many earlier non-NULL values are greater than each x, summed."""
        count = 0
        for vals, cum in self._runs:
            if len(vals) == 0 or vals[-1] <= xs.min():
                continue
            idx = np.searchsorted(vals, xs, side="right")
            below = np.where(idx > 0, cum[np.maximum(idx - 1, 0)], 0)
            count += int((cum[-1] - below).sum())
        return count

    def _store(self, xs: np.ndarray) -> None:
        vals, counts = np.unique(xs, return_counts=True)
        self._runs.append((vals, np.cumsum(counts)))
        while len(self._runs) > 1 and len(self._runs[-1][0]) * 2 >= len(self._runs[-2][0]):
            (v2, c2), (v1, c1) = self._runs.pop(), self._runs.pop()
            vals = np.concatenate([v1, v2])
            counts = np.concatenate([np.diff(c1, prepend=0), np.diff(c2, prepend=0)])
            order = np.argsort(vals, kind="stable")
            vals, counts = vals[order], counts[order]
            uniq, start = np.unique(vals, return_index=True)
            self._runs.append((uniq, np.cumsum(np.add.reduceat(counts, start))))

    def add(self, batch: pd.Series) -> None:
        if len(batch) == 0:
            return
        self.total += count_inversions(null_first_ranks(batch))
        present = batch.dropna()
        xs = present.to_numpy()
        self.total += (len(batch) - len(present)) * self._nonnull
        if len(xs):
            if self._nonnull:
                self.total += self._greater(xs)
            self._store(xs)
        self._nonnull += len(xs)
        self.rows += len(batch)


def partition_report(df: DataFrame, order_col: str, label: str = "part") -> DataFrame:
    """One row per non-empty partition: label, n_rows, n_inversions by ``order_col`` (NULL first)."""

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        counter = InversionCounter()
        for b in batches:
            counter.add(b[order_col])
        if counter.rows == 0:
            return
        pid = TaskContext.get().partitionId()
        yield pd.DataFrame({label: [pid], "n_rows": [counter.rows], "n_inversions": [counter.total]})

    return df.select(order_col).mapInPandas(report, f"{label} int, n_rows bigint, n_inversions bigint")


def key_layout_report(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Per ``key`` value: n_rows, n_parts holding it, and whether all those partitions are sorted (NULL first).

    One pass over the laid-out rows. A task holds one batch of rows and the greatest value
    before it, and reports the batch's rows per key; Spark adds those up.
    """
    key_type = df.schema[key].dataType.simpleString()

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, last = TaskContext.get().partitionId(), None
        for b in batches:
            if b.empty:
                continue
            present = b[order_col].dropna()
            n_null = len(b) - len(present)
            in_order = present.is_monotonic_increasing and not b[order_col].iloc[n_null:].isna().any()
            if last is not None:
                in_order = in_order and not n_null and present.iloc[0] >= last
            if len(present):
                last = present.max() if last is None else max(last, present.max())
            sizes = b.groupby(key, dropna=False, sort=False).size()
            keys = pd.Series([None if pd.isna(k) else k for k in sizes.index], dtype=object)
            yield pd.DataFrame({key: keys, "_part": part, "n_rows": sizes.to_numpy(), "_ok": bool(in_order)})

    cols = [key] if key == order_col else [key, order_col]
    batches = df.select(*cols).mapInPandas(report, f"{key} {key_type}, _part int, n_rows bigint, _ok boolean")
    per_part = batches.groupBy("_part", key).agg(F.sum("n_rows").alias("n_rows"), F.bool_and("_ok").alias("_ok"))
    whole = per_part.withColumn("_ok", F.bool_and("_ok").over(Window.partitionBy("_part")))
    return whole.groupBy(key).agg(F.sum("n_rows").alias("n_rows"), F.count("_part").cast("int").alias("n_parts"), F.bool_and("_ok").alias("sorted"))
