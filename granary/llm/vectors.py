"""Vectors of whole numbers, and a set of them compared with all others in blocks.

Whole numbers make inner products exact, so results don't depend on the order of a sum.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.storage import stored

#: A component becomes the whole number below ``SCALE`` times its value.
SCALE = 256
#: Greater components could take an inner product beyond 64 bits.
MAX_COMPONENT = 1 << 27
#: Vectors of one block; a task holds two blocks and compares ``CHUNK`` vectors of one with all of the other.
BLOCK = 1 << 15
CHUNK = 128
#: The score of a pair that doesn't count.
NONE = np.iinfo(np.int64).min


def whole_vectors(frame: DataFrame, id: str, vector: str, label: str | None = None, scale: int = SCALE) -> DataFrame:
    """``row`` (a number that no other row has), ``id``, ``label`` and ``vector`` of whole numbers, stored.

    Null and empty vectors are left out, as are those with null or non-finite components or
    components of ``MAX_COMPONENT`` or more, and rows without label where one is named.
    """
    scaled = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * scale))
    fit = (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) < MAX_COMPONENT))
    if label:
        fit &= F.col(label).isNotNull()
    kept = F.lit(0).alias("label") if label is None else F.col(label).cast("bigint").alias("label")
    rows = frame.where(fit).select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("bigint").alias("id"), kept, scaled.cast("array<int>").alias("vector"))
    return stored(rows, "whole_vectors")


def first_copies(rows: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows, those of the smallest ids, of each label and vector.

    Equal vectors have equal scores, so the others can't be among the first ``n`` of anything.
    """
    order = Window.partitionBy("label", "vector").orderBy("id", "row")
    return rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= n).drop("nth")


def in_blocks(rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(block, queries)`` for every block of rows with every block of queries.

    A block of rows goes to as many tasks as there are blocks of queries, and the reverse.
    """
    n_rows, n_queries = rows.count(), queries.count()
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // BLOCK))
    query_parts = max(1, -(-n_queries // BLOCK))
    part, query_part = (F.pmod(F.xxhash64("row"), F.lit(n)).cast("int") for n in (parts, query_parts))
    left = rows.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"))
    right = queries.select("*", query_part.alias("query_part"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    key = ("part", "query_part")
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, schema)


def matrices(table: pa.Table) -> dict[int, tuple[pa.Table, np.ndarray]]:
    """The rows of each vector length, in ascending order of their ids, with their vectors as a matrix."""
    table = table.sort_by([("id", "ascending"), ("row", "ascending")])
    sizes = table.column("vector").combine_chunks().value_lengths().to_numpy()
    found = {}
    for size in np.unique(sizes).tolist():
        own = table.filter(pa.array(sizes == size))
        found[size] = own, own.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
    return found


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Every inner product of a row of ``a`` with a row of ``b``, exactly."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 1 << 53:  # within it, doubles hold every sum exactly, and multiply much faster
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``n`` greatest scores, the first columns among equal ones."""
    n = min(n, scores.shape[1])
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = np.partition(scores, scores.shape[1] - n, axis=1)[:, -n]
    rows, columns = np.nonzero((scores >= least[:, None]) & (scores > NONE))
    above = scores[rows, columns] > least[rows]
    tied = rows[~above]
    keep = above.copy()
    keep[~above] = np.arange(len(tied)) - np.searchsorted(tied, tied) < n - np.bincount(rows[above], minlength=len(scores))[tied]
    return rows[keep], columns[keep]
