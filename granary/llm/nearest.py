"""Find the highest inner products of query vectors with all others, exactly, by an approximation file.

1. Every block of vectors gets a grid: in each dimension, the range of its values is cut
   into ``2**CELL_BITS`` cells. The approximation file holds each vector's cells, bit-packed,
   and is a fraction of the vectors' size.
2. The file is scanned for all queries. A vector's cells bound its score from both sides;
   those that can't reach the k-th greatest lower bound of their block are passed over.
3. The exact vectors of the others are read in the order of their upper bounds: at first
   ``FIRST_READ * k`` for each query, then those whose bound reaches the k-th best score
   found. No vector beyond can be a result.

Results for odd rows: vectors that are null, empty, or hold null, non-finite or very great
components (``vectors.MAX_COMPONENT``) take no part. Vectors of different length aren't
compared. Another row of a query's id is a row like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm import vectors
from granary.llm.storage import stored
from granary.llm.token_files import pack_bits, unpack_bits

CELL_BITS = 6
#: Vectors of a grid.
GRID_ROWS = 1 << 13
FIRST_READ = 3

_APPROXIMATED = "row bigint, size int, rows array<bigint>, edges array<int>, cells binary"
_CANDIDATES = "query bigint, row bigint, bound double"


def _approximate(block: pa.Table) -> pa.Table:
    """The grid and cells of a block, for each length of its vectors."""
    made = []
    for size, (own, matrix) in vectors.matrices(block).items():
        # Most values lie in cells of equal width; the outer cells reach the farthest ones.
        low, high = np.quantile(matrix, [0.005, 0.995], axis=0)
        inner = np.ceil(np.linspace(low, high, (1 << CELL_BITS) - 1, axis=1)).astype(np.int64)
        edges = np.column_stack([matrix.min(axis=0), inner, matrix.max(axis=0) + 1])
        cells = np.stack([np.searchsorted(inner[d], matrix[:, d], "right") for d in range(size)], axis=1)
        rows = own.column("row").to_numpy()
        made.append({"row": int(rows[0]), "size": size, "rows": rows, "edges": edges.reshape(-1), "cells": pack_bits(cells.reshape(-1), CELL_BITS)})
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
    names = [c.split(" ")[0] for c in _APPROXIMATED.split(", ")]
    return pa.table({n: pa.array([m[n] for m in made], t) for n, t in zip(names, types, strict=True)})


def _candidates(k: int):
    """Per query, the vectors of some grids that may be among its ``k`` best, and the most each can score."""

    def find(grids: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        asked = vectors.matrices(queries)
        for grid in range(len(grids)):
            size, rows, edges, packed = (grids.column(c)[grid] for c in ("size", "rows", "edges", "cells"))
            if (size := size.as_py()) not in asked:
                continue
            rows = rows.values.to_numpy()
            edges = edges.values.to_numpy().reshape(size, -1).astype(float)
            cells = unpack_bits(packed.as_buffer(), CELL_BITS, 0, len(rows) * size).reshape(-1, size)
            middle, half = (edges[:, 1:] - 1 + edges[:, :-1]) / 2, (edges[:, 1:] - 1 - edges[:, :-1]) / 2
            half += np.abs(middle) * 1e-9  # more than rounding can take away
            middle, half = (np.take_along_axis(m, cells.T.astype(np.int64), 1) for m in (middle, half))
            own, matrix = asked[size]
            names = own.column("row").to_numpy()
            for first in range(0, len(matrix), vectors.CHUNK):
                query, part = names[first : first + vectors.CHUNK], matrix[first : first + vectors.CHUNK].astype(float)
                score, doubt = part @ middle, np.abs(part) @ half
                score[query[:, None] == rows] = -np.inf
                least = np.partition(score - doubt, max(0, len(rows) - k), axis=1)[:, max(0, len(rows) - k)]
                a, b = np.nonzero((score + doubt >= least[:, None]) & (score > -np.inf))
                found.append((query[a], rows[b], score[a, b] + doubt[a, b]))
        return pa.table(dict(zip(("query", "row", "bound"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return find


def _scored(candidates: DataFrame, rows: DataFrame, queries: DataFrame) -> DataFrame:
    """The exact score of each candidate."""
    found = candidates.join(rows.select("row", "id", "vector"), "row")
    found = found.join(queries.select(F.col("row").alias("query"), F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query")
    products = F.zip_with("vector", "asked", lambda a, b: a.cast("bigint") * b)
    return found.select("query", "query_id", "id", "row", F.aggregate(products, F.lit(0).cast("bigint"), lambda total, p: total + p).alias("score"))


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(frame: DataFrame, queries: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query its ``k`` best other rows: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    ``queries`` is a condition on ``id``.
    """
    whole = vectors.whole_vectors(frame, id, vector)
    asked = whole.where(queries)
    # One more than asked for, as a query may be among its own copies.
    rows = stored(vectors.first_copies(whole, k + 1), "searched_vectors")
    n_grids = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // GRID_ROWS))
    grids = rows.groupBy(F.pmod(F.xxhash64("row"), F.lit(n_grids)).alias("grid")).applyInArrow(_approximate, _APPROXIMATED)
    found = vectors.in_blocks(stored(grids, "approximations"), asked, _candidates(k), _CANDIDATES)
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "row")
    found = stored(found.withColumn("nth", F.row_number().over(order)), "candidates")

    read = F.col("nth") <= FIRST_READ * k
    first = stored(_first(_scored(found.where(read), rows, asked), k), "first_scores")
    sure = first.where(F.col("rank") == k).select("query", F.col("score").alias("sure"))
    rest = found.where(~read).join(sure, "query").where("bound >= sure")
    return _first(first.drop("rank").unionByName(_scored(rest, rows, asked)), k).select("query_id", "rank", "id", "score")
