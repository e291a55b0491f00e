"""Link embeddings of one label that point almost the same way.

Vectors are compared with random directions at right angles, and hashed to the one that lies
nearest (a cross-polytope). A few such axes make a bucket. In every table a vector enters two
buckets: that of its nearest axes, and the one where its least certain axis gives way to the
second nearest (multiprobe). The more vectors a label has, the more axes make a bucket, so
that a vector meets few others by chance however many there are, and the work doesn't grow
with their square.

Only numbers are sent to the buckets. Vectors follow to those that several share, once for all
buckets of the same vectors, and are compared there exactly, in blocks by matrix products in
double precision. A pair that shares several buckets is counted in one only,
so links are summed without listing them. What is linked is certain; the tables and probes
leave a close pair less than one chance in a thousand to share no bucket.

Equal vectors of one label are one class and are compared once.

Results for odd rows: vectors that are null, empty, zero or hold null or non-finite
components link with nothing, nor do those without label; vectors of different length don't
link. Rows with the same id are counted each, under that id.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.llm import textscan
from granary.llm.components import connected_components
from granary.llm.storage import stored

MIN_COSINE = 0.98
MIN_HASHES = 2
#: Vectors of a label that meet in a bucket by chance, at most.
BY_CHANCE = 0.25
#: Directions that a vector is compared with at a time, at most.
AXES = 64
#: Vectors compared with as many others at a time.
BLOCK = 512
#: Small buckets are compared in groups, one for so many vectors.
POOL = 1024

def n_hashes(label_size: int, width: int) -> int:
    """The axes of a bucket, for labels of so many vectors: these are dealt over about ``width`` buckets per axis."""
    return max(MIN_HASHES, math.ceil(math.log(max(1, label_size) / BY_CHANCE, width)))


def n_tables(hashes: int) -> int:
    """Tables that leave a pair at ``MIN_COSINE`` less than one chance in a thousand to be missed."""
    return 2 * hashes + 3


@functools.lru_cache(maxsize=8)
def _directions(size: int, width: int, tables: int, hashes: int) -> np.ndarray:
    """For each table and hash, random directions at right angles, as columns."""
    length = max(size, width)
    return np.linalg.qr(np.random.default_rng(size).normal(size=(tables, hashes, length, width)))[0][:, :, :size]


def bucket_keys(vectors: np.ndarray, labels: np.ndarray, label_size: int) -> np.ndarray:
    """The buckets of every vector, two for each table."""
    n, size = vectors.shape
    width = min(AXES, 1 << max(1, (size - 1).bit_length()))
    hashes = n_hashes(label_size, width)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    salts = textscan.mix(labels.astype(np.int64).view(np.uint64) * np.uint64(2_654_435_761) + np.uint64(size))
    keys = []
    for table, directions in enumerate(_directions(size, width, n_tables(hashes), hashes)):
        axes, gaps = np.empty((hashes, 2, n), np.uint64), np.empty((hashes, n))
        for hashed in range(hashes):
            along = scaled @ directions[hashed]
            far, rows = np.abs(along), np.arange(n)
            first = far.argmax(axis=1)
            greatest = far[rows, first]
            far[rows, first] = -1
            second = far.argmax(axis=1)
            gaps[hashed] = greatest - far[rows, second]
            for k, near in enumerate((first, second)):
                axes[hashed, k] = 2 * near + (along[rows, near] < 0)
        unsure = gaps.argmin(axis=0)
        for probe in (0, 1):
            bucket = np.full(n, table, np.uint64)
            for hashed in range(hashes):
                axis = np.where(unsure == hashed, axes[hashed, probe], axes[hashed, 0])
                bucket = textscan.mix(bucket) * np.uint64(2 * width) + axis
            keys.append(textscan.mix(salts ^ textscan.mix(bucket)))
    return np.stack(keys, axis=1).view(np.int64)


def _keys(label_size: int):
    """The buckets of each vector."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batch_keys(batch, label_size)

    return find


def _batch_keys(batch: pa.RecordBatch, label_size: int) -> Iterator[pa.RecordBatch]:
    if len(batch):
        column = batch.column("vector")
        sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy().astype(float)
        begins, labels = np.cumsum(sizes) - sizes, batch.column("label").to_numpy()
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            for part in np.array_split(rows, -(-len(rows) * size // (1 << 18))):
                vectors = flat[begins[part][:, None] + np.arange(size)]
                keys = bucket_keys(vectors, labels[part], label_size)
                lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * keys.shape[1], keys.reshape(-1))
                yield pa.record_batch({"row": batch.column("row").take(pa.array(part)), "keys": lists})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(float).reshape(len(column), -1)


def _padded(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with the greatest number."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    found = np.full((len(sizes), sizes.max(initial=0)), np.iinfo(np.int64).max)
    found[np.arange(found.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return found


def _close_in_buckets(vectors: np.ndarray, norms: np.ndarray, buckets: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The close pairs of many small buckets: in the order of buckets, each row with the next one, then the one after it, and so on."""
    order = np.argsort(buckets, kind="stable")
    sorted_buckets, at, apart, found = buckets[order], np.arange(len(order)), 1, [np.zeros((2, 0), np.int64)]
    while len(at := at[at + apart < len(order)]) and len(at := at[sorted_buckets[at] == sorted_buckets[at + apart]]):
        a, b = order[at], order[at + apart]
        close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine * norms[a] * norms[b]
        found.append(np.stack([a[close], b[close]]))
        apart += 1
    return tuple(np.concatenate(found, axis=1))


def _links(min_cosine: float):
    """How many vectors each one is linked with, first met in these buckets, and a forest of links."""

    def find(key: tuple, block: pa.Table) -> pa.Table:
        _, x, y = (k.as_py() for k in key)
        ids, own, copies, buckets = (block.column(c).to_numpy() for c in ("id", "own", "copies", "bucket"))
        vectors, keys = _matrix(block.column("vector")), _padded(block.column("keys"))
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        if x < 0:
            a, b = _close_in_buckets(vectors, norms, buckets, min_cosine)
        else:
            a, b = np.nonzero(np.triu(vectors @ vectors.T >= min_cosine * np.outer(norms, norms), 1))
        if x != y and x >= 0:  # pairs within a block are compared where it meets itself
            a, b = a[own[a] != own[b]], b[own[a] != own[b]]
        first = np.ones(len(a), bool)
        for i in range(keys.shape[1]):
            earlier = keys[a, i] < buckets[a]
            first[earlier] &= ~(keys[a[earlier], i][:, None] == keys[b[earlier]]).any(axis=1)
        a, b = a[first], b[first]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        least = np.arange(len(ids))
        while len(a):
            before = least.copy()
            np.minimum.at(least, a, before[b])
            np.minimum.at(least, b, before[a])
            if (least == before).all():
                break
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "other": ids[least[linked]]})

    return find


def similar_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row: ``id``, ``n_links`` (other rows linked directly) and ``component`` (the least id that links lead to)."""
    numbers = "array<float>" if vectors.select(vector).schema[0].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).cast(numbers).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumns({"fit": F.coalesce(F.col("label").isNotNull() & finite, F.lit(False)), "a": F.xxhash64("label", "vector"), "b": F.xxhash64(F.lit(1), "label", "vector")})
    classes = rows.where("fit").groupBy("a", "b").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    classes = stored(classes.withColumn("row", F.monotonically_increasing_id()), "vector_classes")
    sizes = classes.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    label_size, n_classes = sizes[0] or 0, sizes[1] or 0

    keyed = classes.select("row", "label", "vector").mapInArrow(_keys(label_size), "row bigint, keys array<bigint>")
    inside = Window.partitionBy("bucket")
    shared = keyed.select("row", F.explode("keys").alias("bucket"))
    shared = shared.select("*", F.count("*").over(inside).alias("n"), F.bit_xor(F.xxhash64("row")).over(inside).alias("members")).where("n > 1")
    shared = stored(shared, "shared_buckets")
    # Of buckets with the same vectors the least is enough: it is the one where their pairs are counted.
    least = shared.groupBy("members", "n").agg(F.min("bucket").alias("bucket")).select("bucket")
    company = shared.join(least, "bucket").groupBy("row").agg(F.collect_list(F.struct("bucket", "n")).alias("shared"))
    met = classes.select("row", "id", "copies", "vector").join(company, "row")
    met = met.select("row", "id", "copies", "vector", F.col("shared.bucket").alias("keys"), F.inline("shared"))
    met = met.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    met = met.withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Small buckets of vectors of one length are compared many at a time.
    n_pools = max(vectors.sparkSession.sparkContext.defaultParallelism, n_classes // POOL)
    small = F.col("blocks") == 1
    pool = F.when(small, F.pmod("bucket", F.lit(n_pools))).otherwise(F.col("bucket")).alias("pool")
    x = F.when(small, -1).otherwise(F.least("own", "other")).alias("x")
    y = F.when(small, F.size("vector")).otherwise(F.greatest("own", "other")).alias("y")
    met = met.select("id", "copies", "vector", "keys", "own", "bucket", pool, x, y)
    links = stored(met.groupBy("pool", "x", "y").applyInArrow(_links(min_cosine), "id bigint, links bigint, other bigint"), "vector_links")

    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    known = classes.select("a", "b", F.col("id").alias("first"), "copies").join(counts.withColumnRenamed("id", "first"), "first", "left")
    found = rows.where("fit").select("id", "a", "b").join(known, ["a", "b"])
    found = found.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    alone = rows.where("not fit").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    return found.unionByName(alone)
