"""Group documents whose word-shingle sets are nearly equal, exactly.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
fraction; groups are what links connect. Candidates come from partitioning the universe:

1. Sets are put in bands of similar size. For a band, hashes cut the universe of shingles
   into segments. Linked sets differ in at most ``slack`` shingles, so with more segments
   than that, they hold the same subset of at least one. Every set indexes its subsets.
2. A set that leaves many segments empty may share only empty ones. Such sets also index
   their subsets with one shingle deleted, and, where even that proves nothing, the first
   of their shingles by hash. ``segments`` picks the number of segments with the fewest
   entries in all.
3. A set has more subsets than a match needs. The commonest are dropped, as far as the
   bound allows, so boilerplate doesn't bring unlike documents together.
4. Entries lead to the least document of their subset. The documents that meet at one are
   compared with each other exactly, in blocks by matrix products, and only the links that
   hold a group together are returned.

Documents with equal sets are one class from the start and take part once.

Results for odd rows: null and empty texts have no shingles and are alone; a text of fewer
words than a shingle is one shingle; rows without an id have their number of shingles and no
component; other rows with the same id must be the same document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm import textscan
from granary.llm.components import connected_components
from granary.llm.shingles import shingle_sets
from granary.llm.storage import stored

SHINGLE_WORDS = 5
#: Similarity as a fraction of whole numbers, so that comparisons are exact.
SIMILARITY = (80, 100)
#: Greatest size of a band over its least.
BAND_RATIO = 1.4
#: Documents compared with as many others at a time.
BLOCK = 192
#: Columns of the membership matrix multiplied at a time.
COLUMNS = 1 << 14


def band_start(band: int) -> int:
    """The least set size of a band; bands are numbered from 0."""
    return _starts(band + 2)[band]


@cache
def _starts(n: int) -> list[int]:
    starts = [1]
    while len(starts) < n:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_RATIO)))
    return starts


@cache
def segments(band: int, similarity: tuple[int, int]) -> tuple[int, int]:
    """A band's number of segments, and the most shingles in which a set of it and a linked one that isn't smaller differ."""
    low, high = band_start(band), band_start(band + 1) - 1
    part, whole = similarity
    slack = high * (whole - part) // part
    if not slack:
        return 1, 0

    def entries(n: int) -> float:
        # Empty segments are about Poisson distributed; too many of them cost a set its deletions as well.
        mean = n * math.exp(-low / n)
        enough = sum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(n - slack))
        return n + max(0.0, 1 - enough) * (high + n)

    least = slack + 1 + slack // 8
    return min(range(least, least + slack // 2 + 4), key=entries), slack


def index_entries(shingles: np.ndarray, similarity: tuple[int, int]) -> Iterator[tuple[int, np.ndarray, int]]:
    """For each band that a set may find partners in: its number, the entries, and how many of them may be dropped."""
    size = len(shingles)
    part, whole = similarity
    band = 0
    while band_start(band + 1) <= -(-size * part // whole):
        band += 1
    while size and band_start(band) <= size:
        n_segments, slack = segments(band, similarity)
        own = ((shingles >> np.uint64(32)) * np.uint64(n_segments)) >> np.uint64(32)
        firsts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        values = textscan.mix(shingles)
        sums = np.add.reduceat(values, firsts)
        salt = textscan.mix(own + np.uint64((band + 1) << 40))
        entries = textscan.mix(sums + salt[firsts])
        spare = len(entries) - slack - 1
        if spare < 0:
            counts = np.diff(np.append(firsts, size))
            several = np.repeat(counts > 1, counts)
            entries = np.concatenate([entries, textscan.mix((np.repeat(sums, counts) - values + salt)[several])])
            if 2 * int((counts > 1).sum()) <= slack:
                prefix = shingles[: size - -(-size * part // whole) + 1]
                entries = np.concatenate([entries, textscan.mix(prefix ^ np.uint64(band + 1))])
            entries = np.unique(entries)
        yield band, entries, max(0, spare)
        band += 1


def _entries(size: int, similarity: tuple[int, int]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, np.ndarray, int]] = []
            held = 0
            for id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size), strict=True):
                for band, entries, spare in index_entries(shingles, similarity):
                    # A document's band and what may be dropped of it, in one number.
                    rows.append((id, entries, band << 32 | spare))
                    held += len(entries)
                if held > 1 << 18:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return find


def _batch(rows: list[tuple[int, np.ndarray, int]]) -> pa.RecordBatch:
    counts = [len(entries) for _, entries, _ in rows]
    return pa.record_batch(
        {
            "entry": np.concatenate([entries for _, entries, _ in rows]).view(np.int64),
            "id": np.repeat([id for id, _, _ in rows], counts).astype(np.int64),
            "band": np.repeat([band for _, _, band in rows], counts).astype(np.int64),
        }
    )


def _classes(size: int):
    """Size and 128-bit digest of each document's shingle set."""

    def digest(column: pa.Array) -> pa.Array:
        found = [(len(s), *(int(np.bitwise_xor.reduce(textscan.mix(s + np.uint64(k)))) - 2**63 for k in (1, 2))) for s in shingle_sets(column, size)]
        return pa.array([dict(zip(("n", "a", "b"), f, strict=True)) for f in found], pa.struct([("n", pa.int64()), ("a", pa.int64()), ("b", pa.int64())]))

    return F.arrow_udf(digest, "struct<n: bigint, a: bigint, b: bigint>")


def _links(size: int, similarity: tuple[int, int]):
    """Links within a block, or between two, as a forest of edges."""

    def find(key: tuple, block: pa.Table) -> pa.Table:
        ids = block.column("id").to_numpy()
        sets = [s for chunk in block.column("text").chunks for s in shingle_sets(chunk, size)]
        sizes = np.array([len(s) for s in sets], np.int64)
        _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # A shingle of one document is in no intersection.
        number = np.cumsum(counts > 1) - 1
        rows = np.repeat(np.arange(len(ids)), sizes)[counts[columns] > 1]
        columns = number[columns[counts[columns] > 1]]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        common = np.zeros((len(ids), len(ids)), np.int64)
        for first in range(0, int(columns.max(initial=-1)) + 1, COLUMNS):
            a, b = np.searchsorted(columns, [first, first + COLUMNS])
            held = np.zeros((len(ids), COLUMNS), np.float32)
            held[rows[a:b], columns[a:b] - first] = 1
            common += (held @ held.T).astype(np.int64)
        part, whole = similarity
        linked = whole * common >= part * (sizes[:, None] + sizes[None, :] - common)
        # Spread the least row number along the links; what a row gets is in its group.
        least = np.arange(len(ids))
        while True:
            lower = np.where(linked, least[None, :], len(ids)).min(axis=1, initial=len(ids))
            lower = np.minimum(least, lower)
            if (lower == least).all():
                break
            least = lower
        moved = least != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[least[moved]]})

    return find


def similar_groups(
    documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY
) -> DataFrame:
    """Per document: ``id``, ``n_shingles`` and ``component``, the least id that links lead to."""
    texts = documents.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    every = stored(texts.select("id", _classes(shingle_words)(F.col("text")).alias("set")).select("id", "set.*"), "shingle_sets")
    texts, sets = texts.where("id is not null"), every.where("id is not null")
    firsts = sets.where("n > 0").groupBy("a", "b", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    firsts = firsts.select(F.xxhash64("a", "b", "n").alias("key"), F.col("a").alias("first_a"), "first")
    copies = sets.withColumn("key", F.xxhash64("a", "b", "n")).join(firsts, "key").where("a = first_a and id <> first").select("id", "first")
    copies = stored(copies, "equal_sets")

    entries = texts.where("text is not null").mapInArrow(_entries(shingle_words, similarity), "entry bigint, id bigint, band bigint")
    common = entries.groupBy("entry").agg(F.count("*").alias("n"), F.min("id").alias("centre")).where("n > 1")
    common = common.select(F.bitwise_not("entry").alias("key"), "n", "centre")
    shared = stored(entries.select("id", "band", F.bitwise_not("entry").alias("key")).join(common, "key"), "shared_subsets")
    # A document's entries of a band are as many as its set's size at most, so this window's parts are small.
    shared = shared.selectExpr("*", "row_number() over (partition by id, band order by n desc, key) as rank").where("rank > band & 4294967295L")
    meetings = shared.select("centre", "id").distinct().join(copies.select("id", F.lit(True).alias("copy")), "id", "left").where("copy is null").select("centre", "id")
    meetings = stored(meetings, "meetings")

    blocks = meetings.groupBy("centre").agg(F.count("*").alias("n")).where("n > 1").select(F.bitwise_not("centre").alias("key"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    met = meetings.withColumn("key", F.bitwise_not("centre")).join(blocks, "key")
    met = met.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # A block is compared with itself and each other block once.
    met = met.select("centre", "id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select("id", "centre", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    found = met.join(texts, "id").groupBy("centre", "x", "y").applyInArrow(_links(shingle_words, similarity), "a bigint, b bigint")
    groups = connected_components(found.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    found = sets.select("id", F.col("n").alias("n_shingles")).join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return found.unionByName(every.where("id is null").select("id", F.col("n").alias("n_shingles"), F.lit(None).cast("bigint").alias("component")))


def first_of_each_group(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """The documents without those that a link leads from to a smaller id; columns are unchanged."""
    later = similar_groups(documents, id, text, shingle_words, similarity).where("component <> id").select(F.col("id").alias("__later"))
    return documents.join(later, F.col(id).cast("bigint") == F.col("__later"), "left_anti")
