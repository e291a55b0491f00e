"""Remove passages that an earlier document already holds.

A passage is a run of at least ``min_words`` words; every window of so many words that
also starts in a document of a smaller id is removed. The search seeds and extends:

1. Every window names its least hash of ``seed_words`` neighbouring words as its seed
   (winnowing). Neighbouring windows with one seed form a stretch, so a document has a
   stretch for about twenty words, and equal passages are cut into equal stretches.
2. Documents are joined on seeds that several of them hold.
3. A stretch is extended as a whole where an earlier document holds the same one, and
   else window by window, against one document for each distinct stretch of that seed.
   Copies therefore never meet in pairs.

Stretches and windows are equal when two independent 64-bit hashes are.

Results for odd rows: null and empty texts have no words and lose none; a row without id
is returned whole and matches nothing; rows with the same id are taken as one document,
so repeated rows don't remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm import textscan
from granary.llm.storage import stored

MIN_WORDS = 50
SEED_WORDS = 12

_STRETCHES = "seed bigint, content bigint, id bigint, start int, n int"
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


class _Windows:
    """Window hashes and seeds of a slice of documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int, seed_words: int):
        starts, ends, self.rows = textscan.words(data, offsets, textscan.NOT_SPACE)
        self.sequence = textscan.Sequence(textscan.Sequence(textscan.byte_symbols(data)).between(starts, ends))
        self.seeds = textscan.sliding_min(self.sequence.windows(seed_words), size - seed_words + 1)
        self.inside = textscan.windows_inside(self.rows, size)


def _stretches(size: int, seed_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = textscan.text_buffer(batch.column(1))
            for first, last in textscan.slices(offsets):
                w = _Windows(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], size, seed_words)
                if not len(w.seeds):
                    continue
                breaks = np.concatenate([[True], (w.seeds[1:] != w.seeds[:-1]) | ~w.inside[:-1]])
                begins = np.flatnonzero(breaks & w.inside)
                stops = np.flatnonzero(np.concatenate([breaks[1:] | ~w.inside[1:], [True]]) & w.inside) + 1
                rows = np.searchsorted(w.rows, begins, "right") - 1
                yield pa.record_batch(
                    {
                        "seed": w.seeds[begins].view(np.int64),
                        "content": w.sequence.between(begins, stops - 1 + size).view(np.int64),
                        "id": ids[first:last][rows].astype(np.int64),
                        "start": (begins - w.rows[rows]).astype(np.int32),
                        "n": (stops - begins).astype(np.int32),
                    }
                )

    return find


def _windows_of(size: int, seed_words: int):
    """The single windows of listed stretches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = textscan.text_buffer(batch.column(1))
            listed, upto = _flat(batch.column(2))
            for first, last in textscan.slices(offsets):
                w = _Windows(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], size, seed_words)
                part = slice(upto[first], upto[last])
                rows = np.repeat(np.arange(last - first), np.diff(upto[first : last + 1]))
                begins = w.rows[rows] + listed["first"][part]
                at = np.flatnonzero(textscan.covered(len(w.seeds), begins, w.rows[rows] + listed["last"][part]))
                rows = np.searchsorted(w.rows, at, "right") - 1
                yield pa.record_batch(
                    {
                        "seed": w.seeds[at].view(np.int64),
                        "content": w.sequence.between(at, at + size).view(np.int64),
                        "id": ids[first:last][rows].astype(np.int64),
                        "start": (at - w.rows[rows]).astype(np.int32),
                        "n": np.ones(len(at), np.int32),
                    }
                )

    return find


def _flat(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The fields of a list<struct> column, end to end, and each row's offset in them; null counts as empty."""
    upto = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
    flat = column.flatten()
    return {f.name: flat.field(f.name).to_numpy() for f in flat.type}, upto


def _held_before(stretches: DataFrame, also: str = "true") -> DataFrame:
    """Each stretch with the least id that holds the same one (``holder``).

    The join key is scrambled, so that Spark deals both sides anew and can split a hot key.
    """
    key = F.xxhash64("seed", "content")
    holders = stretches.groupBy("seed", "content").agg(F.min("id").alias("holder"), F.max("id").alias("latest")).where(also)
    holders = holders.select(key.alias("key"), F.col("seed").alias("s"), F.col("content").alias("c"), "holder")
    found = stretches.withColumn("key", key).join(holders, "key")
    return found.where("seed = s and content = c").drop("key", "s", "c")


def repeated_spans(documents: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Per id with anything to remove: ``id`` and ``spans``, overlapping runs of word positions (``last`` excluded)."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    stretches = texts.where("text is not null").mapInArrow(_stretches(min_words, seed_words), _STRETCHES)

    seeds = stretches.groupBy("seed").agg(*[f(c).alias(n) for f, c, n in ((F.min, "id", "lo"), (F.max, "id", "hi"), (F.min, "content", "a"), (F.max, "content", "b"))])
    seeds = seeds.where("lo < hi").select(F.bitwise_not("seed").alias("key"), (F.col("a") < F.col("b")).alias("varied"))
    joined = stretches.withColumn("key", F.bitwise_not("seed")).join(seeds, "key").drop("key")
    shared = stored(joined, "shared_stretches")

    held = stored(_held_before(shared), "held_stretches")
    span = lambda more: F.struct(F.col("start").alias("first"), (F.col("start") + F.col("n") + more).alias("last"))
    unsure = held.where("varied and id = holder").groupBy("id").agg(F.collect_list(span(0)).alias("listed"))
    windows = texts.join(unsure, "id").select("id", "text", "listed").mapInArrow(_windows_of(min_words, seed_words), _STRETCHES)
    windows = stored(windows, "single_windows")
    later = held.select("id", "start", "n", "holder").unionByName(_held_before(windows, "holder < latest").select("id", "start", "n", "holder"))
    return later.where("id > holder").groupBy("id").agg(F.collect_list(span(min_words - 1)).alias("spans"))


KEPT_TYPE = "struct<n_words: int, removed: array<struct<first: int, last: int>>, text: string>"


def keep_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without the words in its spans: words joined by one space, and the merged spans."""
    data, offsets = textscan.text_buffer(texts)
    listed, upto = _flat(spans)
    counts, removed, lengths, kept = [], [], [], []
    for first, last in textscan.slices(offsets):
        own, at = data[offsets[first] : offsets[last]].copy(), offsets[first : last + 1] - offsets[first]
        starts, ends, rows = textscan.words(own, at, textscan.NOT_SPACE)
        row = np.repeat(np.arange(last - first), np.diff(upto[first : last + 1]))
        part = slice(upto[first], upto[last])
        gone = textscan.covered(len(starts), rows[row] + listed["first"][part], np.minimum(rows[row] + listed["last"][part], rows[row + 1]))
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            removed.append([{"first": x, "last": y} for x, y in zip(*(s.tolist() for s in textscan.spans(gone[a:b])), strict=True)] if gone[a:b].any() else [])
        counts.append(np.diff(rows))
        left = np.flatnonzero(~gone)
        bytes_kept = textscan.covered(len(own), starts[left], ends[left])
        # A kept word that isn't the first of its row takes one space along.
        owner = np.searchsorted(rows, left, "right") - 1
        spaces = starts[left[1:][owner[1:] == owner[:-1]]] - 1
        own[spaces] = 32
        bytes_kept[spaces] = True
        lengths.append(np.diff(np.concatenate([[0], np.cumsum(bytes_kept)])[at]))
        kept.append(own[bytes_kept])
    return pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate(counts) if counts else [], pa.int32()),
            pa.array(removed, _SPANS),
            _strings(np.concatenate(lengths) if lengths else np.zeros(0, np.int64), kept),
        ],
        ["n_words", "removed", "text"],
    )


def _strings(lengths: np.ndarray, parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    data = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def remove_repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Documents with a struct ``kept`` of ``KEPT_TYPE`` in place of an earlier column so named."""
    spans = repeated_spans(documents, id, text, min_words, seed_words).select(F.col("id").alias("__id"), F.col("spans").alias("__spans"))
    found = documents.join(spans, F.col(id).cast("bigint") == F.col("__id"), "left")
    return found.withColumn("kept", F.arrow_udf(keep_words, KEPT_TYPE)(F.col(text), F.col("__spans"))).drop("__id", "__spans")


def count_removed(kept: Column) -> Column:
    """The number of words removed."""
    return F.aggregate(kept["removed"], F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"])
