"""Find benchmark passages in training documents.

The windows of consecutive benchmark words are hashed into a set that every task
receives; documents are scanned window by window against it, and each hit is verified
on the words themselves. A benchmark larger than ``SLICE_TEXT`` is scanned slice by
slice, so what a task receives stays bounded however large the benchmark is.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
A benchmark item of fewer words than a window is one window of its own length; one
without words matches nothing. Null or empty documents have no words. Items without an
id mark words, but are not listed. Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm import textscan
from granary.llm.storage import stored

WINDOW_WORDS = 10
#: Bytes of benchmark text that are sent to every task at a time.
SLICE_TEXT = 64 << 20

IS_WORD = np.zeros(256, bool)
IS_WORD[ord("0") : ord("9") + 1] = True
IS_WORD[ord("a") : ord("z") + 1] = True
IS_WORD[128:] = True
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

HITS_TYPE = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>"
_ARROW_HITS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


class WindowSet:
    """The word windows of some benchmark items: for each length, their hashes in order and where they lie in the text."""

    def __init__(self, names: pa.Array, texts: pa.Array, window: int):
        data, self.offsets = textscan.text_buffer(texts)
        self.names, self.data = names, textscan.LOWER[data]
        self.maybe = np.zeros(1 << 20, bool)
        parts: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for first, last in textscan.slices(self.offsets):
            begin = self.offsets[first]
            own = self.data[begin : self.offsets[last]]
            starts, ends, rows = textscan.words(own, self.offsets[first : last + 1] - begin, IS_WORD)
            hashes, counts = textscan.Sequence(_word_hashes(own, starts, ends)), np.diff(rows)
            for size in np.unique(np.minimum(counts[counts > 0], window)).tolist():
                places = np.flatnonzero(textscan.windows_inside(rows, window)) if size == window else rows[:-1][counts == size]
                keys = hashes.between(places, places + size)
                self.maybe[keys >> np.uint64(44)] = True
                parts.setdefault(size, []).append((keys, (begin + starts[places]).astype(np.uint32), (begin + ends[places + size - 1]).astype(np.uint32)))
        self.windows = {}
        for size in sorted(parts):
            keys, begins, stops = map(np.concatenate, zip(*parts.pop(size), strict=True))
            order = np.argsort(keys, kind="stable")
            self.windows[size] = keys[order], begins[order], stops[order]

    def scan(self, column: pa.Array) -> pa.Array:
        """The number of words of each text, the spans of words inside benchmark windows, and the items hit."""
        data, offsets = textscan.text_buffer(column)
        found = []
        for first, last in textscan.slices(offsets):
            found += self._scan_slice(textscan.LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first])
        return pa.array(found, _ARROW_HITS)

    def _scan_slice(self, data: np.ndarray, offsets: np.ndarray) -> list[dict]:
        starts, ends, rows = textscan.words(data, offsets, IS_WORD)
        hashes = textscan.Sequence(_word_hashes(data, starts, ends))
        hits: list[tuple[int, int]] = []
        items: dict[int, set[str]] = {}
        for size, (keys, begins, stops) in self.windows.items():
            windows = hashes.windows(size)
            places = np.flatnonzero(self.maybe[windows >> np.uint64(44)])
            firsts, lasts = (np.searchsorted(keys, windows[places], side) for side in ("left", "right"))
            held = lasts > firsts
            for at, first, last in zip(places[held].tolist(), firsts[held].tolist(), lasts[held].tolist(), strict=True):
                row = int(np.searchsorted(rows, at, "right")) - 1
                known = b" ".join(_WORDS.findall(self.data[begins[first] : stops[first]].tobytes()))
                if at + size > rows[row + 1] or known != _gram(data, starts, ends, at, size):
                    continue
                hits.append((at, at + size))
                owners = np.unique(np.searchsorted(self.offsets, begins[first:last], "right") - 1)
                items.setdefault(row, set()).update(n for n in self.names.take(pa.array(owners)).to_pylist() if n is not None)
        out = [{"n_words": n, "spans": [], "items": []} for n in np.diff(rows).tolist()]
        if hits:
            marks = textscan.covered(len(starts), *np.array(hits).T)
            for row, held in items.items():
                begins, stops = textscan.spans(marks[rows[row] : rows[row + 1]])
                out[row]["spans"] = [{"first": a, "last": b} for a, b in zip(begins.tolist(), stops.tolist(), strict=True)]
                out[row]["items"] = sorted(held)
        return out


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return textscan.Sequence(textscan.byte_symbols(data)).between(starts, ends)


def _gram(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, size: int) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts[at : at + size], ends[at : at + size], strict=True))


def benchmark_scanners(benchmark: DataFrame, item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> list[Callable[[Column], Column]]:
    """One function per slice of the benchmark, from a text to what of the slice occurs in it, as ``HITS_TYPE``.

    ``last`` is the position after a span's last word. An ordinary benchmark has one slice.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.coalesce(item_text, F.lit("")).alias("text"))
    n_bytes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_slices = -(-n_bytes // SLICE_TEXT) or 1
    parts = [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_slices)) == k) if n_slices > 1 else items for k in range(n_slices)]
    return [_scanner(items.sparkSession.sparkContext.broadcast(part.toArrow().combine_chunks()), window) for part in parts]


def _scanner(held, window: int) -> Callable[[Column], Column]:
    made: list[WindowSet] = []

    def scan(column: pa.Array) -> pa.Array:
        if not made:
            names, texts = (c.combine_chunks() if c.num_chunks else pa.array([], pa.string()) for c in held.value.columns)
            made.append(WindowSet(names, texts, window))
        return made[0].scan(column)

    return F.arrow_udf(scan, HITS_TYPE)


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Documents with ``n_words``, ``hit_spans`` (word positions) and ``hit_items`` in place of earlier columns so named."""
    found, names = documents, []
    for scan in benchmark_scanners(benchmark, window=window):
        if names:  # a worker holds one slice at a time
            found = stored(found, "benchmark_hits")
        names.append(f"__hits_{len(names)}")
        found = found.withColumn(names[-1], scan(F.col(text)))
    spans = F.flatten(F.array(*[F.col(f"{n}.spans") for n in names])) if len(names) > 1 else F.col(f"{names[0]}.spans")
    items = F.array_distinct(F.flatten(F.array(*[F.col(f"{n}.items") for n in names])))
    return found.withColumns({"n_words": F.col(f"{names[0]}.n_words"), "hit_spans": spans, "hit_items": F.array_sort(items)}).drop(*names)


def count_hit_words(spans: Column) -> Column:
    """The number of words inside any of the spans, which may overlap."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["last"] - F.greatest(span["first"], done["upto"]), F.lit(0))).alias("n"),
            F.greatest(done["upto"], span["last"]).alias("upto"),
        ),
        lambda done: done["n"],
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    scanners = benchmark_scanners(benchmark, window=window)
    kept = documents
    for k, scan in enumerate(scanners):
        kept = kept.where(F.size(scan(F.col(text))["spans"]) == 0)
        if k + 1 < len(scanners):
            kept = stored(kept, "benchmark_clean")
    return kept
