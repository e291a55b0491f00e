"""Find stretches of a text that repeat one phrase over and over, and keep the phrase once.

A run is a stretch of words in which words ``period`` apart are the same, with the smallest
such period, at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words long, that no
neighbouring word continues. For every period, only words on a grid of that spacing are
looked at: a long enough run holds four equal neighbours there. How far the text reads alike
from two such neighbours, forwards and backwards, gives the whole run.

Those lengths come from a difference cover (``COVER`` modulo ``SPAN``): only suffixes that
begin at its places are sorted. Any two places reach two sorted suffixes by the same few
steps; these words are compared one by one, and the rest is the least common prefix between
two ranks, which a sparse table answers at once.

A document is read whole by one task; many short ones are scanned together.

Results for odd rows: null and empty texts have no words and no runs. Rows are judged by
themselves, so ids, repeated rows and other columns make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from granary.llm import textscan
from granary.llm.passages import keep_words

MIN_WORDS = 6
MIN_REPEATS = 4
#: Every difference modulo SPAN is one between two of these.
COVER = np.array([0, 1, 3, 8, 12, 18])
SPAN = 31
#: Pairs of places followed at a time.
PAIRS = 1 << 17

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


class CommonPrefixes:
    """How many symbols are the same from any two places of a sequence on."""

    def __init__(self, symbols: np.ndarray):
        # Symbols that occur once follow the sequence, so that nothing is alike beyond its end.
        self._symbols = np.concatenate([symbols, int(symbols.max(initial=0)) + 1 + np.arange(3 * SPAN)])
        self._reach = np.zeros(SPAN, np.int64)
        for first in COVER:
            self._reach[(COVER - first) % SPAN] = first
        self._blocks = len(symbols) // SPAN + 1
        self._of_cover = np.full(SPAN, -1)
        self._of_cover[COVER] = np.arange(len(COVER))

        places = COVER[:, None] + np.arange(self._blocks) * SPAN
        windows = np.lib.stride_tricks.sliding_window_view(self._symbols, SPAN)[places.reshape(-1)]
        ranks = np.unique(np.ascontiguousarray(windows).view(f"V{windows.itemsize * SPAN}").reshape(-1), return_inverse=True)[1]
        # The suffixes as sequences of blocks: each step doubles the blocks that a rank is told by.
        levels = [self._padded(ranks)]
        while ranks.max() + 1 < len(ranks):
            later = np.zeros_like(levels[-1])
            step = 1 << (len(levels) - 1)
            later[:, :-step] = levels[-1][:, step:]
            both = levels[-1][:, :-1].astype(np.int64) * (len(ranks) + 2) + later[:, :-1]
            ranks = np.unique(both.reshape(-1), return_inverse=True)[1]
            levels.append(self._padded(ranks))
        self._ranks = ranks
        self._table = self._least_shared(levels)

    def _padded(self, ranks: np.ndarray) -> np.ndarray:
        """Ranks from 1 by cover place and block, and 0 after the last block."""
        return np.pad(ranks.reshape(len(COVER), -1) + 1, ((0, 0), (0, 1)))

    def _least_shared(self, levels: list[np.ndarray]) -> np.ndarray:
        """The blocks that neighbours in rank share, and their least over 2, 4, 8 ... neighbours."""
        order = np.argsort(self._ranks)
        row, x = np.divmod(order, self._blocks)
        other, y = np.roll(row, -1)[:-1], np.roll(x, -1)[:-1]
        row, x = row[:-1], x[:-1].copy()
        shared = np.zeros(len(x), np.int64)
        for k in reversed(range(len(levels))):
            alike = levels[k][row, x + shared] == levels[k][other, y + shared]
            shared += alike.astype(np.int64) << k
        table = [shared.astype(np.int32)]
        while 2 << (len(table) - 1) <= len(shared):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1], np.concatenate([table[-1][half:], np.zeros(half, np.int32)])))
        return np.stack(table)

    def _alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from two places on, SPAN at most."""
        steps = np.arange(SPAN)
        differ = self._symbols[a[:, None] + steps] != self._symbols[b[:, None] + steps]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), SPAN)

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from each place of ``a`` and its different partner in ``b`` on."""
        found = self._alike(a, b)
        reach = (self._reach[(b - a) % SPAN] - a) % SPAN
        far = np.flatnonzero(found >= np.maximum(reach, 1))
        a, b, reach = a[far], b[far], reach[far]
        ranks = [self._ranks[self._of_cover[(p + reach) % SPAN] * self._blocks + (p + reach) // SPAN] for p in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        k = np.frexp(np.maximum(high - low, 1))[1] - 1
        known = reach + SPAN * np.minimum(self._table[k, low], self._table[k, high - (1 << k)]).astype(np.int64)
        found[far] = known + self._alike(a + known, b + known)
        return found


def _grid_pairs(text: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where four words, each a period after the last, are the same.

    Documents are in descending order of their size, so those long enough for a period come first.
    """
    places, periods, held = [], [], 0
    for period in range(1, int(sizes[0]) // MIN_REPEATS + 1):
        long_enough = np.searchsorted(-sizes, -MIN_REPEATS * period, "right")
        grid = text[: ends[long_enough - 1] : period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held >= PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of many documents, given their words as numbers and where each begins.

    Returns rows of document, start (a word number in it), length and period, in this order,
    and for every document the position of its first row.
    """
    all_sizes = np.diff(offsets)
    order = np.argsort(-all_sizes, kind="stable")
    order = order[all_sizes[order] >= MIN_WORDS]
    none = np.zeros((0, 4), np.int64), np.zeros(len(offsets), np.int64)
    if not len(order):
        return none
    sizes = all_sizes[order]
    # A word of its own ends each document, so that no run leaves it.
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.empty(int(sizes.sum()) + len(sizes), np.int64)
    ends = begins + sizes
    text[ends] = int(words.max()) + 1 + np.arange(len(ends))
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = words[np.repeat(offsets[order] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]

    forwards = backwards = None
    runs = []
    for places, periods in _grid_pairs(text, sizes, ends):
        if forwards is None:
            forwards, backwards = CommonPrefixes(text), CommonPrefixes(text[::-1])
        for first in range(0, len(places), PAIRS):
            at, period = places[first : first + PAIRS], periods[first : first + PAIRS]
            start = at - backwards.between(len(text) - at, len(text) - at - period)
            length = at + period + forwards.between(at, at + period) - start
            long_enough = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
            runs.append(np.unique(np.stack([start, length, period], axis=1)[long_enough], axis=0))
    if not runs:
        return none
    found = np.unique(np.concatenate(runs), axis=0)
    # A run is found again with each multiple of its period; the smallest comes first.
    found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])[: len(found)]]
    owner = np.searchsorted(begins, found[:, 0], "right") - 1
    found = np.column_stack([order[owner], found[:, 0] - begins[owner], found[:, 1:]])
    found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
    return found, np.searchsorted(found[:, 0], np.arange(len(offsets)))


def _word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal words as equal numbers."""
    upto = np.concatenate([[0], np.cumsum(ends - starts)])
    joined = data[textscan.covered(len(data), starts, ends)]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(upto), pa.py_buffer(joined)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def collapse(texts: pa.Array) -> pa.Array:
    """The runs of each text by start, then period, and its words without all but the first period of each."""
    data, offsets = textscan.text_buffer(texts)
    parts, counts = [np.zeros((0, 3), np.int64)], [np.zeros(1, np.int64)]
    for first, last in textscan.slices(offsets):
        own, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, rows = textscan.words(own, at, textscan.NOT_SPACE)
        found, upto = find_runs(_word_numbers(own, starts, ends), rows)
        parts.append(found[:, 1:])
        counts.append(np.diff(upto))
    runs, upto = np.concatenate(parts), pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
    start, length, period = (pa.array(c) for c in np.ascontiguousarray(runs.T))
    listed = pa.ListArray.from_arrays(upto, pa.StructArray.from_arrays([start, length, period], fields=list(_RUN)))
    repeats = pa.StructArray.from_arrays([pa.array(runs[:, 0] + runs[:, 2], pa.int32()), pa.array(runs[:, 0] + runs[:, 1], pa.int32())], fields=list(_SPANS.value_type))
    return pa.StructArray.from_arrays([listed, keep_words(texts, pa.ListArray.from_arrays(upto, repeats)).field("text")], ["runs", "text"])


def periodic_runs(text: Column) -> Column:
    """A struct of ``RUNS_TYPE``: a text's runs, and the text with each run cut to one period."""
    return F.arrow_udf(collapse, RUNS_TYPE)(text)


def longest_run(runs: Column) -> Column:
    """The longest run; the first, then the shortest period, among equally long ones; null without runs."""
    ordered = F.transform(runs, lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ordered)
