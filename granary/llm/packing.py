"""Pack token sequences of many documents into windows of equal length.

A document longer than a window fills whole windows first. What is left is cut into
pieces of at most ``PIECE`` tokens, and the pieces are spread over windows by
Karmarkar-Karp differencing for many parts: every piece starts as a partition of its own,
and the two partitions with the greatest imbalance are merged, the fullest window of one
with the emptiest of the other, until one is left. The windows come out nearly equal, so
they can be nearly full: their number starts at the least possible and rises while one
exceeds the capacity.

Pieces are dealt at random into groups of some ``GROUP_WINDOWS`` windows, each packed by one
task, so memory and time of a task don't grow with the corpus. All pieces are packed.

A document without tokens yields no piece. Null and empty texts are documents of the end
token alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm import tokens
from granary.llm.storage import stored

WINDOW = 2048
PIECE = 512
GROUP_WINDOWS = 128
END_TOKEN = 1


def spread(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing: sums as equal as merging opposing imbalances gets them."""
    # A partition has its windows' sums in descending order, less the least of them.
    order = np.argsort(-sizes, kind="stable")
    heap, merges = [], []
    for i in order.tolist():
        sums = np.zeros(n_windows, np.int64)
        sums[0] = sizes[i]
        heap.append((-int(sizes[i]), i, sums))
    if n_windows == 1 or not heap:
        return np.zeros(len(sizes), np.int64)
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        sums = left + right[::-1]
        ranks = np.argsort(-sums, kind="stable")
        sums = sums[ranks]
        merges.append((a, b, ranks.astype(np.int32)))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), made, sums - sums[-1]))
        made += 1
    # Back from the last merge: where each window of a partition went.
    places = {made - 1: np.arange(n_windows)}
    for node in range(made - 1, len(sizes) - 1, -1):
        a, b, ranks = merges[node - len(sizes)]
        merged = np.empty(n_windows, np.int64)
        merged[ranks] = places.pop(node)
        places[a], places[b] = merged, merged[::-1]
    return np.array([places[i][0] for i in range(len(sizes))])


def pack_group(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, in the fewest windows for which no sum exceeds the capacity."""
    n_windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        windows = spread(sizes, n_windows)
        over = int(np.bincount(windows, sizes, n_windows).max(initial=0)) - capacity
        if over <= 0:
            return windows
        n_windows += max(1, n_windows * over // (4 * capacity))


def cut(n_tokens: int, window: int = WINDOW, piece: int = PIECE) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full windows, then what is left in about equal parts."""
    full = n_tokens // window * window
    rest = n_tokens - full
    bounds = [full + rest * k // max(1, -(-rest // piece)) for k in range(-(-rest // piece) + 1)] if rest else []
    return [(start, window) for start in range(0, full, window)] + [(a, b - a) for a, b in zip(bounds, bounds[1:], strict=False)]


PIECES_TYPE = "array<struct<start: bigint, length: bigint, ids: binary, doc_tokens: bigint>>"
_ARROW_PIECES = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]))


def tokenised_pieces(text: Column, spark, tokenizer: str, window: int = WINDOW, piece: int = PIECE, end_token: int = END_TOKEN) -> Column:
    """The pieces of each text with their ids (unsigned 32-bit, little-endian), the end token included."""
    shared = spark.sparkContext.broadcast(tokens.read_definition(tokenizer))
    end = np.array([end_token], "<u4").tobytes()

    def encode(column: pa.Array) -> pa.Array:
        encoder = tokens.encoder(shared.value)
        out = []
        for text in column:
            ids = encoder.encode(text.as_py()) + end
            n_tokens = len(ids) // 4
            out.append([{"start": a, "length": n, "ids": ids[4 * a : 4 * (a + n)], "doc_tokens": n_tokens} for a, n in cut(n_tokens, window, piece)])
        return pa.array(out, _ARROW_PIECES)

    return F.arrow_udf(encode, PIECES_TYPE)(text)


def pack(pieces: DataFrame, length: str = "length", window: int = WINDOW, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``, their place in a window; other columns are kept.

    A full piece has a window of its own. A sequence's id has its group's number in the upper
    32 bits and its window's number in the lower ones.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    sizes = pieces.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (F.when(F.col(length) < window, F.col(length)), F.col(length))]).first()
    n_groups = max(1, sizes[0] // (group_windows * window), sizes[1] // (8 * group_windows * window))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="__group").sort_values(length, ascending=False, kind="stable")
        tokens_in = group[length].to_numpy(np.int64)
        full = int((tokens_in >= window).sum())
        windows = np.concatenate([np.arange(full), full + pack_group(tokens_in[full:], window)])
        order = np.argsort(windows, kind="stable")
        before = np.cumsum(tokens_in[order]) - tokens_in[order]
        group = group.iloc[order]
        group["sequence_id"] = (int(key[0]) << 32) + windows[order]
        group["offset"] = before - before[np.searchsorted(windows[order], windows[order])]
        return group

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    dealt = pieces.withColumn("__group", F.floor(F.rand(0) * n_groups).cast("int"))
    return dealt.groupBy("__group").applyInPandas(place, schema)
