"""Remove byte strings that an earlier document already holds, by a distributed suffix sort.

Every string of ``min_bytes`` bytes that also starts in a document of a smaller id is
removed. Sorting brings equal strings together:

1. A text is cut into stretches of windows that have one least hash of ``SEED_BYTES``
   neighbouring bytes, so equal text is cut alike. Stretches whose seed only one document
   has can't repeat and are left out; what remains is a sparse set of suffixes, each as
   long as its stretch. Only seeds are sent to learn this: where they lie in a text is
   found again where the text is.
2. Every task sorts its suffixes into runs, one for each range of seeds, and front-codes
   them: a suffix is the length of the prefix it shares with the one before, and the rest.
3. The runs of a range are merged with a loser tree that keeps, for every suffix, the prefix
   it is known to share with the last one out. Two suffixes are compared from there on
   only, and not at all where these lengths differ.
4. Equal neighbours in the merged order repeat. Where suffixes of one seed differ, a repeat
   may cover a part of a stretch, and their windows are sorted by themselves.

Suffixes that are equal within a task are sent once.

Results for odd rows: null and empty texts have no bytes; a row without id is returned
whole and matches nothing; rows with the same id are taken as one document. What is left of
a text may end inside a character, so it is binary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm import textscan
from granary.llm.storage import stored

MIN_BYTES = 50
SEED_BYTES = 16
#: A stretch has so many windows at most, so that the lengths of suffixes fit a byte.
MAX_WINDOWS = 128
#: Suffixes sorted together by a task, and about as many merged by one.
RUN = 1 << 17

_SEEDS = "seed bigint, id bigint, n_stretches int"
_RUNS = "range int, shared binary, lengths binary, rest binary, ids array<bigint>, starts array<int>"
_SPANS = "id bigint, first int, last int"
_ARROW_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _seeds(data: np.ndarray, size: int) -> np.ndarray:
    return textscan.sliding_min(textscan.Sequence(textscan.byte_symbols(data)).windows(SEED_BYTES), size - SEED_BYTES + 1)


def _stretches(data: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The seed, the row, the start and the end of each stretch, in texts that lie end to end."""
    seeds, inside = _seeds(data, size), textscan.windows_inside(rows, size)
    if not len(seeds):
        return seeds, *(np.zeros(0, np.int64) for _ in range(3))
    begins = np.flatnonzero(np.concatenate([[True], (seeds[1:] != seeds[:-1]) | ~inside[:-1]]) & inside)
    stops = np.flatnonzero(np.concatenate([(seeds[1:] != seeds[:-1]) | ~inside[1:], [True]]) & inside) + 1
    parts = -(-(stops - begins) // MAX_WINDOWS)
    nth = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(begins, parts) + nth * MAX_WINDOWS
    ends = np.minimum(np.repeat(stops, parts), starts + MAX_WINDOWS) + size - 1
    return seeds[starts], np.searchsorted(rows, starts, "right") - 1, starts, ends


def _document_seeds(size: int):
    """Each seed of a document once, with the number of its stretches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = textscan.text_buffer(batch.column(1))
            for first, last in textscan.slices(offsets):
                seeds, row, _, _ = _stretches(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], size)
                order = np.lexsort((seeds, row))
                seeds, row = seeds[order], row[order]
                begins = np.flatnonzero(np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (row[1:] != row[:-1])])[: len(seeds)])
                n_stretches = np.diff(np.append(begins, len(seeds))).astype(np.int32)
                yield pa.record_batch({"seed": seeds[begins].view(np.int64), "id": ids[first:last][row[begins]].astype(np.int64), "n_stretches": n_stretches})

    return find


def front_code(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted suffixes of less than 256 bytes as the lengths they share with the one before, their lengths, and the rest."""
    lengths = np.array([len(s) for s in suffixes])
    table = np.frombuffer(b"".join(s.ljust(int(lengths.max()), b"\0") for s in suffixes), np.uint8).reshape(len(suffixes), -1)
    differ = np.concatenate([table[1:] != table[:-1], np.ones((len(suffixes) - 1, 1), bool)], axis=1).argmax(axis=1)
    shared = np.concatenate([[0], np.minimum(differ, np.minimum(lengths[1:], lengths[:-1]))])
    rest = b"".join(s[n:] for s, n in zip(suffixes, shared.tolist(), strict=True))
    return shared.astype(np.uint8).tobytes(), lengths.astype(np.uint8).tobytes(), rest


def front_decoded(shared: bytes, lengths: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """Each suffix with the length it shares with the one before."""
    suffix, at = b"", 0
    for same, length in zip(shared, lengths, strict=True):
        upto = at + length - same
        suffix = suffix[:same] + rest[at:upto]
        at = upto
        yield same, suffix


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: the length shared with the suffix before, the suffix, and its run.

    ``shared[run]`` is what a run's next suffix has in common with the last one out, or, for
    a loser in the tree, with the one it lost to.
    """
    n = len(runs)
    heads: list[bytes | None] = [None] * n
    shared = [0] * n
    losers = [-1] * n

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser of two runs."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y, at = heads[a], heads[b], shared[a]
        if x == y:
            shared[b] = len(y)
            return a, b
        end = min(len(x), len(y))
        while at < end and x[at] == y[at]:
            at += 1
        if at == len(x) or (at < len(y) and x[at] < y[at]):
            shared[b] = at
            return a, b
        shared[a] = at
        return b, a

    def begin(node: int) -> int:
        if node >= n:
            return node - n
        winner, losers[node] = play(begin(2 * node), begin(2 * node + 1))
        return winner

    for run in range(n):
        _, heads[run] = next(runs[run], (0, None))
    winner = begin(1) if n > 1 else 0
    while heads[winner] is not None:
        yield shared[winner], heads[winner], winner
        shared[winner], heads[winner] = next(runs[winner], (0, None))
        node = (winner + n) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _span_table(spans: list[tuple[int, int, int]]) -> pa.Table:
    """Each document's spans, with those that overlap or touch as one."""
    ids, firsts, lasts = np.array(sorted(spans), np.int64).reshape(-1, 3).T
    # Documents lie end to end, so that one running maximum serves all.
    shift = np.concatenate([[0], np.cumsum(ids[1:] != ids[:-1])])[: len(ids)] * (int(lasts.max(initial=0)) + 1)
    reach = np.maximum.accumulate(lasts + shift)
    begins = np.ones(len(ids), bool)
    begins[1:] = (firsts[1:] + shift[1:] > reach[:-1]) | (ids[1:] != ids[:-1])
    ends = np.append(begins[1:], True)[: len(ids)]
    return pa.table({"id": ids[begins], "first": firsts[begins].astype(np.int32), "last": (reach - shift)[ends].astype(np.int32)})


def _listed(seeds: np.ndarray, row: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether the list of its row has each seed."""
    of_list = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    _, kind = np.unique(np.concatenate([seeds, lists.flatten().to_numpy().view(np.uint64)]), return_inverse=True)
    pairs = np.concatenate([row, of_list]) * len(kind) + kind
    return np.isin(pairs[: len(seeds)], pairs[len(seeds) :])


def _runs(size: int, n_ranges: int):
    """Sorted, front-coded runs of the stretches that have one of their document's listed seeds."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes, int, int]] = []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = textscan.text_buffer(batch.column(1))
            # Short slices, so that hashes take little room beside the suffixes held.
            for first, last in textscan.slices(offsets, RUN):
                text, rows = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                seeds, row, starts, ends = _stretches(text, rows, size)
                shared = _listed(seeds, row, batch.column(2)[first:last])
                seeds, row, starts, ends = seeds[shared], row[shared], starts[shared], ends[shared]
                ranges, whole = seeds % np.uint64(n_ranges), text.tobytes()
                places = (column.tolist() for column in (ranges, starts, ends, ids[first:last][row], starts - rows[row]))
                for number, start, end, id, place in zip(*places, strict=True):
                    held.append((number, whole[start:end], id, place))
                    if len(held) >= RUN:
                        yield _sorted_runs(held)
                        held = []
        if held:
            yield _sorted_runs(held)

    return find


def _sorted_runs(held: list[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
    held.sort()
    rows: dict[str, list] = {name.split(" ")[0]: [] for name in _RUNS.split(", ")}
    first, later = 0, defaultdict(list)
    while first < len(held):
        number, suffixes, ids, starts = held[first][0], [], [], []
        while first < len(held) and held[first][0] == number:
            _, suffix, id, start = held[first]
            if suffixes and suffixes[-1] == suffix and ids[-1] < id:
                later[id].append((start, start + len(suffix)))
            else:
                suffixes.append(suffix)
                ids.append(id)
                starts.append(start)
            first += 1
        for name, value in zip(rows, (number, *front_code(suffixes), ids, starts), strict=True):
            rows[name].append(value)
    # What an earlier document of this task has needs no merge: such rows list a document's spans as starts and ends.
    for id, spans in later.items():
        for name, value in zip(rows, (held[id % len(held)][0], None, None, None, [id], [p for span in spans for p in span]), strict=True):
            rows[name].append(value)
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], list(rows))


def _merged(size: int):
    """The spans of each document that an earlier one has, among the suffixes of a range."""

    def find(rows: pa.Table) -> pa.Table:
        spans: list[tuple[int, int, int]] = []
        for ids, ends in zip(*(rows.filter(pc.field("rest").is_null()).column(c).to_pylist() for c in ("ids", "starts")), strict=True):
            spans += [(ids[0], first, last) for first, last in zip(ends[::2], ends[1::2], strict=True)]
        runs = rows.filter(pc.field("rest").is_valid())
        columns = {name: runs.column(name).to_pylist() for name in ("shared", "lengths", "rest", "ids", "starts")}
        places = [iter(zip(ids, starts, strict=True)) for ids, starts in zip(columns["ids"], columns["starts"], strict=True)]
        coded = [front_decoded(*c) for c in zip(columns["shared"], columns["lengths"], columns["rest"], strict=True)]
        distinct: list[bytes] = []
        members: list[list[tuple[int, int]]] = []
        for same, suffix, run in merge_runs(coded):
            if not distinct or same < len(suffix) or len(distinct[-1]) != len(suffix):
                distinct.append(suffix)
                members.append([])
            members[-1].append(next(places[run]))
        holders = [min(own)[0] for own in members]
        for suffix, holder, own in zip(distinct, holders, members, strict=True):
            for id, start in own:
                if id > holder:
                    spans.append((id, start, start + len(suffix)))
        if not distinct:
            return _span_table(spans)
        # Suffixes that share a seed and yet differ may have single windows in common.
        data = np.frombuffer(b"".join(distinct), np.uint8)
        firsts = np.concatenate([[0], np.cumsum([len(s) for s in distinct])])[:-1]
        seeds = np.concatenate([_seeds(data[a:b], size)[firsts[i:j] - a] for i, j, a, b in _chunks(firsts, len(data))])
        _, kind, counts = np.unique(seeds, return_inverse=True, return_counts=True)
        varied = np.flatnonzero(counts[kind] > 1)
        for i, first, last in _later_windows(data, np.append(firsts, len(data)), varied, np.array(holders), size):
            spans += [(id, start + first, start + last + size) for id, start in members[i] if id == holders[i]]
        return _span_table(spans)

    return find


def _later_windows(data: np.ndarray, offsets: np.ndarray, varied: np.ndarray, holders: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """Runs of windows that a suffix of a smaller holder has too: the suffix, and the run's first and last window."""
    n_windows = offsets[varied + 1] - offsets[varied] - size + 1
    owner = np.repeat(varied, n_windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    hashes = np.zeros(len(owner), np.uint64)
    for i, j, a, b in _chunks(offsets[:-1], len(data)):
        own = slice(*np.searchsorted(owner, [i, j]))
        if own.start < own.stop:
            hashes[own] = textscan.Sequence(textscan.byte_symbols(data[a:b])).windows(size)[offsets[owner[own]] - a + place[own]]
    # Hashes only say which windows may repeat; the bytes decide.
    _, kind, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = counts[kind] > 1
    owner, place = owner[again], place[again]
    if not len(owner):
        return
    windows = np.lib.stride_tricks.sliding_window_view(data, size)[offsets[owner] + place]
    _, kind = np.unique(windows.view(f"V{size}").reshape(-1), return_inverse=True)
    least = np.full(int(kind.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, kind, holders[owner])
    later = least[kind] < holders[owner]
    owner, place = owner[later], place[later]
    begins = np.ones(len(owner), bool)
    begins[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    ends = np.ones(len(owner), bool)
    ends[:-1] = begins[1:]
    yield from zip(owner[begins].tolist(), place[begins].tolist(), place[ends].tolist(), strict=True)


def _chunks(firsts: np.ndarray, total: int) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of suffixes with where their bytes begin and end, about a slice each."""
    offsets = np.append(firsts, total)
    for i, j in textscan.slices(offsets):
        yield i, j, int(offsets[i]), int(offsets[j])


def repeated_spans(documents: DataFrame, id: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per id with anything to remove: ``id`` and ``spans``, overlapping runs of byte positions (``last`` excluded)."""
    texts = documents.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    seeds = texts.where("text is not null").mapInArrow(_document_seeds(min_bytes), _SEEDS)
    # Stored by itself, so that its shuffle files are gone before the documents' seeds are shuffled.
    # The key is scrambled, so that Spark deals both sides anew and can split a hot seed.
    repeated = seeds.groupBy("seed").agg(F.count("*").alias("n_documents")).where("n_documents > 1")
    repeated = stored(repeated.select(F.bitwise_not("seed").alias("key")), "shared_seeds")
    found = seeds.select("id", "n_stretches", F.bitwise_not("seed").alias("key")).join(repeated, "key")
    shared = stored(found.select("id", "n_stretches", F.bitwise_not("key").alias("seed")), "document_seeds")
    n_stretches = shared.agg(F.sum("n_stretches")).first()[0] or 0
    n_ranges = max(1, n_stretches // RUN, documents.sparkSession.sparkContext.defaultParallelism)
    runs = texts.join(shared.groupBy("id").agg(F.collect_list("seed").alias("listed")), "id")
    runs = runs.select("id", "text", "listed").mapInArrow(_runs(min_bytes, n_ranges), _RUNS)
    merged = runs.groupBy("range").applyInArrow(_merged(min_bytes), _SPANS)
    return stored(merged, "repeated_spans").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


KEPT_TYPE = "struct<n_bytes: int, removed: array<struct<first: int, last: int>>, text: binary>"


def keep_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without its spans, and the merged spans."""
    out = []
    for text, own in zip(texts, spans, strict=True):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        if not own.is_valid:
            out.append({"n_bytes": len(data), "removed": [], "text": data.tobytes()})
            continue
        gone = textscan.covered(len(data), own.values.field("first").to_numpy(), own.values.field("last").to_numpy())
        removed = [{"first": a, "last": b} for a, b in zip(*(s.tolist() for s in textscan.spans(gone)), strict=True)]
        out.append({"n_bytes": len(data), "removed": removed, "text": data[~gone].tobytes()})
    return pa.array(out, pa.struct([("n_bytes", pa.int32()), ("removed", _ARROW_SPANS), ("text", pa.binary())]))


def remove_repeated_bytes(documents: DataFrame, id: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Documents with a struct ``kept`` of ``KEPT_TYPE`` in place of an earlier column so named."""
    spans = repeated_spans(documents, id, text, min_bytes).select(F.col("id").alias("__id"), F.col("spans").alias("__spans"))
    found = documents.join(spans, F.col(id).cast("bigint") == F.col("__id"), "left")
    return found.withColumn("kept", F.arrow_udf(keep_bytes, KEPT_TYPE)(F.col(text), F.col("__spans"))).drop("__id", "__spans")


def count_removed(kept: Column) -> Column:
    """The number of bytes removed."""
    return F.aggregate(kept["removed"], F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"])
