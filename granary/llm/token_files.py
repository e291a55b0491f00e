"""Token ids of a corpus in files of the fewest bits per id.

Every id takes as many bits as the greatest id of the vocabulary needs. Documents are in
ascending order of their ids, in blocks of some ``BLOCK_IDS`` token ids; a block is one row
of a Parquet file, with the documents it holds, where each begins, and the packed bits.
Parquet gives the files what a cluster needs: a write that is complete or absent, on any
store that Spark reaches, and row-group statistics, by which a reader finds the blocks of
some documents (``first_id``, ``last_id``) or places (``start``) without reading others.

Inside a block, id number ``i`` begins at bit ``i * width``, so NumPy unpacks any range of
ids at once, without what lies before it.

Null and empty texts are documents of the end token alone. A row without an id comes
first; repeated rows are written as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import tokens

BLOCK_IDS = 1 << 18
#: Texts per file; files are read and written by one task each.
FILE_BYTES = 64 << 20
END_TOKEN = 1

_BLOCKS = "part int, block int, before bigint, first_id bigint, last_id bigint, width int, ids array<bigint>, lengths array<bigint>, packed binary"
_DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids below 2**width, end to end, ``width`` bits each."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    # Eight ids fill ``width`` bytes, so the ids of a lane lie alike in each of these rows.
    out = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * width, 8)
        shifted = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + width) // 8)):
            out[:, first + k] |= (shifted >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()[: (len(ids) * width + 7) // 8]


def unpack_bits(packed: bytes, width: int, start: int, n: int) -> np.ndarray:
    """``n`` ids from number ``start`` on."""
    places = np.arange(start, start + n, dtype=np.int64) * width
    first = (start * width) >> 3
    raw = np.frombuffer(packed, np.uint8, count=min(len(packed), ((start + n) * width + 7) // 8) - first, offset=first)
    raw = np.concatenate([raw, np.zeros(8, np.uint8)])
    at, values = (places >> 3) - first, np.zeros(n, np.uint64)
    for k in range((width + 14) // 8):
        values |= raw[at + k].astype(np.uint64) << np.uint64(8 * k)
    return ((values >> (places & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype("<u4")


def write(documents: DataFrame, folder: str, tokenizer: str, id: str = "doc_id", text: str = "text", end_token: int = END_TOKEN) -> str:
    """Write the ids of all texts below a new folder, and return it."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokens.read_definition(tokenizer))
    end = np.array([end_token], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shared.value)
        width = max(encoder.vocabulary - 1, end_token).bit_length()
        part, block, before = TaskContext.get().partitionId(), 0, 0
        names, coded, held = [], [], 0

        def row() -> pa.RecordBatch:
            lengths = [len(c) // 4 for c in coded]
            known = [n for n in names if n is not None]
            packed = pack_bits(np.frombuffer(b"".join(coded), "<u4"), width)
            values = [part, block, before, min(known, default=None), max(known, default=None), width, names, lengths, packed]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _types(), strict=True)], _names())

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                names.append(name)
                coded.append(encoder.encode(text.as_py()) + end)
                held += len(coded[-1]) // 4
                if held >= BLOCK_IDS:
                    yield row()
                    block, before, names, coded, held = block + 1, before + held, [], [], 0
        if names:
            yield row()

    texts = documents.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    n_bytes = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_files = max(spark.sparkContext.defaultParallelism, -(-n_bytes // FILE_BYTES))
    ordered = texts.repartitionByRange(n_files, "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(folder)
    return folder


def _names() -> list[str]:
    return [column.split(" ")[0] for column in _BLOCKS.split(", ")]


def _types() -> list[pa.DataType]:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64()), "binary": pa.binary()}
    return [kinds[column.split(" ")[1]] for column in _BLOCKS.split(", ")]


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    files = spark.read.schema(_BLOCKS).parquet(folder)
    # One row per file, numbered in the order of the documents.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n")).orderBy("part").collect()
    starts = dict(zip([s["part"] for s in sizes], np.cumsum([0, *[s["n"] for s in sizes]]).tolist(), strict=False))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                held = {name: batch.column(name)[row] for name in ("part", "before", "width", "ids", "lengths", "packed")}
                lengths = held["lengths"].values.to_numpy()
                ids = unpack_bits(held["packed"].as_buffer(), held["width"].as_py(), 0, int(lengths.sum()))
                upto = np.concatenate([[0], np.cumsum(lengths)])
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(upto * 4), pa.py_buffer(ids)])
                start = upto[:-1] + starts[held["part"].as_py()] + held["before"].as_py()
                yield pa.record_batch({"doc_id": held["ids"].values, "start": start, "n_tokens": lengths, "ids": binary.cast(pa.binary())})

    return files.select("part", "before", "width", "ids", "lengths", "packed").mapInArrow(documents, _DOCUMENTS)
