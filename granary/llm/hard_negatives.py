"""Find hard negatives: rows of another label that score almost as high as a row of the same one.

An anchor's positives are the rows of its label with the highest inner products. For each,
the negatives are the highest-scoring rows of other labels whose score lies in a window of
percentages of the positive's.

1. All rows are scored against the anchors in blocks. A block names only the rows that can
   be an anchor's positives, and, once these are known, those that can be the first
   negatives of one of their windows.
2. These pairs are shuffled by anchor and sorted by descending score, then id, within each
   task. Positives come before negatives of equal score.
3. One pass over the sorted pairs opens a window at every positive and hands each negative
   to the open windows it lies in, so that no more than an anchor's open windows are held.

Results for odd rows: rows without label, and vectors that are null, empty, or hold null,
non-finite or very great components (``vectors.MAX_COMPONENT``), take no part. Vectors of
different length aren't compared. Other rows of an anchor's id are rows like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm import vectors
from granary.llm.storage import stored

POSITIVES = 5
NEGATIVES = 10
#: A negative's score in percent of its positive's.
LOWEST, HIGHEST = 30, 90

_PAIRS = "anchor bigint, anchor_id bigint, score bigint, id bigint"
_MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _positives(n: int):
    """Each anchor's best rows of its label in a block."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        return _pairs(rows, anchors, lambda scores, same, own: [np.where(same, scores, vectors.NONE)], n)

    return find


def _negatives(n: int, lowest: int, highest: int):
    """Each anchor's best rows of other labels in a block, for every window of a positive."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        def windows(scores: np.ndarray, same: np.ndarray, own: pa.Table) -> Iterator[np.ndarray]:
            listed = own.column("positives").to_pylist()
            for nth in range(max(map(len, listed))):
                # Python's whole numbers have no end, so the window's bounds are exact.
                least = np.array([-(-lowest * p[nth] // 100) if nth < len(p) else 1 for p in listed])[:, None]
                most = np.array([highest * p[nth] // 100 if nth < len(p) else 0 for p in listed])[:, None]
                yield np.where(~same & (scores >= least) & (scores <= most), scores, vectors.NONE)

        return _pairs(rows, anchors, windows, n)

    return find


def _pairs(rows: pa.Table, anchors: pa.Table, choices, n: int) -> pa.Table:
    found = [np.zeros((0, 4), np.int64)]
    blocks = vectors.matrices(rows)
    for size, (all_anchors, turned) in vectors.matrices(anchors).items():
        if size not in blocks:
            continue
        block, matrix = blocks[size]
        numbers, ids, labels = (block.column(c).to_numpy() for c in ("row", "id", "label"))
        for first in range(0, len(turned), vectors.CHUNK):
            own = all_anchors.slice(first, vectors.CHUNK)
            anchor = own.column("row").to_numpy()
            scores = vectors.inner_products(turned[first : first + vectors.CHUNK], matrix)
            scores[anchor[:, None] == numbers] = vectors.NONE
            same = own.column("label").to_numpy()[:, None] == labels
            chosen = [vectors.best(choice, n) for choice in choices(scores, same, own)]
            a, b = np.unique(np.concatenate([np.stack(c) for c in chosen], axis=1), axis=1)
            found.append(np.stack([anchor[a], own.column("id").to_numpy()[a], scores[a, b], ids[b]], axis=1))
    return pa.table(dict(zip(("anchor", "anchor_id", "score", "id"), np.concatenate(found).T, strict=True)))


def _mine(n: int, lowest: int, highest: int):
    """Negatives from pairs sorted by anchor, descending score, positives first, and id."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            mined = []
            for at, anchor_id, score, negative, id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != anchor:
                    anchor, windows = at, []
                if not negative:
                    windows.append([id, score, 0])
                    continue
                for window in windows:
                    positive, most, held = window
                    if held < n and lowest * most <= 100 * score <= highest * most:
                        window[2] += 1
                        mined.append((anchor_id, positive, held + 1, id, most, score))
                # Scores only fall from here on.
                windows = [w for w in windows if w[2] < n and lowest * w[1] <= 100 * score]
            columns = zip(*mined, strict=True) if mined else [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split(" ")[0] for c in _MINED.split(", ")])

    return find


def hard_negatives(
    frame: DataFrame,
    anchors: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """For each anchor and positive, its first ``negatives`` negatives with their rank and both scores.

    ``anchors`` is a condition on ``id``, ``label`` and ``row``.
    """
    whole = vectors.whole_vectors(frame, id, vector, label)
    rows = stored(vectors.first_copies(whole, max(positives + 1, negatives)), "compared_vectors")
    chosen = whole.where(anchors)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = vectors.in_blocks(rows, chosen, _positives(positives), _PAIRS).withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives)
    best = stored(best.drop("nth"), "positives")
    scores = best.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("score").alias("positives"))
    others = vectors.in_blocks(rows, chosen.join(scores, "row"), _negatives(negatives, lowest, highest), _PAIRS)
    pairs = best.withColumn("negative", F.lit(False)).unionByName(others.withColumn("negative", F.lit(True)))
    pairs = pairs.select("anchor", "anchor_id", "score", "negative", "id").repartition("anchor")
    return pairs.sortWithinPartitions("anchor", F.desc("score"), "negative", "id").mapInArrow(_mine(negatives, lowest, highest), _MINED)
