"""Periodic runs, hard negatives and nearest vectors against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from granary.llm import hard_negatives, nearest, periodic, queries, vectors


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(all(words[k] == words[k + q] for k in range(at, at + length - q)) for q in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(seed: int) -> list[str]:
    """Invented words, few and many, some of which repeat as phrases."""
    rng = random.Random(seed)
    words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(0, 90))
    for _ in range(rng.randint(0, 3)):
        phrase, at = rng.choices(["a", "b", "cé", "日本"], k=rng.randint(1, 12)), rng.randint(0, len(words))
        words[at:at] = (phrase * 9)[: rng.randint(3, 9) * len(phrase)]
    return words


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_repeated_phrases():
    texts = [repetitive(seed) for seed in range(1500)]
    found = periodic.collapse(pa.array([" \n".join(words) or None for words in texts])).to_pylist()
    expected = [plain_runs(words) for words in texts]
    assert [[(r["start"], r["length"], r["period"]) for r in row["runs"]] for row in found] == expected and sum(map(len, expected)) > 1000
    assert [row["text"] for row in found] == [without_repeats(words, runs) for words, runs in zip(texts, expected, strict=True)]


def test_runs_in_texts_longer_than_a_slice(monkeypatch):
    words = [f"w{i % 50_000}" for i in range(200_100)]
    found = periodic.collapse(pa.array(["", " ".join(words), "x " * 30_000])).to_pylist()
    assert [[tuple(r.values()) for r in row["runs"]] for row in found] == [[], [(0, 200_100, 50_000)], [(0, 30_000, 1)]]
    assert found[2]["text"] == "x"


def test_digests_of_runs(spark):
    texts = [" ".join(repetitive(seed)) for seed in range(40)] + [None, "", "\n \t"]
    rows = [(i, text, 7) for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in queries.phrase_run_digests(spark.createDataFrame(rows, "doc_id bigint, text string, runs int")).collect()}
    for i, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        milli = 1000 * longest[1] // longest[2] if runs else None
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join("{},{},{}\n".format(*r) for r in runs), without_repeats(words, runs))]
        assert tuple(found[i]) == (i, len(runs), *longest, milli, *digests)
    assert queries.phrase_run_digests(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


SCHEMA = "vec_id bigint, embedding array<double>, label int, row string, score string, vector int"


@pytest.fixture(scope="module")
def points():
    """Invented vectors: many copies and ties, two lengths, and odd rows."""
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-3, 4, 6) / 256).tolist(), int(rng.integers(0, 3))) for i in range(500)]
    rows += [(500 + i, rows[100][1], rows[100][2]) for i in range(150)] + [(700 + i, rng.normal(size=3).tolist(), i % 2) for i in range(30)]
    rows += [(100, rows[7][1], 1), (800, None, 1), (850, [], 1), (900, [float("nan")] * 6, 1), (950, [None] * 6, 0), (1000, [float("inf")] + [0.0] * 5, 0), (1050, rows[3][1], None)]
    return rows


def whole(points, labelled: bool):
    fit = [(i, v, label) for i, v, label in points if v and all(x is not None and np.isfinite(x) for x in v) and not (labelled and label is None)]
    return [(i, np.floor(np.array(v) * 256).astype(int), label) for i, v, label in fit]


def by_score(own, rows, n: int):
    scored = [(int(own[1] @ row[1]), row[0], row[2]) for row in rows if row is not own and len(row[1]) == len(own[1])]
    return sorted(scored, key=lambda r: (-r[0], r[1]))[:n]


def test_nearest_vectors(spark, points, monkeypatch):
    frame = spark.createDataFrame([(*row, "", "", 0) for row in points], SCHEMA).repartition(5)
    rows = whole(points, labelled=False)
    expected = [(own[0], k, i, score) for own in rows if own[0] % 50 == 0 for k, (score, i, _) in enumerate(by_score(own, rows, 5), 1)]
    assert sorted(map(tuple, nearest.nearest(frame, F.col("id") % 50 == 0).collect())) == sorted(expected)
    assert nearest.nearest(frame, F.col("id") < 0).count() == nearest.nearest(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("window", [(30, 90), (-50, 100)])
def test_hard_negatives(spark, points, window):
    frame = spark.createDataFrame([(*row, "", "", 0) for row in points], SCHEMA).repartition(5)
    rows, expected = whole(points, labelled=True), []
    for own in (r for r in rows if r[0] % 25 == 0):
        ranked = by_score(own, rows, len(rows))
        for score, positive, _ in [r for r in ranked if r[2] == own[2]][:5]:
            near = [r for r in ranked if r[2] != own[2] and window[0] * score <= 100 * r[0] <= window[1] * score][:10]
            expected += [(own[0], positive, k, i, score, other) for k, (other, i, _) in enumerate(near, 1)]
    found = hard_negatives.hard_negatives(frame, F.col("id") % 25 == 0, lowest=window[0], highest=window[1])
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 500
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_products_beyond_doubles_are_exact():
    a = np.array([[vectors.MAX_COMPONENT - 1, 3]] * 2)
    assert vectors.inner_products(a, a).tolist() == [[(vectors.MAX_COMPONENT - 1) ** 2 + 9] * 2] * 2


def test_best_scores_prefer_earlier_columns():
    rng = np.random.default_rng(2)
    for n in (1, 3, 12):
        scores = rng.integers(0, 5, (40, 9))
        scores[rng.random(scores.shape) < 0.2] = vectors.NONE
        expected = [(r, c) for r in range(40) for c in sorted(sorted((c for c in range(9) if scores[r, c] > vectors.NONE), key=lambda c: (-scores[r, c], c))[:n])]
        assert list(zip(*(x.tolist() for x in vectors.best(scores, n)), strict=True)) == expected
