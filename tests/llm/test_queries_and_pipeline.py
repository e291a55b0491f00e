"""The corpus queries against plain versions on a folder of odd tables, and every stage of the pipeline."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from granary.llm import decontamination, queries, urls


def texts(spark, folder: str) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_repeated_line_digests(spark, odd_dir):
    lines = {i: (text or "").split("\n") for i, text in texts(spark, odd_dir).items()}
    holders = defaultdict(set)
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER) for line in own] for i, own in lines.items()}
    for i, own in keys.items():
        for key in own:
            holders[key].add(i)
    found = queries.repeated_line_removal(spark, odd_dir).collect()
    assert len(found) == len(lines) and sum(r.n_dropped for r in found) > 0
    for row in found:
        kept = [line for line, key in zip(lines[row.doc_id], keys[row.doc_id], strict=True) if len(key) < 10 or len(holders[key]) < 2 or min(holders[key]) == row.doc_id]
        assert tuple(row)[1:] == (len(lines[row.doc_id]), len(lines[row.doc_id]) - len(kept), digest("\n".join(kept)))


@pytest.mark.parametrize("slice_text", [decontamination.SLICE_TEXT, 20_000])
def test_benchmark_digests(spark, odd_dir, monkeypatch, slice_text):
    monkeypatch.setattr(decontamination, "SLICE_TEXT", slice_text)
    word = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
    windows = defaultdict(set)
    for item in spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet")).collect():
        words = word.findall((item.text or "").translate(ASCII_LOWER))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at : at + 10])].add(None if item.item_id is None else str(item.item_id))
    sizes, documents = {len(w) for w in windows}, texts(spark, odd_dir)
    found = queries.benchmark_contamination(spark, odd_dir).collect()
    assert len(found) == len(documents) and any(r.contaminated for r in found)
    for row in found:
        words = word.findall((documents[row.doc_id] or "").translate(ASCII_LOWER))
        hits, items = set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if (held := windows.get(tuple(words[at : at + size]))) is not None:
                    hits |= set(range(at, at + size))
                    items |= held - {None}
        assert tuple(row)[1:] == (len(words), len(hits), len(items), digest(",".join(sorted(items))), bool(hits))


def test_page_rules(spark, odd_dir):
    rules = dict(queries.SITE_RULES)
    pages = {r.page_id: r.url for r in spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).collect()}
    found = queries.page_url_verdicts(spark, odd_dir).collect()
    assert len(found) == len(pages) and len({r.rule for r in found}) > 2
    for row in found:
        host, path = "", ""
        if "://" in (pages[row.page_id] or ""):
            host, rest = re.match(r"(?s)([^/?#]*)(.*)", pages[row.page_id].split("://", 1)[1]).groups()
            host, path = host.translate(ASCII_LOWER), re.match(r"(?s)[^?#]*", rest)[0]
        fitting = [r for r in rules if (site := r.split("/", 1)) and (host == site[0] or host.endswith("." + site[0])) and path.startswith("/" + site[1])]
        rule = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == rules[rule] if rule else row.verdict in (urls.ALLOW, urls.BLOCK)


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    """Documents with further columns, whose names the operators use themselves."""
    clashing = {name: F.lit("own") for name in ("n_lines", "n_dropped", "kept_text", "component", "id", "found", "hit_spans", "__hits")}
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).withColumns(clashing).cache()


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_stages_keep_columns_and_take_empty_tables(spark, odd_dir, documents, stage):
    name, apply = corpus_pipeline.STAGES[stage]
    kept = apply(spark, documents, odd_dir)
    assert apply(spark, documents.limit(0), odd_dir).count() == 0
    if name == "packing":
        assert {r.doc_id for r in kept.select("doc_id").distinct().collect()} == {r.doc_id for r in documents.select("doc_id").collect()}
        return
    assert kept.columns == documents.columns and 0.5 * documents.count() < kept.count() <= documents.count()
    other = [c for c in documents.columns if c not in ("text", "n_chars")]
    assert kept.select(other).exceptAll(documents.select(other)).count() == 0


def test_stages_take_effect(spark, odd_dir):
    ids = {}
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for name, apply in corpus_pipeline.STAGES[2:4]:
        ids[name] = {r.doc_id for r in apply(spark, docs, odd_dir).select("doc_id").collect()}
    hit = {r.doc_id for r in queries.benchmark_contamination(spark, odd_dir).where("contaminated").collect()}
    everything = set(texts(spark, odd_dir))
    assert hit and ids["benchmarks"] == everything - hit and len(ids["near_copies"]) < len(everything)
