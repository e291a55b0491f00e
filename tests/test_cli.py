"""The command-line runner: list, run with parameters, write results."""

from __future__ import annotations

from granary import cli
from granary.plans.registry import all_queries


def test_every_named_query_is_listed():
    names = all_queries()
    assert "video_top_per_category" in names and "purchase_streaks" in names
    assert all(callable(fn) for fn in names.values())


def test_run_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["run", "video_category_top_viewed", "--data", small_dir, "--out", out, "--param", "k=3"]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3 and [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == [1, 2, 3]
