"""The streaming cleaner survives a crash in the middle of a batch without losing or repeating lines."""

from __future__ import annotations

import pytest

from granary.operators import cleaning
from granary.streaming.crawl_stream import batch_writer, cleaned_lines, run_clean_stream, running_counts


def _lines(day: int, n: int) -> list[tuple[str, str]]:
    # Made-up crawl lines: every fifth one is cut short.
    out = []
    for i in range(n):
        vid = f"v{day:02d}{i:04d}"
        line = f"{vid}\tu{i % 7}\t{i}\tMusic & Comedy\t60\t{i * 3}\t4.5\t{i}\t1\tr{i}\tr{i + 1}"
        out.append((f"2008-02-{day:02d}", line if i % 5 else f"{vid}\tshort"))
    return out


def test_crash_mid_batch_then_restart(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / p) for p in ("arrivals", "out", "ckpt"))
    all_rows = []
    for day in (5, 6, 7):
        rows = _lines(day, 40)
        all_rows += rows
        spark.createDataFrame(rows, "crawl_day string, line string").coalesce(1).write.parquet(f"{source}/day={day}")

    normal = batch_writer(out)
    calls = {"n": 0}

    def crashing(batch, batch_id):
        normal(batch, batch_id)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up crash after the batch's output was written")

    with pytest.raises(Exception):
        run_clean_stream(spark, source, out, ckpt, max_files_per_trigger=1, write_batch=crashing)
    run_clean_stream(spark, source, out, ckpt, max_files_per_trigger=1)

    raw = spark.createDataFrame(all_rows, "crawl_day string, line string")
    expected = sorted(map(tuple, cleaning.clean_lines(raw).collect()))
    assert sorted(map(tuple, cleaned_lines(spark, out).collect())) == expected
    totals = running_counts(spark, out).first()
    assert (totals.kept, totals.rejected) == (len(expected), len(all_rows) - len(expected))
