"""Hot keys are spread over tasks: made-up tables where one key holds most rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from granary.operators.windows import running_frames
from granary.session import session_conf


def _tasks_holding(df, column, value) -> int:
    tagged = df.where(F.col(column) == value).select(F.spark_partition_id().alias("p"))
    return tagged.distinct().count()


def test_hot_buyer_frames_run_in_many_tasks(spark):
    # Made-up purchases: buyer "hot" has 3,000 rows over 30 days, others one row each.
    base = dt.date(2017, 1, 1)
    hot = [("hot", base + dt.timedelta(days=i % 30), i % 97) for i in range(3000)]
    cold = [(f"b{i}", base, 1) for i in range(50)]
    df = spark.createDataFrame(hot + cold, "buyer string, day date, cost bigint")
    with session_conf(spark, spark_sql_autoBroadcastJoinThreshold="-1", spark_sql_adaptive_enabled="false"):
        out = running_frames(df, ["buyer"], "day", "cost")
        assert _tasks_holding(out, "buyer", "hot") > 1
        totals = out.where(F.col("buyer") == "hot").agg(F.max("run_rows").alias("m")).first().m
    assert totals == sum(c for _, _, c in hot)


def test_hot_subject_ranks_run_in_many_tasks(spark, tmp_path):
    from granary.plans.exams import exam_score_ranks

    # Made-up scores: one subject and score hold most rows.
    rows = [(f"s{i}", "math", 90) for i in range(2000)] + [(f"s{i}", "art", i % 100) for i in range(200)]
    folder = tmp_path / "data"
    spark.createDataFrame(rows, "student string, subject string, score int").write.parquet(
        str(folder / "exam_scores.parquet")
    )
    with session_conf(spark, spark_sql_adaptive_enabled="false"):
        out = exam_score_ranks(spark, str(folder))
        assert _tasks_holding(out, "subject", "math") > 1
        got = sorted(r.row_num for r in out.where(F.col("subject") == "math").collect())
    assert got == list(range(1, 2001))


def test_group_of_copies_is_regenerated_by_many_tasks(spark):
    from granary.operators.windows import neighbours

    # Made-up purchases: 9,000 identical rows for one buyer and day, plus a few others.
    day = dt.date(2017, 3, 1)
    copies = [("bot", day, 2)] * 9000
    rest = [("bot", day - dt.timedelta(days=1), 5), ("bot", day, None), ("bot", day + dt.timedelta(days=1), 1)]
    df = spark.createDataFrame(copies + rest, "buyer string, day date, cost bigint")
    with session_conf(spark, spark_sql_adaptive_enabled="false"):
        out = running_frames(df, ["buyer"], "day", "cost")
        on_day = out.where((F.col("day") == day) & (F.col("cost") == 2))
        assert on_day.select(F.spark_partition_id()).distinct().count() > 1
        runs = sorted(r.run_rows for r in on_day.collect())
    assert runs == [5 + 2 * i for i in range(1, 9001)]
    remaining = sorted(r.remaining for r in out.collect() if r.cost == 2)
    assert remaining == [1 + 2 * i for i in range(1, 9001)]
    prev_next = neighbours(df, ["buyer"], "day", "cost", dt.date(1970, 1, 1)).where(F.col("cost") == 2)
    days = {(r.prev_day, r.next_day) for r in prev_next.collect()}
    assert days == {(day, day), (day, day + dt.timedelta(days=1))}


def test_hot_key_bucket_is_written_by_many_tasks(spark):
    from granary.operators.tables import write_bucketed
    from granary.session import scratch_database

    # Made-up rows: one id holds most of them.
    df = spark.range(6000).select(F.when(F.col("id") < 5000, F.lit(7)).otherwise(F.col("id")).alias("id"), F.col("id").alias("t"))
    db, _ = scratch_database(spark, "hot_bucket")
    write_bucketed(df, f"{db}.b", 4, "id", ["t"], write_tasks=8)
    files = spark.table(f"{db}.b").where(F.col("id") == 7).select(F.col("_metadata.file_name")).distinct().count()
    assert files > 1
    assert spark.table(f"{db}.b").count() == 6000
