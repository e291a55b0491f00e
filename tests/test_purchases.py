"""Purchase window queries checked against SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from granary.operators.ranking import first_tile, global_row_number, ntile_of_position
from granary.operators.windows import consecutive_runs, running_frames
from granary.plans import purchases as PU
from tests.oracle import assert_matches_sql

SQL_CASES = [
    (PU.purchase_month_buyers, PU.PURCHASE_MONTH_BUYERS_SQL),
    (PU.purchase_totals, PU.PURCHASE_TOTALS_SQL),
    (PU.purchase_running_frames, PU.PURCHASE_RUNNING_FRAMES_SQL),
    (PU.purchase_prev_next, PU.PURCHASE_PREV_NEXT_SQL),
    (PU.purchase_first_fifth, PU.PURCHASE_FIRST_FIFTH_SQL),
    (PU.purchase_percent_rank, PU.PURCHASE_PERCENT_RANK_SQL),
    (PU.purchase_streaks, PU.PURCHASE_STREAKS_SQL),
]
IDS = [q.__name__ for q, _ in SQL_CASES]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=IDS)
def test_matches_sql_mid_scale(spark, mid_dir, query, sql):
    assert_matches_sql(query(spark, mid_dir), mid_dir, sql)


def _days(spark, rows):
    return spark.createDataFrame(
        [("b", dt.date(2017, 1, 1) + dt.timedelta(days=d - 1)) for d in rows], "buyer string, day date"
    )


def test_streak_edges(spark):
    assert consecutive_runs(_days(spark, [1, 1, 3]), ["buyer"], "day").count() == 0
    runs = consecutive_runs(_days(spark, [1, 2, 2, 3]), ["buyer"], "day").collect()
    assert [r.n_days for r in runs] == [3]
    year_end = spark.createDataFrame(
        [("b", dt.date(2017, 12, 31)), ("b", dt.date(2018, 1, 1))], "buyer string, day date"
    )
    assert [r.n_days for r in consecutive_runs(year_end, ["buyer"], "day").collect()] == [2]


def test_range_and_row_frames_differ_on_ties(spark):
    df = spark.createDataFrame(
        [("b", dt.date(2017, 1, 1), 10), ("b", dt.date(2017, 1, 1), 20), ("b", dt.date(2017, 1, 2), 5)],
        "buyer string, day date, cost bigint",
    )
    out = running_frames(df, ["buyer"], "day", "cost").orderBy("day", "cost").collect()
    assert [r.run_range for r in out] == [30, 30, 35]
    assert [r.run_rows for r in out] == [10, 30, 35]
    assert [r.remaining for r in out] == [35, 25, 5]


def test_ntile_formula_matches_sql_ntile(spark):
    for total in range(1, 30):
        for tiles in (1, 3, 5, 7):
            df = spark.range(total).select(F.col("id").alias("i"))
            got = [r.t for r in df.select(ntile_of_position(F.col("i"), F.lit(total), tiles).alias("t")).collect()]
            expected = [r.t for r in df.selectExpr(f"ntile({tiles}) OVER (ORDER BY i) AS t").collect()]
            assert got == expected, (total, tiles)


def test_first_tile_sizes(spark):
    df = spark.range(7).select(F.col("id").alias("x"))
    assert first_tile(df, [F.col("x")], 3, partitions=3).count() == 3
    assert first_tile(df, [F.col("x")], 5, partitions=2).count() == 2


def test_first_tile_with_heavy_duplicates(spark):
    # One value repeated far beyond the chunk size, around the tile boundary.
    df = spark.range(10000).select(F.when(F.col("id") < 9000, F.lit(1)).otherwise(F.col("id")).alias("x"))
    got = first_tile(df, [F.col("x")], 4)
    assert got.count() == 2500
    assert got.where(F.col("x") != 1).count() == 0


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id"))
    pos = global_row_number(df, [F.col("k"), F.col("id")], partitions=5)
    assert sorted(r.pos for r in pos.collect()) == list(range(1, 1001))
    first = pos.where(F.col("pos") == 1).first()
    assert (first.k, first.id) == (0, 0)


def test_frames_and_neighbours_with_nulls_across_days(spark, tmp_path):
    # Made-up purchases: NULL costs at day edges, an all-NULL day, a one-row buyer, repeats.
    rows = [
        ("a", "2017-01-01", None), ("a", "2017-01-01", 5), ("a", "2017-01-01", 5),
        ("a", "2017-01-02", None), ("a", "2017-01-02", None),
        ("a", "2017-1-3", 7), ("a", "2017-01-03", None),
        ("a", "2017-01-05", 1),
        ("b", "2017-02-01", None),
        ("c", "2017-03-01", 3), ("c", "2017-03-02", None),
    ]
    folder = tmp_path / "data"
    spark.createDataFrame(rows, "buyer string, orderdate string, cost bigint").write.parquet(str(folder / "purchases.parquet"))
    for query, sql in (
        (PU.purchase_running_frames, PU.PURCHASE_RUNNING_FRAMES_SQL),
        (PU.purchase_prev_next, PU.PURCHASE_PREV_NEXT_SQL),
        (PU.purchase_totals, PU.PURCHASE_TOTALS_SQL),
        (PU.purchase_streaks, PU.PURCHASE_STREAKS_SQL),
    ):
        assert_matches_sql(query(spark, str(folder)), str(folder), sql)


def test_hot_buyer_is_spread_over_days(spark, small_dir):
    from granary.session import session_conf

    with session_conf(spark, spark_sql_autoBroadcastJoinThreshold="-1"):
        df = PU.purchase_running_frames(spark, small_dir)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    first = final.split("hashpartitioning(")[1].split(")")[0]
    assert "_kv0" in first and "day" in first
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_percent_rank_of_one_row_is_zero_and_ties_share(spark):
    from granary.operators.ranking import global_percent_rank

    one = spark.createDataFrame([(dt.date(2017, 1, 1),)], "day date")
    assert global_percent_rank(one, ["day"], [F.col("day")]).first().pct == 0.0
    days = spark.createDataFrame([(dt.date(2017, 1, d),) for d in (1, 2, 2, 3)], "day date")
    got = sorted(r.pct for r in global_percent_rank(days, ["day"], [F.col("day")]).collect())
    assert got == [0.0, 1 / 3, 1 / 3, 1.0]


def test_month_parameter_is_checked(spark, small_dir):
    with pytest.raises(ValueError):
        PU.purchase_month_buyers(spark, small_dir, month="April 2017")
    assert PU.purchase_month_buyers(spark, small_dir, month="2018-02").count() >= 0
