"""Purchase history analytics: monthly buyers, totals, running frames, neighbours, tiles, streaks.

A purchase is a row of the purchases table whose order date parses as
year-month-day (one- or two-digit month and day). Repeated rows are separate
purchases; a NULL cost adds nothing to sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import parse_loose_date
from granary.operators.ranking import first_tile, global_percent_rank, weight_before
from granary.operators.windows import consecutive_runs, neighbours, running_frames, with_group_sums
from granary.plans.registry import query
from granary.session import shared_root, stored
from granary.sources.tables import read_table


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "purchases").select("buyer", "orderdate", "cost")
    parsed = raw.select("buyer", parse_loose_date(F.col("orderdate")).alias("day"), "cost")
    return parsed.where(F.col("day").isNotNull())


@query
def purchase_month_buyers(spark: SparkSession, data_dir: str, month: str = "2017-04") -> DataFrame:
    """Distinct buyers with a purchase in ``month`` (``yyyy-MM``), each with their number."""
    try:
        dt.date.fromisoformat(f"{month}-01")
    except ValueError:
        raise ValueError(f"month must be written yyyy-MM, not {month!r}") from None
    start = F.to_date(F.lit(f"{month}-01"))
    p = load_purchases(spark, data_dir)
    buyers = p.where((F.col("day") >= start) & (F.col("day") < F.add_months(start, 1))).select("buyer").distinct()
    return buyers.withColumn("n_buyers", buyers.select(F.count(F.lit(1))).scalar())


@query
def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the grand, buyer, month-of-year and year-month totals of cost.

    The year-month totals are one aggregation over the purchases, checkpointed
    once (at most 12 x 10,000 year-months in Spark's date range); the
    month-of-year and grand totals are derived from that small table, and both
    are broadcast. Buyer totals are aggregated map-side and joined back by
    shuffle, where adaptive execution splits a hot buyer. The purchases are
    scanned three times in all: for the rows, the year-months and the buyers.
    """
    shared_root(spark)
    p = load_purchases(spark, data_dir).withColumn("_ym", F.trunc("day", "month"))
    year_months = p.groupBy("_ym").agg(F.sum("cost").alias("total_year_month")).checkpoint(eager=True)
    months = year_months.groupBy(F.month("_ym").alias("_m")).agg(F.sum("total_year_month").alias("total_month"))
    total_all = year_months.select(F.sum("total_year_month")).scalar()
    rows = with_group_sums(p, "cost", {"total_buyer": ["buyer"]})
    rows = rows.join(F.broadcast(year_months), "_ym").join(F.broadcast(months), F.month("_ym") == F.col("_m"))
    return rows.select(
        "buyer", "day", "cost", total_all.alias("total_all"), "total_buyer", "total_month", "total_year_month"
    )


@query
def purchase_running_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, running and moving sums of cost with range and row frames."""
    out = running_frames(load_purchases(spark, data_dir), ["buyer"], "day", "cost")
    return out.select("buyer", "day", "cost", "run_range", "run_rows", "prev_cur", "centered", "remaining")


@query
def purchase_prev_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the buyer's previous (default 1970-01-01) and next purchase day."""
    out = neighbours(load_purchases(spark, data_dir), ["buyer"], "day", "cost", dt.date(1970, 1, 1))
    return out.select("buyer", "day", "cost", "prev_day", "next_day")


@query
def purchase_first_fifth(spark: SparkSession, data_dir: str, tiles: int = 5) -> DataFrame:
    """The earliest tile of ``tiles`` equal tiles of all purchases by day, buyer, cost."""
    p = load_purchases(spark, data_dir)
    order = [F.col("day").asc(), F.col("buyer").asc(), F.col("cost").asc_nulls_first()]
    return first_tile(p, order, tiles).select("buyer", "day", "cost")


@query
def purchase_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase's percent rank by day over all purchases."""
    p = load_purchases(spark, data_dir)
    return global_percent_rank(p, ["day"], [F.col("day").asc()], out="pct")


@query
def purchase_streaks(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` consecutive purchase days per buyer."""
    runs = consecutive_runs(load_purchases(spark, data_dir), ["buyer"], "day", min_days)
    return runs.select("buyer", "first_day", "last_day", "n_days")


@query
def purchase_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase, the share of its buyers who bought in each later month.

    Buyers are reduced to their months before anything is compared; the grid that keeps
    months without a buyer has a row per pair of calendar months at most.
    """
    months = load_purchases(spark, data_dir).select("buyer", F.trunc("day", "month").alias("month")).distinct()
    cohorts = months.groupBy("buyer").agg(F.min("month").alias("cohort"))
    month_no = F.months_between("month", "cohort").cast("int").alias("month_no")
    active = stored(months.join(cohorts, "buyer").groupBy("cohort", month_no).agg(F.count("*").alias("n_buyers")), "cohort_months")
    sizes = active.where("month_no = 0").select("cohort", F.col("n_buyers").alias("cohort_size"))
    latest = active.select(F.max(F.add_months("cohort", F.col("month_no")))).scalar()
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.months_between(latest, F.col("cohort")).cast("int"))).alias("month_no"))
    n_buyers = F.coalesce("n_buyers", F.lit(0))
    return grid.join(active, ["cohort", "month_no"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        "month_no",
        n_buyers.alias("n_buyers"),
        "cohort_size",
        (n_buyers / F.col("cohort_size")).alias("retention"),
    )


def _fifth(buyers: DataFrame, measure: str, total: int) -> Column:
    """A score from 1 to 5 by the share of buyers with a smaller value.

    The counts per value are summed in parallel. Only the least value of each score is
    needed then, so buyers are compared with four numbers and not joined to their ranks.
    """
    counts = buyers.groupBy(measure).agg(F.count("*").alias("n"))
    before = weight_before(counts, [F.col(measure).asc()], "n")
    scored = before.groupBy((1 + F.floor(5 * F.col("before") / total)).cast("int").alias("score")).agg(F.min(measure).alias("least"))
    score = F.lit(1)
    for row in scored.orderBy("score").collect():
        score = F.when(F.col(measure) >= F.lit(row["least"]), row["score"]).otherwise(score)
    return score


@query
def purchase_buyer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's scores from 1 to 5 for how recently, how often and for how much they bought."""
    cost = F.coalesce(F.sum("cost"), F.lit(0)).alias("total")
    buyers = load_purchases(spark, data_dir).groupBy("buyer").agg(F.max("day").alias("last_day"), F.count("*").alias("n_purchases"), cost)
    buyers = stored(buyers, "buyers")
    total = buyers.count()
    scores = {"recency": "last_day", "frequency": "n_purchases", "monetary": "total"}
    return buyers.select("*", *(_fifth(buyers, measure, total).alias(name) for name, measure in scores.items()))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PURCHASES_SQL = r"""
WITH parsed AS (
  SELECT buyer, cost,
         CASE WHEN regexp_matches(orderdate, '^\d{4}-\d{1,2}-\d{1,2}$')
              THEN CAST(try_strptime(orderdate, '%Y-%m-%d') AS DATE) END AS day
  FROM purchases
), p AS (SELECT buyer, day, cost FROM parsed WHERE day IS NOT NULL)"""

PURCHASE_COHORT_RETENTION_SQL = PURCHASES_SQL + """
, months AS (SELECT DISTINCT buyer, date_trunc('month', day) AS month FROM p)
, cohorts AS (SELECT buyer, min(month) AS cohort FROM months GROUP BY buyer)
, sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
, grid AS (SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM months)) + 1)) AS month_no FROM sizes)
, active AS (SELECT cohort, date_diff('month', cohort, month) AS month_no, count(*) AS n FROM months JOIN cohorts USING (buyer) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(month_no AS INTEGER) AS month_no, coalesce(n, 0) AS n_buyers, cohort_size,
       coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort, month_no)"""

PURCHASE_BUYER_SCORES_SQL = PURCHASES_SQL + """
, b AS (SELECT buyer, max(day) AS last_day, count(*) AS n_purchases, CAST(coalesce(sum(cost), 0) AS BIGINT) AS total FROM p GROUP BY buyer)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM b"""

PURCHASE_MONTH_BUYERS_SQL = PURCHASES_SQL + """
SELECT buyer, CAST(count(*) OVER () AS BIGINT) AS n_buyers
FROM (SELECT DISTINCT buyer FROM p WHERE strftime(day, '%Y-%m') = '2017-04')"""

PURCHASE_TOTALS_SQL = PURCHASES_SQL + """
SELECT buyer, day, cost,
       CAST(sum(cost) OVER () AS BIGINT) AS total_all,
       CAST(sum(cost) OVER (PARTITION BY buyer) AS BIGINT) AS total_buyer,
       CAST(sum(cost) OVER (PARTITION BY month(day)) AS BIGINT) AS total_month,
       CAST(sum(cost) OVER (PARTITION BY year(day), month(day)) AS BIGINT) AS total_year_month
FROM p"""

PURCHASE_RUNNING_FRAMES_SQL = PURCHASES_SQL + """
SELECT buyer, day, cost,
  CAST(sum(cost) OVER (PARTITION BY buyer ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_range,
  CAST(sum(cost) OVER (PARTITION BY buyer ORDER BY day, cost NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_rows,
  CAST(sum(cost) OVER (PARTITION BY buyer ORDER BY day, cost NULLS FIRST ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS BIGINT) AS prev_cur,
  CAST(sum(cost) OVER (PARTITION BY buyer ORDER BY day, cost NULLS FIRST ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS BIGINT) AS centered,
  CAST(sum(cost) OVER (PARTITION BY buyer ORDER BY day, cost NULLS FIRST ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS BIGINT) AS remaining
FROM p"""

PURCHASE_PREV_NEXT_SQL = PURCHASES_SQL + """
SELECT buyer, day, cost,
  lag(day, 1, DATE '1970-01-01') OVER (PARTITION BY buyer ORDER BY day, cost NULLS FIRST) AS prev_day,
  lead(day, 1) OVER (PARTITION BY buyer ORDER BY day, cost NULLS FIRST) AS next_day
FROM p"""

PURCHASE_FIRST_FIFTH_SQL = PURCHASES_SQL + """
SELECT buyer, day, cost FROM (
  SELECT buyer, day, cost, ntile(5) OVER (ORDER BY day, buyer, cost NULLS FIRST) AS t FROM p) WHERE t = 1"""

PURCHASE_PERCENT_RANK_SQL = PURCHASES_SQL + """
SELECT buyer, day, cost, percent_rank() OVER (ORDER BY day) AS pct FROM p"""

PURCHASE_STREAKS_SQL = PURCHASES_SQL + """
, d AS (SELECT DISTINCT buyer, day FROM p)
, g AS (SELECT buyer, day, day - CAST(row_number() OVER (PARTITION BY buyer ORDER BY day) AS INTEGER) AS anchor FROM d)
SELECT buyer, min(day) AS first_day, max(day) AS last_day, CAST(max(day) - min(day) + 1 AS INTEGER) AS n_days
FROM g GROUP BY buyer, anchor HAVING max(day) - min(day) + 1 >= 2"""
