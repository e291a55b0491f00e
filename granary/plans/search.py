"""Search click-log jobs: small-to-large joins, NULL-key handling, layouts, buckets, samples.

The log is large and skewed (one session id and one keyword hold a large share
of rows, and about an eighth of rows have no visitor id). The small table is a
sample of visitors. Joins keep the large side where it is whenever the small
side is provably small, and NULL visitor ids are either dropped before a join
or spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.joins import (
    BROADCAST_BYTES,
    match_rows,
    null_filtered_left_join,
    shuffle_join,
    spread_null_full_join,
)
from granary.operators.ordering import cluster_by, distribute_sort, key_layout_report, partition_report, sort_runs
from granary.operators.tables import bucket_sample, write_bucketed
from granary.plans.registry import query
from granary.session import scratch_database
from granary.sources.tables import SEARCH_COLUMNS, read_table


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log").select(*SEARCH_COLUMNS)


def load_small(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log_small").select(*SEARCH_COLUMNS)


@query
def search_join_broadcast(
    spark: SparkSession, data_dir: str, max_bytes: int = BROADCAST_BYTES, small_first: bool = False
) -> DataFrame:
    """Log rows joined to the small table on id, the small side broadcast after a size check.

    Only the small side's distinct ids and their number of rows are broadcast; the log is
    streamed without a shuffle. Writing the small table first gives the same rows: the
    broadcast side is chosen by size, not by position.
    """
    return match_rows(load_log(spark, data_dir), load_small(spark, data_dir), ["id"], max_bytes, small_first)


@query
def search_join_shuffle(
    spark: SparkSession, data_dir: str, small_first: bool = False, strategy: str = "merge"
) -> DataFrame:
    """The same join with both sides shuffled on id, in either table order."""
    big = load_log(spark, data_dir)
    ids = load_small(spark, data_dir).select("id")
    joined = shuffle_join(ids, big, ["id"], strategy=strategy) if small_first else shuffle_join(big, ids, ["id"], strategy=strategy)
    return joined.select(*SEARCH_COLUMNS)


@query
def search_join_overwrite(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Store the small-to-large join in a table, replacing its contents on every run.

    ``runs`` repeats the load; the table holds one copy of the join however
    many times it runs.
    """
    db, _ = scratch_database(spark, "search_join")
    table = f"{db}.jointable"
    spark.sql(
        f"CREATE TABLE {table} (id BIGINT, time2 BIGINT, uid STRING, keyword STRING, "
        "url_rank INT, click_num INT, click_url STRING) USING parquet"
    )
    for _ in range(runs):
        search_join_broadcast(spark, data_dir).write.mode("overwrite").insertInto(table)
    return spark.table(table)


@query
def search_null_filtered_join(spark: SparkSession, data_dir: str, test: list[str] | None = None) -> DataFrame:
    """Log rows with a non-NULL id (or ``test`` columns), left-joined to the small table."""
    big = load_log(spark, data_dir)
    ids = load_small(spark, data_dir).select("id")
    return null_filtered_left_join(big, ids, ["id"], test or ["id"]).select(*SEARCH_COLUMNS)


@query
def search_null_spread_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of log and small table on id; NULL-id rows stay spread over the reading tasks."""
    cols = ["id", "uid", "keyword", "time2"]
    left = load_log(spark, data_dir).select(*cols)
    right = load_small(spark, data_dir).select(*cols)
    out = spread_null_full_join(left, right, "id")
    return out.select(*[f"l_{c}" for c in cols], *[f"r_{c}" for c in cols])


@query
def search_sort_within_partitions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Split the log into ``n`` runs sorted by time; report rows and inversions per run."""
    runs = sort_runs(load_log(spark, data_dir), n, [F.col("time2").asc_nulls_first()])
    return partition_report(runs, "time2", label="run")


@query
def search_distribute_sort(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Distribute by uid, sort each partition by time; report the layout per uid."""
    laid = distribute_sort(load_log(spark, data_dir), n, "uid", [F.col("time2").asc_nulls_first()])
    return key_layout_report(laid, "uid", "time2").select("uid", "n_rows", "n_parts", "sorted")


@query
def search_cluster_by(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Distribute and sort by keyword; report the layout per keyword."""
    laid = cluster_by(load_log(spark, data_dir), n, "keyword")
    return key_layout_report(laid, "keyword", "keyword").select("keyword", "n_rows", "n_parts", "sorted")


@query
def search_bucketed_write(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The log stored in ``n`` buckets by id, sorted by time within buckets, read back."""
    db, _ = scratch_database(spark, "search_buckets")
    table = f"{db}.log_buckets"
    write_bucketed(load_log(spark, data_dir), table, n, "id", ["time2"])
    return spark.table(table)


@query
def search_bucket_sample(spark: SparkSession, data_dir: str, x: int = 1, y: int = 4) -> DataFrame:
    """Slice ``x`` of ``y`` of the log by id; NULL ids belong to slice 1."""
    return bucket_sample(load_log(spark, data_dir), "id", x, y)


@query
def search_limit_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the log, for a quick look."""
    return load_log(spark, data_dir).limit(n)


@query
def search_keyword_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword (NULL included): distinct sessions, clicks, and visitors with an id.

    Distinct counts are planned as an aggregation over (keyword, session)
    pairs first, combined map-side, so the hot keyword is spread over as many
    tasks as it has sessions before its final count.
    """
    log = load_log(spark, data_dir)
    return log.groupBy("keyword").agg(
        F.countDistinct("uid").alias("sessions"),
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("id").alias("visitors"),
    )


@query
def search_hourly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and sessions per hour of day (UTC) and keyword class, over the whole log.

    The class is ``bracketed`` for keywords written inside ``[...]``, ``plain``
    for other keywords and ``none`` for a missing keyword. The hour comes
    from the epoch seconds by arithmetic, so it does not depend on a time
    zone setting. At most 24 x 3 groups, aggregated map-side.
    """
    log = load_log(spark, data_dir)
    kw = F.col("keyword")
    klass = F.when(kw.isNull(), "none").when(kw.startswith("[") & kw.endswith("]"), "bracketed").otherwise("plain")
    hour = F.floor(F.pmod(F.col("time2"), F.lit(86400)) / 3600).cast("int")
    return log.groupBy(hour.alias("hour"), klass.alias("keyword_class")).agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("uid").alias("sessions")
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_LOG = "b.id, b.time2, b.uid, b.keyword, b.url_rank, b.click_num, b.click_url"

SEARCH_JOIN_BROADCAST_SQL = f"SELECT {_LOG} FROM search_log_small s JOIN search_log b ON s.id = b.id"
SEARCH_JOIN_SHUFFLE_SQL = SEARCH_JOIN_BROADCAST_SQL
SEARCH_JOIN_OVERWRITE_SQL = SEARCH_JOIN_BROADCAST_SQL
SEARCH_NULL_FILTERED_JOIN_SQL = f"""
SELECT {_LOG} FROM (SELECT * FROM search_log WHERE id IS NOT NULL) b LEFT JOIN search_log_small s ON b.id = s.id"""
SEARCH_NULL_SPREAD_JOIN_SQL = """
SELECT l.id AS l_id, l.uid AS l_uid, l.keyword AS l_keyword, l.time2 AS l_time2,
       r.id AS r_id, r.uid AS r_uid, r.keyword AS r_keyword, r.time2 AS r_time2
FROM search_log l FULL JOIN search_log_small r ON l.id = r.id"""
SEARCH_DISTRIBUTE_SORT_SQL = """
SELECT uid, CAST(count(*) AS BIGINT) AS n_rows, 1 AS n_parts, true AS sorted FROM search_log GROUP BY uid"""
SEARCH_CLUSTER_BY_SQL = """
SELECT keyword, CAST(count(*) AS BIGINT) AS n_rows, 1 AS n_parts, true AS sorted FROM search_log GROUP BY keyword"""
SEARCH_BUCKETED_WRITE_SQL = "SELECT id, time2, uid, keyword, url_rank, click_num, click_url FROM search_log"
SEARCH_BUCKET_SAMPLE_SQL = """
SELECT id, time2, uid, keyword, url_rank, click_num, click_url FROM search_log
WHERE (id IS NULL) OR (((id % 4) + 4) % 4 = 0)"""
SEARCH_KEYWORD_SESSIONS_SQL = """
SELECT keyword, CAST(count(DISTINCT uid) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT id) AS BIGINT) AS visitors
FROM search_log GROUP BY keyword"""
SEARCH_HOURLY_CLICKS_SQL = """
SELECT CAST(floor((((time2 % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour,
       CASE WHEN keyword IS NULL THEN 'none'
            WHEN starts_with(keyword, '[') AND ends_with(keyword, ']') THEN 'bracketed' ELSE 'plain' END AS keyword_class,
       CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT uid) AS BIGINT) AS sessions
FROM search_log GROUP BY ALL"""
