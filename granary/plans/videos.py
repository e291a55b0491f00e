"""The video-site case study: clean a raw crawl, load typed tables, answer top-N reports.

Every report starts from the typed videos: one row per complete crawl line
(repeats included), parsed in a single narrow stage. Reports that look at the
most viewed videos take their top rows with a per-task top-k and merge at most
k rows per task; per-group reports rank with a group limit that trims each
group map-side before the shuffle, so a hot category or uploader never reaches
one task whole.

The ``*_SQL`` constants state each result in SQL over the raw tables; the test
suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.text import lower_text, string_length
from granary.operators import cleaning
from granary.operators.ranking import rank_within, top_k
from granary.operators.tables import clustered, insert_dynamic_partitions, quote, replace_partitions
from granary.plans.registry import query
from granary.session import scratch_database, work_dir
from granary.sources.tables import read_table

# --------------------------------------------------------------------------- inputs


def raw_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_crawl").select("crawl_day", "line")


def load_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed videos parsed from the raw crawl."""
    return cleaning.parse_videos(raw_crawl(spark, data_dir))


def load_uploaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploader_stats").select("uploader", "n_videos", "n_friends")


def _by_views() -> list[Column]:
    return [F.col("views").desc_nulls_last(), F.col("video_id").asc_nulls_last()]


def _by_views_then_row() -> list[Column]:
    rest = ["uploader", "age", "length", "rate", "ratings", "comments"]
    return _by_views() + [F.col(c).asc_nulls_first() for c in rest]


# --------------------------------------------------------------------------- reports over typed videos


def report_top_viewed(videos: DataFrame, k: int = 10) -> DataFrame:
    top = top_k(videos.select(*cleaning.VIDEO_COLUMNS[:3], *cleaning.VIDEO_COLUMNS[4:9]), _by_views_then_row(), k)
    return top.select(F.col("rank").cast("int"), "video_id", "views")


def report_top_categories(videos: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        videos.select(F.explode("categories").alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.orderBy(F.col("n").desc(), F.col("category").asc()).limit(k)


def report_top_viewed_categories(videos: DataFrame, k: int = 20) -> DataFrame:
    top = videos.select("video_id", "views", "categories").orderBy(*_by_views()).limit(k)
    return (
        top.select(F.explode("categories").alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def report_related_category_rank(videos: DataFrame, k: int = 50, distinct_related: bool = False) -> DataFrame:
    """Category counts over the videos related to the ``k`` most viewed.

    The exploded related ids number at most k lists, so they are broadcast and
    the full video table is streamed past them without a shuffle. Unknown ids
    drop out of the inner join. Nothing is deduplicated unless
    ``distinct_related`` is set.
    """
    top = videos.select("video_id", "views", "related_ids").orderBy(*_by_views()).limit(k)
    related = top.select(F.explode("related_ids").alias("rid"))
    if distinct_related:
        related = related.distinct()
    lookup = videos.select("video_id", "categories")
    matched = lookup.join(F.broadcast(related), lookup["video_id"] == related["rid"])
    return (
        matched.select(F.explode("categories").alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_rows(videos: DataFrame) -> DataFrame:
    """One row per video and category item, other columns kept."""
    cols = [F.explode("categories").alias("category") if c == "categories" else F.col(c) for c in cleaning.VIDEO_COLUMNS]
    return videos.select(*cols)


def _top_of_category(rows: DataFrame, category: str, measure: str, k: int) -> DataFrame:
    """The first ``k`` rows of a category by ``measure`` (views or ratings), then video id, then the other."""
    other = "ratings" if measure == "views" else "views"
    order = [F.col(measure).desc_nulls_last(), F.col("video_id").asc_nulls_last(), F.col(other).desc_nulls_last()]
    return top_k(rows.where(F.col("category") == F.lit(category)).select("category", "video_id", "views", "ratings"), order, k)


def category_reports(rows: DataFrame, category: str = "Music", k: int = 10) -> dict[str, DataFrame]:
    """A category's most viewed and most rated videos, and every category's most viewed, from rows per video and category."""
    by_views = rank_within(rows, ["category"], [F.col("views").desc_nulls_last()], k=k)
    reports = {
        "top_viewed": _top_of_category(rows, category, "views", k),
        "top_rated": _top_of_category(rows, category, "ratings", k),
        "top_per_category": by_views,
    }
    return {name: report.select("category", F.col("rank").cast("int").alias("rank"), "video_id", "views", "ratings") for name, report in reports.items()}


def report_category_top(videos: DataFrame, category: str, measure: str = "views", k: int = 10) -> DataFrame:
    """Top ``k`` videos of one category by ``measure`` (views or ratings)."""
    inside = videos.where(F.array_contains("categories", category))
    top = _top_of_category(inside.select("video_id", "views", "ratings", F.explode("categories").alias("category")), category, measure, k)
    cols = ["video_id", "views"] if measure == "views" else ["video_id", "ratings", "views"]
    return top.select(F.col("rank").cast("int"), *cols)


def report_top_uploaders(uploaders: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("n_videos").desc_nulls_last(), F.col("uploader").asc_nulls_last(), F.col("n_friends").asc_nulls_first()]
    top = top_k(uploaders, order, k)
    return top.select(F.col("rank").cast("int"), "uploader", "n_videos")


def report_top_uploader_videos(
    uploaders: DataFrame, videos: DataFrame, k_uploaders: int = 10, k_videos: int = 20, ascending: bool = False
) -> DataFrame:
    """Videos ranked ``k_videos`` or better for each of the top uploaders.

    The top uploaders are at most ``k_uploaders`` names, broadcast to filter
    the video table without shuffling it; the per-uploader rank is cut to
    ``k_videos`` before the shuffle. A left join from the top uploaders keeps
    an uploader without videos as one row with NULL video and rank 1.
    ``ascending`` ranks the least viewed first.
    """
    top = report_top_uploaders(uploaders, k_uploaders).select("uploader").distinct()
    mine = videos.select("uploader", "video_id", "views").join(F.broadcast(top), "uploader")
    views = F.col("views").asc_nulls_last() if ascending else F.col("views").desc_nulls_last()
    ranked = rank_within(mine, ["uploader"], [views], k=k_videos, rank_col="rank")
    kept = top.join(ranked, "uploader", "left")
    return kept.select("uploader", "video_id", "views", F.coalesce(F.col("rank"), F.lit(1)).cast("int").alias("rank"))


def report_top_per_category(videos: DataFrame, k: int = 10) -> DataFrame:
    rows = videos.select("video_id", "views", F.explode("categories").alias("category"))
    ranked = rank_within(rows, ["category"], [F.col("views").desc_nulls_last()], k=k, rank_col="rank")
    return ranked.select("category", "video_id", "views", F.col("rank").cast("int"))


# --------------------------------------------------------------------------- named queries


@query
def video_top_viewed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos, NULL views last, ties by video id."""
    return report_top_viewed(load_videos(spark, data_dir), k)


@query
def video_top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories holding the most (video, category) pairs."""
    return report_top_categories(load_videos(spark, data_dir), k)


@query
def video_top_viewed_categories(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Category counts among the ``k`` most viewed videos (limit, then explode)."""
    return report_top_viewed_categories(load_videos(spark, data_dir), k)


@query
def video_related_category_rank(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Category counts over the videos related to the ``k`` most viewed."""
    return report_related_category_rank(load_videos(spark, data_dir), k)


@query
def video_category_top_viewed(spark: SparkSession, data_dir: str, category: str = "Music", k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos listing ``category`` (once per listing)."""
    return report_category_top(load_videos(spark, data_dir), category, "views", k)


@query
def video_category_top_rated(spark: SparkSession, data_dir: str, category: str = "Music", k: int = 10) -> DataFrame:
    """The ``k`` videos of ``category`` with the most traffic (the ratings count)."""
    return report_category_top(load_videos(spark, data_dir), category, "ratings", k)


@query
def video_top_uploaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` uploaders with the largest reported upload count."""
    return report_top_uploaders(load_uploaders(spark, data_dir), k)


@query
def video_top_uploader_videos(spark: SparkSession, data_dir: str, ascending: bool = False) -> DataFrame:
    """For the 10 top uploaders, their videos ranked 20 or better by views."""
    return report_top_uploader_videos(load_uploaders(spark, data_dir), load_videos(spark, data_dir), ascending=ascending)


@query
def video_top_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """In every category, the videos ranked ``k`` or better by views (ties kept)."""
    return report_top_per_category(load_videos(spark, data_dir), k)


@query
def video_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many crawl lines the cleaner keeps and rejects."""
    return cleaning.quality_counts(raw_crawl(spark, data_dir))


@query
def crawl_day_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl day: lines received, lines kept, distinct video ids among kept lines."""
    raw = raw_crawl(spark, data_dir)
    f = cleaning.raw_fields(F.col("line"))
    ok = cleaning.is_complete(f)
    tagged = raw.select("crawl_day", ok.alias("ok"), F.when(ok, F.get(f, 0)).alias("vid"))
    return tagged.groupBy("crawl_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("ok").cast("bigint").alias("kept"),
        F.countDistinct("vid").alias("distinct_videos"),
    )


def whole_lines(raw: DataFrame) -> DataFrame:
    """The crawl, failing on a line that holds a line feed: as text it would come back as two."""
    broken = F.raise_error(F.lit("a crawl line holds a line feed"))
    return raw.withColumn("line", F.when(F.contains("line", F.lit("\n")), broken).otherwise(F.col("line")))


def clean_crawl_to_text(raw: DataFrame, out_dir: str) -> dict[str, int]:
    """Write cleaned lines as text, one sub-folder per crawl day, and count lines.

    The counters ride on the write itself (no extra pass). Returns the kept and
    rejected line counts.
    """
    observed, obs = cleaning.observe_quality(whole_lines(raw), "video_clean")
    cleaned = clustered(cleaning.clean_lines(observed), ["crawl_day"])
    cleaned.write.mode("errorifexists").partitionBy("crawl_day").text(out_dir)
    got = obs.get
    return {"kept": int(got.get("kept", 0)), "rejected": int(got.get("rejected", 0))}


def read_cleaned_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines written by :func:`clean_crawl_to_text`, with their crawl day."""
    text = spark.read.schema("value string, crawl_day string").option("basePath", folder).option("lineSep", "\n").text(folder)
    return text.select("crawl_day", F.col("value").alias("line"))


def load_cleaned_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Typed videos read from cleaned text written by :func:`clean_crawl_to_text`.

    The text is queried in place: nine tab-separated fields, then an optional
    tenth whose related ids are separated by ``&``; categories are split on
    ``&`` as well.
    """
    return cleaning.parse_cleaned(read_cleaned_text(spark, folder), keep=["crawl_day"])


@query
def video_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw crawl into a fresh run folder and return the cleaned lines."""
    out = posixpath.join(work_dir(spark, "video_clean"), "cleaned")
    clean_crawl_to_text(raw_crawl(spark, data_dir), out)
    return read_cleaned_text(spark, out)


def declare_video_text(spark: SparkSession, table: str, folder: str) -> None:
    """Declare typed videos with list columns over cleaned text files, which are queried in place.

    ``<table>_lines`` is an external table of the lines and ``table`` a view that types them.
    Dropping both keeps the files.
    """
    spark.sql(f"CREATE TABLE {table}_lines (value STRING) USING text OPTIONS ('lineSep' = '\\n') LOCATION '{quote(folder)}'")
    columns = []
    for i, (name, typ) in enumerate(cleaning.VIDEO_SCHEMA):
        field = f"get(fields, {i})"
        typed = f"split({field}, '&', -1)" if typ == "array<string>" else f"try_cast({field} AS {typ})"
        columns.append(f"{typed} AS {name}")
    spark.sql(f"CREATE VIEW {table} AS SELECT {', '.join(columns)} FROM (SELECT split(value, '\\t', -1) AS fields FROM {table}_lines)")


@query
def video_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned crawl as text files, read through a declared table with list columns."""
    db, folder = scratch_database(spark, "video_text")
    path = posixpath.join(folder, "cleaned")
    cleaning.clean_lines(whole_lines(raw_crawl(spark, data_dir)), keep=[]).write.text(path)
    declare_video_text(spark, f"{db}.videos", path)
    return spark.table(f"{db}.videos")


def _save_orc_snappy(df: DataFrame, table: str) -> DataFrame:
    df.write.format("orc").option("compression", "snappy").mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def ingest_videos(raw: DataFrame, db: str) -> tuple[DataFrame, dict[str, int]]:
    """Clean and type the raw lines into a Snappy ORC table ``db.videos`` in one pass.

    The cleaning rule of :func:`video_clean` (complete lines only, spaces out
    of the category field, related ids from field ten onward) is applied to
    the raw fields and typed in the same stage that writes the ORC files, so
    the crawl is read once and written once. The kept and rejected counters
    ride on that write.
    """
    observed, obs = cleaning.observe_quality(raw, "video_ingest")
    typed = cleaning.parse_videos(observed)
    table = _save_orc_snappy(typed, f"{db}.videos")
    got = obs.get
    return table, {"kept": int(got.get("kept", 0)), "rejected": int(got.get("rejected", 0))}


@query
def video_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed video table stored as Snappy ORC, read back from the catalog."""
    db, _ = scratch_database(spark, "video_ingest")
    table, _ = ingest_videos(raw_crawl(spark, data_dir), db)
    return table


@query
def uploader_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploader statistics stored unchanged as a Snappy ORC table."""
    db, _ = scratch_database(spark, "uploader_ingest")
    return _save_orc_snappy(load_uploaders(spark, data_dir), f"{db}.uploaders")


@query
def video_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per video and category, stored as Snappy ORC for per-category reports."""
    db, _ = scratch_database(spark, "video_category")
    return _save_orc_snappy(category_rows(load_videos(spark, data_dir)), f"{db}.video_category")


@query
def video_category_reports(spark: SparkSession, data_dir: str, category: str = "Music") -> DataFrame:
    """The three category reports, answered from one stored table of videos by category."""
    db, _ = scratch_database(spark, "category_reports")
    rows = _save_orc_snappy(category_rows(load_videos(spark, data_dir)), f"{db}.video_category")
    found = [report.select(F.lit(name).alias("report"), "*") for name, report in category_reports(rows, category).items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


@query
def video_uploader_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploader and category, the share of the uploader's videos that name it.

    Both counts combine before the shuffle, so they are joined as one row per uploader and
    category, however many videos an uploader has.
    """
    videos = load_videos(spark, data_dir)
    named = videos.select("uploader", F.explode(F.array_distinct("categories")).alias("category"))
    counts = named.groupBy("uploader", "category").agg(F.count("*").alias("n_videos"))
    totals = videos.groupBy("uploader").agg(F.count("*").alias("n_total"))
    return counts.join(totals, "uploader").select("uploader", "category", "n_videos", "n_total", (F.col("n_videos") / F.col("n_total")).alias("share"))


DAILY_COLUMNS = ["crawl_day", "video_id", "uploader", "views", "categories", "related_ids"]


def create_daily_table(spark: SparkSession, table: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (video_id STRING, uploader STRING, views BIGINT, "
        "categories ARRAY<STRING>, related_ids ARRAY<STRING>, crawl_day STRING) "
        "USING orc OPTIONS ('compression' = 'snappy') PARTITIONED BY (crawl_day)"
    )


def load_crawl_days(raw: DataFrame, table: str, days: list[str] | None = None) -> None:
    """Replace the partitions of ``days`` (default: every day present) with their videos.

    A rerun or a resumed run rewrites its own days and leaves the others alone. A day that
    is named and has no complete line any more is emptied.
    """
    videos = cleaning.parse_videos(raw, keep=["crawl_day"])
    rows = videos.select("video_id", "uploader", "views", "categories", "related_ids", "crawl_day")
    if days is None:
        insert_dynamic_partitions(rows, table)
    else:
        replace_partitions(rows, table, days)


@query
def video_daily_crawl_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos loaded into a crawl-day partitioned table, read back."""
    db, _ = scratch_database(spark, "video_daily")
    table = f"{db}.videos_by_day"
    create_daily_table(spark, table)
    load_crawl_days(raw_crawl(spark, data_dir), table)
    return spark.table(table).select(*DAILY_COLUMNS)


@query
def video_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole case study in one run.

    Cleans and types the crawl into Snappy ORC in one pass, stores the
    uploader table as ORC, writes one row per (video, category) and then
    every report from the stored tables. Each report is written as Parquet in the run's
    folder (the independent report jobs are submitted together); the result
    lists them with their row counts and sizes, from one file listing.
    """
    db, folder = scratch_database(spark, "video_report")
    videos, lines = ingest_videos(raw_crawl(spark, data_dir), db)
    uploaders = _save_orc_snappy(load_uploaders(spark, data_dir), f"{db}.uploaders")
    by_category = category_reports(_save_orc_snappy(category_rows(videos), f"{db}.video_category"))
    reports = {
        "top_viewed": report_top_viewed(videos),
        "top_categories": report_top_categories(videos),
        "top_viewed_categories": report_top_viewed_categories(videos),
        "related_category_rank": report_related_category_rank(videos),
        "category_top_viewed": by_category["top_viewed"].select("rank", "video_id", "views"),
        "category_top_rated": by_category["top_rated"].select("rank", "video_id", "ratings", "views"),
        "top_uploaders": report_top_uploaders(uploaders),
        "top_uploader_videos": report_top_uploader_videos(uploaders, videos),
        "top_per_category": by_category["top_per_category"].select("category", "video_id", "views", "rank"),
    }
    root = posixpath.join(folder, "reports")

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("errorifexists").parquet(posixpath.join(root, name))

    # The reports are independent jobs over the stored tables; submitting them
    # together lets the scheduler fill the cluster instead of running one small
    # job at a time.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, reports.items()))
    sizes = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .load(root)
        .select(F.regexp_extract("path", r"/reports/([^/]+)/", 1).alias("report"), "length")
        .groupBy("report")
        .agg(F.sum("length").alias("bytes"))
    )
    counts = None
    for name in reports:
        n = spark.read.parquet(posixpath.join(root, name)).select(
            F.lit(name).alias("report"), F.lit(posixpath.join(root, name)).alias("path"), F.count(F.lit(1)).alias("n_rows")
        )
        counts = n if counts is None else counts.unionByName(n)
    summary = counts.join(sizes, "report", "left").select("report", "path", F.coalesce("bytes", F.lit(0)).alias("bytes"), "n_rows")
    summary = summary.withColumn("kept_lines", F.lit(lines["kept"]).cast("bigint"))
    return summary.withColumn("rejected_lines", F.lit(lines["rejected"]).cast("bigint"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

VIDEOS_SQL = r"""
WITH raw AS (
  SELECT crawl_day, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM video_crawl
), videos AS (
  SELECT f[1] AS video_id, f[2] AS uploader, TRY_CAST(f[3] AS INTEGER) AS age,
         string_split(replace(f[4], ' ', ''), '&') AS categories,
         TRY_CAST(f[5] AS INTEGER) AS length, TRY_CAST(f[6] AS BIGINT) AS views,
         TRY_CAST(f[7] AS FLOAT) AS rate, TRY_CAST(f[8] AS BIGINT) AS ratings,
         TRY_CAST(f[9] AS BIGINT) AS comments,
         CASE WHEN len(f) > 9 THEN f[10:] END AS related_ids, crawl_day
  FROM raw WHERE len(f) >= 9
)"""

VIDEO_TOP_VIEWED_SQL = VIDEOS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS rank, video_id, views
FROM videos ORDER BY views DESC NULLS LAST, video_id LIMIT 10"""

VIDEO_TOP_CATEGORIES_SQL = VIDEOS_SQL + """
SELECT category, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(categories) AS category FROM videos)
GROUP BY category ORDER BY n DESC, category LIMIT 10"""

VIDEO_TOP_VIEWED_CATEGORIES_SQL = VIDEOS_SQL + """
, top AS (SELECT * FROM videos ORDER BY views DESC NULLS LAST, video_id LIMIT 20)
SELECT category, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(categories) AS category FROM top)
GROUP BY category"""

VIDEO_RELATED_CATEGORY_RANK_SQL = VIDEOS_SQL + """
, top AS (SELECT * FROM videos ORDER BY views DESC NULLS LAST, video_id LIMIT 50)
, rel AS (SELECT unnest(related_ids) AS rid FROM top)
SELECT category, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(v.categories) AS category FROM rel JOIN videos v ON v.video_id = rel.rid)
GROUP BY category"""

VIDEO_CATEGORY_TOP_VIEWED_SQL = VIDEOS_SQL + """
, rows AS (SELECT video_id, views, unnest(categories) AS category FROM videos)
SELECT CAST(row_number() OVER (ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS rank, video_id, views
FROM rows WHERE category = 'Music' ORDER BY views DESC NULLS LAST, video_id LIMIT 10"""

VIDEO_CATEGORY_TOP_RATED_SQL = VIDEOS_SQL + """
, rows AS (SELECT video_id, views, ratings, unnest(categories) AS category FROM videos)
SELECT CAST(row_number() OVER (ORDER BY ratings DESC NULLS LAST, video_id, views DESC NULLS LAST) AS INTEGER) AS rank,
       video_id, ratings, views
FROM rows WHERE category = 'Music' ORDER BY ratings DESC NULLS LAST, video_id, views DESC NULLS LAST LIMIT 10"""

VIDEO_TOP_UPLOADERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_videos DESC NULLS LAST, uploader) AS INTEGER) AS rank, uploader, n_videos
FROM uploader_stats ORDER BY n_videos DESC NULLS LAST, uploader LIMIT 10"""

VIDEO_TOP_UPLOADER_VIDEOS_SQL = VIDEOS_SQL + """
, top AS (SELECT DISTINCT uploader FROM (
    SELECT uploader FROM uploader_stats ORDER BY n_videos DESC NULLS LAST, uploader LIMIT 10))
, ranked AS (
  SELECT t.uploader, v.video_id, v.views,
         CAST(rank() OVER (PARTITION BY t.uploader ORDER BY v.views DESC NULLS LAST) AS INTEGER) AS rank
  FROM top t JOIN videos v ON v.uploader = t.uploader)
SELECT uploader, video_id, views, rank FROM ranked WHERE rank <= 20
UNION ALL
SELECT uploader, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), 1 FROM top
WHERE uploader NOT IN (SELECT uploader FROM ranked)"""

VIDEO_TOP_PER_CATEGORY_SQL = VIDEOS_SQL + """
, rows AS (SELECT video_id, views, unnest(categories) AS category FROM videos)
SELECT category, video_id, views, rank FROM (
  SELECT category, video_id, views,
         CAST(rank() OVER (PARTITION BY category ORDER BY views DESC NULLS LAST) AS INTEGER) AS rank
  FROM rows) WHERE rank <= 10"""

VIDEO_CATEGORY_REPORTS_SQL = VIDEOS_SQL + """
, rows AS (SELECT unnest(categories) AS category, video_id, views, ratings FROM videos)
, viewed AS (SELECT *, row_number() OVER (ORDER BY views DESC NULLS LAST, video_id, ratings DESC NULLS LAST) AS rank FROM rows WHERE category = 'Music')
, rated AS (SELECT *, row_number() OVER (ORDER BY ratings DESC NULLS LAST, video_id, views DESC NULLS LAST) AS rank FROM rows WHERE category = 'Music')
, every AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY views DESC NULLS LAST) AS rank FROM rows)
SELECT report, category, CAST(rank AS INTEGER) AS rank, video_id, views, ratings FROM (
  SELECT 'top_viewed' AS report, * FROM viewed UNION ALL SELECT 'top_rated', * FROM rated UNION ALL SELECT 'top_per_category', * FROM every)
WHERE rank <= 10"""

VIDEO_UPLOADER_CATEGORY_MIX_SQL = VIDEOS_SQL + """
, named AS (SELECT uploader, unnest(list_distinct(categories)) AS category FROM videos)
, totals AS (SELECT uploader, count(*) AS n_total FROM videos GROUP BY uploader)
SELECT uploader, category, count(*) AS n_videos, any_value(n_total) AS n_total, count(*) / any_value(n_total) AS share
FROM named JOIN totals USING (uploader) GROUP BY uploader, category"""

VIDEO_CATEGORY_TABLE_SQL = VIDEOS_SQL + """
SELECT video_id, uploader, age, unnest(categories) AS category, length, views, rate, ratings, comments, related_ids
FROM videos"""

VIDEO_INGEST_SQL = VIDEOS_SQL + """
SELECT video_id, uploader, age, categories, length, views, rate, ratings, comments, related_ids FROM videos"""

VIDEO_DAILY_CRAWL_LOAD_SQL = VIDEOS_SQL + """
SELECT crawl_day, video_id, uploader, views, categories, related_ids FROM videos"""

VIDEO_CLEAN_COUNTS_SQL = r"""
SELECT CAST(count(*) FILTER (WHERE n >= 9) AS BIGINT) AS kept, CAST(count(*) FILTER (WHERE n < 9) AS BIGINT) AS rejected
FROM (SELECT coalesce(len(string_split(regexp_replace(line, '\t+$', ''), chr(9))), 0) AS n FROM video_crawl)"""

VIDEO_CLEAN_SQL = r"""
WITH raw AS (
  SELECT crawl_day, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM video_crawl
)
SELECT crawl_day,
       array_to_string(f[1:3], chr(9)) || chr(9) || replace(f[4], ' ', '') || chr(9) || array_to_string(f[5:9], chr(9))
       || CASE WHEN len(f) > 9 THEN chr(9) || array_to_string(f[10:], '&') ELSE '' END AS line
FROM raw WHERE len(f) >= 9"""

CRAWL_DAY_VIDEO_COUNTS_SQL = r"""
WITH raw AS (
  SELECT crawl_day, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM video_crawl
)
SELECT crawl_day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE len(f) >= 9) AS BIGINT) AS kept,
       CAST(count(DISTINCT CASE WHEN len(f) >= 9 THEN f[1] END) AS BIGINT) AS distinct_videos
FROM raw GROUP BY crawl_day"""

UPLOADER_INGEST_SQL = "SELECT uploader, n_videos, n_friends FROM uploader_stats"


# --------------------------------------------------------------------------- column functions over the raw tables


@query
def uploader_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploader names beside their lower-case form."""
    ups = load_uploaders(spark, data_dir)
    return ups.select("uploader", lower_text(F.col("uploader")).alias("uploader_lower"))


@query
def crawl_line_length(spark: SparkSession, data_dir: str, utf16: bool = False) -> DataFrame:
    """Code-point length of every crawl line and crawl day (0 for NULL)."""
    raw = raw_crawl(spark, data_dir)
    return raw.select(
        "crawl_day",
        string_length(raw, "line", utf16=utf16).alias("line_length"),
        string_length(raw, "crawl_day", utf16=utf16).alias("day_length"),
    )


UPLOADER_LOWER_SQL = "SELECT uploader, lower(uploader) AS uploader_lower FROM uploader_stats"
CRAWL_LINE_LENGTH_SQL = """
SELECT crawl_day, CAST(coalesce(length(line), 0) AS INTEGER) AS line_length,
       CAST(coalesce(length(crawl_day), 0) AS INTEGER) AS day_length
FROM video_crawl"""


# --------------------------------------------------------------------------- further video jobs


def first_and_latest(videos: DataFrame) -> DataFrame:
    """Per ``video_id`` its ``first`` and ``latest`` crawl: crawl_day, views, uploader, categories and ratings.

    The earliest and the latest day count, and of several lines that day the one with the
    most views. Of lines equal in both, ``first`` is the least by the other columns, and
    ``latest`` the greatest. Each is one value that grows or shrinks as lines are read, so a
    video that is crawled very often is reduced before the shuffle.
    """
    others = ["uploader", "categories", "ratings"]
    fewest_last = F.coalesce(F.bitwise_not("views"), F.lit((1 << 63) - 1)).alias("order")
    return videos.groupBy("video_id").agg(
        F.min(F.struct("crawl_day", fewest_last, *others, "views")).alias("first"),
        F.max(F.struct("crawl_day", "views", *others)).alias("latest"),
    )


def _crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_and_latest(cleaning.parse_videos(raw_crawl(spark, data_dir), keep=["crawl_day"]))


@query
def video_latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per video id: its most recent complete crawl line, typed.

    Videos are re-crawled on later days with more views. The latest crawl day
    wins, and on the same day the most views.
    """
    return _crawls(spark, data_dir).select("video_id", "latest.*").select("video_id", "crawl_day", "uploader", "views", "ratings", "categories")


@query
def video_related_distinct_rank(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Category counts over the *distinct* video ids related to the ``k`` most viewed."""
    return report_related_category_rank(load_videos(spark, data_dir), k, distinct_related=True)


@query
def uploader_crawl_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploader name of the statistics table: reported uploads beside distinct crawled videos.

    Reported counts are taken per distinct (uploader, n_videos) row, so
    conflicting rows for one name both appear. Crawled counts come from a
    map-side distinct of (uploader, video id) pairs.
    """
    reported = load_uploaders(spark, data_dir).select("uploader", "n_videos").distinct()
    crawled = (
        load_videos(spark, data_dir)
        .select("uploader", "video_id")
        .distinct()
        .groupBy("uploader")
        .agg(F.count(F.lit(1)).alias("crawled_videos"))
    )
    joined = reported.join(crawled, "uploader", "left")
    n = F.coalesce(F.col("crawled_videos"), F.lit(0)).cast("bigint")
    return joined.select("uploader", "n_videos", n.alias("crawled_videos"), (F.col("n_videos") - n).alias("difference"))


@query
def video_category_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl day and category: videos first crawled that day, and their views then."""
    rows = _crawls(spark, data_dir).select("first.crawl_day", "first.views", F.explode("first.categories").alias("category"))
    return rows.groupBy("crawl_day", "category").agg(
        F.count(F.lit(1)).alias("n_videos"), F.sum("views").alias("views")
    )


@query
def video_recrawl_view_gain(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per category, the ``k`` re-crawled videos that gained the most views (ties kept).

    A video is re-crawled when its lines span two or more crawl days. Gain is
    the views of its latest crawl minus those of its first crawl (NULL when
    either is unknown, ranked last); categories are those of the latest crawl.
    """
    per_video = _crawls(spark, data_dir).where("first.crawl_day <> latest.crawl_day").select(
        "video_id", F.col("first.views").alias("first_views"), F.col("latest.views").alias("latest_views"), "latest.categories"
    )
    gains = per_video.select(
        "video_id", "first_views", "latest_views", (F.col("latest_views") - F.col("first_views")).alias("gain"),
        F.explode("categories").alias("category"),
    )
    ranked = rank_within(gains, ["category"], [F.col("gain").desc_nulls_last()], k=k, rank_col="rank")
    return ranked.select("category", "video_id", "first_views", "latest_views", "gain", F.col("rank").cast("int"))


@query
def uploader_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploader and crawl day: videos seen for the first time that day, and the running total.

    A video counts for the uploader and day of its first crawl. The running
    total is a window per uploader over its days, at most one row per day.
    """
    firsts = _crawls(spark, data_dir).select("first.*")
    daily = firsts.groupBy("uploader", "crawl_day").agg(F.count(F.lit(1)).alias("new_videos"))
    upto = Window.partitionBy("uploader").orderBy("crawl_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("uploader", "crawl_day", "new_videos", F.sum("new_videos").over(upto).alias("total_videos"))


VIDEO_FIRST_LATEST_SQL = r"""
WITH raw AS (
  SELECT crawl_day, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM video_crawl
), v AS (
  SELECT crawl_day, f[1] AS video_id, f[2] AS uploader, TRY_CAST(f[6] AS BIGINT) AS views,
         TRY_CAST(f[8] AS BIGINT) AS ratings, string_split(replace(f[4], ' ', ''), '&') AS categories
  FROM raw WHERE len(f) >= 9
), marked AS (
  SELECT *,
    row_number() OVER (PARTITION BY video_id ORDER BY crawl_day, views DESC NULLS LAST, uploader, categories, ratings NULLS FIRST) = 1 AS is_first,
    row_number() OVER (PARTITION BY video_id ORDER BY crawl_day DESC, views DESC NULLS LAST, uploader DESC, categories DESC, ratings DESC NULLS LAST) = 1 AS is_latest,
    count(DISTINCT crawl_day) OVER (PARTITION BY video_id) AS days
  FROM v
)"""

VIDEO_RECRAWL_VIEW_GAIN_SQL = VIDEO_FIRST_LATEST_SQL + """
, per_video AS (
  SELECT video_id, max(CASE WHEN is_first THEN views END) AS first_views,
         max(CASE WHEN is_latest THEN views END) AS latest_views,
         any_value(CASE WHEN is_latest THEN categories END ORDER BY is_latest DESC) AS categories
  FROM marked WHERE days >= 2 GROUP BY video_id
), gains AS (
  SELECT video_id, first_views, latest_views, latest_views - first_views AS gain, unnest(categories) AS category
  FROM per_video
)
SELECT category, video_id, first_views, latest_views, gain, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY gain DESC NULLS LAST) AS INTEGER) AS rank FROM gains
) WHERE rank <= 10"""

UPLOADER_DAILY_GROWTH_SQL = VIDEO_FIRST_LATEST_SQL + """
, daily AS (SELECT uploader, crawl_day, count(*) AS new_videos FROM marked WHERE is_first GROUP BY uploader, crawl_day)
SELECT uploader, crawl_day, CAST(new_videos AS BIGINT) AS new_videos,
       CAST(sum(new_videos) OVER (PARTITION BY uploader ORDER BY crawl_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_videos
FROM daily"""

VIDEO_CATEGORY_DAILY_VIEWS_SQL = VIDEO_FIRST_LATEST_SQL + """
SELECT crawl_day, category, CAST(count(*) AS BIGINT) AS n_videos, CAST(sum(views) AS BIGINT) AS views
FROM (SELECT crawl_day, views, unnest(categories) AS category FROM marked WHERE is_first)
GROUP BY crawl_day, category"""

VIDEO_LATEST_CRAWL_SQL = VIDEO_FIRST_LATEST_SQL + """
SELECT video_id, crawl_day, uploader, views, ratings, categories FROM marked WHERE is_latest"""

VIDEO_RELATED_DISTINCT_RANK_SQL = VIDEOS_SQL + """
, top AS (SELECT * FROM videos ORDER BY views DESC NULLS LAST, video_id LIMIT 50)
, rel AS (SELECT DISTINCT unnest(related_ids) AS rid FROM top)
SELECT category, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(v.categories) AS category FROM rel JOIN videos v ON v.video_id = rel.rid)
GROUP BY category"""

UPLOADER_CRAWL_CONSISTENCY_SQL = VIDEOS_SQL + """
, reported AS (SELECT DISTINCT uploader, n_videos FROM uploader_stats)
, crawled AS (SELECT uploader, count(DISTINCT video_id) AS c FROM videos GROUP BY uploader)
SELECT r.uploader, r.n_videos, CAST(coalesce(c.c, 0) AS BIGINT) AS crawled_videos,
       r.n_videos - CAST(coalesce(c.c, 0) AS BIGINT) AS difference
FROM reported r LEFT JOIN crawled c ON r.uploader = c.uploader"""
