"""Web access log: landing as text, converting to columnar formats, exports and day partitions.

The log arrives as seven text columns. These jobs land it as delimited text,
convert it to ORC or Parquet with a chosen codec, compare the footprints,
export query results as text, and route rows into day partitions that can be
rewritten one day at a time.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import iso_day_prefix
from granary.operators.compaction import files_by_partition, merge_small_files
from granary.operators.ordering import InversionCounter
from granary.operators.tables import check_partition_fanout, create_table, insert_dynamic_partitions, replace_partitions
from granary.plans.registry import query
from granary.session import data_file_bytes, scratch_database, work_dir
from granary.sources.delimited import declare_delimited_table, parse_lines, read_delimited, write_delimited
from granary.sources.tables import WEB_LOG_COLUMNS, read_table

WEB_LOG_SCHEMA = [(c, "string") for c in WEB_LOG_COLUMNS]
ORC_CODECS = {"none": "none", "zlib": "zlib", "snappy": "snappy"}


def load_web_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_log").select(*WEB_LOG_COLUMNS)


@query
def weblog_load_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log as tab-separated text and query it through a declared table."""
    db, folder = scratch_database(spark, "weblog_text")
    path = posixpath.join(folder, "log_text")
    write_delimited(load_web_log(spark, data_dir), path, sep="\t")
    declare_delimited_table(spark, f"{db}.log_text", path, WEB_LOG_SCHEMA, "\t")
    return spark.table(f"{db}.log_text")


def convert(df: DataFrame, path: str, fmt: str, codec: str) -> DataFrame:
    """Write ``df`` as ``fmt`` (orc or parquet) with ``codec`` and return the files read back."""
    df.write.mode("errorifexists").format(fmt).option("compression", codec).save(path)
    return df.sparkSession.read.format(fmt).load(path)


@query
def weblog_convert_orc(spark: SparkSession, data_dir: str, codec: str = "none") -> DataFrame:
    """The log stored as ORC with codec none, zlib or snappy, read back."""
    if codec not in ORC_CODECS:
        raise ValueError(f"ORC codec must be one of {sorted(ORC_CODECS)}, not {codec!r}")
    path = posixpath.join(work_dir(spark, "weblog_orc"), f"orc_{codec}")
    return convert(load_web_log(spark, data_dir), path, "orc", ORC_CODECS[codec])


@query
def weblog_convert_parquet(spark: SparkSession, data_dir: str, codec: str = "snappy") -> DataFrame:
    """The log stored as Parquet with a named codec, read back."""
    path = posixpath.join(work_dir(spark, "weblog_parquet"), f"parquet_{codec}")
    return convert(load_web_log(spark, data_dir), path, "parquet", codec)


FOOTPRINT_LAYOUTS = [("text", "none"), ("orc", "none"), ("orc", "zlib"), ("orc", "snappy"), ("parquet", "snappy")]


@query
def weblog_storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes on disk of the log as text and as ORC/Parquet with several codecs.

    ``share`` is each layout's size over the text size. The five copies are
    independent writes, submitted together; sizes come from file metadata
    only, and row counts are read back from each copy.
    """
    log = load_web_log(spark, data_dir)
    base = work_dir(spark, "weblog_footprint")

    def write(layout: tuple[str, str]) -> tuple[str, str, int]:
        fmt, codec = layout
        path = posixpath.join(base, f"{fmt}_{codec}")
        if fmt == "text":
            write_delimited(log, path, sep="\t")
        else:
            log.write.mode("errorifexists").format(fmt).option("compression", codec).save(path)
        return fmt, codec, data_file_bytes(spark, path)

    with ThreadPoolExecutor(max_workers=len(FOOTPRINT_LAYOUTS)) as pool:
        rows = list(pool.map(write, FOOTPRINT_LAYOUTS))
    counts = []
    for fmt, codec, _ in rows:
        path = posixpath.join(base, f"{fmt}_{codec}")
        back = read_delimited(spark, path, WEB_LOG_SCHEMA, sep="\t") if fmt == "text" else spark.read.format(fmt).load(path)
        counts.append(back.select(F.lit(fmt).alias("format"), F.lit(codec).alias("codec"), F.count(F.lit(1)).alias("n_rows")))
    sizes = spark.createDataFrame(rows, "format string, codec string, bytes bigint")
    text_bytes = next(b for f, _, b in rows if f == "text")
    n_rows = counts[0]
    for c in counts[1:]:
        n_rows = n_rows.unionByName(c)
    out = n_rows.join(sizes, ["format", "codec"])
    return out.select("format", "codec", "n_rows", "bytes", (F.col("bytes") / F.lit(float(text_bytes))).alias("share"))


def export_delimited(df: DataFrame, folder: str, sep: str = "\u0001") -> DataFrame:
    """Export ``df`` as delimited text to ``folder``, replacing what was there; return it read back."""
    write_delimited(df, folder, sep=sep, mode="overwrite")
    return read_delimited(df.sparkSession, folder, [(c, "string") for c in df.columns], sep=sep)


@query
def weblog_export_delimited(spark: SparkSession, data_dir: str, sep: str = "\u0001") -> DataFrame:
    """Export the log as ``sep``-delimited text (default U+0001), read back."""
    folder = posixpath.join(work_dir(spark, "weblog_export"), "export")
    return export_delimited(load_web_log(spark, data_dir), folder, sep)


def _file_inversions(lines: DataFrame, order_col: str) -> DataFrame:
    """Per file: the number of row pairs out of order by ``order_col`` (NULL first)."""

    def per_file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, InversionCounter] = {}
        for b in batches:
            for f, g in b.groupby("file", sort=False):
                counters.setdefault(f, InversionCounter()).add(g[order_col])
        if counters:
            yield pd.DataFrame([(f, c.total) for f, c in counters.items()], columns=["file", "n_inversions"])

    return lines.select("file", order_col).mapInPandas(per_file, "file string, n_inversions bigint")


def export_sorted_compressed(
    df: DataFrame, folder: str, key: str, order: str, n_files: int | None = None, codec: str = "snappy"
) -> DataFrame:
    """Write ``df`` as ``codec`` text, rows of equal ``key`` in one file, each file sorted by ``order``.

    ``n_files`` defaults to the session's shuffle partitions. Returns the rows
    read back with their file name and the file's inversion count (0 when the
    file is sorted).
    """
    if n_files is None:
        n_files = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartition(n_files, F.col(key)).sortWithinPartitions(F.col(order).asc_nulls_first())
    write_delimited(laid, folder, sep="\t", compression=codec)
    spark = df.sparkSession
    lines = spark.read.text(folder).select("value", F.col("_metadata.file_name").alias("file"))
    rows = parse_lines(lines, [(c, "string") for c in df.columns], sep="\t")
    inversions = _file_inversions(rows, order)
    return rows.join(F.broadcast(inversions), "file").select(*df.columns, "file", "n_inversions")


@query
def weblog_export_compressed(spark: SparkSession, data_dir: str, n_files: int | None = None) -> DataFrame:
    """The log as Snappy text; each session lands in one file, and each file is sorted by time."""
    folder = posixpath.join(work_dir(spark, "weblog_snappy"), "export")
    return export_sorted_compressed(load_web_log(spark, data_dir), folder, "session_id", "track_time", n_files)


def with_day(log: DataFrame) -> DataFrame:
    """Add ``day``: the first 10 characters of track_time when they are a valid date."""
    return log.withColumn("day", iso_day_prefix(F.col("track_time")))


def create_day_table(spark: SparkSession, table: str) -> None:
    create_table(spark, table, [(c, "STRING", None) for c in WEB_LOG_COLUMNS] + [("day", "STRING", None)], partition_by=["day"])


def write_days(log: DataFrame, table: str, days: list[str] | None = None) -> None:
    """Replace the day partitions present in ``log`` (or ``days``, which may be emptied); others are kept."""
    rows = with_day(log).select(*WEB_LOG_COLUMNS, "day")
    if days is None:
        insert_dynamic_partitions(rows, table)
    else:
        replace_partitions(rows, table, days)


def _daily_table(spark: SparkSession, data_dir: str) -> str:
    db, _ = scratch_database(spark, "weblog_days")
    table = f"{db}.log_by_day"
    create_day_table(spark, table)
    write_days(load_web_log(spark, data_dir), table)
    return table


@query
def weblog_daily_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log routed into day partitions (bad dates in their own partition), read back."""
    return spark.table(_daily_table(spark, data_dir))


def compact_days(spark: SparkSession, table: str) -> DataFrame:
    """Merge each day's small files; per day its rows, read back, and its number of files before and after."""
    before = {r["day"]: r["n_files"] for r in files_by_partition(spark.table(table), "day").collect()}
    merge_small_files(spark, table)
    counted = spark.createDataFrame(list(before.items()), "day string, files_before bigint").withColumnRenamed("day", "held")
    after = files_by_partition(spark.table(table), "day")
    return after.join(F.broadcast(counted), F.col("day").eqNullSafe(F.col("held"))).select("day", "n_rows", "files_before", F.col("n_files").alias("files_after"))


@query
def weblog_pruned_scan(spark: SparkSession, data_dir: str, day: str = "2013-09-18") -> DataFrame:
    """One day's partition of the day-partitioned log; only its files are read."""
    table = _daily_table(spark, data_dir)
    return spark.table(table).where(F.col("day") == F.lit(day))


@query
def weblog_partition_guard(
    spark: SparkSession,
    data_dir: str,
    partition: Column | None = None,
    max_partitions: int = 1000,
    max_files: int = 100_000,
) -> DataFrame:
    """Check the fan-out of a partitioned write, then write only if within the limits.

    ``partition`` defaults to the day column. Over a limit, the job raises
    before anything is written.
    """
    log = with_day(load_web_log(spark, data_dir))
    expr = F.col("day") if partition is None else partition
    n_parts, _ = check_partition_fanout(log, expr, max_partitions, max_files)
    db, _ = scratch_database(spark, "weblog_guard")
    table = f"{db}.guarded"
    create_table(spark, table, [(c, "STRING", None) for c in WEB_LOG_COLUMNS] + [("part", "STRING", None)], partition_by=["part"])
    insert_dynamic_partitions(log.select(*WEB_LOG_COLUMNS, expr.cast("string").alias("part")), table)
    return spark.createDataFrame([(n_parts, n_parts <= max_partitions)], "n_partitions bigint, allowed boolean")


@query
def weblog_session_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: first and last parseable visit time, pages viewed and distinct urls.

    Times that do not parse as ``yyyy-MM-dd HH:mm:ss`` are ignored for first
    and last (NULL when none parses) but their rows still count as pages.
    Times are wall-clock values as written (no time zone).
    Sessions are skewed; all four measures combine map-side.
    """
    log = load_web_log(spark, data_dir)
    ts = F.col("track_time").try_cast("timestamp_ntz")
    ok = F.col("track_time").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    visits = log.select("session_id", "url", F.when(ok, ts).alias("_t"))
    return visits.groupBy("session_id").agg(
        F.min("_t").alias("first_visit"),
        F.max("_t").alias("last_visit"),
        F.count(F.lit(1)).alias("pages"),
        F.countDistinct("url").alias("distinct_urls"),
    )


def load_text_file(spark: SparkSession, table: str, path: str, sep: str = "\t", overwrite: bool = False) -> None:
    """Add (or, with ``overwrite``, replace with) the rows of delimited files at ``path``.

    The source files are only read; they stay where they are.
    """
    schema = [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields]
    read_delimited(spark, path, schema, sep=sep).write.insertInto(table, overwrite=overwrite)


def load_stages(spark: SparkSession, table: str, file_a: str, file_b: str) -> DataFrame:
    """Load A, append B, append A again (count), then overwrite with B (count)."""
    load_text_file(spark, table, file_a)
    load_text_file(spark, table, file_b)
    load_text_file(spark, table, file_a)
    appended = spark.table(table).count()
    load_text_file(spark, table, file_b, overwrite=True)
    replaced = spark.table(table).count()
    return spark.createDataFrame([("append", appended), ("overwrite", replaced)], "stage string, n_rows bigint")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_COLS = ", ".join(WEB_LOG_COLUMNS)
WEB_LOG_ROWS_SQL = f"SELECT {_COLS} FROM web_log"
WEBLOG_DAILY_PARTITIONS_SQL = rf"""
SELECT {_COLS},
       CASE WHEN regexp_matches(substr(track_time, 1, 10), '^\d{{4}}-\d{{2}}-\d{{2}}$')
             AND try_strptime(substr(track_time, 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN substr(track_time, 1, 10) END AS day
FROM web_log"""
WEBLOG_PRUNED_SCAN_SQL = f"SELECT * FROM ({WEBLOG_DAILY_PARTITIONS_SQL}) WHERE day = '2013-09-18'"
WEBLOG_PARTITION_GUARD_SQL = f"""
SELECT CAST(count(DISTINCT coalesce(day, '<null>')) AS BIGINT) AS n_partitions,
       count(DISTINCT coalesce(day, '<null>')) <= 1000 AS allowed
FROM ({WEBLOG_DAILY_PARTITIONS_SQL})"""
WEBLOG_SESSION_VISITS_SQL = r"""
WITH v AS (
  SELECT session_id, url,
         CASE WHEN regexp_matches(track_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
              THEN try_strptime(track_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM web_log)
SELECT session_id, min(t) AS first_visit, max(t) AS last_visit, CAST(count(*) AS BIGINT) AS pages,
       CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls
FROM v GROUP BY session_id"""
