"""A history of every video: which values held from which crawl day to which.

The history table holds a row for each change, partitioned by the day it was seen. A load
compares the new days with the last values known before them and writes only their own
partitions, so it never rewrites what is older, and a load that was stopped is mended by
running it again. When a version ends follows from the next one, so it is derived on
reading and needs no update of stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.operators import cleaning
from granary.operators.tables import create_table, list_partitions, replace_partitions
from granary.plans.registry import query
from granary.plans.videos import VIDEOS_SQL, raw_crawl
from granary.session import scratch_database

VALUES = [("uploader", "string"), ("categories", "array<string>"), ("length", "int"), ("views", "bigint")]
_NAMES = [name for name, _ in VALUES]


def create_history(spark: SparkSession, table: str) -> None:
    columns = [("video_id", "string", None), *((name, typ, None) for name, typ in VALUES), ("valid_from", "string", None)]
    create_table(spark, table, columns, partition_by=["valid_from"])


def daily_states(raw: DataFrame) -> DataFrame:
    """Each video's values on each crawl day: those of its line with the most views, the greatest such line.

    Only what comes first in a line decides between equal views: after the sixth field, the
    values are the same. Lines are reduced before the shuffle, so a video may have very many.
    """
    fields = cleaning.raw_fields(F.col("line"))
    head = F.concat(F.array_join(F.slice(fields, 1, 6), "\t"), F.lit("\t"))
    lines = raw.where(cleaning.is_complete(fields)).select("crawl_day", fields[0].alias("video_id"), fields[5].try_cast("bigint").alias("views"), head.alias("head"))
    best = lines.groupBy("video_id", "crawl_day").agg(F.max(F.struct("views", "head")).alias("best"))
    typed = dict(zip(cleaning.VIDEO_COLUMNS, cleaning.typed_from_fields(F.split("best.head", "\t", -1)), strict=True))
    return best.select("video_id", F.col("crawl_day").alias("valid_from"), F.struct(*(typed[name] for name in _NAMES)).alias("state"))


def load_history(raw: DataFrame, table: str) -> None:
    """Merge the crawl days in ``raw`` into the history.

    Days come in ascending order, alone or together. The latest may be loaded again, and
    replaces what it said before. Loading an older day without those after it is refused, as
    their changes rest on it.
    """
    spark = raw.sparkSession
    days = sorted(row.crawl_day for row in raw.select("crawl_day").distinct().collect())
    if not days:
        return
    loaded = {row.valid_from for row in list_partitions(spark, table).collect()}
    if later := sorted(day for day in loaded - set(days) if day > days[0]):
        raise ValueError(f"the history already holds {', '.join(later[:3])}: load these days again together with {days[0]}")
    known = spark.table(table).where(F.col("valid_from") < days[0])
    known = known.groupBy("video_id").agg(F.max_by(F.struct(*_NAMES), "valid_from").alias("state"), F.max("valid_from").alias("valid_from"))
    states = known.unionByName(daily_states(raw))
    before = F.lag("state").over(Window.partitionBy("video_id").orderBy("valid_from"))
    changes = states.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
    replace_partitions(changes.select("video_id", "state.*", "valid_from"), table, days)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All versions, each with the day on which the next one begins, NULL for the current one."""
    ends = F.lead("valid_from").over(Window.partitionBy("video_id").orderBy("valid_from"))
    return spark.table(table).select("video_id", "valid_from", ends.alias("valid_to"), *_NAMES)


@query
def video_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all crawled videos: all days but the latest, then the latest merged into them."""
    db, _ = scratch_database(spark, "video_history")
    table = f"{db}.video_versions"
    create_history(spark, table)
    raw = raw_crawl(spark, data_dir)
    latest = raw.agg(F.max("crawl_day")).first()[0]
    if latest is not None:
        load_history(raw.where(F.col("crawl_day") < latest), table)
        load_history(raw.where(F.col("crawl_day") == latest), table)
    return read_history(spark, table)


VIDEO_CHANGE_HISTORY_SQL = VIDEOS_SQL.replace("SELECT crawl_day, string_split", "SELECT crawl_day, line, string_split").replace("AS related_ids, crawl_day", "AS related_ids, crawl_day, line") + """
, states AS (
  SELECT * FROM videos
  QUALIFY row_number() OVER (PARTITION BY video_id, crawl_day ORDER BY views DESC NULLS LAST, encode(line) DESC) = 1)
, compared AS (
  SELECT *, lag(struct_pack(u := uploader, c := categories, l := length, v := views)) OVER w AS before,
         row_number() OVER w AS nth
  FROM states WINDOW w AS (PARTITION BY video_id ORDER BY crawl_day))
SELECT video_id, crawl_day AS valid_from,
       lead(crawl_day) OVER (PARTITION BY video_id ORDER BY crawl_day) AS valid_to,
       uploader, categories, length, views
FROM compared
WHERE nth = 1 OR struct_pack(u := uploader, c := categories, l := length, v := views) IS DISTINCT FROM before"""
