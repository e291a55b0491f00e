"""What people search for in the same session, and sessions that aren't people.

A session is a ``uid``. One session and one keyword may each hold a large share of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.plans.registry import query
from granary.plans.search import load_log
from granary.session import scratch_database, stored

#: Sessions with more distinct keywords than this aren't listed pair by pair.
PAIRED_KEYWORDS = 1000


def related_sets(held: DataFrame, k: int, paired: int = PAIRED_KEYWORDS) -> DataFrame:
    """Per ``item`` the ``k`` others that share most of its ``holder`` s: ``related``, ``rank``, ``n_both``, ``similarity``.

    ``held`` has distinct rows of holder and item. Similarity is the number of holders of
    both over that of holders of either.

    Pairs are counted through the holders, as only items that meet in one are related. The
    pairs of a holder grow with the square of its items, so holders of more than ``paired``
    are counted otherwise: items that the same large holders have are alike to any other
    item but for their own number of holders, so only the ``k`` smallest of each such class
    can be among an item's best unless they also meet in a small holder.
    """
    held = stored(held, "held_items")
    totals = stored(held.groupBy("item").agg(F.count("*").alias("n")), "item_totals")
    large = stored(held.groupBy("holder").agg(F.count("*").alias("items")).where(F.col("items") > paired).select("holder"), "large_holders")

    small = held.join(large, "holder", "left_anti")
    pairs = small.join(small.withColumnRenamed("item", "related"), "holder").where("item < related")
    pairs = pairs.groupBy("item", "related").agg(F.count("*").alias("met"))
    both_ways = pairs.unionByName(pairs.select(F.col("related").alias("item"), F.col("item").alias("related"), "met"))

    classes = held.join(large, "holder").groupBy("item").agg(F.sort_array(F.collect_set("holder")).alias("holders"))
    classes = stored(classes.join(totals, "item"), "item_classes")
    firsts = Window.partitionBy("holders").orderBy("n", "item")
    # One more than asked for, as an item may be among the first of its own class.
    firsts = classes.withColumn("nth", F.row_number().over(firsts)).where(F.col("nth") <= k + 1).select("holders", F.col("item").alias("related"))
    kinds = classes.select("holders").distinct().select("holders", F.explode("holders").alias("holder"))
    meeting = kinds.join(kinds.withColumnRenamed("holders", "others"), "holder").select("holders", "others").distinct()
    apart = classes.select("item", "holders").join(meeting, "holders").join(firsts.withColumnRenamed("holders", "others"), "others")
    apart = apart.where("item <> related").select("item", "related", F.lit(0).cast("bigint").alias("met"))

    met = both_ways.unionByName(apart).groupBy("item", "related").agg(F.sum("met").alias("met"))
    own = totals.join(classes.select("item", "holders"), "item", "left").withColumn("holders", F.coalesce("holders", F.array().cast("array<string>")))
    other = own.select(F.col("item").alias("related"), F.col("n").alias("n_related"), F.col("holders").alias("others"))
    met = met.join(own, "item").join(other, "related")
    both = F.col("met") + F.size(F.array_intersect("holders", "others"))
    found = met.select("item", "related", both.alias("n_both"), (both / (F.col("n") + F.col("n_related") - both)).alias("similarity"))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "related")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


@query
def search_related_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each keyword, the ``k`` keywords most often searched in the same sessions."""
    log = load_log(spark, data_dir).where("keyword is not null")
    found = related_sets(log.select(F.col("uid").alias("holder"), F.col("keyword").alias("item")).distinct(), k)
    return found.select(F.col("item").alias("keyword"), "rank", "related", "n_both", "similarity")


SEARCH_RELATED_KEYWORDS_SQL = """
WITH held AS (SELECT DISTINCT uid, keyword FROM search_log WHERE keyword IS NOT NULL)
, totals AS (SELECT keyword, count(*) AS n FROM held GROUP BY keyword)
, pairs AS (
  SELECT a.keyword, b.keyword AS related, count(*) AS n_both
  FROM held a JOIN held b ON a.uid = b.uid AND a.keyword <> b.keyword GROUP BY 1, 2)
, scored AS (
  SELECT p.keyword, p.related, n_both, n_both / (t.n + r.n - n_both) AS similarity
  FROM pairs p JOIN totals t ON t.keyword = p.keyword JOIN totals r ON r.keyword = p.related)
SELECT keyword, CAST(row_number() OVER w AS INTEGER) AS rank, related, n_both, similarity
FROM scored
WINDOW w AS (PARTITION BY keyword ORDER BY similarity DESC, encode(related))
QUALIFY row_number() OVER w <= 5"""


# --------------------------------------------------------------------------- sessions that aren't people

#: Seconds within which a session's clicks are counted.
BURST_SECONDS = 60


def click_bursts(log: DataFrame, limit: int) -> DataFrame:
    """Per session its clicks, the most within ``BURST_SECONDS``, when these first begin, and whether they exceed ``limit``.

    Equal rows are one click. Clicks are counted per second first, so that a session's window
    grows with its time span, not with its rows.
    """
    seconds = log.distinct().groupBy("uid", "time2").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("uid").orderBy("time2").rangeBetween(0, BURST_SECONDS - 1)
    bursts = seconds.withColumn("burst", F.sum("n").over(ahead))
    # The greatest burst, and the earliest among equal ones.
    found = bursts.groupBy("uid").agg(F.sum("n").alias("n_clicks"), F.max(F.struct("burst", (-F.col("time2")).alias("earliest"))).alias("peak"))
    return found.select("uid", "n_clicks", F.col("peak.burst").alias("peak"), (-F.col("peak.earliest")).alias("peak_start"), (F.col("peak.burst") > limit).alias("is_robot"))


def write_without_robots(log: DataFrame, sessions: DataFrame, table: str) -> None:
    """Store all rows, repeats included, of the sessions that aren't robots."""
    robots = sessions.where("is_robot").select(F.reverse("uid").alias("key"))
    log.withColumn("key", F.reverse("uid")).join(robots, "key", "left_anti").select(*log.columns).write.saveAsTable(table)


@query
def search_robot_sessions(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Sessions with their fastest clicking; the log is stored without those of more than ``limit`` clicks a minute."""
    log = load_log(spark, data_dir)
    sessions = stored(click_bursts(log, limit), "click_bursts")
    db, _ = scratch_database(spark, "people_log")
    write_without_robots(log, sessions, f"{db}.search_log")
    return sessions


SEARCH_ROBOT_SESSIONS_SQL = """
WITH clicks AS (SELECT DISTINCT * FROM search_log)
, bursts AS (
  SELECT uid, time2, count(*) OVER (PARTITION BY uid ORDER BY time2 RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS burst FROM clicks)
SELECT uid, count(*) AS n_clicks, max(burst) AS peak, arg_min(time2, (-burst, time2)) AS peak_start, max(burst) > 10 AS is_robot
FROM bursts GROUP BY uid"""
