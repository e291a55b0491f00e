"""The graph of related videos: standing in it, and what to watch next.

A link leads from a video to each crawled video that any of its lines lists as related.
A few hot videos may be linked from everywhere: scores are added up before a shuffle where
they meet at their target, and lists are joined so that Spark can split a hot one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.ranking import weight_before
from granary.plans.registry import query
from granary.plans.videos import VIDEOS_SQL, load_videos
from granary.session import scratch_database, session_conf, stored, unique_name

#: The share of a video's score that its related videos get; the rest goes to all alike.
PASSED_ON = 0.85
#: Scores are final when no video's differs by a greater part of it from what was handed on.
TOLERANCE = 1e-4


def related_links(videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All videos (``id``, ``video_id``, ``views``), and the distinct links between different ones (``source``, ``target``).

    Links hold numbers, which take far less room than names. The most viewed video has
    number 0, and among equal views names are in binary order. Links aren't stored, and lie
    together by source, so that the lists of one source need no further shuffle.
    """
    known = videos.groupBy("video_id").agg(F.max("views").alias("views")).withColumn("one", F.lit(1))
    nodes = weight_before(known, [F.desc_nulls_last("views"), F.asc("video_id")], "one", out="id")
    nodes = stored(nodes.select("id", "video_id", "views"), "videos")
    number = F.col("id").cast("int" if nodes.count() < 1 << 31 else "bigint")
    numbers = nodes.select(number.alias("id"), "video_id")
    listed = videos.where("related_ids is not null").select("video_id", "related_ids").join(numbers, "video_id")
    listed = listed.select(F.col("id").alias("source"), F.explode("related_ids").alias("video_id"))
    links = listed.join(numbers.withColumnRenamed("id", "target"), "video_id").where("source <> target")
    distinct = links.groupBy("source").agg(F.collect_set("target").alias("targets"))
    return nodes, distinct.select("source", F.explode("targets").alias("target"))


def link_lists(links: DataFrame) -> DataFrame:
    """For each ``id`` that links to others, those as ``targets``."""
    return links.groupBy("source").agg(F.collect_list("target").alias("targets")).withColumnRenamed("source", "id")


def influence(nodes: DataFrame, links: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """Per node ``id``: its ``score``, ``links_in`` and ``links_out``; scores sum to 1.

    A node hands ``passed_on`` of its score to the nodes it links to, in equal parts; what
    is left, and the whole score of nodes without links, goes to all nodes alike. In each round
    the nodes whose score differs by more than ``tolerance`` of it from what they last handed
    on send the difference, until there are none. Lists of links and scores are stored in
    buckets by node, so only what is sent is shuffled. The
    number of rounds depends on how well the graph is connected, not on its size.
    """
    spark = nodes.sparkSession
    database, _ = scratch_database(spark, "influence")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def bucketed(frame: DataFrame, label: str) -> DataFrame:
        name = f"{database}.{unique_name(label)}"
        with session_conf(spark, spark_sql_classic_shuffleDependency_fileCleanup_enabled="true"):
            frame.repartition(buckets, "id").write.bucketBy(buckets, "id").format("parquet").saveAsTable(name)
        return spark.table(name)

    lists = bucketed(link_lists(links), "links")
    nothing = F.lit(0.0)
    scores = bucketed(nodes.select(F.col("id").cast(lists.schema["id"].dataType), nothing.alias("received"), nothing.alias("sent")), "scores")
    total = scores.count()
    to_all = 1 / total if total else 0.0
    while True:
        score = F.col("received") + F.lit(to_all)
        changed = F.abs(score - F.col("sent")) > tolerance * score
        if scores.where(changed).isEmpty():
            break
        share = passed_on * (score - F.col("sent")) / F.size("targets")
        sent = scores.where(changed).join(lists, "id").select(share.alias("share"), F.explode("targets").alias("id"))
        now = sent.groupBy("id").agg(F.sum("share").alias("now"))
        moved = scores.join(now, "id", "left")
        received = F.col("received") + F.coalesce("now", nothing)
        scores = bucketed(moved.select("id", received.alias("received"), F.when(changed, score).otherwise(F.col("sent")).alias("sent")), "scores")
        to_all = (1 - scores.agg(F.sum("received")).first()[0]) / total
    n_in = links.groupBy(F.col("target").alias("id")).agg(F.count("*").alias("links_in"))
    n_out = lists.select("id", F.size("targets").cast("bigint").alias("links_out"))
    found = scores.select("id", score.alias("score")).join(n_in, "id", "left").join(n_out, "id", "left")
    return found.na.fill(0, ["links_in", "links_out"])


@query
def video_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video's standing: being listed by prominent videos counts for more."""
    nodes, links = related_links(load_videos(spark, data_dir))
    return influence(nodes, stored(links, "video_links")).join(nodes, "id").select("video_id", "score", "links_in", "links_out")


_SUGGESTIONS = "source bigint, rank int, suggested bigint, n_paths bigint"


def _most_ways(k: int):
    """The ``k`` nodes that most lists of ``onward`` name, without the source and its own ``targets``; a ``name`` stays with its source."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, targets, lists = (batch.column(c) for c in ("source", "targets", "onward"))
            source, row, onward = source.to_numpy().astype(np.int64), np.arange(len(batch)), lists.flatten()
            reached, listed = onward.flatten().to_numpy().astype(np.int64), targets.flatten().to_numpy().astype(np.int64)
            span = 1 + max(part.max(initial=0) for part in (source, reached, listed))
            of_list = np.repeat(row, lists.value_lengths().to_numpy())
            ways, n_paths = np.unique(np.repeat(of_list, onward.value_lengths().to_numpy()) * span + reached, return_counts=True)
            known = np.concatenate([row * span + source, np.repeat(row, targets.value_lengths().to_numpy()) * span + listed])
            new = ~np.isin(ways, known)
            ways, n_paths = ways[new], n_paths[new]
            order = np.lexsort((ways, -n_paths, ways // span))
            of, suggested, n_paths = ways[order] // span, ways[order] % span, n_paths[order]
            rank = 1 + np.arange(len(of)) - np.searchsorted(of, of)
            best = rank <= k
            found = {"source": source[of[best]], "rank": rank[best].astype(np.int32), "suggested": suggested[best], "n_paths": n_paths[best].astype(np.int64)}
            yield pa.record_batch(found | ({"name": batch.column("name").take(pa.array(of[best]))} if "name" in batch.schema.names else {}))

    return find


def suggestions(links: DataFrame, k: int, names: DataFrame | None = None) -> DataFrame:
    """Per ``source`` the ``k`` targets two links away, but not one, that most ways lead to: ``rank``, ``suggested``, ``n_paths``.

    Nodes are whole numbers from 0; among equal ones the least comes first. Each node's list of
    links is sent to those that link to it, and ways are counted where the lists arrive, so
    that the ways themselves, many times as many as the links, are never shuffled. With
    ``names`` (``source``, ``name``) each source's name is added there too, once for all its rows.
    """
    lists = stored(link_lists(links), "link_lists")
    links = lists.select(F.col("id").alias("source"), F.explode("targets").alias("target"))
    sent = links.join(lists.withColumnRenamed("id", "target"), "target")
    met = sent.select("source", "targets").repartition("source").groupBy("source").agg(F.collect_list("targets").alias("onward"))
    met = met.join(lists.withColumnRenamed("id", "source"), "source")
    if names is None:
        return met.mapInArrow(_most_ways(k), _SUGGESTIONS)
    return met.join(names, "source").mapInArrow(_most_ways(k), f"{_SUGGESTIONS}, name string")


@query
def video_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each video, the videos that its related videos lead to most often and that it doesn't list itself."""
    nodes, links = related_links(load_videos(spark, data_dir))
    names = nodes.select(F.col("id").cast(links.schema["source"].dataType).alias("source"), F.col("video_id").alias("name"))
    found = suggestions(links, k, names).join(nodes.withColumnRenamed("id", "suggested"), "suggested")
    return found.select(F.col("name").alias("video_id"), "rank", F.col("video_id").alias("suggested"), "n_paths", "views")


VIDEO_RECOMMENDATIONS_SQL = VIDEOS_SQL + """
, nodes AS (SELECT video_id, max(views) AS views FROM videos GROUP BY video_id)
, listed AS (SELECT DISTINCT video_id AS source, unnest(related_ids) AS target FROM videos)
, links AS (SELECT source, target FROM listed WHERE source <> target AND target IN (SELECT video_id FROM nodes))
, ways AS (
  SELECT a.source, b.target AS suggested, count(*) AS n_paths FROM links a JOIN links b ON a.target = b.source
  WHERE a.source <> b.target GROUP BY ALL)
, ranked AS (
  SELECT w.source, w.suggested, n_paths, n.views,
         row_number() OVER (PARTITION BY w.source ORDER BY n_paths DESC, n.views DESC NULLS LAST, encode(w.suggested)) AS rank
  FROM ways w JOIN nodes n ON n.video_id = w.suggested ANTI JOIN links l ON l.source = w.source AND l.target = w.suggested)
SELECT source AS video_id, CAST(rank AS INTEGER) AS rank, suggested, n_paths, views FROM ranked WHERE rank <= 10"""
