"""Exam score queries: score maps, ranks with ties, per-subject top-k, a user-written aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.user import MEAN, apply_user_aggregate
from granary.operators.ranking import explode_positions, weight_before
from granary.operators.reshape import explode_map, fold_to_map
from granary.plans.registry import query
from granary.sources.tables import read_table


def load_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_scores").select("student", "subject", "score")


@query
def exam_score_map_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each student's scores into a subject->score map, then explode it back."""
    maps = fold_to_map(load_exams(spark, data_dir), ["student"], "subject", "score", out="scores")
    return explode_map(maps, ["student"], "scores").select("student", "key", F.col("value").cast("int"))


def _same(a: str, b: str):
    """NULL-safe equality of two columns, so NULL subjects and scores join their groups."""
    return F.col(a).eqNullSafe(F.col(b))


@query
def exam_score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: rank with gaps, dense rank and row number by score (descending).

    No window runs over the raw rows, which are scanned once. Identical rows
    are first counted per distinct (subject, score, student) and prefix-summed
    in parallel in (subject, score descending, student) order. Per (subject,
    score), a table bounded by the score range, that gives the row count and
    where the group starts; ranks come from it. The row number is the rank
    plus the rows of the same (subject, score) before this student. Each
    counted row is then expanded back into its copies with consecutive row
    numbers, so no subject or score, however common, lands in one task.
    """
    exams = load_exams(spark, data_dir)
    desc = F.col("score").desc_nulls_last()
    copies = exams.groupBy("subject", "score", "student").agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col("subject").asc_nulls_first(), desc, F.col("student").asc_nulls_first()]
    before = weight_before(copies, order, "_c", out="_before")
    counts = before.groupBy("subject", "score").agg(F.sum("_c").alias("_n"), F.min("_before").alias("_start"))
    by_subject = Window.partitionBy("subject").orderBy(desc)
    earlier = by_subject.rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        F.col("subject").alias("_subject"),
        F.col("score").alias("_score"),
        "_start",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1).cast("int").alias("rnk"),
        F.dense_rank().over(by_subject).cast("int").alias("dense"),
    )
    joined = before.join(ranks, _same("subject", "_subject") & _same("score", "_score"))
    first = joined.withColumn("_first", F.col("rnk") + F.col("_before") - F.col("_start"))
    expanded = explode_positions(first, "_first", "_c", "row_num")
    return expanded.select("student", "subject", "score", "rnk", "dense", F.col("row_num").cast("int"))


@query
def exam_top_per_subject(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per subject, rows ranked ``k`` or better by score; ties may give more than ``k``."""
    exams = load_exams(spark, data_dir)
    counts = exams.groupBy("subject", "score").agg(F.count(F.lit(1)).alias("_n"))
    better = Window.partitionBy("subject").orderBy(F.col("score").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        F.col("subject").alias("_subject"), F.col("score").alias("_score"), (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int").alias("rnk")
    )
    # At most k scores of a subject rank so high, however many rows tie on them.
    top = F.broadcast(ranks.where(F.col("rnk") <= k))
    return exams.join(top, _same("subject", "_subject") & _same("score", "_score")).select("subject", "student", "score", "rnk")


@query
def exam_user_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-written mean of scores per subject, run as partial + merge steps."""
    result = apply_user_aggregate(load_exams(spark, data_dir), ["subject"], "score", MEAN)
    return result.select("subject", "n", F.col("mean").alias("mean_score"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

EXAM_SCORE_MAP_EXPLODE_SQL = """
SELECT student, subject AS key, max(score) AS value FROM exam_scores
WHERE subject IS NOT NULL GROUP BY student, subject"""

EXAM_SCORE_RANKS_SQL = """
SELECT student, subject, score,
       CAST(rank() OVER (PARTITION BY subject ORDER BY score DESC NULLS LAST) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY subject ORDER BY score DESC NULLS LAST) AS INTEGER) AS dense,
       CAST(row_number() OVER (PARTITION BY subject ORDER BY score DESC NULLS LAST, student) AS INTEGER) AS row_num
FROM exam_scores"""

EXAM_TOP_PER_SUBJECT_SQL = """
SELECT subject, student, score, rnk FROM (
  SELECT subject, student, score,
         CAST(rank() OVER (PARTITION BY subject ORDER BY score DESC NULLS LAST) AS INTEGER) AS rnk
  FROM exam_scores) WHERE rnk <= 3"""

EXAM_USER_AGGREGATE_SQL = """
SELECT subject, CAST(count(score) AS BIGINT) AS n, avg(score) AS mean_score FROM exam_scores GROUP BY subject"""
