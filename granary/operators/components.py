"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.session import stored


def _scrambled(edges: DataFrame) -> Column:
    """Vertex ``a`` written differently: Spark deals rows anew by it, and can split a vertex of very many edges."""
    return F.reverse("a") if edges.schema["a"].dataType.typeName() == "string" else F.bitwise_not("a")


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Link every vertex's neighbours to the least of them and itself.

    ``upward`` takes both directions of each edge and moves the greater neighbours; else each
    vertex moves its lesser neighbours and itself.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    key = _scrambled(edges)
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).select(key.alias("key"), "least")
    moved = both.withColumn("key", key).join(least, "key")
    if upward:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    ends = F.explode(F.array("a", "b")).alias("a")
    return moved.select(ends, F.col("least").alias("b")).where("a <> b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every vertex that has an edge: ``id`` and the least vertex that it reaches, ``component``.

    Vertices are whole numbers or text, text being compared in binary order. Alternates
    linking greater and lesser neighbours to the least one until every vertex hangs directly
    on its component's least. Each round is a few joins, and their number grows with the
    logarithm of the longest path.
    """
    greater, lesser = F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    now = stored(edges.where(F.col(a) != F.col(b)).select(greater, lesser).distinct(), "edges")
    state = None
    while True:
        digest = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(digest) == state or not digest[0]:
            break
        state = tuple(digest)
        now = stored(_stars(_stars(now, upward=True), upward=False), "edges")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
