"""Following a hierarchy, stored as each row's parent, to its tops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.session import stored


def follow_to_top(rows: DataFrame, id: str, parent: str) -> DataFrame:
    """Per ``id``: ``top`` (its highest ancestor), ``level`` (steps to it), ``n_below`` (all below it) and ``n_direct``.

    A row whose parent is NULL or unknown is a top. Every round doubles the distance that
    rows look up, so a chain of n rows takes about log2(n) rounds, each of a join and an
    aggregate. Rows whose chain runs into a circle have NULL but for ``n_direct``.

    ``far`` is the highest ancestor within reach, ``steps`` away; ``jump`` is the one just
    beyond it, NULL once the top is reached. ``below`` counts the rows within reach below a
    row and itself: the rows that jump to it bring along those below them.
    """
    base = rows.select(F.col(id).alias("id"), F.col(parent).alias("parent"))
    ids = base.select(F.col("id").alias("jump"))
    known = base.join(ids, base["parent"] == ids["jump"], "left")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    direct = known.where("jump is not null").groupBy(F.col("jump").alias("id")).agg(F.count("*").alias("n_direct"))
    state = known.select("id", "jump", F.col("id").alias("far"), none.alias("steps"), one.alias("below")).join(direct, "id", "left")
    state = stored(state, "hierarchy")
    open_rows = None
    while (left := state.where("jump is not null").count()) and left != open_rows:
        # Without a circle, each round brings some rows to their top.
        open_rows = left
        above = state.select(F.col("id").alias("jump"), F.col("jump").alias("next"), F.col("far").alias("higher"), F.col("steps").alias("more"))
        brought = state.where("jump is not null").groupBy(F.col("jump").alias("id")).agg(F.sum("below").alias("brought"))
        # Rows at their top need no join: only the others are shuffled by the row they look at.
        moving = state.where("jump is not null").join(above, "jump")
        moved = moving.select("id", F.col("next").alias("jump"), F.col("higher").alias("far"), (F.col("steps") + 1 + F.col("more")).alias("steps"), "below", "n_direct")
        now = state.where("jump is null").select(*moved.columns).unionByName(moved).join(brought, "id", "left")
        state = stored(now.withColumn("below", F.col("below") + F.coalesce("brought", none)).drop("brought"), "hierarchy")
    ended = F.col("jump").isNull()
    return state.select(
        "id",
        F.when(ended, F.col("far")).alias("top"),
        F.when(ended, F.col("steps")).alias("level"),
        F.when(ended, F.col("below") - 1).alias("n_below"),
        F.coalesce("n_direct", none).alias("n_direct"),
    )
