"""Join strategies: checked broadcast, forced shuffle, NULL-key filtering and NULL-key spreading.

* A broadcast is only taken after the small side's size in memory is checked
  against a limit; beyond it the join falls back to a shuffle join, which
  adaptive execution can still split when a key is skewed.
* A shuffle join can be forced with a hint (sort-merge or shuffle-hash), and
  written with either table first; the result is the same bag.
* Rows whose join key is NULL never match. In a join they still flow to the
  reducer that owns the NULL hash, which makes one task as large as the NULL
  share of the table. Either drop them before the join (when the caller does
  not want them), or, for a full join, keep them out of the shuffle: they are
  unmatched by definition, so they are passed through beside the join of the
  non-NULL keys, staying in the tasks that read them. Unlike a salt computed
  from the row, this also spreads many identical NULL-key rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most that a join sends to every executor.
BROADCAST_BYTES = 128 << 20


def broadcast_size(df: DataFrame) -> int:
    """About how many bytes ``df`` takes in memory as the broadcast side of a join; runs ``df`` once."""
    varying = [c for c, typ in df.dtypes if typ in ("string", "binary")]
    # A word per column, and four for the row's header and its place in the hash table.
    row = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in varying), F.lit(8 * (len(df.columns) + 4)))
    return df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]


def checked_broadcast_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
    small_first: bool = False,
) -> tuple[DataFrame, bool]:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it takes at most ``max_bytes`` in memory.

    Returns ``(joined, broadcast_used)``. Only the small side is measured.
    ``small_first`` writes the small table on the left (inner joins only); the
    broadcast side stays the small one.
    """
    use_broadcast = broadcast_size(small) <= max_bytes
    side = F.broadcast(small) if use_broadcast else small.hint("merge")
    if small_first:
        if how != "inner":
            raise ValueError("only an inner join can be written with the small table first")
        return side.join(big, list(on), how), use_broadcast
    return big.join(side, list(on), how), use_broadcast


def match_rows(
    big: DataFrame, small: DataFrame, on: Sequence[str], max_bytes: int = BROADCAST_BYTES, small_first: bool = False
) -> DataFrame:
    """The columns of ``big``, once for each row of ``small`` with the same key.

    The small side is sent as its distinct keys with their number, so its repeats take no
    memory; a row is repeated after the join, without a shuffle.
    """
    counted = small.select(*on).dropna().groupBy(*on).agg(F.count("*").alias("_times"))
    joined, _ = checked_broadcast_join(big, counted, on, max_bytes=max_bytes, small_first=small_first)
    # Two steps, so that no list of a row's repeats gets long.
    step = 4096
    in_steps = joined.withColumn("_step", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_times") - 1) / step))))
    repeats = F.array_repeat(F.lit(0), F.least(F.lit(step), F.col("_times") - F.col("_step") * step).cast("int"))
    return in_steps.select(*big.columns, F.explode(repeats).alias("_repeat")).drop("_repeat")


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner", strategy: str = "merge"
) -> DataFrame:
    """Join by shuffling both sides; ``strategy`` is ``merge`` or ``shuffle_hash``."""
    if strategy not in ("merge", "shuffle_hash"):
        raise ValueError(f"strategy must be 'merge' or 'shuffle_hash', not {strategy!r}")
    return left.hint(strategy).join(right.hint(strategy), list(on), how)


def null_filtered_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], test: Sequence[str] | None = None
) -> DataFrame:
    """Left join after dropping left rows with a NULL in ``test`` (default: the join keys).

    Unlike a plain left join, the dropped rows do not appear in the result.
    """
    kept = left.dropna(how="any", subset=list(test or on))
    return kept.join(right, list(on), "left")


def spread_null_full_join(
    left: DataFrame, right: DataFrame, key: str, left_prefix: str = "l_", right_prefix: str = "r_"
) -> DataFrame:
    """Full outer join on ``key`` whose NULL-key rows never enter the shuffle.

    Equal to the plain full join: every match, every unmatched row of either
    side once, NULL-key rows always unmatched. Only non-NULL keys are joined;
    NULL-key rows of each side are dealt round-robin over the shuffle
    partitions (deterministically: Spark sorts rows before a round-robin
    split) and added with the other side's columns NULL. Output columns are
    the inputs' columns with the given prefixes.
    """
    lcols = [F.col(c).alias(left_prefix + c) for c in left.columns]
    rcols = [F.col(c).alias(right_prefix + c) for c in right.columns]
    lnull = [F.lit(None).cast(f.dataType).alias(left_prefix + f.name) for f in left.schema.fields]
    rnull = [F.lit(None).cast(f.dataType).alias(right_prefix + f.name) for f in right.schema.fields]
    lk, rk = left_prefix + key, right_prefix + key
    matched = left.where(F.col(key).isNotNull()).select(*lcols).join(
        right.where(F.col(key).isNotNull()).select(*rcols), F.col(lk) == F.col(rk), "full"
    )
    width = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_alone = left.where(F.col(key).isNull()).repartition(width).select(*lcols, *rnull)
    right_alone = right.where(F.col(key).isNull()).repartition(width).select(*lnull, *rcols)
    return matched.unionByName(left_alone).unionByName(right_alone)
