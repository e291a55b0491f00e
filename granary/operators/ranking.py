"""Top-k, per-group ranks and whole-table orderings.

Whole-table positions (a row number, a tile, a percent rank over *all* rows) are
the classic trap: a window with no ``partitionBy`` runs in a single task. Here
they are computed the distributed way instead:

1. range-partition the rows on the sort key (Spark samples the key to cut
   balanced ranges; ties of the full key stay together),
2. sort within each range and checkpoint, which fixes the row order so that a
   retried task sees the same rows in the same places,
3. number rows inside each range, and add the row count of all earlier ranges,
   taken from a table with one row per range (bounded by the range count, so it
   is safe to broadcast).

Callers aggregate identical rows first where they can, so a key that holds a
third of the table becomes one weighted row rather than one huge range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.joins import BROADCAST_BYTES, broadcast_size
from granary.session import shared_root

_ID_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most k rows per task, so no full sort or shuffle of the input happens.
    The final numbering runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_within(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    k: int | None = None,
    rank_col: str = "rank",
    method: str = "rank",
) -> DataFrame:
    """Rank rows within groups; with ``k``, keep rows ranked k or better.

    ``method`` is ``rank`` (ties share, gaps follow), ``dense_rank`` or
    ``row_number``. With a literal ``k`` Spark inserts a group limit before the
    shuffle, so each map task forwards only its best rows per group; a group
    that holds a large share of the table is cut down map-side.
    """
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    ranked = df.withColumn(rank_col, fn().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked if k is None else ranked.where(F.col(rank_col) <= F.lit(k))


def _ordered_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, with a stable row order."""
    shared_root(df.sparkSession)  # make sure a checkpoint folder is set
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    return (
        ranged.withColumn("_mid", mid)
        .withColumn("_range", F.shiftright(F.col("_mid"), _ID_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ID_BITS) - 1)))
    )


def _range_offsets(tagged: DataFrame, weight: Column) -> DataFrame:
    """Per range, the total weight of all earlier ranges (one row per range)."""
    totals = tagged.groupBy("_range").agg(F.sum(weight).alias("_tot"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_range", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_offset"))


def global_row_number(
    df: DataFrame, order: Sequence[Column], out: str = "pos", partitions: int | None = None
) -> DataFrame:
    """1-based position of every row in a total ``order``, computed in parallel.

    Identical rows are counted first, so a pile of copies is one counted row;
    the counts are prefix-summed over range partitions and each counted row
    is expanded back into its copies with consecutive positions. Rows that
    tie on the whole order get distinct, consecutive positions in an
    unspecified order.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    before = weight_before(counted, order, "_n", out="_before", partitions=partitions)
    first = before.withColumn("_first", F.col("_before") + 1)
    return explode_positions(first, "_first", "_n", out).select(*cols, F.col(out).cast("bigint"))


def weight_before(
    df: DataFrame, order: Sequence[Column], weight: str, out: str = "before", partitions: int | None = None
) -> DataFrame:
    """For rows with distinct ``order`` keys, the summed ``weight`` of all earlier rows.

    This is an exclusive prefix sum over the whole table. Used on aggregated
    tables (one row per key with its count) to turn counts into ranks and
    positions without a single-task window.
    """
    tagged = _ordered_ranges(df, order, partitions)
    offsets = _range_offsets(tagged, F.col(weight))
    local = Window.partitionBy("_range").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
        .join(F.broadcast(offsets), "_range")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_mid", "_range", "_idx", "_offset", "_local")
    )


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Emit each row ``count_col`` times (0 or NULL gives none), then drop the count."""
    out = explode_positions(df.withColumn("_start0", F.lit(0).cast("bigint")), "_start0", count_col, "_copy", chunk)
    return out.drop("_start0", "_copy", count_col)


def explode_positions(df: DataFrame, start: str, count: str, out: str, chunk: int = 4096) -> DataFrame:
    """Emit each row ``count`` times with ``out`` = start, start + 1, ..., start + count - 1.

    Rows with a count up to ``chunk`` are exploded in place. Larger counts are
    first cut into chunks of ``chunk`` positions, the chunks are dealt
    round-robin over the shuffle partitions, and only then exploded: a single
    row standing for a huge group of identical rows is regenerated by many
    tasks, and no generated array is longer than ``chunk``.
    """
    c = F.col(count)
    small = df.where((c > 0) & (c <= chunk)).withColumn(
        out, F.explode(F.sequence(F.col(start), F.col(start) + c - 1))
    )
    n_chunks = (F.floor((c - 1) / chunk) + 1).cast("int")
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.where(c > chunk).withColumn("_chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))).repartition(width)
    lo = F.col(start) + F.col("_chunk").cast("bigint") * chunk
    hi = F.least(lo + chunk, F.col(start) + c) - 1
    big = chunks.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_chunk")
    return small.unionByName(big)


def first_tile_size(total: Column, tiles: int) -> Column:
    """Rows in tile 1 when ``total`` rows are cut into ``tiles`` near-equal tiles.

    Earlier tiles take the remainder, as SQL's ``ntile`` does.
    """
    q = F.floor(total / tiles)
    return (q + F.when(total % tiles > 0, 1).otherwise(0)).cast("bigint")


def ntile_of_position(pos0: Column, total: Column, tiles: int) -> Column:
    """Tile (1-based) of 0-based position ``pos0`` among ``total`` rows."""
    q = F.floor(total / tiles)
    r = total % tiles
    big = r * (q + 1)
    return F.when(pos0 < big, F.floor(pos0 / (q + 1)) + 1).otherwise(r + F.floor((pos0 - big) / q) + 1).cast("int")


def _total_of(before: DataFrame) -> Column:
    """Total weight of a prefix-summed table: the end of its last prefix.

    Read from the checkpointed key table as a scalar subquery, so the raw
    rows are not scanned again.
    """
    return before.select(F.coalesce(F.max(F.col("_before") + F.col("_n")), F.lit(0))).scalar()


def first_tile(df: DataFrame, order: Sequence[Column], tiles: int, partitions: int | None = None) -> DataFrame:
    """The rows of tile 1 of ``ntile(tiles)`` over the whole table in ``order``.

    Identical rows are collapsed to (row, count) first, so positions are
    computed over distinct rows; each distinct row then contributes as many
    copies as fall inside tile 1. The order must cover every column of ``df``
    (ties are whole-row duplicates, hence interchangeable).
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    before = weight_before(counted, order, "_n", out="_before", partitions=partitions)
    limit = first_tile_size(_total_of(before), tiles)
    take = F.greatest(F.lit(0), F.least(F.col("_n"), limit - F.col("_before")))
    kept = before.where(F.col("_before") < limit).withColumn("_take", take)
    return replicate_rows(kept.select(*cols, "_take"), "_take")


def global_percent_rank(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    out: str = "pct",
    partitions: int | None = None,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``percent_rank()`` over the whole table ordered by the ``key`` columns.

    rank - 1 is the number of rows with an earlier key; ties share it. Counts
    are taken per distinct key first, prefix-summed in parallel, and joined
    back on the key. The key table is materialised by the checkpoint, so its
    size is measured cheaply: up to ``max_bytes`` in memory it is broadcast,
    beyond that it is joined by shuffle, which adaptive execution splits when
    a key is hot.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    before = weight_before(counts, order, "_n", out="_before", partitions=partitions)
    total = _total_of(before)
    pct = F.when(total <= 1, F.lit(0.0)).otherwise(F.col("_before") / (total - 1))
    ranks = before.select(*[F.col(k).alias(f"_{k}_r") for k in key], pct.cast("double").alias(out))
    if broadcast_size(ranks) <= max_bytes:
        ranks = F.broadcast(ranks)
    joined = df.join(ranks, [F.col(k).eqNullSafe(F.col(f"_{k}_r")) for k in key])
    return joined.drop(*[f"_{k}_r" for k in key])
