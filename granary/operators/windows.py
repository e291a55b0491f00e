"""Window analytics over keyed time series: totals, running frames, neighbours, streaks.

Whole-table totals are scalar subqueries (computed once, then inlined as a
constant), never ``OVER ()`` windows, which would pull every row into one task.
Group totals come from an aggregate joined back on the key: the aggregate is
combined map-side, and the join is broadcast or skew-split by adaptive
execution, so a hot key does not land in one task either.

Running frames and neighbours along a key's series are not one window per
key: the series is cut into (key, day) groups, each handled by its own window,
and a per-(key, day) table carries across day boundaries what the frames need.
Streaks window only over distinct (key, day) pairs, at most one per calendar
day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.ranking import explode_positions


def with_group_sums(
    df: DataFrame, value: str, groups: dict[str, Sequence[Column | str]], bounded: Sequence[str] = ()
) -> DataFrame:
    """Add, for each ``name -> key columns``, the sum of ``value`` over rows sharing that key.

    The sum of only NULL values is NULL, as in SQL. Groups named in
    ``bounded`` have a key domain with a known small size (a month of the
    year, say); their totals are broadcast, so the rows are not shuffled for
    them. Other totals are joined by shuffle, which adaptive execution splits
    when one key is hot.
    """
    out = df
    for i, (name, keys) in enumerate(groups.items()):
        key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
        names = [f"_k{i}_{j}" for j in range(len(key_cols))]
        tagged = out.select("*", *[c.alias(n) for c, n in zip(key_cols, names)])
        sums = tagged.groupBy(*names).agg(F.sum(value).alias(name))
        sums = sums.select(*[F.col(n).alias(f"{n}_r") for n in names], name)
        if name in bounded:
            sums = F.broadcast(sums)
        cond = [F.col(n).eqNullSafe(F.col(f"{n}_r")) for n in names]
        out = tagged.join(sums, cond).drop(*names, *[f"{n}_r" for n in names])
    return out


def _null_safe_parts(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by (value with NULL defaulted, is-NULL flag) columns.

    Equality on the pair is NULL-safe equality on the key, but it is a plain
    equi-join, so a shuffle on the pair can serve windows, aggregates and the
    join alike.
    """
    names = []
    for i, k in enumerate(key):
        dtype = df.schema[k].dataType.simpleString()
        default = {"string": F.lit(""), "date": F.to_date(F.lit("1970-01-01")), "boolean": F.lit(False)}.get(
            dtype, F.lit(0).cast(dtype)
        )
        df = df.withColumn(f"_kv{i}", F.coalesce(F.col(k), default)).withColumn(f"_kn{i}", F.col(k).isNull())
        names += [f"_kv{i}", f"_kn{i}"]
    return df, names


def _day_split(df: DataFrame, key: Sequence[str], day: str, value: str) -> DataFrame:
    """Rows of each (key, day) group numbered by ``value`` (NULL first), with group and carry columns.

    The series of one key is ordered by (day, value). It is cut into one group
    per (key, day), and identical rows are first counted, so a window runs
    only over one day's *distinct* rows; across days, a table with one row per
    (key, day) carries what a row needs from other days (totals of earlier
    days, the neighbouring rows' values and dates). That table has at most one
    row per calendar day per key, so a key holding a large share of all rows
    is spread over its days, and a large group of identical rows is one
    counted row until it is expanded again, in many tasks, at the end. The
    counted rows are shuffled once, by (key, day); the in-day window, the
    per-day aggregate and the join back all use that partitioning.

    Added columns: ``_i`` and ``_n`` (position and size within the day),
    ``_lsum`` / ``_lcnt`` (sum and non-NULL count of values up to this row
    within the day), ``_lprev`` / ``_lnext`` (the value one row back / ahead
    within the day), and from the per-day table ``_dsum``, ``_dcnt``,
    ``_bsum``, ``_bcnt`` (this day's and earlier days' sums and counts),
    ``_tsum``, ``_tcnt`` (the key's totals), ``_pval``, ``_nval`` (the previous
    day's last value, the next day's first value), ``_pday``, ``_nday``.
    """
    v = F.col(value)
    nn = F.when(v.isNotNull(), 1).otherwise(0)
    keyed, parts = _null_safe_parts(df, key)
    group = [*parts, day]
    # The key columns are rebuilt from their NULL-safe parts at the end, so
    # both branches below read the same columns and share one shuffle.
    keyed = keyed.drop(*key)
    others = [c for c in keyed.columns if c not in (*group, value)]
    counted = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.repartition(*[F.col(c) for c in group])
    c = F.col("_c")
    in_day = Window.partitionBy(*group).orderBy(v.asc_nulls_first(), *[F.col(o).asc_nulls_first() for o in others])
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    distinct_rows = counted.select(
        "*",
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias("_gstart"),
        F.coalesce(F.sum(F.coalesce(v, F.lit(0)) * c).over(earlier), F.lit(0)).alias("_gsum"),
        F.coalesce(F.sum(nn * c).over(earlier), F.lit(0)).alias("_gcnt"),
        F.lag(v, 1).over(in_day).alias("_gprev"),
        F.lead(v, 1).over(in_day).alias("_gnext"),
    )
    days = counted.groupBy(*group).agg(
        F.sum(c).alias("_n"),
        F.coalesce(F.sum(F.coalesce(v, F.lit(0)) * c), F.lit(0)).alias("_dsum"),
        F.sum(nn * c).alias("_dcnt"),
        F.when(F.count(F.lit(1)) > F.count(v), F.lit(None)).otherwise(F.min(v)).alias("_first"),
        F.max(v).alias("_last"),
    )
    by_day = Window.partitionBy(*parts).orderBy(day)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    carries = days.select(
        *[F.col(g).alias(f"_c{g}") for g in group],
        "_n",
        "_dsum",
        "_dcnt",
        F.coalesce(F.sum("_dsum").over(before), F.lit(0)).alias("_bsum"),
        F.coalesce(F.sum("_dcnt").over(before), F.lit(0)).alias("_bcnt"),
        F.sum("_dsum").over(whole).alias("_tsum"),
        F.sum("_dcnt").over(whole).alias("_tcnt"),
        F.lag("_last", 1).over(by_day).alias("_pval"),
        F.lead("_first", 1).over(by_day).alias("_nval"),
        F.lag(day, 1).over(by_day).alias("_pday"),
        F.lead(day, 1).over(by_day).alias("_nday"),
    )
    cond = [F.col(g) == F.col(f"_c{g}") for g in group]
    joined = distinct_rows.join(carries, cond).drop(*[f"_c{g}" for g in group])
    rows = explode_positions(joined, "_gstart", "_c", "_p")
    copy = F.col("_p") - F.col("_gstart")
    rows = rows.select(
        "*",
        (F.col("_p") + 1).alias("_i"),
        (F.col("_gsum") + (copy + 1) * F.coalesce(v, F.lit(0))).alias("_lsum"),
        (F.col("_gcnt") + (copy + 1) * nn).alias("_lcnt"),
        F.when(copy > 0, v).otherwise(F.col("_gprev")).alias("_lprev"),
        F.when(copy < F.col("_c") - 1, v).otherwise(F.col("_gnext")).alias("_lnext"),
    )
    for i, k in enumerate(key):
        rows = rows.withColumn(k, F.when(~F.col(f"_kv{i}").isNull() & ~F.col(f"_kn{i}"), F.col(f"_kv{i}")))
    return rows.drop(*parts, "_c", "_p", "_gstart", "_gsum", "_gcnt", "_gprev", "_gnext")


def _sum_present(*parts: tuple[Column, Column]) -> Column:
    """SQL sum over the frame members ``(present, value)``: NULL if no present value is non-NULL."""
    total = None
    any_value = None
    for present, val in parts:
        term = F.when(present, F.coalesce(val, F.lit(0))).otherwise(F.lit(0))
        has = present & val.isNotNull()
        total = term if total is None else total + term
        any_value = has if any_value is None else any_value | has
    return F.when(any_value, total)


def running_frames(df: DataFrame, key: Sequence[str], day: str, value: str) -> DataFrame:
    """Running and moving sums of ``value`` per ``key``, rows ordered by (``day``, ``value`` NULL first).

    Adds ``run_range`` (all rows whose day is on or before this row's, peers
    included), ``run_rows`` (first row to this row), ``prev_cur`` (previous
    and this row), ``centered`` (previous, this, next) and ``remaining`` (this
    row to the last). Sums follow SQL: NULL values add nothing, and a frame of
    only NULL values sums to NULL. Rows equal in (key, day, value) are
    interchangeable, so their relative order does not matter.

    Computed over (key, day) groups plus a per-day carry table (see
    :func:`_day_split`), never over one window partition per key.
    """
    v = F.col(value)
    nn = F.when(v.isNotNull(), 1).otherwise(0)
    split = _day_split(df, key, day, value)
    first_in_day = F.col("_i") == 1
    last_in_day = F.col("_i") == F.col("_n")
    has_prev = ~first_in_day | F.col("_pday").isNotNull()
    has_next = ~last_in_day | F.col("_nday").isNotNull()
    prev_val = F.when(first_in_day, F.col("_pval")).otherwise(F.col("_lprev"))
    next_val = F.when(last_in_day, F.col("_nval")).otherwise(F.col("_lnext"))
    upto_cnt = F.col("_bcnt") + F.col("_lcnt")
    upto_sum = F.col("_bsum") + F.col("_lsum")
    always = F.lit(True)
    out = split.select(
        *df.columns,
        F.when(F.col("_bcnt") + F.col("_dcnt") > 0, F.col("_bsum") + F.col("_dsum")).alias("run_range"),
        F.when(upto_cnt > 0, upto_sum).alias("run_rows"),
        _sum_present((has_prev, prev_val), (always, v)).alias("prev_cur"),
        _sum_present((has_prev, prev_val), (always, v), (has_next, next_val)).alias("centered"),
        F.when(
            F.col("_tcnt") - (upto_cnt - nn) > 0, F.col("_tsum") - (upto_sum - F.coalesce(v, F.lit(0)))
        ).alias("remaining"),
    )
    sums = ("run_range", "run_rows", "prev_cur", "centered", "remaining")
    sum_type = df.select(F.sum(value)).schema[0].dataType
    return out.select(*df.columns, *[F.col(c).cast(sum_type) for c in sums])


def neighbours(df: DataFrame, key: Sequence[str], day: str, value: str, first_default: object = None) -> DataFrame:
    """``prev_day`` and ``next_day``: the ``day`` one row back and ahead per ``key``.

    Rows are ordered by (``day``, ``value`` NULL first). The first row of a key
    gets ``first_default``; the last gets NULL. Computed like
    :func:`running_frames`, over (key, day) groups and a per-day carry table.
    """
    split = _day_split(df, key, day, value)
    first_in_day = F.col("_i") == 1
    last_in_day = F.col("_i") == F.col("_n")
    d = F.col(day)
    default = F.lit(first_default).cast("date") if first_default is not None else F.lit(None).cast("date")
    prev_day = F.when(~first_in_day, d).otherwise(F.coalesce(F.col("_pday"), default))
    next_day = F.when(~last_in_day, d).otherwise(F.col("_nday"))
    return split.select(*df.columns, prev_day.alias(f"prev_{day}"), next_day.alias(f"next_{day}"))


def consecutive_runs(df: DataFrame, key: Sequence[str], day: str, min_days: int = 2) -> DataFrame:
    """Maximal runs of consecutive calendar days per key, at least ``min_days`` long.

    Repeated days count once. Consecutive days minus their row number share one
    anchor date, so a run is one group of (key, anchor). The window runs over
    distinct (key, day) pairs, at most one per calendar day per key, so no key
    can grow a partition beyond the date range.
    """
    days = df.select(*key, day).where(F.col(day).isNotNull()).distinct()
    w = Window.partitionBy(*key).orderBy(day)
    anchored = days.withColumn("_anchor", F.date_sub(F.col(day), F.row_number().over(w)))
    runs = anchored.groupBy(*key, "_anchor").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    runs = runs.withColumn("n_days", (F.datediff("last_day", "first_day") + 1).cast("int"))
    return runs.where(F.col("n_days") >= min_days).drop("_anchor")
