"""Operator behaviour on small hand-made inputs: edge cases, laws and plan shapes."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.functions.text import lower_text, string_length
from granary.operators import joins, ordering, tables
from granary.session import path_exists, scratch_database, session_conf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_inversions_matches_brute_force():
    rng = random.Random(7)
    for n in list(range(0, 9)) + [17, 64, 100]:
        for _ in range(5):
            a = [rng.randint(0, 6) for _ in range(n)]
            brute = sum(1 for i, j in itertools.combinations(range(n), 2) if a[i] > a[j])
            assert ordering.count_inversions(np.array(a)) == brute


def test_streaming_counter_matches_brute_force():
    import pandas as pd

    rng = random.Random(11)
    for trial in range(40):
        n = rng.randint(0, 60)
        values = [None if rng.random() < 0.15 else rng.randint(0, 9) for _ in range(n)]
        if trial % 3 == 0:
            values = [f"k{v}" if v is not None else None for v in values]
        counter = ordering.InversionCounter()
        i = 0
        while i < n:
            step = rng.randint(1, 7)
            counter.add(pd.Series(values[i : i + step], dtype=object))
            i += step

        def key(v):
            return (0, 0) if v is None else (1, v)

        brute = sum(1 for a, b in itertools.combinations(range(n), 2) if key(values[a]) > key(values[b]))
        assert counter.total == brute and counter.rows == n


def test_bucket_sample_slices_partition_the_table(spark):
    df = spark.createDataFrame([(i,) for i in range(8)] + [(None,), (-3,)], "id bigint")
    keys = spark.createDataFrame([(i,) for i in range(8)], "id bigint")
    assert sorted(r.id for r in tables.bucket_sample(keys, "id", 2, 4).collect()) == [1, 5]
    assert sorted(r.id for r in tables.bucket_sample(df, "id", 2, 4).collect()) == [-3, 1, 5]
    slices = [set(r.id for r in tables.bucket_sample(df, "id", x, 4).collect()) for x in range(1, 5)]
    assert sum(len(s) for s in slices) == df.count()
    assert set().union(*slices) == set(r.id for r in df.collect())
    assert None in slices[0] and -3 in slices[1]
    with pytest.raises(ValueError):
        tables.bucket_sample(df, "id", 5, 4)
    with pytest.raises(ValueError):
        tables.bucket_sample(df, "id", 0, 4)
    with pytest.raises(ValueError):
        tables.bucket_sample(df, "id", 1, 3, buckets=4)
    assert tables.bucket_sample(df, "id", 1, 8, buckets=4).count() >= 1


def test_null_spread_join_equals_plain_full_join(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c")], "id bigint, v string")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "id bigint, v string")
    spread = joins.spread_null_full_join(left, right, "id")
    assert spread.count() == 5
    assert spread.where(F.col("l_id").isNotNull() & F.col("r_id").isNotNull()).count() == 1
    plain = left.select([F.col(c).alias("l_" + c) for c in left.columns]).join(
        right.select([F.col(c).alias("r_" + c) for c in right.columns]), F.col("l_id") == F.col("r_id"), "full"
    )
    assert sorted(map(tuple, spread.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_null_spread_join_puts_null_keys_in_many_tasks(spark):
    # Identical NULL-key rows (one group of copies) must not gather in one task.
    left = spark.range(4000).repartition(8).select(F.lit(None).cast("bigint").alias("id"), F.lit(7).cast("bigint").alias("v"))
    right = spark.createDataFrame([(1, 1)], "id bigint, v bigint")
    out = joins.spread_null_full_join(left, right, "id")
    parts = out.select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1


def test_null_filtered_left_join_drops_null_rows(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "id bigint, v string")
    right = spark.createDataFrame([(1,), (1,)], "id bigint")
    out = joins.null_filtered_left_join(left, right, ["id"])
    assert sorted(r.id for r in out.collect()) == [1, 1, 3]


def test_checked_broadcast_falls_back_to_shuffle(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    joined, used = joins.checked_broadcast_join(big, small, ["k"], max_bytes=200)
    assert not used and joined.count() == 10
    joined, used = joins.checked_broadcast_join(big, small, ["k"], max_bytes=2000)
    assert used and "BroadcastHashJoin" in _plan(joined)


def test_matched_rows_repeat_for_each_partner(spark):
    big = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "k bigint, v string")
    small = spark.range(10_000).select(F.when(F.col("id") < 9_000, 1).when(F.col("id") < 9_001, 2).cast("bigint").alias("k"))
    for max_bytes, small_first in ((1 << 20, False), (1 << 20, True), (1, False)):
        joined = joins.match_rows(big, small, ["k"], max_bytes, small_first)
        assert {tuple(r) for r in joined.groupBy("k", "v").count().collect()} == {(1, "a", 18_000), (2, "b", 1)}
        assert ("BroadcastHashJoin" in _plan(joined)) == (max_bytes > 1)


def test_broadcast_size_grows_with_long_texts(spark):
    short, long = (spark.createDataFrame([(1, "x" * n), (2, None)], "k bigint, v string") for n in (1, 100_001))
    assert joins.broadcast_size(long) - joins.broadcast_size(short) == 100_000
    assert joins.broadcast_size(short.limit(0)) == 0


def test_string_length_rules(spark):
    df = spark.createDataFrame(
        [(None, 1, ["x"]), ("", 1234, ["x"]), ("a\U0001F600", 1, ["x"])], "s string, n int, arr array<string>"
    )
    got = [r.l for r in df.select(string_length(df, "s").alias("l")).collect()]
    assert got == [0, 0, 2]
    assert [r.l for r in df.select(string_length(df, "s", utf16=True).alias("l")).collect()] == [0, 0, 3]
    assert df.select(string_length(df, "n").alias("l")).collect()[1].l == 4
    with pytest.raises(TypeError):
        string_length(df, "arr")
    with pytest.raises(TypeError):
        string_length(df, "s", "n")


def test_lower_is_idempotent_and_keeps_null(spark):
    df = spark.createDataFrame([("ÄbC Straße",), (None,), ("İx",)], "s string")
    once = df.select(lower_text(F.col("s")).alias("s"))
    twice = once.select(lower_text(F.col("s")).alias("s"))
    assert once.collect() == twice.collect()
    assert once.collect()[1].s is None


def test_partition_guard_refuses_before_writing(spark):
    df = spark.range(50).select(F.col("id").cast("string").alias("k"))
    with pytest.raises(tables.PartitionFanoutError, match="50 partitions"):
        tables.check_partition_fanout(df, F.col("k"), max_partitions=10)
    assert tables.check_partition_fanout(df, F.col("k") % 3, max_partitions=10)[0] == 3


def test_table_kinds_and_truncate(spark, tmp_path):
    db, _ = scratch_database(spark, "kinds")
    managed = f"{db}.m"
    tables.create_table(spark, managed, [("a", "BIGINT", "a value"), ("b", "STRING", "it's text")])
    spark.range(3).selectExpr("id AS a", "'x' AS b").write.insertInto(managed)
    assert tables.table_kind(spark, managed) == "MANAGED"
    tables.truncate(spark, managed)
    assert spark.table(managed).count() == 0 and len(spark.table(managed).columns) == 2
    folder = str(tmp_path / "ext")
    spark.range(3).selectExpr("id AS a", "'x' AS b").write.parquet(folder)
    external = f"{db}.e"
    tables.create_table(spark, external, [("a", "BIGINT", None), ("b", "STRING", None)], location=folder)
    with pytest.raises(Exception):
        tables.truncate(spark, external)
    assert spark.table(external).count() == 3
    spark.sql(f"DROP TABLE {external}")
    assert path_exists(spark, folder)


def test_insert_by_position_fails_on_bad_cast(spark):
    db, _ = scratch_database(spark, "casts")
    target = f"{db}.t"
    tables.create_table(spark, target, [("id", "BIGINT", None), ("name", "STRING", None)])
    tables.insert_by_position(spark.createDataFrame([("7", "a")], "x string, y string"), target)
    assert spark.table(target).first().id == 7
    with pytest.raises(Exception, match="cannot cast"):
        tables.insert_by_position(spark.createDataFrame([("seven", "a")], "x string, y string"), target)


def test_partition_value_keeps_leading_zero(spark):
    db, _ = scratch_database(spark, "zeros")
    t = f"{db}.p"
    tables.create_table(spark, t, [("v", "BIGINT", None), ("k", "STRING", None)], partition_by=["k"])
    tables.load_static_partition(spark.range(2).withColumnRenamed("id", "v"), t, {"k": "07"})
    assert [r.k for r in tables.list_partitions(spark, t).collect()] == ["07"]
    assert spark.table(t).first().k == "07"


def test_bucketed_tables_join_without_shuffle(spark):
    db, _ = scratch_database(spark, "buckets")
    a = spark.range(200).select((F.col("id") % 17).alias("id"), F.col("id").alias("t"))
    tables.write_bucketed(a, f"{db}.a", 4, "id", ["t"])
    tables.write_bucketed(a, f"{db}.b", 4, "id", ["t"])
    with session_conf(spark, spark_sql_autoBroadcastJoinThreshold="-1"):
        plan = _plan(spark.table(f"{db}.a").join(spark.table(f"{db}.b"), "id"))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_layout_reports(spark):
    df = spark.range(500).select((F.col("id") % 7).cast("string").alias("k"), (F.col("id") * 7919 % 1000).alias("t"))
    laid = ordering.distribute_sort(df, 3, "k", [F.col("t")])
    rep = ordering.key_layout_report(laid, "k", "t").collect()
    assert all(r.n_parts == 1 and r.sorted for r in rep)
    assert sum(r.n_rows for r in rep) == 500
    runs = ordering.partition_report(ordering.sort_runs(df, 3, [F.col("t")]), "t").collect()
    assert len(runs) <= 3 and sum(r.n_rows for r in runs) == 500
    assert all(r.n_inversions == 0 for r in runs)
    unsorted = ordering.partition_report(df.repartition(2), "t").collect()
    assert any(r.n_inversions > 0 for r in unsorted)


@pytest.mark.parametrize(
    "times,in_order",
    [
        ([None, None, None, 1, 1, 2, 5, 5, 9], True),
        ([None, 1, 2, 3, 4, 5, None, 6, 7], False),
        ([1, 2, 3, 4, 5, 6, 7, 8, None], False),
        ([1, 2, 3, 2, 3, 4, 5, 6, 7], False),
        ([None, 2, None, 3, 4, 5, 6, 7, 8], False),
        ([None] * 9, True),
    ],
)
def test_key_layout_across_batches(spark, times, in_order):
    rows = [("a" if i % 2 else None, t) for i, t in enumerate(times)]
    laid = spark.createDataFrame(rows, "k string, t bigint").coalesce(1)
    with session_conf(spark, spark_sql_execution_arrow_maxRecordsPerBatch="3"):
        found = {tuple(r) for r in ordering.key_layout_report(laid, "k", "t").collect()}
    assert found == {("a", 4, 1, in_order), (None, 5, 1, in_order)}


def test_suggested_settings_scale_with_input():
    from granary.session import suggested_settings

    small = suggested_settings(10 * 1024**2, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = suggested_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


@pytest.mark.parametrize("temporary", [True, False])
def test_sql_function_register_and_drop(spark, temporary):
    from granary.functions.user import drop_sql_function, register_sql_function

    db, _ = scratch_database(spark, "fns")
    name = "low_fn" if temporary else f"{db}.low_fn"
    register_sql_function(spark, name, "x STRING", "STRING", "lower(x)", temporary=temporary)
    assert spark.sql(f"SELECT {name}('AbC') AS v").first().v == "abc"
    drop_sql_function(spark, name, temporary=temporary)
    with pytest.raises(Exception):
        spark.sql(f"SELECT {name}('A')").collect()


def test_change_column_on_external_table_keeps_it_external(spark, tmp_path):
    db, _ = scratch_database(spark, "ext_change")
    folder = str(tmp_path / "ext")
    spark.createDataFrame([(1, 2.7), (2, -2.7), (3, None)], "id bigint, v double").write.parquet(folder)
    table = f"{db}.e"
    tables.create_table(spark, table, [("id", "BIGINT", None), ("v", "DOUBLE", None)], location=folder)
    tables.change_column(spark, table, "v", "w", "bigint")
    assert tables.table_kind(spark, table) == "EXTERNAL"
    assert sorted((r.id, r.w) for r in spark.table(table).collect()) == [(1, 2), (2, -2), (3, None)]
    assert path_exists(spark, folder)


def test_partitioned_table_converts_both_ways(spark, tmp_path):
    db, _ = scratch_database(spark, "convert_parts")
    table = f"{db}.p"
    tables.create_table(spark, table, [("v", "BIGINT", None), ("k", "STRING", None)], partition_by=["k"])
    rows = spark.range(30).select(F.col("id").alias("v"), (F.col("id") % 3).cast("string").alias("k"))
    tables.insert_dynamic_partitions(rows, table)
    folder = str(tmp_path / "external_copy")
    tables.convert_to_external(spark, table, folder)
    assert tables.table_kind(spark, table) == "EXTERNAL" and tables.partition_columns(spark, table) == ["k"]
    assert spark.table(table).count() == 30
    tables.convert_to_managed(spark, table)
    assert tables.table_kind(spark, table) == "MANAGED" and tables.partition_columns(spark, table) == ["k"]
    assert sorted(r.v for r in spark.table(table).collect()) == list(range(30))


@pytest.mark.parametrize("external", [True, False])
def test_rewrites_keep_kind_partitions_comments_and_properties(spark, tmp_path, external):
    db, _ = scratch_database(spark, "described")
    table, note = f"{db}.d", "it's a=b, c"
    columns = [("v", "DOUBLE", "a value"), ("w", "STRING", "a word"), ("k", "STRING", "a key")]
    location = str(tmp_path / "described") if external else None
    tables.create_table(spark, table, columns, partition_by=["k"], comment="what it's for", properties={"note": note}, location=location)
    tables.insert_dynamic_partitions(spark.createDataFrame([(1.5, "a", "x"), (2.5, "b", "y")], "v double, w string, k string"), table)

    def check(kind: str, parts: list[str], comments: dict[str, str | None]) -> None:
        assert tables.table_kind(spark, table) == kind and tables.partition_columns(spark, table) == parts
        assert tables.table_info(spark, table)["Comment"] == "what it's for"
        assert {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}["note"] == note
        assert {c.name: c.description for c in spark.catalog.listColumns(table)} == comments

    kind = "EXTERNAL" if external else "MANAGED"
    tables.change_column(spark, table, "v", "n", "bigint")
    check(kind, ["k"], {"n": "a value", "w": "a word", "k": "a key"})
    tables.change_column(spark, table, "k", "part", "string")
    check(kind, ["part"], {"n": "a value", "w": "a word", "part": "a key"})
    tables.replace_columns(spark, table, [("id", "bigint", "an id")])
    check(kind, ["part"], {"id": "an id", "part": "a key"})
    if external:
        tables.convert_to_managed(spark, table)
    else:
        tables.convert_to_external(spark, table, str(tmp_path / "moved"))
    check("MANAGED" if external else "EXTERNAL", ["part"], {"id": "an id", "part": "a key"})
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "x"), (2, "y")]
