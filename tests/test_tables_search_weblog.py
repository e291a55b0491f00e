"""Search, web log and table lifecycle jobs checked against SQL, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.plans import employee_tables as ET
from granary.plans import search as S
from granary.plans import weblog as W
from granary.sources.delimited import read_delimited, write_delimited
from granary.session import work_dir
from tests.oracle import assert_matches_sql

SQL_CASES = [
    (ET.employee_managed_table, ET.EMPLOYEE_ROWS_SQL),
    (ET.employee_convert_ownership, ET.EMPLOYEE_ROWS_SQL),
    (ET.employee_change_column, ET.EMPLOYEE_CHANGE_COLUMN_SQL),
    (ET.employee_add_columns, ET.EMPLOYEE_ADD_COLUMNS_SQL),
    (ET.employee_replace_columns, ET.EMPLOYEE_REPLACE_COLUMNS_SQL),
    (ET.employee_truncate, ET.EMPLOYEE_TRUNCATE_SQL),
    (ET.employee_ctas, ET.EMPLOYEE_CTAS_SQL),
    (ET.employee_insert_append, ET.EMPLOYEE_INSERT_APPEND_SQL),
    (ET.employee_insert_overwrite, ET.EMPLOYEE_INSERT_OVERWRITE_SQL),
    (ET.employee_partition_loads, ET.EMPLOYEE_PARTITION_LOADS_SQL),
    (ET.employee_dynamic_partition_insert, ET.EMPLOYEE_DYNAMIC_PARTITION_INSERT_SQL),
    (ET.employee_snapshot_export, ET.EMPLOYEE_ROWS_SQL),
    (ET.employee_snapshot_import, ET.EMPLOYEE_ROWS_SQL),
    (S.search_join_broadcast, S.SEARCH_JOIN_BROADCAST_SQL),
    (S.search_join_shuffle, S.SEARCH_JOIN_SHUFFLE_SQL),
    (S.search_join_overwrite, S.SEARCH_JOIN_OVERWRITE_SQL),
    (S.search_null_filtered_join, S.SEARCH_NULL_FILTERED_JOIN_SQL),
    (S.search_null_spread_join, S.SEARCH_NULL_SPREAD_JOIN_SQL),
    (S.search_distribute_sort, S.SEARCH_DISTRIBUTE_SORT_SQL),
    (S.search_cluster_by, S.SEARCH_CLUSTER_BY_SQL),
    (S.search_bucketed_write, S.SEARCH_BUCKETED_WRITE_SQL),
    (S.search_bucket_sample, S.SEARCH_BUCKET_SAMPLE_SQL),
    (W.weblog_load_text, W.WEB_LOG_ROWS_SQL),
    (W.weblog_convert_orc, W.WEB_LOG_ROWS_SQL),
    (W.weblog_convert_parquet, W.WEB_LOG_ROWS_SQL),
    (W.weblog_export_delimited, W.WEB_LOG_ROWS_SQL),
    (W.weblog_daily_partitions, W.WEBLOG_DAILY_PARTITIONS_SQL),
    (W.weblog_pruned_scan, W.WEBLOG_PRUNED_SCAN_SQL),
    (W.weblog_partition_guard, W.WEBLOG_PARTITION_GUARD_SQL),
    (S.search_keyword_sessions, S.SEARCH_KEYWORD_SESSIONS_SQL),
    (S.search_hourly_clicks, S.SEARCH_HOURLY_CLICKS_SQL),
    (W.weblog_session_visits, W.WEBLOG_SESSION_VISITS_SQL),
]
IDS = [q.__name__ for q, _ in SQL_CASES]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_join_orders_and_strategies_agree(spark, odd_dir):
    base = sorted(map(tuple, S.search_join_broadcast(spark, odd_dir).collect()), key=str)
    flipped = S.search_join_broadcast(spark, odd_dir, small_first=True)
    assert sorted(map(tuple, flipped.collect()), key=str) == base
    for small_first in (False, True):
        for strategy in ("merge", "shuffle_hash"):
            got = S.search_join_shuffle(spark, odd_dir, small_first=small_first, strategy=strategy)
            assert sorted(map(tuple, got.collect()), key=str) == base


def test_sort_runs_report(spark, odd_dir):
    runs = S.search_sort_within_partitions(spark, odd_dir, n=3).collect()
    assert len(runs) <= 3
    assert sum(r.n_rows for r in runs) == S.load_log(spark, odd_dir).count()
    assert all(r.n_inversions == 0 for r in runs)


def test_limit_rows(spark, odd_dir):
    assert S.search_limit_rows(spark, odd_dir, n=10).count() == 10
    assert S.search_limit_rows(spark, odd_dir, n=10**9).count() == S.load_log(spark, odd_dir).count()


def test_compressed_export_is_sorted_per_file(spark, odd_dir):
    out = W.weblog_export_compressed(spark, odd_dir)
    assert out.where(F.col("n_inversions") != 0).count() == 0
    assert out.count() == W.load_web_log(spark, odd_dir).count()
    per_session = out.groupBy("session_id").agg(F.countDistinct("file").alias("files"))
    assert per_session.where(F.col("files") > 1).count() == 0


def test_storage_footprint(spark, odd_dir):
    rows = {(r.format, r.codec): r for r in W.weblog_storage_footprint(spark, odd_dir).collect()}
    n = W.load_web_log(spark, odd_dir).count()
    assert set(rows) == set(W.FOOTPRINT_LAYOUTS)
    assert all(r.n_rows == n and r.bytes > 0 for r in rows.values())
    assert rows[("text", "none")].share == 1.0


def test_partition_guard_refuses_session_fanout(spark, odd_dir):
    with pytest.raises(Exception, match="partitions"):
        W.weblog_partition_guard(spark, odd_dir, partition=F.col("session_id"), max_partitions=100)


def test_export_rejects_separator_inside_values(spark):
    # Made-up rows: the second value holds the separator.
    df = spark.createDataFrame([("a", "b"), ("c", "d\u0001e")], "x string, y string")
    with pytest.raises(Exception, match="separator"):
        write_delimited(df, work_dir(spark, "bad_export"))


def test_delimited_round_trip_keeps_empty_and_null(spark):
    df = spark.createDataFrame([("", None), ("a", "")], "x string, y string")
    path = work_dir(spark, "roundtrip")
    write_delimited(df, path, sep="\t")
    back = read_delimited(spark, path, [("x", "string"), ("y", "string")], sep="\t")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_daily_rerun_replaces_only_written_days(spark, odd_dir):
    from granary.session import scratch_database

    db, _ = scratch_database(spark, "days_rerun")
    table = f"{db}.t"
    W.create_day_table(spark, table)
    log = W.load_web_log(spark, odd_dir)
    W.write_days(log, table)
    total = spark.table(table).count()
    W.write_days(log, table, days=["2013-09-18"])
    W.write_days(log, table)
    assert spark.table(table).count() == total


def test_snapshot_import_refuses_existing_name(spark, odd_dir):
    from granary.session import scratch_database
    from granary.sources.snapshot import export_table, import_table

    db, folder = scratch_database(spark, "snap")
    spark.range(3).write.saveAsTable(f"{db}.src")
    export_table(spark, f"{db}.src", folder + "/snap")
    import_table(spark, folder + "/snap", f"{db}.copy")
    with pytest.raises(ValueError):
        import_table(spark, folder + "/snap", f"{db}.copy")


def test_join_overwrite_twice_keeps_one_copy(spark, odd_dir):
    once = S.search_join_broadcast(spark, odd_dir).count()
    assert S.search_join_overwrite(spark, odd_dir, runs=2).count() == once


def test_bucketed_write_places_each_id_in_one_bucket(spark, odd_dir):
    from granary.operators.tables import write_bucketed
    from granary.session import scratch_database

    db, _ = scratch_database(spark, "bucket_files")
    write_bucketed(S.load_log(spark, odd_dir), f"{db}.b", 4, "id", ["time2"], write_tasks=3)
    files = spark.table(f"{db}.b").select("id", F.col("_metadata.file_name").alias("f"))
    bucket = F.regexp_extract("f", r"_(\d{5})(\.c\d+)?\.", 1)
    assert files.select(bucket.alias("b")).distinct().count() == 4
    per_id = files.select("id", bucket.alias("bucket")).distinct().groupBy("id").count()
    assert per_id.where(F.col("count") > 1).count() == 0
    assert files.select("f").distinct().count() <= 12


@pytest.mark.parametrize("codec,suffix", [("none", ".orc"), ("zlib", ".zlib.orc"), ("snappy", ".snappy.orc")])
def test_orc_files_carry_the_named_codec(spark, small_dir, codec, suffix):
    files = W.weblog_convert_orc(spark, small_dir, codec=codec).select(F.col("_metadata.file_name").alias("f"))
    names = [r.f for r in files.distinct().collect()]
    assert names and all(n.endswith(suffix) for n in names)
    if codec == "none":
        assert not any(n.endswith((".zlib.orc", ".snappy.orc", ".zstd.orc", ".lz4.orc")) for n in names)


def test_parquet_files_carry_the_named_codec(spark, small_dir):
    files = W.weblog_convert_parquet(spark, small_dir).select(F.col("_metadata.file_name").alias("f"))
    assert all(r.f.endswith(".snappy.parquet") for r in files.distinct().collect())


def test_snapshot_keeps_partitioning_and_properties(spark, odd_dir):
    from granary.operators import tables as T
    from granary.session import scratch_database
    from granary.sources.snapshot import export_table, import_table, read_manifest

    db, folder = scratch_database(spark, "snap_props")
    T.create_table(
        spark,
        f"{db}.src",
        [("v", "BIGINT", None), ("k", "STRING", None)],
        partition_by=["k"],
        properties={"owner_team": "warehouse"},
    )
    rows = spark.range(9).select(F.col("id").alias("v"), F.when(F.col("id") < 3, None).otherwise((F.col("id") % 2).cast("string")).alias("k"))
    T.insert_dynamic_partitions(rows, f"{db}.src")
    export_table(spark, f"{db}.src", folder + "/snap")
    manifest = read_manifest(spark, folder + "/snap")
    assert manifest["partition_columns"] == ["k"] and manifest["properties"].get("owner_team") == "warehouse"
    restored = import_table(spark, folder + "/snap", f"{db}.copy")
    assert T.partition_columns(spark, f"{db}.copy") == ["k"]
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {db}.copy").collect()}
    assert props.get("owner_team") == "warehouse"
    assert sorted(map(tuple, restored.select("v", "k").collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_export_again_replaces_folder(spark, odd_dir):
    folder = work_dir(spark, "re_export")
    log = W.load_web_log(spark, odd_dir)
    W.export_delimited(log, folder, sep="\t")
    again = W.export_delimited(log.limit(5), folder, sep="\t")
    assert again.count() == 5


def test_partition_guard_counts_files(spark):
    from granary.operators.tables import PartitionFanoutError, check_partition_fanout

    df = spark.range(400).repartition(8).select((F.col("id") % 20).alias("k"))
    parts, files = check_partition_fanout(df, F.col("k"))
    assert (parts, files) == (20, 20)
    assert check_partition_fanout(df.repartition(64), F.col("k")) == (20, 20)
    with pytest.raises(PartitionFanoutError, match="files"):
        check_partition_fanout(df, F.col("k"), max_files=10)


def test_refused_partition_guard_writes_nothing(spark, odd_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    with pytest.raises(Exception, match="partitions"):
        W.weblog_partition_guard(spark, odd_dir, partition=F.col("session_id"), max_partitions=10)
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_partitioned_writes_make_few_files(spark):
    """32 tasks that each hold rows of 15 days write about 15 files."""
    from granary.operators.tables import create_table, insert_dynamic_partitions
    from granary.session import scratch_database

    table = f"{scratch_database(spark, 'few_files')[0]}.days"
    create_table(spark, table, [("n", "BIGINT", None), ("day", "STRING", None)], partition_by=["day"])
    rows = spark.range(3000).repartition(32).select("id", (F.col("id") % 15).cast("string").alias("day"))
    insert_dynamic_partitions(rows, table)
    assert spark.table(table).count() == 3000 and len(spark.table(table).inputFiles()) <= 20


def test_delimited_text_refuses_the_mark_for_null(spark):
    from granary.sources.delimited import to_lines

    with pytest.raises(Exception, match="mark for NULL"):
        to_lines(spark.createDataFrame([("\\N",)], "a string")).collect()


def test_snapshot_keeps_odd_properties(spark):
    from granary.session import scratch_database, work_dir
    from granary.sources.snapshot import export_table, import_table

    database = scratch_database(spark, "properties")[0]
    spark.sql(f"CREATE TABLE {database}.a (n INT) USING parquet TBLPROPERTIES ('note' = 'a, b=c', 'who' = 'it\\'s')")
    folder = work_dir(spark, "snapshot")
    export_table(spark, f"{database}.a", folder)
    import_table(spark, folder, f"{database}.b")
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {database}.b").collect()}
    assert found["note"] == "a, b=c" and found["who"] == "it's"
