"""Table profiles and the merging of small files, on given tables and on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.operators import compaction, profiling
from granary.operators.profiling import profile_tables
from granary.operators.tables import create_table, insert_dynamic_partitions, replace_partitions
from granary.plans import warehouse
from granary.session import scratch_database
from tests.oracle import assert_matches_sql


def test_quality_report_matches_sql(spark, odd_dir):
    assert_matches_sql(warehouse.warehouse_quality_report(spark, odd_dir), odd_dir, warehouse.WAREHOUSE_QUALITY_REPORT_SQL)


def test_profile_of_odd_values(spark):
    # Made-up values: signed zeros, empty and blank text, NULLs beside the word, long texts that differ at their end.
    long = "x" * 5000
    notes = [("", 0.0, 1), ("", -0.0, 1), (" ", None, 2), (None, float("nan"), 3), ("null", float("nan"), None), (long + "a", 1.0, 3), (long + "b ", 1.0, 3)]
    tables = {
        "notes": spark.createDataFrame(notes, "`the text` string, amount double, parent int"),
        "parents": spark.createDataFrame([(1,), (None,), (2,)], "id int"),
        "none": spark.createDataFrame([], "word string, other int"),
    }
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_tables(tables, {("notes", "parent"): ("parents", "id"), ("none", "other"): ("parents", "id")}).collect()}
    assert found == {
        ("notes", "the text"): (7, 1, 1, 5, 2, None),
        ("notes", "amount"): (7, 1, 1, 3, None, None),
        ("notes", "parent"): (7, 1, 1, 3, None, 3),
        ("parents", "id"): (3, 0, 1, 2, None, None),
        ("none", "word"): (0, 0, 0, 0, 0, None),
        ("none", "other"): (0, 0, 0, 0, None, 0),
    }


def test_profile_holds_a_few_bytes_for_each_value(spark):
    # Made-up texts on both sides of the length from which a digest stands for them, some of them twice or absent.
    texts = ["x" * 15, "x" * 16, "x" * 17, "é" * 8, "é" * 7 + "e", " " + "x" * 40, "x" * 40, "", None]
    frame = spark.createDataFrame([(text,) for text in texts + texts[:6] + [None]], "word string")
    short = [r[0] for r in frame.select(profiling._short(F.col("word"))).collect()]
    assert len(set(short)) == len(texts) and max(len(value) for value in short if value is not None) == 16
    found = profile_tables({"words": frame}, {}).collect()
    assert [tuple(r) for r in found] == [("words", "word", 16, 7, 2, 8, 2, None)]


PARTS = ["2013-09-18", None, "a b/c%+d'e"]


@pytest.fixture
def scattered(spark) -> str:
    """A table whose three partitions consist of five files each, and a fourth of one file."""
    db, _ = scratch_database(spark, "scattered")
    table = f"{db}.scattered"
    create_table(spark, table, [("n", "bigint", None), ("part", "string", None)], partition_by=["part"], options={"compression": "gzip"})
    part = F.get(F.array(*map(F.lit, PARTS)), (F.col("id") % 3).cast("int"))
    for _ in range(5):
        insert_dynamic_partitions(spark.range(9000).select((F.col("id") % 100).alias("n"), part.alias("part")), table, overwrite=False)
    insert_dynamic_partitions(spark.createDataFrame([(1, "whole")], "n bigint, part string"), table, overwrite=False)
    return table


def contents(spark, table: str) -> dict:
    return {tuple(r)[:2]: r["count"] for r in spark.table(table).groupBy("n", "part").count().collect()}


def files(spark, table: str) -> dict:
    return {r.part: r.n_files for r in compaction.files_by_partition(spark.table(table), "part").collect()}


def test_small_files_are_merged_once(spark, scattered):
    before, whole = contents(spark, scattered), spark.table(scattered).where("part = 'whole'").inputFiles()
    assert files(spark, scattered) == dict.fromkeys(PARTS, 5) | {"whole": 1}
    assert len(compaction.merge_small_files(spark, scattered)) == 3
    assert files(spark, scattered) == dict.fromkeys([*PARTS, "whole"], 1)
    assert contents(spark, scattered) == before
    assert spark.table(scattered).where("part = 'whole'").inputFiles() == whole
    merged = spark.table(scattered).inputFiles()
    assert all(".gz." in file for file in merged)
    assert compaction.merge_small_files(spark, scattered) == [] and spark.table(scattered).inputFiles() == merged


def test_large_partitions_keep_several_files(spark, scattered):
    before = contents(spark, scattered)
    size = compaction.files_by_partition(spark.table(scattered), "part").agg(F.min(F.when(F.col("n_files") > 1, F.col("bytes")))).first()[0]
    compaction.merge_small_files(spark, scattered, file_bytes=size // 2)
    assert contents(spark, scattered) == before
    left = compaction.files_by_partition(spark.table(scattered), "part").collect()
    assert all(r.n_files <= max(1, 2 * r.bytes // (size // 2)) for r in left)


def test_a_stopped_merge_loses_and_repeats_nothing(spark, scattered, monkeypatch):
    before, quote, moved = contents(spark, scattered), compaction.quote, []

    def failing(text: str) -> str:
        moved.append(text)
        if len(moved) == 4:
            raise ConnectionError("the catalogue is gone")
        return quote(text)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(compaction, "quote", failing)
        compaction.merge_small_files(spark, scattered)
    spark.catalog.refreshTable(scattered)
    assert sorted(files(spark, scattered).values()) in ([1, 1, 5, 5], [1, 1, 1, 5])
    assert contents(spark, scattered) == before
    compaction.merge_small_files(spark, scattered)
    assert contents(spark, scattered) == before and set(files(spark, scattered).values()) == {1}


def test_merged_partitions_take_further_loads(spark, scattered):
    compaction.merge_small_files(spark, scattered)
    row = spark.createDataFrame([(7, "2013-09-18")], "n bigint, part string")
    insert_dynamic_partitions(row, scattered, overwrite=False)
    assert spark.table(scattered).where("part = '2013-09-18'").count() == 15001
    replace_partitions(row, scattered, ["2013-09-18", "whole"])
    assert spark.table(scattered).where("part = '2013-09-18'").count() == 1
    assert spark.table(scattered).where("part = 'whole'").count() == 0
    assert spark.table(scattered).where("part is null").count() == 15000
