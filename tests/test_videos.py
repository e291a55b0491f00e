"""Video reports, cleaning and loads checked against SQL and against hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.operators import cleaning
from granary.plans import videos as V
from tests.oracle import assert_matches_sql

SQL_CASES = [
    (V.video_top_viewed, V.VIDEO_TOP_VIEWED_SQL),
    (V.video_top_categories, V.VIDEO_TOP_CATEGORIES_SQL),
    (V.video_top_viewed_categories, V.VIDEO_TOP_VIEWED_CATEGORIES_SQL),
    (V.video_related_category_rank, V.VIDEO_RELATED_CATEGORY_RANK_SQL),
    (V.video_category_top_viewed, V.VIDEO_CATEGORY_TOP_VIEWED_SQL),
    (V.video_category_top_rated, V.VIDEO_CATEGORY_TOP_RATED_SQL),
    (V.video_top_uploaders, V.VIDEO_TOP_UPLOADERS_SQL),
    (V.video_top_uploader_videos, V.VIDEO_TOP_UPLOADER_VIDEOS_SQL),
    (V.video_top_per_category, V.VIDEO_TOP_PER_CATEGORY_SQL),
    (V.video_clean_counts, V.VIDEO_CLEAN_COUNTS_SQL),
    (V.crawl_day_video_counts, V.CRAWL_DAY_VIDEO_COUNTS_SQL),
    (V.video_clean, V.VIDEO_CLEAN_SQL),
    (V.video_ingest, V.VIDEO_INGEST_SQL),
    (V.uploader_ingest, V.UPLOADER_INGEST_SQL),
    (V.video_category_table, V.VIDEO_CATEGORY_TABLE_SQL),
    (V.video_daily_crawl_load, V.VIDEO_DAILY_CRAWL_LOAD_SQL),
    (V.video_latest_crawl, V.VIDEO_LATEST_CRAWL_SQL),
    (V.video_category_daily_views, V.VIDEO_CATEGORY_DAILY_VIEWS_SQL),
    (V.video_recrawl_view_gain, V.VIDEO_RECRAWL_VIEW_GAIN_SQL),
    (V.uploader_daily_growth, V.UPLOADER_DAILY_GROWTH_SQL),
    (V.video_related_distinct_rank, V.VIDEO_RELATED_DISTINCT_RANK_SQL),
    (V.uploader_crawl_consistency, V.UPLOADER_CRAWL_CONSISTENCY_SQL),
    (V.uploader_lower, V.UPLOADER_LOWER_SQL),
    (V.crawl_line_length, V.CRAWL_LINE_LENGTH_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", SQL_CASES[:9], ids=[q.__name__ for q, _ in SQL_CASES[:9]])
def test_matches_sql_mid_scale(spark, mid_dir, query, sql):
    assert_matches_sql(query(spark, mid_dir), mid_dir, sql)


BASE = "v1\tu\t1\tA & B\t2\t3\t4.5\t6\t7"
CLEANER_LINES = [
    (BASE + "\tr1\tr2", "r1&r2"),
    (BASE + "\tr1", "r1"),
    (BASE, None),
    (BASE + "\t\t", None),
    (BASE + "\tr1\t\tr3", "r1&&r3"),
    (BASE + "\t\tr2", "&r2"),
]
REJECTED = ["v1\tu\t1\tA & B\t2\t3\t4.5\t6", "v1\tu\t1\tA & B\t2\t3\t4.5\t6\t", ""]


def test_cleaner_edge_lines(spark):
    rows = [("d", line) for line, _ in CLEANER_LINES] + [("d", line) for line in REJECTED]
    raw = spark.createDataFrame(rows, "crawl_day string, line string")
    out = [r.line for r in cleaning.clean_lines(raw).collect()]
    assert len(out) == 6
    for line in out:
        fields = line.split("\t")
        assert fields[3] == "A&B"
        assert len(fields) in (9, 10)
    tails = sorted((line.split("\t")[9] if line.count("\t") == 9 else None) or "" for line in out)
    assert tails == sorted((t or "") for _, t in CLEANER_LINES)
    counts = cleaning.quality_counts(raw).first()
    assert (counts.kept, counts.rejected) == (6, 3)


def test_related_rank_counts_repeats_and_drops_unknown(spark):
    # Two top videos link to one video in categories A and B; one also links to an unknown id.
    lines = [
        "t1\tu\t1\tX\t1\t100\t1\t1\t1\tm\tzz",
        "t2\tu\t1\tX\t1\t90\t1\t1\t1\tm",
        "m\tu\t1\tA & B\t1\t1\t1\t1\t1",
    ]
    raw = spark.createDataFrame([("d", x) for x in lines], "crawl_day string, line string")
    got = {r.category: r.n for r in V.report_related_category_rank(cleaning.parse_videos(raw), k=2).collect()}
    assert got == {"A": 2, "B": 2}


def test_uploader_without_videos_kept(spark):
    ups = spark.createDataFrame([("ghost", 99, 1), ("real", 5, 1)], "uploader string, n_videos bigint, n_friends bigint")
    raw = spark.createDataFrame([("d", "v\treal\t1\tA\t1\t10\t1\t1\t1")], "crawl_day string, line string")
    got = sorted(tuple(r) for r in V.report_top_uploader_videos(ups, cleaning.parse_videos(raw)).collect())
    assert got == [("ghost", None, None, 1), ("real", "v", 10, 1)]


def test_daily_load_rerun_replaces_only_its_days(spark, small_dir):
    from granary.session import scratch_database

    db, _ = scratch_database(spark, "daily_test")
    table = f"{db}.t"
    V.create_daily_table(spark, table)
    raw = V.raw_crawl(spark, small_dir)
    days = sorted(r.crawl_day for r in raw.select("crawl_day").distinct().collect())
    V.load_crawl_days(raw, table, days[:3])
    V.load_crawl_days(raw, table)
    once = spark.table(table).count()
    V.load_crawl_days(raw, table, days[:3])
    V.load_crawl_days(raw, table, days[3:5])
    assert spark.table(table).count() == once
    assert spark.table(table).where(F.col("crawl_day") == days[0]).count() > 0


def test_report_run_writes_every_report(spark, odd_dir):
    summary = {r.report: r for r in V.video_report_run(spark, odd_dir).collect()}
    direct = {
        "top_viewed": V.video_top_viewed,
        "top_categories": V.video_top_categories,
        "top_viewed_categories": V.video_top_viewed_categories,
        "related_category_rank": V.video_related_category_rank,
        "category_top_viewed": V.video_category_top_viewed,
        "category_top_rated": V.video_category_top_rated,
        "top_uploaders": V.video_top_uploaders,
        "top_uploader_videos": V.video_top_uploader_videos,
        "top_per_category": V.video_top_per_category,
    }
    assert set(summary) == set(direct)
    for name, query in direct.items():
        written = sorted(map(tuple, spark.read.parquet(summary[name].path).collect()), key=str)
        expected = sorted(map(tuple, query(spark, odd_dir).collect()), key=str)
        assert written == expected, name
        assert summary[name].n_rows == len(expected) and summary[name].bytes > 0
    counts = V.video_clean_counts(spark, odd_dir).first()
    row = next(iter(summary.values()))
    assert (row.kept_lines, row.rejected_lines) == (counts.kept, counts.rejected)


def test_daily_table_writes_snappy_orc(spark, small_dir):
    files = V.video_daily_crawl_load(spark, small_dir).select(F.col("_metadata.file_name").alias("f")).distinct()
    assert all(r.f.endswith(".snappy.orc") for r in files.collect())


def test_ingest_writes_snappy_orc(spark, small_dir):
    files = V.video_ingest(spark, small_dir).select(F.col("_metadata.file_name").alias("f")).distinct().collect()
    assert files and all(r.f.endswith(".snappy.orc") for r in files)
    files = V.uploader_ingest(spark, small_dir).select(F.col("_metadata.file_name").alias("f")).distinct().collect()
    assert files and all(r.f.endswith(".snappy.orc") for r in files)


def test_null_line_counts_as_rejected(spark):
    raw = spark.createDataFrame([("d", None), ("d", BASE)], "crawl_day string, line string")
    counts = cleaning.quality_counts(raw).first()
    assert (counts.kept, counts.rejected) == (1, 1)
    assert cleaning.clean_lines(raw).count() == 1


def test_cleaned_text_loads_back_to_the_same_videos(spark, odd_dir):
    from granary.session import work_dir

    raw = V.raw_crawl(spark, odd_dir)
    folder = work_dir(spark, "cleaned_roundtrip")
    counts = V.clean_crawl_to_text(raw, folder)
    loaded = V.load_cleaned_videos(spark, folder)
    direct = cleaning.parse_videos(raw, keep=["crawl_day"])
    assert counts["kept"] == direct.count()
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_a_reloaded_day_without_lines_is_emptied_and_carriage_returns_stay(spark):
    """Lines invented for the test; one holds a carriage return."""
    from granary.operators.tables import create_table
    from granary.plans import videos
    from granary.session import scratch_database, work_dir

    line = "\t".join(["abcdefghijk", "up\rloader", "1", "Music", "2", "3", "4.0", "5", "6"])
    raw = spark.createDataFrame([("2008-02-05", line), ("2008-02-06", line)], "crawl_day string, line string")
    table = f"{scratch_database(spark, 'days')[0]}.crawl"
    columns = [("video_id", "STRING"), ("uploader", "STRING"), ("views", "BIGINT"), ("categories", "ARRAY<STRING>"), ("related_ids", "ARRAY<STRING>"), ("crawl_day", "STRING")]
    create_table(spark, table, [(n, t, None) for n, t in columns], partition_by=["crawl_day"])
    videos.load_crawl_days(raw, table)
    videos.load_crawl_days(raw.limit(0), table, ["2008-02-06"])
    assert [r["crawl_day"] for r in spark.table(table).collect()] == ["2008-02-05"]
    folder = work_dir(spark, "text")
    videos.clean_crawl_to_text(raw, folder)
    assert [r["line"].count("\t") for r in videos.read_cleaned_text(spark, folder).collect()] == [8, 8]
