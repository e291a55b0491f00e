"""Physical-plan checks: filters and partitions reach the scan, joins take the intended strategy."""

from __future__ import annotations

from granary.operators import cleaning
from granary.plans import purchases, search, videos, weblog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaner_is_one_narrow_stage(spark, small_dir):
    assert "Exchange" not in _plan(cleaning.clean_lines(videos.raw_crawl(spark, small_dir)))


def test_related_lookup_broadcasts_only_the_top_ids(spark, small_dir):
    plan = _plan(videos.video_related_category_rank(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject(limit=50" in plan


def test_top_per_group_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(videos.video_top_per_category(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_broadcast_join_does_not_shuffle_the_log(spark, small_dir):
    for small_first in (False, True):
        plan = _plan(search.search_join_broadcast(spark, small_dir, small_first=small_first))
        assert "BroadcastHashJoin" in plan
        assert "BroadcastExchange" in plan and "search_log_small" in plan.split("BroadcastExchange")[1]
        # Only the small table's ids are shuffled, to count them: each shuffle reads that table.
        for below in plan.split("Exchange hashpartitioning")[1:]:
            assert "search_log_small" in below.split("FileScan")[1]


def test_shuffle_join_shuffles_both_sides_in_either_order(spark, small_dir):
    for small_first in (False, True):
        plan = _plan(search.search_join_shuffle(spark, small_dir, small_first=small_first))
        assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2


def test_null_keys_stay_out_of_the_full_join_shuffle(spark, small_dir):
    plan = _plan(search.search_null_spread_join(spark, small_dir))
    assert "FullOuter" in plan and "Union" in plan
    assert "isnotnull(id" in plan and "isnull(id" in plan


def test_pruned_scan_reads_one_partition(spark, small_dir):
    plan = _plan(weblog.weblog_pruned_scan(spark, small_dir))
    assert "PartitionFilters: [isnotnull(day" in plan and "= 2013-09-18" in plan


def test_bounded_totals_are_broadcast(spark, small_dir):
    plan = _plan(purchases.purchase_totals(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert plan.count("FileScan parquet") <= 3


def test_ingest_is_one_narrow_stage(spark, small_dir):
    observed, _ = cleaning.observe_quality(videos.raw_crawl(spark, small_dir), "ingest_plan")
    plan = _plan(cleaning.parse_videos(observed))
    assert "Exchange" not in plan and "CollectMetrics" in plan
