"""Histories, graphs, hierarchies and sessions against plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.operators import tables
from granary.operators.hierarchy import follow_to_top
from granary.plans import employee_tables, employees, purchases, search_sessions, video_graph, video_history, videos, weblog, weblog_sessions
from granary.session import path_exists, scratch_database, session_conf
from granary.streaming.visit_stream import read_visits, run_visit_stream, visit_writer
from tests.oracle import assert_matches_sql


WITH_SQL = [
    (video_history.video_change_history, video_history.VIDEO_CHANGE_HISTORY_SQL),
    (video_graph.video_recommendations, video_graph.VIDEO_RECOMMENDATIONS_SQL),
    (search_sessions.search_related_keywords, search_sessions.SEARCH_RELATED_KEYWORDS_SQL),
    (search_sessions.search_robot_sessions, search_sessions.SEARCH_ROBOT_SESSIONS_SQL),
    (employees.employee_reporting_lines, employees.EMPLOYEE_REPORTING_LINES_SQL),
    (employees.employee_anniversaries, employees.EMPLOYEE_ANNIVERSARIES_SQL),
    (employee_tables.employee_column_comments, employee_tables.EMPLOYEE_COLUMN_COMMENTS_SQL),
    (weblog_sessions.weblog_clean_load, weblog_sessions.WEBLOG_CLEAN_LOAD_SQL),
    (weblog_sessions.weblog_order_funnel, weblog_sessions.WEBLOG_ORDER_FUNNEL_SQL),
    (weblog_sessions.weblog_order_sources, weblog_sessions.WEBLOG_ORDER_SOURCES_SQL),
    (weblog_sessions.weblog_visitor_identities, weblog_sessions.WEBLOG_VISITOR_IDENTITIES_SQL),
    (weblog_sessions.weblog_city_daily_visitors, weblog_sessions.WEBLOG_CITY_DAILY_VISITORS_SQL),
    (purchases.purchase_cohort_retention, purchases.PURCHASE_COHORT_RETENTION_SQL),
    (purchases.purchase_buyer_scores, purchases.PURCHASE_BUYER_SCORES_SQL),
    (videos.video_text_table, videos.VIDEO_INGEST_SQL),
    (videos.video_category_reports, videos.VIDEO_CATEGORY_REPORTS_SQL),
    (videos.video_uploader_category_mix, videos.VIDEO_UPLOADER_CATEGORY_MIX_SQL),
]


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[query.__name__ for query, _ in WITH_SQL])
def test_query_matches_sql(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_anniversaries_of_leap_days(spark, tmp_path):
    # Made-up hires: one on a leap day, one today, one in the future.
    hired = [(1, "1984-2-29"), (2, "2020-12-17"), (3, "1981-2-20"), (4, "2021-3-1"), (5, None)]
    frame = spark.createDataFrame(hired, "empno bigint, hiredate string")
    others = {"ename": "string", "job": "string", "mgr": "bigint", "sal": "double", "comm": "double", "deptno": "bigint"}
    frame.withColumns({name: F.lit(None).cast(typ) for name, typ in others.items()}).write.parquet(str(tmp_path / "employees.parquet"))

    def found(as_of: str) -> dict:
        return {r.empno: (r.anniversary.isoformat(), r.years) for r in employees.employee_anniversaries(spark, str(tmp_path), as_of).collect()}

    assert found("2020-12-17") == {1: ("2021-02-28", 37), 3: ("2021-02-20", 40)}
    assert found("2023-12-17")[1] == ("2024-02-29", 40) and found("2021-12-17")[2] == ("2021-12-17", 1)


def rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


# --------------------------------------------------------------------------- change history


def history(spark, groups) -> list[tuple]:
    db, _ = scratch_database(spark, "history")
    video_history.create_history(spark, f"{db}.versions")
    for group in groups:
        video_history.load_history(group, f"{db}.versions")
    return rows(video_history.read_history(spark, f"{db}.versions"))


def test_history_is_the_same_however_days_are_loaded(spark, odd_dir):
    raw = videos.raw_crawl(spark, odd_dir)
    days = sorted(r.crawl_day for r in raw.select("crawl_day").distinct().collect())[:8]
    raw = raw.where(F.col("crawl_day").isin(days)).cache()
    day = {d: raw.where(F.col("crawl_day") == d) for d in days}
    at_once = history(spark, [raw])
    assert len(at_once) > 50
    assert history(spark, [*day.values(), day[days[-1]]]) == at_once
    assert history(spark, [raw.where(F.col("crawl_day") < days[3]), raw.where(F.col("crawl_day") >= days[3]), day[days[-1]]]) == at_once


def test_a_corrected_latest_day_replaces_what_it_said(spark):
    # Made-up crawl lines.
    def crawl(*lines):
        return spark.createDataFrame([(d, f"{v}\tu\t1\tMusic\t60\t{n}\t4.5\t1\t1") for d, v, n in lines], "crawl_day string, line string")

    first, wrong, right = crawl(("2008-02-05", "a", 1), ("2008-02-05", "b", 1)), crawl(("2008-02-06", "a", 2), ("2008-02-06", "b", 2)), crawl(("2008-02-06", "b", 1))
    found = history(spark, [first, wrong, right])
    assert [r[:3] for r in found] == [("a", "2008-02-05", None), ("b", "2008-02-05", None)]
    with pytest.raises(ValueError, match="2008-02-06"):
        history(spark, [first, wrong, first])


# --------------------------------------------------------------------------- hierarchies and graphs


def test_long_chains_circles_and_unknown_parents(spark, monkeypatch):
    chain = [(i, i - 1 if i else None) for i in range(1000)]
    circle = [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2000), (2004, 2004)]
    others = [(3000, 9999), *((3001 + i, 3000) for i in range(50)), (4000, 3001)]
    rounds = []
    from granary.operators import hierarchy

    kept = hierarchy.stored
    monkeypatch.setattr(hierarchy, "stored", lambda frame, label: rounds.append(label) or kept(frame, label))
    found = {r.id: tuple(r)[1:] for r in follow_to_top(spark.createDataFrame(chain + circle + others, "id bigint, parent bigint"), "id", "parent").collect()}
    assert all(found[i] == (0, i, 999 - i, int(i < 999)) for i in range(1000))
    assert [found[i] for i in (2000, 2002, 2003, 2004)] == [(None, None, None, 2), (None, None, None, 1), (None, None, None, 0), (None, None, None, 1)]
    assert (found[3000], found[3001], found[4000]) == ((3000, 0, 51, 50), (3000, 1, 1, 1), (3000, 2, 0, 0))
    assert len(rounds) <= 13


def test_influence_with_dead_ends_is_near_the_direct_solution(spark):
    rng, n = random.Random(6), 120
    links = {(a, b) for a in range(0, n, 2) for b in [0, 1, *rng.choices(range(n), k=4)] if a != b} | {(5, 7), (7, 5)}
    frame = spark.createDataFrame([(str(a), str(b)) for a, b in links], "source string, target string")
    found = {int(r.id): r for r in video_graph.influence(spark.createDataFrame([(str(i),) for i in range(n)], "id string"), frame).collect()}
    passed = np.full((n, n), 1 / n)
    for a in {a for a, _ in links}:
        passed[:, a] = 0
        for _, b in (own := [link for link in links if link[0] == a]):
            passed[b, a] = 1 / len(own)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    assert max(abs(found[i].score / exact[i] - 1) for i in range(n)) < 1e-3
    assert all(found[i].links_out == sum(a == i for a, _ in links) and found[i].links_in == sum(b == i for _, b in links) for i in range(n))


def test_links_are_numbered_by_views_and_stay_in_place_between_rounds(spark):
    crawled = [("b", 5, ["a", "c", "a", "b"]), ("b", 7, ["a", "gone"]), ("c", None, None), ("a", 7, ["c", ""]), ("d", 9, ["b"])]
    nodes, links = video_graph.related_links(spark.createDataFrame(crawled, "video_id string, views bigint, related_ids array<string>"))
    assert rows(nodes) == [(0, "d", 9), (1, "a", 7), (2, "b", 7), (3, "c", None)]
    assert links.dtypes == [("source", "int"), ("target", "int")]
    assert rows(links) == [(0, 2), (1, 3), (2, 1), (2, 3)]
    with session_conf(spark, spark_sql_autoBroadcastJoinThreshold="-1"):
        plan = video_graph.influence(nodes, links)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") == 2


def test_lists_of_links_need_no_shuffle_beyond_that_of_the_links(spark):
    # Made-up lines: repeated ones, and some without a name, a number of views or related videos.
    crawled = [("a", 3, ["b", "c", None, "b"]), ("a", 3, ["b", "c", None, "b"]), ("a", None, ["d"]), (None, 9, ["a"]), ("b", None, ["a", None]), ("c", 1, []), ("d", 1, None)]
    with session_conf(spark, spark_sql_autoBroadcastJoinThreshold="-1"):
        _, links = video_graph.related_links(spark.createDataFrame(crawled, "video_id string, views bigint, related_ids array<string>"))
        lists = video_graph.link_lists(links)
        links_plan, lists_plan = (frame._jdf.queryExecution().executedPlan().toString() for frame in (links, lists))
        assert {r.id: sorted(r.targets) for r in lists.collect()} == {1: [2, 3, 4], 4: [1]}
    assert lists_plan.count("Exchange") == links_plan.count("Exchange") == 5


def test_suggestions_keep_the_names_of_sources(spark):
    links = spark.createDataFrame([(0, 1), (1, 2), (1, 3), (3, 0)], "source int, target int")
    names = spark.createDataFrame([(0, "first"), (1, None), (3, "")], "source int, name string")
    found = video_graph.suggestions(links, 5, names)
    assert rows(found) == sorted([(0, 1, 2, 1, "first"), (0, 2, 3, 1, "first"), (1, 1, 0, 1, None), (3, 1, 1, 1, "")], key=str)


def test_suggestions_count_ways_without_shuffling_them(spark):
    rng = random.Random(12)
    pairs = {(a, b) for a in range(40) for b in rng.choices(range(60), k=6) if a != b}
    onward = {a: {b for x, b in pairs if x == a} for a in range(60)}
    expected = []
    for a in range(40):
        ways = Counter(w for v in onward[a] for w in onward[v] if w != a and w not in onward[a])
        best = sorted(ways.items(), key=lambda item: (-item[1], item[0]))[:5]
        expected += [(a, rank, w, n) for rank, (w, n) in enumerate(best, 1)]
    found = video_graph.suggestions(spark.createDataFrame(sorted(pairs), "source int, target int"), 5)
    assert rows(found) == sorted(expected, key=str)
    assert "suggested" not in "".join(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line)


@pytest.mark.parametrize("paired", [0, 5, 1000])
def test_related_sets_with_large_holders(spark, paired):
    rng = random.Random(paired)
    held = {(rng.choice("abcdef"), f"i{int(rng.paretovariate(0.7)) % 25}") for _ in range(90)} | {(f"u{rng.randint(0, 40)}", f"i{rng.randint(0, 24)}") for _ in range(60)}
    holders: dict[str, set] = {}
    for holder, item in held:
        holders.setdefault(item, set()).add(holder)
    expected = []
    for item, own in holders.items():
        others = sorted((-len(own & h) / len(own | h), other) for other, h in holders.items() if other != item and own & h)
        expected += [(item, k, other, len(own & holders[other]), -less) for k, (less, other) in enumerate(others[:4], 1)]
    found = search_sessions.related_sets(spark.createDataFrame(sorted(held), "holder string, item string"), 4, paired)
    assert rows(found.select("item", "rank", "related", "n_both", "similarity")) == sorted(expected, key=str)


# --------------------------------------------------------------------------- web log


LOG = "track_time string, url string, session_id string, referer string, ip string, end_user_id string, city_id string"


def hits(*times: str, session: str = "s", url: str = "http://shop.test/") -> list[tuple]:
    return [(t, url, session, None, None, None, None) for t in times]


def test_a_late_row_joins_two_visits(spark, tmp_path):
    # Made-up log rows in three arrivals.
    source, out, ckpt = (str(tmp_path / p) for p in ("arrivals", "out", "ckpt"))
    arrivals = [
        hits("2013-09-18 10:00:00", "2013-09-18 11:00:01", "2013/09/18 11:00:01", "2013-09-18", "2013-02-30 10:00:00"),
        hits("2013-09-18 23:50:00", "2013-09-19 00:20:00", "2013-09-19 00:50:01"),
        hits("2013-09-18 10:30:00"),
    ]
    seen = []
    for arrival in arrivals:
        spark.createDataFrame(arrival, LOG).write.mode("append").parquet(source)
        run_visit_stream(spark, source, out, ckpt)
        seen.append([(r.visit_start.isoformat()[5:], r.n_pages) for r in read_visits(spark, out).orderBy("visit_start").collect()])
    assert seen[0] == [("09-18T10:00:00", 1), ("09-18T11:00:01", 2)]
    assert seen[1][2:] == [("09-18T23:50:00", 2), ("09-19T00:50:01", 1)]
    assert seen[2][:2] == [("09-18T10:00:00", 2), ("09-18T11:00:01", 2)]  # 30:01 of silence still part them
    spark.createDataFrame(hits("2013-09-18 10:45:00"), LOG).write.mode("append").parquet(source)
    run_visit_stream(spark, source, out, ckpt)
    assert read_visits(spark, out).orderBy("visit_start").first().n_pages == 5


def test_visits_after_a_crash_and_shuffled_batches(spark, odd_dir, tmp_path):
    source, out, ckpt = (str(tmp_path / p) for p in ("arrivals", "out", "ckpt"))
    weblog.load_web_log(spark, odd_dir).repartition(6).write.parquet(source)
    write, calls = visit_writer(out), []

    def crashing(batch, batch_id):
        write(batch, batch_id)
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("made-up crash after the batch's output was written")

    with pytest.raises(Exception):
        run_visit_stream(spark, source, out, ckpt, write_batch=crashing, max_files_per_trigger=1)
    run_visit_stream(spark, source, out, ckpt, max_files_per_trigger=2)
    assert_matches_sql(read_visits(spark, out), odd_dir, weblog_sessions.WEBLOG_VISITS_SQL)


def test_typed_load_is_repeatable_and_keeps_every_row(spark, odd_dir, monkeypatch):
    db, _ = scratch_database(spark, "typed_load")
    clean, bad = f"{db}.clean", f"{db}.bad"
    weblog_sessions.create_log_tables(spark, clean, bad)
    # Made-up rows, each with the columns that can't be read.
    broken = [
        (("2013-09-18 10:00:00", "u", "s", "-", "1.2.3.4", "7", "1"), ""),
        (("2013/09/18 10:00:00", "u", "s", "", "255.255.255.0", None, "9223372036854775807"), ""),
        (("2013-09-18 10:00", "u", "s", None, "256.1.1.1", "-7", "9223372036854775808"), "track_time,ip,end_user_id,city_id"),
        (("2013-09-18 10:00:00\n", "u", "s", None, "1.2.3", "", " 1"), "track_time,ip,end_user_id,city_id"),
    ]
    log = weblog.load_web_log(spark, odd_dir).unionByName(spark.createDataFrame([r for r, _ in broken] * 2, LOG)).cache()
    counts = weblog_sessions.load_clean_log(log, clean, bad, "a")
    before = rows(spark.table(clean)), rows(spark.table(bad))
    assert counts["clean"] + counts["quarantined"] == log.distinct().count() and sum(counts.values()) == log.count()
    assert (len(before[0]), len(before[1])) == (counts["clean"], counts["quarantined"])
    reasons = {tuple(r)[:7]: r.reason for r in spark.table(bad).collect()}
    assert all(reasons.get(row, "") == reason for row, reason in broken)

    def stopped(*_):
        raise RuntimeError("made-up stop between the two writes")

    replace = weblog_sessions.replace_partitions
    monkeypatch.setattr(weblog_sessions, "replace_partitions", lambda df, table, days: replace(df, table, days) if table == clean else stopped())
    with pytest.raises(RuntimeError):
        weblog_sessions.load_clean_log(log, clean, bad, "a")
    monkeypatch.undo()
    assert weblog_sessions.load_clean_log(log, clean, bad, "a") == counts
    assert (rows(spark.table(clean)), rows(spark.table(bad))) == before


def test_emptied_days_are_emptied(spark):
    db, _ = scratch_database(spark, "emptied")
    weblog.create_day_table(spark, f"{db}.log")
    log = spark.createDataFrame(hits("2013-09-18 10:00:00", "2013-09-19 10:00:00", "2013-09-20 10:00:00"), LOG)
    weblog.write_days(log, f"{db}.log")
    weblog.write_days(log.where("track_time not like '2013-09-19%'"), f"{db}.log", ["2013-09-18", "2013-09-19"])
    assert [r.day for r in spark.table(f"{db}.log").orderBy("day").collect()] == ["2013-09-18", "2013-09-20"]


def test_funnel_needs_the_steps_in_order(spark, tmp_path):
    # Made-up sessions: all three steps, an order before the cart, a cart before the product, the same second.
    product, cart, order = "http://shop.test/product/1.html?x=/cart", "https://shop.test/cart#top", "/order/confirm?id=1"
    log = hits("2013-09-18 23:59:00", session="a", url=product) + hits("2013-09-19 00:01:00", session="a", url=cart) + hits("2013-09-20 00:00:00", session="a", url=order)
    log += hits("2013-09-18 10:00:00", session="b", url=product) + hits("2013-09-18 10:02:00", session="b", url=cart) + hits("2013-09-18 10:01:00", session="b", url=order)
    log += hits("2013-09-19 10:00:00", session="c", url=product) + hits("2013-09-19 09:00:00", session="c", url=cart)
    log += [row for url in (product, cart, order) for row in hits("2013-09-19 08:00:00", session="d", url=url)] + hits("2013-09-19 08:00:00", session="e", url="http://shop.test/Product/1")
    spark.createDataFrame(log, LOG).write.parquet(str(tmp_path / "web_log.parquet"))
    found = weblog_sessions.weblog_order_funnel(spark, str(tmp_path))
    assert rows(found) == [(dt.date(2013, 9, 18), 2, 2, 1), (dt.date(2013, 9, 19), 2, 1, 1)]


# --------------------------------------------------------------------------- text table and scores


def test_text_with_carriage_returns_is_queried_in_place(spark, tmp_path):
    # Made-up crawl lines with characters that text readers like to alter.
    lines = ["v\r\tu \"q\" \\\t1\tA & B&\t2\tn/a\t4.5\t6\t7\tr1\t\tr3", "w\tu\t1\t\t2\t3\t4\t5\t6\t\t"]
    spark.createDataFrame([("2008-02-05", line) for line in lines], "crawl_day string, line string").write.parquet(str(tmp_path / "video_crawl.parquet"))
    table = videos.video_text_table(spark, str(tmp_path))
    first, second = table.orderBy("video_id").collect()
    assert (first.video_id, first.uploader, first.categories, first.views, first.related_ids) == ("v\r", 'u "q" \\', ["A", "B", ""], None, ["r1", "", "r3"])
    assert (second.categories, second.related_ids) == ([""], None)
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file:"))
    db, _ = scratch_database(spark, "text_again")
    videos.declare_video_text(spark, f"{db}.again", folder)
    spark.sql(f"DROP VIEW {db}.again")
    spark.sql(f"DROP TABLE {db}.again_lines")
    assert path_exists(spark, folder) and table.count() == 2


def test_a_line_feed_in_a_line_stops_the_text_write(spark, tmp_path):
    raw = spark.createDataFrame([("2008-02-05", "v\tu\t1\tA\t2\t3\t4\t5\t6\n7")], "crawl_day string, line string")
    with pytest.raises(Exception, match="line feed"):
        videos.clean_crawl_to_text(raw, str(tmp_path / "out"))


def test_scores_share_ties(spark, tmp_path):
    bought = [(f"b{i}", "2017-1-5", cost) for i, cost in enumerate([10, 20, 20, 30, 40])] + [("b9", None, 5)]
    spark.createDataFrame(bought, "buyer string, orderdate string, cost bigint").write.parquet(str(tmp_path / "purchases.parquet"))
    found = {r.buyer: r for r in purchases.purchase_buyer_scores(spark, str(tmp_path)).collect()}
    assert [found[f"b{i}"].monetary for i in range(5)] == [1, 2, 2, 4, 5] and {r.recency for r in found.values()} == {1}


# --------------------------------------------------------------------------- stored tables


def test_files_of_a_bucket_follow_each_other_in_time(spark):
    db, _ = scratch_database(spark, "bucket_order")
    # Made up: one id holds half the rows, and one row is repeated many times.
    log = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 97).alias("id"), (F.col("id") * 7919 % 10_007).alias("t"))
    log = log.unionByName(spark.range(5000).select(F.lit(5).cast("bigint").alias("id"), F.lit(3).cast("bigint").alias("t")))
    tables.write_bucketed(log, f"{db}.b", 4, "id", ["t"], write_tasks=12)
    stored = spark.table(f"{db}.b").select("*", F.input_file_name().alias("file"))
    files = stored.groupBy("file").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.countDistinct(F.pmod(F.hash("id"), F.lit(4))).alias("n"), F.first(F.pmod(F.hash("id"), F.lit(4))).alias("bucket"))
    listed = sorted((r.bucket, r["first"], r["last"]) for r in files.collect() if r.n == 1)
    assert 12 <= len(listed) == files.count() <= 16 and stored.count() == 25_000
    assert all(a[2] <= b[1] for a, b in zip(listed, listed[1:], strict=False) if a[0] == b[0])


def test_rewrites_keep_buckets_and_codec(spark):
    db, _ = scratch_database(spark, "rewritten")
    spark.range(100).select("id", F.col("id").cast("string").alias("name")).write.format("orc").option("compression", "zlib").bucketBy(3, "id").sortBy("name").saveAsTable(f"{db}.t")
    tables.change_column(spark, f"{db}.t", "id", "number", "bigint")
    info = tables.table_info(spark, f"{db}.t")
    assert (info["Num Buckets"], info["Bucket Columns"], info["Sort Columns"]) == ("3", "[`number`]", "[`name`]")
    assert all(".zlib." in file for file in spark.table(f"{db}.t").inputFiles()) and spark.table(f"{db}.t").count() == 100


# --------------------------------------------------------------------------- robots and order sources


def test_robots_are_kept_out_of_the_log(spark):
    # Made-up clicks: two sessions, one of them a burst, with a repeated row each.
    clicks = [("a", t) for t in (0, 30, 59, 60, 60)] + [("b", 100 + t // 4) for t in range(12)]
    log = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(clicks)], "id bigint, uid string, time2 bigint")
    log = log.unionByName(log.where("id in (0, 7)"))
    sessions = search_sessions.click_bursts(log, 10)
    assert rows(sessions) == [("a", 5, 4, 30, False), ("b", 12, 12, 100, True)]
    db, _ = scratch_database(spark, "people")
    search_sessions.write_without_robots(log, sessions, f"{db}.log")
    assert rows(spark.table(f"{db}.log")) == rows(log.where("uid = 'a'"))


def test_orders_are_credited_to_the_latest_outside_site(spark, tmp_path):
    # Made-up visits of one session.
    shop = "http://Shop.test/order/confirm"
    log = [("10:00:00", shop, "-"), ("10:01:00", "http://shop.test/", "https://b.test/x"), ("10:01:00", "http://shop.test/", "https://A.test"), ("10:02:00", shop, "http://shop.test/cart"), ("10:03:00", shop, "http://c.test/")]
    spark.createDataFrame([(f"2013-09-18 {t}", url, "s", referer, None, None, None) for t, url, referer in log] * 2, LOG).write.parquet(str(tmp_path / "web_log.parquet"))
    found = weblog_sessions.weblog_order_sources(spark, str(tmp_path)).orderBy("order_time").collect()
    assert [(r.order_time.minute, r.source, r.source_time and r.source_time.minute) for r in found] == [(0, None, None), (2, "a.test", 1), (3, "c.test", 3)]


def test_persons_across_sessions(spark):
    # Made-up visitors: a chain of 300 sessions, one session of many users, and sessions on their own.
    chain = [(f"s{i}", f"u{i + j:03}") for i in range(300) for j in (0, 1)]
    crowd = [("crowd", f"v{i}") for i in range(500)] + [(f"one of {i}", f"v{i}") for i in range(0, 500, 5)]
    alone = [("nobody", None), ("somebody", None), ("somebody", "10"), ("somebody else", "9"), (None, "9"), (None, "10"), ("", "")]
    made = spark.createDataFrame((chain + crowd + alone) * 2, "session_id string, end_user_id string")
    found = {r.session_id: tuple(r)[1:] for r in weblog_sessions.visitor_identities(made).collect()}
    assert len(found) == 300 + 101 + 4
    assert {found[f"s{i}"] for i in range(300)} == {("u000", 300, 301)}
    assert {found[s] for s in found if s.startswith(("crowd", "one of"))} == {("v0", 101, 500)}
    assert [found[s] for s in ("nobody", "somebody", "somebody else", "")] == [(None, 1, 0), ("10", 1, 1), ("9", 1, 1), ("", 1, 1)]
