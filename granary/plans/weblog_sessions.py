"""The web log as a typed table, and what its sessions do: visits, orders and where they come from.

A row's time is its ``track_time`` as written, without time zone. Rows without a valid one
count only where a job says so. Sessions are skewed, so every job first reduces their rows
with aggregates that combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.dates import iso_day_prefix, parse_wall_time
from granary.operators.components import connected_components
from granary.operators.tables import create_table, replace_partitions
from granary.plans.registry import query
from granary.plans.weblog import load_web_log
from granary.session import scratch_database, stored
from granary.sources.tables import WEB_LOG_COLUMNS

#: A visit ends after so many minutes without a page; the half-hours that visits are built of rest on it.
SILENCE_MINUTES = 30


def url_path(url: Column) -> Column:
    """What follows the host, up to a query string or fragment."""
    return F.regexp_extract(url, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


# --------------------------------------------------------------------------- typed load with quarantine

CLEAN_COLUMNS = [
    ("visit_time", "timestamp_ntz"),
    ("url", "string"),
    ("session_id", "string"),
    ("referer", "string"),
    ("ip", "string"),
    ("end_user_id", "bigint"),
    ("city_id", "bigint"),
]


def create_log_tables(spark: SparkSession, clean: str, quarantine: str) -> None:
    """The typed table and that of unreadable rows, both partitioned by the load that brought a row."""
    create_table(spark, clean, [(name, typ, None) for name, typ in [*CLEAN_COLUMNS, ("load", "string")]], partition_by=["load"])
    raw = [(name, "string", None) for name in [*WEB_LOG_COLUMNS, "reason", "load"]]
    create_table(spark, quarantine, raw, partition_by=["load"])


def _faults() -> Column:
    """The columns of a row that can't be read, comma-separated; empty for a clean row."""
    number = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0*[1-9]?[0-9])"
    well_formed = {
        "track_time": parse_wall_time(F.col("track_time")).isNotNull(),
        "ip": F.col("ip").isNull() | F.col("ip").rlike(rf"\A{number}(\.{number}){{3}}\z"),
    }
    for name in ("end_user_id", "city_id"):
        whole = F.col(name).rlike(r"\A[0-9]+\z") & F.col(name).try_cast("bigint").isNotNull()
        well_formed[name] = F.col(name).isNull() | whole
    return F.concat_ws(",", *(F.when(~ok, F.lit(name)) for name, ok in well_formed.items()))


def load_clean_log(log: DataFrame, clean: str, quarantine: str, load: str) -> dict[str, int]:
    """Add a log to both tables as the load ``load``; return its clean, quarantined and repeated rows.

    Equal rows count once. Both tables hold a load in a partition of its own, which a further
    run of the same load replaces, so one that was stopped is mended by running it again.
    """
    rows = log.groupBy(*WEB_LOG_COLUMNS).agg(F.count("*").alias("copies")).withColumn("reason", _faults()).withColumn("load", F.lit(load))
    rows = stored(rows, "judged_log")
    good = rows.where("reason = ''")
    referer = F.when(~F.col("referer").isin("", "-"), F.col("referer"))
    typed = {"visit_time": parse_wall_time(F.col("track_time")), "referer": referer, "end_user_id": F.col("end_user_id").try_cast("bigint"), "city_id": F.col("city_id").try_cast("bigint")}
    replace_partitions(good.select(*(typed.get(name, F.col(name)).alias(name) for name, _ in CLEAN_COLUMNS), "load"), clean, [load])
    replace_partitions(rows.where("reason <> ''").select(*WEB_LOG_COLUMNS, "reason", "load"), quarantine, [load])
    counts = rows.agg(F.count_if(F.col("reason") == ""), F.count_if(F.col("reason") != ""), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()
    return dict(zip(("clean", "quarantined", "repeated"), counts, strict=True))


@query
def weblog_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web log typed and without repeated rows; what can't be read is kept apart with the reason."""
    db, _ = scratch_database(spark, "weblog_clean")
    clean, quarantine = f"{db}.visits", f"{db}.unreadable"
    create_log_tables(spark, clean, quarantine)
    load_clean_log(load_web_log(spark, data_dir), clean, quarantine, "web_log")
    return spark.table(clean).drop("load")


# --------------------------------------------------------------------------- visits


def half_hours(log: DataFrame) -> DataFrame:
    """Per session and half-hour of the clock with a page: its first and last time and its pages.

    Pages of one half-hour belong to one visit, so nothing else is needed of them, in
    whatever order or parts they come.
    """
    times = log.select("session_id", parse_wall_time(F.col("track_time")).alias("at")).where("at is not null")
    return times.groupBy("session_id", *_half_hour("at")).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n_pages"))


def _half_hour(time: str) -> list[Column]:
    return [F.to_date(time).alias("day"), F.hour(time).alias("hour"), (F.minute(time) >= SILENCE_MINUTES).alias("later_half")]


def visits(parts: DataFrame) -> DataFrame:
    """Each session's visits, joined from the half-hours of one or many reads of the log.

    A window sees a session's half-hours, not its rows.
    """
    whole = parts.groupBy("session_id", "day", "hour", "later_half").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_pages").alias("n_pages"))
    in_order = Window.partitionBy("session_id").orderBy("first")
    silent = F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL {SILENCE_MINUTES} MINUTES")
    numbered = whole.withColumn("begins", F.coalesce(silent, F.lit(True)).cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    joined = numbered.groupBy("session_id", "visit").agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("n_pages").alias("n_pages"))
    return joined.drop("visit")


WEBLOG_TIMES_SQL = r"""
timed AS (
  SELECT *, CASE WHEN regexp_full_match(track_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(track_time, '%Y-%m-%d %H:%M:%S')
                 WHEN regexp_full_match(track_time, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(track_time, '%Y/%m/%d %H:%M:%S') END AS seen,
         regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1) AS path
  FROM web_log)"""

WEBLOG_VISITS_SQL = f"""
WITH {WEBLOG_TIMES_SQL}
, cut AS (
  SELECT session_id, seen, coalesce(seen > lag(seen) OVER (PARTITION BY session_id ORDER BY seen) + INTERVAL 30 MINUTE, true) AS begins
  FROM timed WHERE seen IS NOT NULL)
, numbered AS (
  SELECT session_id, seen, sum(begins::INT) OVER (PARTITION BY session_id ORDER BY seen ROWS UNBOUNDED PRECEDING) AS visit FROM cut)
SELECT session_id, min(seen) AS visit_start, max(seen) AS visit_end, count(*) AS n_pages FROM numbered GROUP BY session_id, visit"""

WEBLOG_CLEAN_LOAD_SQL = f"""
WITH {WEBLOG_TIMES_SQL}
, rows AS (SELECT DISTINCT {', '.join(WEB_LOG_COLUMNS)}, seen FROM timed)
SELECT seen AS visit_time, url, session_id, CASE WHEN referer NOT IN ('', '-') THEN referer END AS referer, ip,
       CAST(end_user_id AS BIGINT) AS end_user_id, CAST(city_id AS BIGINT) AS city_id
FROM rows
WHERE seen IS NOT NULL
  AND (ip IS NULL OR (regexp_full_match(ip, '[0-9]+([.][0-9]+){{3}}') AND list_max(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS INT))) <= 255))
  AND (end_user_id IS NULL OR (regexp_full_match(end_user_id, '[0-9]+') AND TRY_CAST(end_user_id AS BIGINT) IS NOT NULL))
  AND (city_id IS NULL OR (regexp_full_match(city_id, '[0-9]+') AND TRY_CAST(city_id AS BIGINT) IS NOT NULL))"""


# --------------------------------------------------------------------------- from product page to order


def first_after(rows: DataFrame, earlier: DataFrame, name: str) -> DataFrame:
    """``earlier`` with the first time (``name``) in ``rows`` at or after each session's ``at``; NULL without one."""
    later = rows.select("session_id", F.col("at").alias("then")).distinct()
    found = later.join(earlier.select("session_id", "at"), "session_id").where("then >= at").groupBy("session_id").agg(F.min("then").alias(name))
    return earlier.join(found, "session_id", "left")


@query
def weblog_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of their first product page, how many sessions went on to the cart and then ordered.

    Each step keeps one time per session: its first page of the kind at or after the last step's.
    """
    log = load_web_log(spark, data_dir)
    pages = log.select("session_id", parse_wall_time(F.col("track_time")).alias("at"), url_path(F.col("url")).alias("path")).where("at is not null")
    viewed = pages.where(F.startswith("path", F.lit("/product/"))).groupBy("session_id").agg(F.min("at").alias("at"))
    reached = first_after(pages.where("path = '/cart'"), viewed, "cart")
    cart = reached.where("cart is not null").select("session_id", F.col("cart").alias("at"))
    ordered = first_after(pages.where("path = '/order/confirm'"), cart, "ordered").select("session_id", "ordered")
    steps = reached.join(ordered, "session_id", "left")
    return steps.groupBy(F.to_date("at").alias("day")).agg(
        F.count("*").alias("n_product"), F.count("cart").alias("n_cart"), F.count("ordered").alias("n_order")
    )


WEBLOG_ORDER_FUNNEL_SQL = f"""
WITH {WEBLOG_TIMES_SQL}
, product AS (SELECT session_id, min(seen) AS seen FROM timed WHERE path LIKE '/product/%' GROUP BY 1 HAVING min(seen) IS NOT NULL)
, cart AS (SELECT p.session_id, min(t.seen) AS seen FROM product p JOIN timed t USING (session_id) WHERE t.path = '/cart' AND t.seen >= p.seen GROUP BY 1)
, placed AS (SELECT c.session_id, min(t.seen) AS seen FROM cart c JOIN timed t USING (session_id) WHERE t.path = '/order/confirm' AND t.seen >= c.seen GROUP BY 1)
SELECT CAST(p.seen AS DATE) AS day, count(*) AS n_product, count(c.seen) AS n_cart, count(o.seen) AS n_order
FROM product p LEFT JOIN cart c USING (session_id) LEFT JOIN placed o USING (session_id) GROUP BY 1"""


# --------------------------------------------------------------------------- visitors per city


@query
def weblog_city_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day, the distinct signed-in visitors and the sessions in which nobody signed in.

    Rows without a city or a valid day are groups of their own. A city's sessions and
    visitors are first made distinct over all tasks, and only then counted.
    """
    log = load_web_log(spark, data_dir).select("city_id", iso_day_prefix(F.col("track_time")).alias("day"), "session_id", "end_user_id")
    group = ["city_id", "day"]
    users = log.groupBy(*group, "end_user_id").agg(F.lit(0).alias("anonymous")).withColumn("user", F.col("end_user_id").isNotNull().cast("int"))
    sessions = log.groupBy(*group, "session_id").agg(F.count("end_user_id").alias("signed_in"))
    counted = users.select(*group, "user", "anonymous").unionByName(sessions.select(*group, F.lit(0).alias("user"), (F.col("signed_in") == 0).cast("int").alias("anonymous")))
    return counted.groupBy(*group).agg(F.sum("user").alias("n_visitors"), F.sum("anonymous").alias("n_anonymous_sessions"))


WEBLOG_CITY_DAILY_VISITORS_SQL = r"""
WITH log AS (
  SELECT city_id, session_id, end_user_id,
         CASE WHEN regexp_full_match(substr(track_time, 1, 10), '\d{4}-\d{2}-\d{2}') AND try_strptime(substr(track_time, 1, 10), '%Y-%m-%d') IS NOT NULL
              THEN substr(track_time, 1, 10) END AS day
  FROM web_log)
, sessions AS (SELECT city_id, day, session_id, count(end_user_id) AS signed_in FROM log GROUP BY ALL)
, users AS (SELECT city_id, day, count(DISTINCT end_user_id) AS n FROM log GROUP BY ALL)
SELECT s.city_id, s.day, any_value(u.n) AS n_visitors, count(*) FILTER (WHERE signed_in = 0) AS n_anonymous_sessions
FROM sessions s JOIN users u ON u.city_id IS NOT DISTINCT FROM s.city_id AND u.day IS NOT DISTINCT FROM s.day GROUP BY s.city_id, s.day"""


# --------------------------------------------------------------------------- where orders come from


def url_host(url: Column) -> Column:
    """The host of an http address in lower case; NULL for others and where it is empty."""
    host = F.lower(F.regexp_extract(url, r"\Ahttps?://([^/?#]*)", 1))
    return F.when(host != "", host)


@query
def weblog_order_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every confirmed order with the outside site that last brought its session to the shop.

    Arrivals and orders are first reduced to one row per session and second, so that a
    session's window grows with its time span, not with its rows.
    """
    log = load_web_log(spark, data_dir)
    pages = log.select("session_id", parse_wall_time(F.col("track_time")).alias("at"), url_path(F.col("url")).alias("path"), url_host(F.col("url")).alias("host"), url_host(F.col("referer")).alias("source"))
    outside = F.when(~F.col("source").eqNullSafe(F.col("host")), F.col("source"))
    seconds = pages.where("at is not null").groupBy("session_id", "at").agg(F.min(outside).alias("source"), F.bool_or(F.col("path") == "/order/confirm").alias("ordered"))
    arrival = F.when(F.col("source").isNotNull(), F.struct("source", F.col("at").alias("time")))
    latest = F.last(arrival, ignorenulls=True).over(Window.partitionBy("session_id").orderBy("at"))
    found = seconds.where("ordered or source is not null").withColumn("latest", latest).where("ordered")
    return found.select("session_id", F.col("at").alias("order_time"), F.col("latest.source").alias("source"), F.col("latest.time").alias("source_time"))


WEBLOG_ORDER_SOURCES_SQL = f"""
WITH {WEBLOG_TIMES_SQL}
, hosts AS (
  SELECT *, lower(nullif(regexp_extract(url, '^https?://([^/?#]*)', 1), '')) AS host,
         lower(nullif(regexp_extract(referer, '^https?://([^/?#]*)', 1), '')) AS source
  FROM timed WHERE seen IS NOT NULL)
, arrivals AS (SELECT session_id, seen, min(source) AS source FROM hosts WHERE source IS NOT NULL AND source IS DISTINCT FROM host GROUP BY ALL)
, orders AS (SELECT DISTINCT session_id, seen AS order_time FROM hosts WHERE path = '/order/confirm')
SELECT o.session_id, o.order_time, a.source, a.seen AS source_time
FROM orders o ASOF LEFT JOIN arrivals a ON a.session_id = o.session_id AND o.order_time >= a.seen"""


# --------------------------------------------------------------------------- who is behind the sessions


@query
def weblog_visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session the person behind it: sessions and visitor numbers that meet, directly or through others."""
    return visitor_identities(load_web_log(spark, data_dir))


def visitor_identities(log: DataFrame) -> DataFrame:
    """The persons of any log with ``session_id`` and ``end_user_id``, both text; rows without a session don't count.

    A session links its visitor numbers to the least of them, so the graph holds visitor
    numbers only, and a session of many brings one link for each.
    """
    pairs = stored(log.where("session_id is not null").select("session_id", "end_user_id").distinct(), "visitor_pairs")
    sessions = pairs.groupBy("session_id").agg(F.min("end_user_id").alias("least"))
    users = pairs.where("end_user_id is not null")
    links = users.withColumn("key", F.reverse("session_id")).join(sessions.select(F.reverse("session_id").alias("key"), "least"), "key")
    found = connected_components(links, "end_user_id", "least").withColumnRenamed("id", "end_user_id")
    known = stored(users.select("end_user_id").distinct().join(found, "end_user_id", "left").select("end_user_id", F.coalesce("component", "end_user_id").alias("person_id")), "persons")
    placed = stored(sessions.withColumnRenamed("least", "end_user_id").join(known, "end_user_id", "left").select("session_id", "person_id"), "session_persons")
    n_users = known.groupBy("person_id").agg(F.count("*").alias("n_users"))
    n_sessions = placed.where("person_id is not null").groupBy("person_id").agg(F.count("*").alias("n_sessions"))
    counted = placed.join(n_sessions.join(n_users, "person_id"), "person_id", "left")
    return counted.select("session_id", "person_id", F.coalesce("n_sessions", F.lit(1)).alias("n_sessions"), F.coalesce("n_users", F.lit(0)).alias("n_users"))


WEBLOG_VISITOR_IDENTITIES_SQL = """
WITH RECURSIVE pairs AS (SELECT DISTINCT session_id, end_user_id FROM web_log)
, meeting AS (SELECT DISTINCT a.session_id AS one, b.session_id AS other FROM pairs a JOIN pairs b USING (end_user_id))
, reached AS (
  SELECT DISTINCT session_id AS session_id, session_id AS other FROM pairs
  UNION
  SELECT r.session_id, m.other FROM reached r JOIN meeting m ON m.one = r.other)
SELECT r.session_id, min(p.end_user_id) AS person_id, count(DISTINCT r.other) AS n_sessions, count(DISTINCT p.end_user_id) AS n_users
FROM reached r JOIN pairs p ON p.session_id = r.other GROUP BY r.session_id"""
