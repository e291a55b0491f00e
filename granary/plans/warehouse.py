"""Jobs over all tables of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.operators.profiling import profile_tables
from granary.plans.registry import query
from granary.sources.tables import read_table

#: The text columns and the other columns of each table.
TABLE_COLUMNS = {
    "video_crawl": ("crawl_day line", ""),
    "uploader_stats": ("uploader", "n_videos n_friends"),
    "search_log": ("uid keyword click_url", "id time2 url_rank click_num"),
    "search_log_small": ("uid keyword click_url", "id time2 url_rank click_num"),
    "web_log": ("track_time url session_id referer ip end_user_id city_id", ""),
    "employees": ("ename job hiredate", "empno mgr sal comm deptno"),
    "departments": ("dname", "deptno loc"),
    "locations": ("loc_name", "loc"),
    "purchases": ("buyer orderdate", "cost"),
    "exam_scores": ("student subject", "score"),
    "staff_profiles": ("name dept_id sex constellation blood_type", ""),
    "movie_genres": ("movie genres", ""),
}

#: Columns whose values should be found in another column.
REFERENCES = {
    ("employees", "mgr"): ("employees", "empno"),
    ("employees", "deptno"): ("departments", "deptno"),
    ("departments", "loc"): ("locations", "loc"),
}


@query
def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of the warehouse, column by column: missing and repeated values, stray spaces, lost references."""
    tables = {t: read_table(spark, data_dir, t).select(*text.split(), *others.split()) for t, (text, others) in TABLE_COLUMNS.items()}
    return profile_tables(tables, REFERENCES)


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    untrimmed = f"count(*) FILTER (WHERE {column} LIKE ' %' OR {column} LIKE '% ')" if is_text else "NULL"
    parent = REFERENCES.get((table, column))
    orphans = f"count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent[1]} FROM {parent[0]} WHERE {parent[1]} IS NOT NULL))" if parent else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated,
       count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct, {untrimmed} AS n_untrimmed, {orphans} AS n_orphans
FROM {table}"""


WAREHOUSE_QUALITY_REPORT_SQL = "\nUNION ALL".join(
    _profile_sql(table, column, is_text)
    for table, (text, others) in TABLE_COLUMNS.items()
    for is_text, columns in ((True, text), (False, others))
    for column in columns.split()
)
