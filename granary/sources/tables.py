"""Reading the warehouse's input tables, one Parquet dataset per table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Columns of the input tables, as stored. Reads name them explicitly so that a
# query reads only what it uses and a missing column fails early.
EMPLOYEE_COLUMNS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]
SEARCH_COLUMNS = ["id", "time2", "uid", "keyword", "url_rank", "click_num", "click_url"]
WEB_LOG_COLUMNS = ["track_time", "url", "session_id", "referer", "ip", "end_user_id", "city_id"]


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
