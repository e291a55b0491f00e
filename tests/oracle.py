"""Compare a Spark result with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    b_got, b_exp = bag(got), bag(expected)
    if b_got != b_exp:
        missing = list((b_exp - b_got).elements())[:5]
        extra = list((b_got - b_exp).elements())[:5]
        raise AssertionError(
            f"rows differ: got {len(got)} expected {len(expected)}; missing {missing}; extra {extra}"
        )
