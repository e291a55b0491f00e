"""A registry of the named queries, for the command-line runner.

Each query module marks its named queries with :func:`query`; importing
:mod:`granary.plans.registry` and calling :func:`all_queries` loads them all.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable

_QUERIES: dict[str, Callable] = {}

MODULES = ["videos", "employees", "employee_tables", "staff", "movies", "exams", "purchases", "search", "weblog", "video_history", "video_graph", "search_sessions", "weblog_sessions", "warehouse"]


def query(fn: Callable) -> Callable:
    """Mark ``fn(spark, data_dir, **params) -> DataFrame`` as a named query."""
    _QUERIES[fn.__name__] = fn
    return fn


def all_queries() -> dict[str, Callable]:
    for name in MODULES:
        importlib.import_module(f"granary.plans.{name}")
    return dict(sorted(_QUERIES.items()))
