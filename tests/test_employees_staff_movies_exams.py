"""Employee, staff, movie and exam queries checked against SQL on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.operators.ranking import rank_within
from granary.plans import employees as E
from granary.plans import exams as X
from granary.plans import movies as M
from granary.plans import staff as ST
from tests.oracle import assert_matches_sql

SQL_CASES = [
    (E.employee_filter_compare, E.EMPLOYEE_FILTER_COMPARE_SQL),
    (E.employee_filter_null_in, E.EMPLOYEE_FILTER_NULL_IN_SQL),
    (E.employee_filter_pattern, E.EMPLOYEE_FILTER_PATTERN_SQL),
    (E.employee_department_join, E.EMPLOYEE_DEPARTMENT_JOIN_SQL),
    (E.employee_department_location, E.EMPLOYEE_DEPARTMENT_LOCATION_SQL),
    (E.employee_department_outer, E.EMPLOYEE_DEPARTMENT_OUTER_SQL),
    (E.employee_salary_by_department, E.EMPLOYEE_SALARY_BY_DEPARTMENT_SQL),
    (E.employee_counts, E.EMPLOYEE_COUNTS_SQL),
    (E.employee_sort_salary, E.EMPLOYEE_SORT_SALARY_SQL),
    (E.employee_top_salary, E.EMPLOYEE_TOP_SALARY_SQL),
    (E.employee_pay_defaults, E.EMPLOYEE_PAY_DEFAULTS_SQL),
    (E.employee_hiredate_parts, E.EMPLOYEE_HIREDATE_PARTS_SQL),
    (ST.staff_sex_crosstab, ST.STAFF_SEX_CROSSTAB_SQL),
    (ST.staff_fold_traits, ST.STAFF_FOLD_TRAITS_SQL),
    (ST.staff_distinct_traits, ST.STAFF_DISTINCT_TRAITS_SQL),
    (M.movie_genre_explode, M.MOVIE_GENRE_EXPLODE_SQL),
    (M.movie_genre_regroup, M.MOVIE_GENRE_REGROUP_SQL),
    (M.movie_user_generator, M.MOVIE_USER_GENERATOR_SQL),
    (X.exam_score_map_explode, X.EXAM_SCORE_MAP_EXPLODE_SQL),
    (X.exam_score_ranks, X.EXAM_SCORE_RANKS_SQL),
    (X.exam_top_per_subject, X.EXAM_TOP_PER_SUBJECT_SQL),
    (X.exam_user_aggregate, X.EXAM_USER_AGGREGATE_SQL),
]
IDS = [q.__name__ for q, _ in SQL_CASES]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=IDS)
def test_matches_sql_mid_scale(spark, mid_dir, query, sql):
    assert_matches_sql(query(spark, mid_dir), mid_dir, sql)


def test_filter_modes(spark, odd_dir):
    between = E.employee_filter_compare(spark, odd_dir, mode="between")
    assert between.where(~F.col("sal").between(500, 1000)).count() == 0
    regex = E.employee_filter_pattern(spark, odd_dir, mode="regex")
    assert regex.where(~F.col("ename").rlike("QUIN|WEX")).count() == 0
    with pytest.raises(ValueError):
        E.employee_filter_pattern(spark, odd_dir, mode="glob")


def test_left_outer_mode_drops_department_only_rows(spark, odd_dir):
    left = E.employee_department_outer(spark, odd_dir, how="left")
    assert left.where(F.col("empno").isNull()).count() == 0
    assert left.count() == E.load_employees(spark, odd_dir).count()


def test_top_k_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("s", 9), ("s", 8), ("s", 8), ("s", 7)], "g string, score int")
    got = sorted(r.rank for r in rank_within(df, ["g"], [F.col("score").desc()], k=2).collect())
    assert got == [1, 2, 2]


def test_regroup_law_holds_for_empty_and_trailing_items(spark):
    # Made-up genre lists exercising empty items and trailing separators.
    movies = spark.createDataFrame(
        [("a", "x,,y,"), ("b", ""), ("c", None), ("d", "p, q,p")], "movie string, genres string"
    )
    from granary.operators.reshape import explode_with_position, regroup_in_order

    exploded = explode_with_position(movies, ["movie"], F.split("genres", ",", -1), "pos", "genre")
    back = {r.movie: r.g for r in regroup_in_order(exploded, ["movie"], "pos", "genre", ",", "g").collect()}
    assert back == {"a": "x,,y,", "b": "", "d": "p, q,p"}
