"""Staff profile queries: cross-tabulation, folded traits and distinct-value sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.reshape import crosstab_counts, distinct_sorted, fold_sorted
from granary.plans.registry import query
from granary.sources.tables import read_table


def load_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_profiles").select("name", "dept_id", "sex", "constellation", "blood_type")


@query
def staff_sex_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, how many rows are exactly '男' (male) and exactly '女' (female)."""
    return crosstab_counts(load_staff(spark, data_dir), ["dept_id"], "sex", {"male": "男", "female": "女"})


@query
def staff_fold_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names grouped by 'constellation,blood_type', joined with '|' in sorted order."""
    staff = load_staff(spark, data_dir).where(F.col("constellation").isNotNull() & F.col("blood_type").isNotNull())
    traits = F.concat_ws(",", "constellation", "blood_type").alias("traits")
    return fold_sorted(staff.select(traits, "name"), ["traits"], "name", "|", "names")


@query
def staff_distinct_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's distinct blood types, sorted."""
    return distinct_sorted(load_staff(spark, data_dir), ["dept_id"], "blood_type", "blood_types")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

STAFF_SEX_CROSSTAB_SQL = """
SELECT dept_id, CAST(count(*) FILTER (WHERE sex = '男') AS BIGINT) AS male,
       CAST(count(*) FILTER (WHERE sex = '女') AS BIGINT) AS female
FROM staff_profiles GROUP BY dept_id"""

STAFF_FOLD_TRAITS_SQL = """
SELECT constellation || ',' || blood_type AS traits, string_agg(name, '|' ORDER BY name) AS names
FROM staff_profiles WHERE constellation IS NOT NULL AND blood_type IS NOT NULL
GROUP BY constellation || ',' || blood_type"""

STAFF_DISTINCT_TRAITS_SQL = """
SELECT dept_id, coalesce(list_sort(list_distinct(list(blood_type))), []) AS blood_types
FROM staff_profiles GROUP BY dept_id"""
