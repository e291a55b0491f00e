"""Employee, department and location queries: filters, joins, aggregates, sorts.

The department and location tables are small dimension tables. Joins to them
are written plainly: Spark broadcasts a side whose estimated size is under the
broadcast threshold, and adaptive execution re-checks the real size at run
time, so the employee table is never shuffled for a small dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import parse_loose_date, unpadded_parts
from granary.functions.user import drop_sql_function, register_sql_function
from granary.operators.ranking import global_row_number, top_k
from granary.operators.hierarchy import follow_to_top
from granary.plans.registry import query
from granary.session import unique_name
from granary.sources.tables import EMPLOYEE_COLUMNS, read_table


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees").select(*EMPLOYEE_COLUMNS)


def load_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments").select("deptno", "dname", "loc")


def load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "locations").select("loc", "loc_name")


@query
def employee_filter_compare(
    spark: SparkSession, data_dir: str, mode: str = "compare", above: float = 1000, low: float = 500, high: float = 1000
) -> DataFrame:
    """Employees with sal above ``above``, or (mode ``between``) in [low, high]."""
    emp = load_employees(spark, data_dir)
    if mode == "between":
        return emp.where(F.col("sal").between(low, high))
    if mode != "compare":
        raise ValueError(f"mode must be 'compare' or 'between', not {mode!r}")
    return emp.where(F.col("sal") > above)


@query
def employee_filter_null_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """comm IS NULL AND (sal IN (1500, 5000) OR deptno = 30), three-valued logic."""
    emp = load_employees(spark, data_dir)
    cond = F.col("comm").isNull() & (F.col("sal").isin(1500.0, 5000.0) | (F.col("deptno") == 30))
    return emp.where(cond)


@query
def employee_filter_pattern(
    spark: SparkSession, data_dir: str, mode: str = "like", pattern: str | None = None
) -> DataFrame:
    """Names matching a LIKE pattern (default ``KA_%``) or a regex search (default ``QUIN|WEX``)."""
    emp = load_employees(spark, data_dir)
    if mode == "like":
        return emp.where(F.col("ename").like(pattern or "KA_%"))
    if mode == "regex":
        return emp.where(F.col("ename").rlike(pattern or "QUIN|WEX"))
    raise ValueError(f"mode must be 'like' or 'regex', not {mode!r}")


@query
def employee_department_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department name (inner equi-join on deptno)."""
    emp = load_employees(spark, data_dir)
    dept = load_departments(spark, data_dir)
    return emp.join(dept, "deptno").select("empno", "ename", "deptno", "dname")


@query
def employee_department_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with department and location names: a three-way join on two keys."""
    emp = load_employees(spark, data_dir)
    dept = load_departments(spark, data_dir)
    loc = load_locations(spark, data_dir)
    return emp.join(dept, "deptno").join(loc, "loc").select("empno", "ename", "dname", "loc_name")


@query
def employee_department_outer(spark: SparkSession, data_dir: str, how: str = "full") -> DataFrame:
    """Employees and departments with unmatched rows kept (``full`` or ``left``)."""
    if how not in ("full", "left"):
        raise ValueError(f"how must be 'full' or 'left', not {how!r}")
    emp = load_employees(spark, data_dir)
    dept = load_departments(spark, data_dir)
    # The departments are a short, fixed list: sent to every task, so no employee is shuffled.
    found = emp.join(F.broadcast(dept), emp["deptno"] == dept["deptno"], "left").select(emp["empno"], emp["ename"], emp["deptno"], dept["dname"])
    if how == "left":
        return found
    used = emp.select("deptno").distinct()
    empty = dept.join(used, "deptno", "left_anti").select(F.lit(None).cast("bigint").alias("empno"), F.lit(None).cast("string").alias("ename"), "deptno", "dname")
    return found.unionByName(empty)


@query
def employee_salary_by_department(spark: SparkSession, data_dir: str, min_avg: float = 2000) -> DataFrame:
    """Salary statistics per department, keeping groups whose average exceeds ``min_avg``."""
    emp = load_employees(spark, data_dir)
    stats = emp.groupBy("deptno").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("sal").alias("n_sal"),
        F.avg("sal").alias("avg_sal"),
        F.min("sal").alias("min_sal"),
        F.max("sal").alias("max_sal"),
    )
    return stats.where(F.col("avg_sal") > min_avg)


@query
def employee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and the non-NULL counts of comm and mgr."""
    emp = load_employees(spark, data_dir)
    return emp.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("comm").alias("n_comm"), F.count("mgr").alias("n_mgr")
    )


@query
def employee_sort_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order by deptno (NULL first), sal descending (NULL last), empno; with positions.

    The position is a whole-table row number, computed over range partitions
    instead of one task.
    """
    emp = load_employees(spark, data_dir).select("empno", "deptno", "sal")
    order = [F.col("deptno").asc_nulls_first(), F.col("sal").desc_nulls_last(), F.col("empno").asc()]
    return global_row_number(emp, order, out="pos").select("pos", "empno", "deptno", "sal")


@query
def employee_top_salary(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-paid employees (NULL sal last, ties by empno); sal is not returned."""
    emp = load_employees(spark, data_dir).select("empno", "ename", "sal")
    top = top_k(emp, [F.col("sal").desc_nulls_last(), F.col("empno").asc()], k)
    return top.select(F.col("rank").cast("int"), "empno", "ename")


@query
def employee_pay_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission defaulted to the manager id, a raise of 1, and a pay band by job."""
    emp = load_employees(spark, data_dir)
    band = (
        F.when(F.col("job") == "SALESMAN", "sales")
        .when(F.col("job").isin("MANAGER", "PRESIDENT"), "lead")
        .otherwise("staff")
    )
    return emp.select(
        "empno",
        F.coalesce(F.col("comm"), F.col("mgr").cast("double")).alias("comm_or_mgr"),
        (F.col("sal") + 1).alias("sal_plus"),
        band.alias("band"),
    )


@query
def employee_hiredate_parts(spark: SparkSession, data_dir: str, as_of: str = "2020-12-17") -> DataFrame:
    """Parsed hire date with its parts, dates 30 days either side, and tenure in days."""
    as_of = _iso_date(as_of)
    emp = load_employees(spark, data_dir).select("empno", "hiredate")
    hire = parse_loose_date(F.col("hiredate"))
    parsed = emp.select("empno", "hiredate", hire.alias("hire"))
    y, m, d = unpadded_parts(F.col("hire"))
    ok = F.col("hire").isNotNull()
    return parsed.select(
        "empno",
        "hire",
        F.when(ok, F.substring("hiredate", 1, 4)).alias("year4"),
        y.alias("y"),
        m.alias("m"),
        d.alias("d"),
        F.date_add("hire", 30).alias("plus_30"),
        F.date_sub("hire", 30).alias("minus_30"),
        F.datediff(F.to_date(F.lit(as_of)), F.col("hire")).alias("tenure_days"),
    )


@query
def employee_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's top manager and level below them, and the people below each employee.

    Employees whose chain of managers runs into a circle have neither.
    """
    emp = load_employees(spark, data_dir).select("empno", "ename", "mgr")
    lines = follow_to_top(emp, "empno", "mgr").withColumnRenamed("id", "empno")
    return emp.select("empno", "ename").join(lines, "empno").select(
        "empno",
        "ename",
        F.col("top").alias("top_empno"),
        F.col("level").cast("int").alias("level"),
        "n_direct",
        F.col("n_below").alias("n_reports"),
    )


@query
def employee_anniversaries(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 90) -> DataFrame:
    """Employees whose work anniversary falls within ``days`` days from ``as_of`` (default: today).

    A hire on 29 February has its anniversary on the 28th in years without a 29th.
    """
    today = F.current_date() if as_of is None else F.to_date(F.lit(_iso_date(as_of)))
    emp = load_employees(spark, data_dir).select("empno", "ename", today.alias("as_of"), parse_loose_date(F.col("hiredate")).alias("hire"))
    # Whole years are added to the hire date itself, so that a leap day returns in leap years.
    this_year = F.greatest(F.year("as_of") - F.year("hire"), F.lit(1))
    passed = F.add_months("hire", 12 * this_year) < F.col("as_of")
    years = (this_year + passed.cast("int")).cast("int")
    found = emp.withColumn("years", years).withColumn("anniversary", F.add_months("hire", 12 * F.col("years")))
    return found.where(F.datediff("anniversary", "as_of") <= days).select("empno", "ename", "as_of", "hire", "anniversary", "years")


def _iso_date(text: str) -> str:
    try:
        return dt.date.fromisoformat(text).isoformat()
    except ValueError:
        raise ValueError(f"as_of must be a yyyy-MM-dd date, not {text!r}") from None


@query
def udf_scalar_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a lower-casing SQL function, call it from SQL over employees, then drop it.

    The function is inlined into the plan when the query is analysed, so the
    returned DataFrame keeps working after the drop, while new calls fail.
    """
    fn = unique_name("name_lower")
    view = unique_name("employees")
    load_employees(spark, data_dir).createOrReplaceTempView(view)
    register_sql_function(spark, fn, "s STRING", "STRING", "lower(s)")
    try:
        result = spark.sql(f"SELECT empno, ename, {fn}(ename) AS ename_lower FROM {view}")
    finally:
        drop_sql_function(spark, fn)
    return result


# --------------------------------------------------------------------------- reference SQL (DuckDB)

EMPLOYEE_REPORTING_LINES_SQL = """
WITH RECURSIVE e AS (
  SELECT empno, ename, CASE WHEN mgr IN (SELECT empno FROM employees) THEN mgr END AS boss FROM employees
), lines AS (
  SELECT empno, empno AS top_empno, 0 AS level, [empno] AS above FROM e WHERE boss IS NULL
  UNION ALL
  SELECT e.empno, l.top_empno, l.level + 1, list_append(l.above, e.empno) FROM e JOIN lines l ON e.boss = l.empno
), below AS (SELECT unnest(above) AS empno, count(*) - 1 AS n FROM lines GROUP BY 1)
SELECT e.empno, e.ename, l.top_empno, l.level,
       (SELECT count(*) FROM e d WHERE d.boss = e.empno) AS n_direct, b.n AS n_reports
FROM e LEFT JOIN lines l USING (empno) LEFT JOIN below b USING (empno)"""

EMPLOYEE_ANNIVERSARIES_SQL = r"""
WITH e AS (
  SELECT empno, ename, current_date AS as_of, CAST(try_strptime(hiredate, '%Y-%m-%d') AS DATE) AS hire FROM employees
), dated AS (
  SELECT *, unnest(range(1, 400)) AS years FROM e WHERE hire IS NOT NULL
), found AS (
  SELECT empno, ename, as_of, hire, CAST(hire + to_years(CAST(years AS INTEGER)) AS DATE) AS anniversary, years
  FROM dated WHERE hire + to_years(CAST(years AS INTEGER)) >= as_of
  QUALIFY row_number() OVER (PARTITION BY empno ORDER BY years) = 1)
SELECT empno, ename, as_of, hire, anniversary, CAST(years AS INTEGER) AS years FROM found WHERE anniversary - as_of <= 90"""

_EMP = "empno, ename, job, mgr, hiredate, sal, comm, deptno"

EMPLOYEE_FILTER_COMPARE_SQL = f"SELECT {_EMP} FROM employees WHERE sal > 1000"
EMPLOYEE_FILTER_NULL_IN_SQL = (
    f"SELECT {_EMP} FROM employees WHERE comm IS NULL AND (sal IN (1500, 5000) OR deptno = 30)"
)
EMPLOYEE_FILTER_PATTERN_SQL = f"SELECT {_EMP} FROM employees WHERE ename LIKE 'KA_%'"
EMPLOYEE_DEPARTMENT_JOIN_SQL = """
SELECT e.empno, e.ename, e.deptno, d.dname FROM employees e JOIN departments d ON e.deptno = d.deptno"""
EMPLOYEE_DEPARTMENT_LOCATION_SQL = """
SELECT e.empno, e.ename, d.dname, l.loc_name
FROM employees e JOIN departments d ON e.deptno = d.deptno JOIN locations l ON d.loc = l.loc"""
EMPLOYEE_DEPARTMENT_OUTER_SQL = """
SELECT e.empno, e.ename, coalesce(e.deptno, d.deptno) AS deptno, d.dname
FROM employees e FULL JOIN departments d ON e.deptno = d.deptno"""
EMPLOYEE_SALARY_BY_DEPARTMENT_SQL = """
SELECT deptno, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(sal) AS BIGINT) AS n_sal,
       avg(sal) AS avg_sal, min(sal) AS min_sal, max(sal) AS max_sal
FROM employees GROUP BY deptno HAVING avg(sal) > 2000"""
EMPLOYEE_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(comm) AS BIGINT) AS n_comm, CAST(count(mgr) AS BIGINT) AS n_mgr
FROM employees"""
EMPLOYEE_SORT_SALARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY deptno ASC NULLS FIRST, sal DESC NULLS LAST, empno) AS BIGINT) AS pos,
       empno, deptno, sal
FROM employees"""
EMPLOYEE_TOP_SALARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sal DESC NULLS LAST, empno) AS INTEGER) AS rank, empno, ename
FROM employees ORDER BY sal DESC NULLS LAST, empno LIMIT 5"""
EMPLOYEE_PAY_DEFAULTS_SQL = """
SELECT empno, coalesce(comm, CAST(mgr AS DOUBLE)) AS comm_or_mgr, sal + 1 AS sal_plus,
       CASE WHEN job = 'SALESMAN' THEN 'sales' WHEN job IN ('MANAGER', 'PRESIDENT') THEN 'lead' ELSE 'staff' END AS band
FROM employees"""
EMPLOYEE_HIREDATE_PARTS_SQL = r"""
WITH p AS (
  SELECT empno, hiredate,
         CASE WHEN regexp_matches(hiredate, '^\d{4}-\d{1,2}-\d{1,2}$')
              THEN CAST(try_strptime(hiredate, '%Y-%m-%d') AS DATE) END AS hire
  FROM employees)
SELECT empno, hire,
       CASE WHEN hire IS NOT NULL THEN substr(hiredate, 1, 4) END AS year4,
       CAST(year(hire) AS VARCHAR) AS y, CAST(month(hire) AS VARCHAR) AS m, CAST(day(hire) AS VARCHAR) AS d,
       CAST(hire + INTERVAL 30 DAY AS DATE) AS plus_30, CAST(hire - INTERVAL 30 DAY AS DATE) AS minus_30,
       CAST(DATE '2020-12-17' - hire AS INTEGER) AS tenure_days
FROM p"""
UDF_SCALAR_REGISTERED_SQL = "SELECT empno, ename, lower(ename) AS ename_lower FROM employees"
