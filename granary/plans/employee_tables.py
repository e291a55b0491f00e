"""Employee table lifecycle: managed and external tables, schema changes, loads and snapshots.

Each job works in its own database located in a fresh folder below the shared
work root, so runs never collide. Jobs that end by dropping a table return
rows that were checkpointed to the shared folder before the drop.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import tables as T
from granary.plans.employees import load_departments, load_employees
from granary.plans.registry import query
from granary.session import path_exists, scratch_database, stored
from granary.sources.snapshot import export_table, import_table, read_snapshot
from granary.sources.tables import EMPLOYEE_COLUMNS

EMPLOYEE_DDL = [
    ("empno", "BIGINT", "employee number"),
    ("ename", "STRING", "employee name"),
    ("job", "STRING", "job title"),
    ("mgr", "BIGINT", "manager's employee number"),
    ("hiredate", "STRING", "hire date as written"),
    ("sal", "DOUBLE", "salary"),
    ("comm", "DOUBLE", "commission"),
    ("deptno", "BIGINT", "department number"),
]


def _create_employees(spark: SparkSession, table: str, **kw) -> None:
    T.create_table(
        spark,
        table,
        EMPLOYEE_DDL,
        comment="employees",
        properties={"creator": "granary", "layer": "staging"},
        **kw,
    )


@query
def employee_managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a commented managed table, fill it, read it, then drop it with its files."""
    db, _ = scratch_database(spark, "emp_managed")
    table = f"{db}.emp"
    _create_employees(spark, table)
    load_employees(spark, data_dir).write.insertInto(table)
    _create_employees(spark, table, if_not_exists=True)
    location = T.table_location(spark, table)
    rows = spark.table(table).checkpoint(eager=True)
    spark.sql(f"DROP TABLE {table}")
    if path_exists(spark, location):
        raise RuntimeError(f"dropping managed table {table} left its files at {location}")
    return rows


def declare_external(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Declare an external employee table over Parquet files already in ``folder``."""
    T.create_table(spark, table, EMPLOYEE_DDL, location=folder)
    return spark.table(table)


def external_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Declare over ``folder``, drop (files stay), declare again, and return its rows."""
    db, _ = scratch_database(spark, "emp_external")
    declare_external(spark, f"{db}.emp", folder)
    spark.sql(f"DROP TABLE {db}.emp")
    if not path_exists(spark, folder):
        raise RuntimeError(f"dropping external table removed {folder}")
    return declare_external(spark, f"{db}.emp_again", folder)


@query
def employee_convert_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managed -> external (drop keeps files) -> managed (drop removes files), rows unchanged."""
    db, folder = scratch_database(spark, "emp_ownership")
    table = f"{db}.emp"
    _create_employees(spark, table)
    load_employees(spark, data_dir).write.insertInto(table)
    ext_folder = posixpath.join(folder, "external_emp")
    T.convert_to_external(spark, table, ext_folder)
    if T.table_kind(spark, table) != "EXTERNAL":
        raise RuntimeError("conversion to external did not take")
    spark.sql(f"DROP TABLE {table}")
    if not path_exists(spark, ext_folder):
        raise RuntimeError("dropping the external table removed its files")
    T.create_table(spark, table, EMPLOYEE_DDL, location=ext_folder)
    T.convert_to_managed(spark, table)
    if T.table_kind(spark, table) != "MANAGED":
        raise RuntimeError("conversion back to managed did not take")
    location = T.table_location(spark, table)
    rows = spark.table(table).checkpoint(eager=True)
    spark.sql(f"DROP TABLE {table}")
    if path_exists(spark, location):
        raise RuntimeError("dropping the managed table kept its files")
    return rows


def _stored_employees(spark: SparkSession, data_dir: str, label: str) -> str:
    db, _ = scratch_database(spark, label)
    table = f"{db}.emp"
    _create_employees(spark, table)
    load_employees(spark, data_dir).write.insertInto(table)
    return table


@query
def employee_change_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename sal to salary and retype it to bigint (truncating toward zero)."""
    table = _stored_employees(spark, data_dir, "emp_change")
    T.change_column(spark, table, "sal", "salary", "bigint")
    return spark.table(table).select("empno", "salary")


@query
def employee_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bonus and note columns; existing rows read NULL in them."""
    table = _stored_employees(spark, data_dir, "emp_add")
    T.add_columns(spark, table, [("bonus", "DOUBLE"), ("note", "STRING")])
    return spark.table(table)


@query
def employee_replace_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the column list with (id, name, role), bound by position."""
    table = _stored_employees(spark, data_dir, "emp_replace")
    T.replace_columns(spark, table, [("id", "bigint"), ("name", "string"), ("role", "string")])
    return spark.table(table)


def described_columns(spark: SparkSession, table: str, stage: str) -> DataFrame:
    """One row per column of a table: its place, name, type, comment and number of filled rows."""
    fields = spark.table(table).schema.fields
    listed = [(stage, i, f.name, f.dataType.simpleString(), f.metadata.get("comment")) for i, f in enumerate(fields, 1)]
    columns = spark.createDataFrame(listed, "stage string, pos int, column_name string, column_type string, comment string")
    filled = spark.table(table).agg(*(F.count(F.col(f"`{f.name}`")).alias(f.name) for f in fields))
    counts = filled.unpivot([], filled.columns, "column_name", "n_filled")
    return columns.join(F.broadcast(counts), "column_name").select(*columns.columns, "n_filled")


@query
def employee_column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a commented column, then replace all columns by commented ones; describe the table after each."""
    db, _ = scratch_database(spark, "emp_comments")
    table = f"{db}.emp"
    load_employees(spark, data_dir).write.saveAsTable(table)
    T.add_columns(spark, table, [("class", "string", "class NO.")])
    # Described before the next change, so that its counts are of this stage.
    added = stored(described_columns(spark, table, "added"), "columns_added")
    T.replace_columns(spark, table, [("id", "double", "ID"), ("name", "string")])
    return added.unionByName(described_columns(spark, table, "replaced"))


@query
def employee_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill and truncate a managed table: no rows, all eight columns left."""
    table = _stored_employees(spark, data_dir, "emp_truncate")
    T.truncate(spark, table)
    n_cols = len(spark.table(table).columns)
    return spark.table(table).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(n_cols))


@query
def employee_ctas(spark: SparkSession, data_dir: str, min_sal: float = 2000) -> DataFrame:
    """Store the employees earning more than ``min_sal`` (empno, ename, deptno) as a new table."""
    db, _ = scratch_database(spark, "emp_ctas")
    table = f"{db}.well_paid"
    query = load_employees(spark, data_dir).where(F.col("sal") > min_sal).select("empno", "ename", "deptno")
    query.write.format("parquet").saveAsTable(table)
    return spark.table(table)


def _pay_table(spark: SparkSession, label: str) -> str:
    db, _ = scratch_database(spark, label)
    table = f"{db}.pay"
    T.create_table(spark, table, [("id", "BIGINT", None), ("name", "STRING", None), ("salary", "DOUBLE", None)])
    return table


@query
def employee_insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append (empno, ename, sal) twice to a (id, name, salary) table, by position."""
    table = _pay_table(spark, "emp_append")
    rows = load_employees(spark, data_dir).select("empno", "ename", "sal")
    T.insert_by_position(rows, table)
    T.insert_by_position(rows, table)
    return spark.table(table)


@query
def employee_insert_overwrite(spark: SparkSession, data_dir: str, deptno: int = 30) -> DataFrame:
    """Fill with all employees, then overwrite with those of department ``deptno``."""
    table = _pay_table(spark, "emp_overwrite")
    emp = load_employees(spark, data_dir)
    T.insert_by_position(emp.select("empno", "ename", "sal"), table)
    T.insert_by_position(emp.where(F.col("deptno") == deptno).select("empno", "ename", "sal"), table, overwrite=True)
    return spark.table(table)


@query
def employee_partition_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static loads into (grade, class) partitions, add and drop partitions, and list them with counts."""
    db, _ = scratch_database(spark, "emp_parts")
    table = f"{db}.stu"
    T.create_table(
        spark,
        table,
        [("id", "BIGINT", None), ("name", "STRING", None), ("grade", "STRING", None), ("class", "STRING", None)],
        partition_by=["grade", "class"],
    )
    emp = load_employees(spark, data_dir)
    T.load_static_partition(emp.where(F.col("job") == "CLERK").select("empno", "ename"), table, {"grade": "01", "class": "07"})
    T.load_static_partition(emp.where(F.col("job") == "SALESMAN").select("empno", "ename"), table, {"grade": "01", "class": "08"})
    T.add_partitions(spark, table, [{"grade": "02", "class": "01"}])
    T.drop_partitions(spark, table, [{"grade": "01", "class": "08"}])
    listed = T.list_partitions(spark, table)
    counts = spark.table(table).groupBy("grade", "class").agg(F.count(F.lit(1)).alias("n"))
    joined = listed.join(counts, ["grade", "class"], "left")
    return joined.select("grade", "class", F.coalesce(F.col("n"), F.lit(0)).alias("n_rows"))


def register_partition_folders(spark: SparkSession, table: str) -> DataFrame:
    """Register partition folders found on disk and count rows per partition value."""
    T.recover_partitions(spark, table)
    key = T.partition_columns(spark, table)[0]
    return spark.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


@query
def employee_dynamic_partition_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert (empno, ename, department location) into a table partitioned by location."""
    db, _ = scratch_database(spark, "emp_dynamic")
    table = f"{db}.dept_partition"
    T.create_table(
        spark, table, [("id", "BIGINT", None), ("name", "STRING", None), ("location", "BIGINT", None)], partition_by=["location"]
    )
    emp = load_employees(spark, data_dir)
    dept = load_departments(spark, data_dir)
    rows = emp.join(dept, "deptno").select("empno", "ename", "loc")
    T.insert_dynamic_partitions(rows, table)
    return spark.table(table)


@query
def employee_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deptno-partitioned employee table; return the rows read from the snapshot alone."""
    db, folder = scratch_database(spark, "emp_export")
    table = f"{db}.emp_by_dept"
    _create_employees(spark, table, partition_by=["deptno"])
    T.insert_dynamic_partitions(load_employees(spark, data_dir), table)
    snap = posixpath.join(folder, "snapshot")
    export_table(spark, table, snap)
    return read_snapshot(spark, snap).select(*EMPLOYEE_COLUMNS)


@query
def employee_snapshot_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export as above, then restore the snapshot under a new table name."""
    db, folder = scratch_database(spark, "emp_import")
    table = f"{db}.emp_by_dept"
    _create_employees(spark, table, partition_by=["deptno"])
    T.insert_dynamic_partitions(load_employees(spark, data_dir), table)
    snap = posixpath.join(folder, "snapshot")
    export_table(spark, table, snap)
    return import_table(spark, snap, f"{db}.emp_restored").select(*EMPLOYEE_COLUMNS)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_EMP = "empno, ename, job, mgr, hiredate, sal, comm, deptno"
EMPLOYEE_ROWS_SQL = f"SELECT {_EMP} FROM employees"
EMPLOYEE_CHANGE_COLUMN_SQL = "SELECT empno, CAST(trunc(sal) AS BIGINT) AS salary FROM employees"
EMPLOYEE_ADD_COLUMNS_SQL = f"SELECT {_EMP}, CAST(NULL AS DOUBLE) AS bonus, CAST(NULL AS VARCHAR) AS note FROM employees"
EMPLOYEE_REPLACE_COLUMNS_SQL = "SELECT empno AS id, ename AS name, job AS role FROM employees"
EMPLOYEE_TRUNCATE_SQL = "SELECT CAST(0 AS BIGINT) AS n_rows, 8 AS n_columns"
EMPLOYEE_CTAS_SQL = "SELECT empno, ename, deptno FROM employees WHERE sal > 2000"
EMPLOYEE_INSERT_APPEND_SQL = """
SELECT empno AS id, ename AS name, sal AS salary FROM employees
UNION ALL SELECT empno, ename, sal FROM employees"""
EMPLOYEE_INSERT_OVERWRITE_SQL = "SELECT empno AS id, ename AS name, sal AS salary FROM employees WHERE deptno = 30"
EMPLOYEE_PARTITION_LOADS_SQL = """
SELECT '01' AS grade, '07' AS class, CAST(count(*) AS BIGINT) AS n_rows FROM employees WHERE job = 'CLERK'
UNION ALL SELECT '02', '01', CAST(0 AS BIGINT)"""
EMPLOYEE_PARTITION_RECOVER_SQL = "SELECT deptno, CAST(count(*) AS BIGINT) AS n_rows FROM employees GROUP BY deptno"
EMPLOYEE_DYNAMIC_PARTITION_INSERT_SQL = """
SELECT e.empno AS id, e.ename AS name, d.loc AS location FROM employees e JOIN departments d ON e.deptno = d.deptno"""

EMPLOYEE_COLUMN_COMMENTS_SQL = """
WITH c(stage, pos, column_name, column_type, comment, n_filled) AS (
  SELECT * FROM (VALUES
    ('added', 1, 'empno', 'bigint', NULL, (SELECT count(empno) FROM employees)),
    ('added', 2, 'ename', 'string', NULL, (SELECT count(ename) FROM employees)),
    ('added', 3, 'job', 'string', NULL, (SELECT count(job) FROM employees)),
    ('added', 4, 'mgr', 'bigint', NULL, (SELECT count(mgr) FROM employees)),
    ('added', 5, 'hiredate', 'string', NULL, (SELECT count(hiredate) FROM employees)),
    ('added', 6, 'sal', 'double', NULL, (SELECT count(sal) FROM employees)),
    ('added', 7, 'comm', 'double', NULL, (SELECT count(comm) FROM employees)),
    ('added', 8, 'deptno', 'bigint', NULL, (SELECT count(deptno) FROM employees)),
    ('added', 9, 'class', 'string', 'class NO.', 0),
    ('replaced', 1, 'id', 'double', 'ID', (SELECT count(empno) FROM employees)),
    ('replaced', 2, 'name', 'string', NULL, (SELECT count(ename) FROM employees))))
SELECT * FROM c"""
