"""Table maintenance: create, rewrite, convert, truncate, partitions, buckets and samples.

Schema and ownership changes that Spark's catalog cannot do in place (a column
retype, a positional column replacement, managed <-> external) are done as a
checked rewrite: write a staging table, verify its row count against the
source, and only then drop the old table and rename the staging one. The swap
is not atomic, but no step removes data before its copy is verified.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import session_conf, unique_name

# --------------------------------------------------------------------------- creation and inspection


def quote(text: str) -> str:
    """Escape a value for a single-quoted SQL string literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def create_table(
    spark: SparkSession,
    table: str,
    columns: Sequence[tuple[str, str, str | None]],
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    location: str | None = None,
    if_not_exists: bool = False,
    options: dict[str, str] | None = None,
) -> None:
    """``CREATE TABLE`` with column comments, table comment, properties and an optional location.

    Partition columns must be among ``columns``; Spark stores them last.
    A location makes the table external: dropping it keeps the files.
    ``options`` are data source options used by every write, such as
    ``{"compression": "snappy"}``.
    """
    cols = ", ".join(f"{n} {t}" + (f" COMMENT '{quote(c)}'" if c else "") for n, t, c in columns)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    extra = f" COMMENT '{quote(comment)}'" if comment else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{quote(k)}' = '{quote(v)}'" for k, v in properties.items()) + ")"
    loc = f" LOCATION '{location}'" if location else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{quote(k)}' = '{quote(v)}'" for k, v in options.items()) + ")"
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {guard}{table} ({cols}) USING {fmt}{opts}{parts}{extra}{loc}{props}")


def table_info(spark: SparkSession, table: str) -> dict[str, str]:
    """Detailed table information (Type, Location, Provider, ...) from the catalog."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    info: dict[str, str] = {}
    detail = False
    for r in rows:
        if r.col_name.startswith("# Detailed Table Information"):
            detail = True
            continue
        if detail and r.col_name:
            info[r.col_name] = r.data_type
    return info


def write_options(info: dict[str, str]) -> dict[str, str]:
    """The options that a table's writes use, such as its codec, from :func:`table_info`."""
    pairs = (option.partition("=")[::2] for option in info.get("Storage Properties", "").strip("[]").split(", "))
    return {name: value for name, value in pairs if value and name not in ("serialization.format", "path")}


def table_kind(spark: SparkSession, table: str) -> str:
    """``MANAGED`` or ``EXTERNAL``."""
    return table_info(spark, table).get("Type", "").upper()


def table_location(spark: SparkSession, table: str) -> str:
    loc = table_info(spark, table)["Location"]
    return loc[len("file:"):] if loc.startswith("file:") else loc


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


# --------------------------------------------------------------------------- checked rewrites


def _swap_in(spark: SparkSession, table: str, staging: str, expected_rows: int) -> None:
    """Replace ``table`` by ``staging`` once the staging copy has every row.

    Renaming a managed table moves its folder but leaves partition entries
    pointing at the old one, so partitions are re-synchronised with the disk
    after the rename, and the row count is checked again.
    """
    got = spark.table(staging).count()
    if got != expected_rows:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise RuntimeError(f"rewrite of {table} produced {got} rows instead of {expected_rows}; table left unchanged")
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
    if partition_columns(spark, table):
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    after = spark.table(table).count()
    if after != expected_rows:
        raise RuntimeError(f"{table} shows {after} rows after the swap instead of {expected_rows}")


def _staging_name(table: str) -> str:
    db, _, name = table.rpartition(".")
    staged = unique_name(f"{name}_staging")
    return f"{db}.{staged}" if db else staged


def _beside(spark: SparkSession, table: str) -> str | None:
    """A new folder beside an external table's own; None for a managed table."""
    return unique_name(table_location(spark, table).rstrip("/") + "_rewritten") if table_kind(spark, table) == "EXTERNAL" else None


def rewrite_table(spark: SparkSession, table: str, rows: DataFrame, partition_by: Sequence[str], folder: str | None) -> None:
    """Replace ``table`` with ``rows`` (derived from it), keeping its format, codec, buckets, comment and properties.

    Column comments are those of ``rows``, whose columns stand where the old ones do; a bucketing
    by a column that is gone ends. The new table is external if it gets a folder, else managed.
    """
    info = table_info(spark, table)
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    listed = ", ".join(f"'{quote(k)}' = '{quote(v)}'" for k, v in properties.items() if not k.startswith(("spark.", "transient_")))
    expected = spark.table(table).count()
    staging = _staging_name(table)
    writer = (clustered(rows, partition_by) if partition_by else rows).write.format(info.get("Provider", "parquet")).options(**write_options(info))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    renamed = dict(zip(spark.table(table).columns, rows.columns, strict=False))
    buckets, order = ([renamed.get(c) for c in re.findall("`([^`]+)`", info.get(f"{kind} Columns", ""))] for kind in ("Bucket", "Sort"))
    if buckets and None not in buckets:
        writer = writer.bucketBy(int(info["Num Buckets"]), *buckets)
        if order and None not in order:
            writer = writer.sortBy(*order)
    if folder:
        writer = writer.option("path", folder)
    try:
        writer.saveAsTable(staging)
        if info.get("Comment"):
            spark.sql(f"COMMENT ON TABLE {staging} IS '{quote(info['Comment'])}'")
        if listed:
            spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ({listed})")
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    _swap_in(spark, table, staging, expected)


def strict_cast(col: Column, to: str, what: str) -> Column:
    """Cast that fails the job on a value that cannot be converted, whatever the ANSI setting."""
    cast = col.try_cast(to)
    return F.when(col.isNotNull() & cast.isNull(), F.raise_error(F.lit(f"cannot cast {what} to {to}"))).otherwise(cast)


def change_column(spark: SparkSession, table: str, old: str, new: str, new_type: str) -> None:
    """Rename ``old`` to ``new`` with type ``new_type``; values that do not fit become NULL.

    A double becomes an integer by truncation toward zero.
    """
    current = spark.table(table)
    changed = F.col(old).try_cast(new_type).alias(new, metadata=current.schema[old].metadata)
    parts = [new if c == old else c for c in partition_columns(spark, table)]
    rows = current.select(*(changed if c == old else F.col(c) for c in current.columns))
    rewrite_table(spark, table, rows, parts, _beside(spark, table))


def add_columns(spark: SparkSession, table: str, columns: Sequence[tuple[str, ...]]) -> None:
    """Append columns (name, type and, if wanted, a comment); existing rows read NULL in them."""
    listed = (f"{name} {typ}" + "".join(f" COMMENT '{quote(c)}'" for c in comment) for name, typ, *comment in columns)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(listed)})")


def replace_columns(spark: SparkSession, table: str, columns: Sequence[tuple[str, ...]]) -> None:
    """Replace the column list by (name, type and, if wanted, a comment); partition columns stay.

    New columns bind to old ones by position, extra ones are NULL.
    """
    current, parts = spark.table(table), partition_columns(spark, table)
    old = [c for c in current.columns if c not in parts]
    cols = []
    for i, (name, typ, *comment) in enumerate(columns):
        src = F.col(old[i]) if i < len(old) else F.lit(None)
        cols.append(strict_cast(src, typ, name).alias(name, metadata={"comment": comment[0]} if comment else {}))
    rewrite_table(spark, table, current.select(*cols, *parts), parts, _beside(spark, table))


def convert_to_external(spark: SparkSession, table: str, folder: str) -> None:
    """Turn a managed table into an external one whose files live in ``folder``."""
    rewrite_table(spark, table, spark.table(table), partition_columns(spark, table), folder)


def convert_to_managed(spark: SparkSession, table: str) -> None:
    """Turn an external table into a managed one (its old files are left in place)."""
    rewrite_table(spark, table, spark.table(table), partition_columns(spark, table), None)


def truncate(spark: SparkSession, table: str) -> None:
    """Remove all rows, keep the table; an external table is refused by Spark."""
    spark.sql(f"TRUNCATE TABLE {table}")


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into ``table`` binding columns by position, casting strictly to the target types."""
    spark = df.sparkSession
    target = spark.table(table).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{table} has {len(target.fields)} columns, the query {len(df.columns)}")
    cols = [
        strict_cast(F.col(src), field.dataType.simpleString(), field.name).alias(field.name)
        for src, field in zip(df.columns, target.fields)
    ]
    df.select(*cols).write.insertInto(table, overwrite=overwrite)


# --------------------------------------------------------------------------- partitions


def _spec(spec: dict[str, str]) -> str:
    return ", ".join(f"{k} = '{v}'" for k, v in spec.items())


def load_static_partition(df: DataFrame, table: str, spec: dict[str, str], overwrite: bool = False) -> None:
    """Insert ``df`` (the data columns) under constant partition values ``spec``."""
    view = unique_name("static_rows")
    df.createOrReplaceTempView(view)
    mode = "OVERWRITE" if overwrite else "INTO"
    try:
        df.sparkSession.sql(f"INSERT {mode} TABLE {table} PARTITION ({_spec(spec)}) SELECT * FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)


def add_partitions(spark: SparkSession, table: str, specs: Sequence[dict[str, str]]) -> None:
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({_spec(s)})" for s in specs))


def drop_partitions(spark: SparkSession, table: str, specs: Sequence[dict[str, str]]) -> None:
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({_spec(s)})" for s in specs))


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The table's partitions, one row each, one string column per partition key."""
    keys = partition_columns(spark, table)
    listed = spark.sql(f"SHOW PARTITIONS {table}")
    parts = F.split(F.col("partition"), "/")
    cols = []
    for i, k in enumerate(keys):
        raw = F.regexp_extract(F.get(parts, i), "^[^=]*=(.*)$", 1)
        value = F.when(raw == "__HIVE_DEFAULT_PARTITION__", F.lit(None)).otherwise(F.url_decode(raw))
        cols.append(value.alias(k))
    return listed.select(*cols)


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders already present under the table's location."""
    spark.catalog.recoverPartitions(table)


def insert_dynamic_partitions(df: DataFrame, table: str, overwrite: bool = True) -> None:
    """Insert by position, the trailing columns choosing partitions; replace only those written.

    Rows are dealt by partition first, so a partition gets a file for each share of rows that
    fills one, and not a file from every task that reads some of it.
    """
    n_partition_columns = len(partition_columns(df.sparkSession, table))
    if n_partition_columns:
        df = clustered(df, df.columns[-n_partition_columns:])
    with session_conf(df.sparkSession, spark_sql_sources_partitionOverwriteMode="dynamic"):
        df.write.insertInto(table, overwrite=overwrite)


def replace_partitions(df: DataFrame, table: str, values: Sequence[str]) -> None:
    """Replace the partitions ``values`` of a table with one partition column, its last, by ``df``.

    A partition that gets no rows is emptied; others stay as they are. It is told by its
    files: those of a partition that was written are new.
    """
    spark, column = df.sparkSession, df.columns[-1]

    def files(value: str) -> set[str]:
        return set(spark.table(table).where(F.col(column) == value).inputFiles())

    held = {row[0] for row in list_partitions(spark, table).collect()}
    before = {value: files(value) for value in sorted(held.intersection(values))}
    insert_dynamic_partitions(df.where(F.col(column).isin(list(values))), table)
    emptied = [{column: value} for value, old in before.items() if old & files(value)]
    if emptied:
        drop_partitions(spark, table, emptied)


def clustered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with equal values together, in tasks of even size; a large value is split over several."""
    return df.hint("rebalance", *columns)


class PartitionFanoutError(RuntimeError):
    """A partitioned write would create more partitions or files than allowed."""


def partition_fanout(df: DataFrame, partition: Column, file_bytes: int = 128 << 20) -> tuple[int, int]:
    """Distinct partition values (NULL counts once) and about how many files a write creates.

    Writes cluster rows by partition, so each value has a file for every
    ``file_bytes`` of its rows' text, at least one, however many tasks read them.
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(1))
    by_value = df.groupBy(partition.alias("_value")).agg(F.sum(size).alias("_bytes"))
    got = by_value.agg(F.count(F.lit(1)).alias("parts"), F.sum(F.ceil(F.col("_bytes") / file_bytes)).alias("files")).first()
    return int(got.parts or 0), int(got.files or 0)


def check_partition_fanout(
    df: DataFrame, partition: Column, max_partitions: int = 1000, max_files: int = 100_000
) -> tuple[int, int]:
    """Raise :class:`PartitionFanoutError` before any write if the limits are exceeded."""
    n_parts, n_files = partition_fanout(df, partition)
    if n_parts > max_partitions:
        raise PartitionFanoutError(f"write would create {n_parts} partitions, more than the limit of {max_partitions}")
    if n_files > max_files:
        raise PartitionFanoutError(f"write would create {n_files} files, more than the limit of {max_files}")
    return n_parts, n_files


# --------------------------------------------------------------------------- buckets and samples


def write_bucketed(
    df: DataFrame,
    table: str,
    n: int,
    key: str,
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
    write_tasks: int | None = None,
) -> None:
    """Store ``df`` in ``n`` buckets by ``key``, each sorted by ``sort_by``.

    Rows are dealt in the order of their bucket and ``sort_by`` over ``write_tasks`` tasks of
    even size (default: the session's shuffle partitions). A bucket is then a few files
    whose ranges follow each other, which Spark reads as one bucket, so equally bucketed
    tables join without a shuffle. A hot key is written by several tasks, and so is a pile
    of identical rows: equal places in the order are told apart by where a row was read.
    """
    if write_tasks is None:
        write_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumn("__read", F.monotonically_increasing_id())
    placed = placed.repartitionByRange(write_tasks, F.pmod(F.hash(key), F.lit(n)), *sort_by, "__read").drop("__read")
    writer = placed.write.format(fmt).bucketBy(n, key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)


def bucket_sample(df: DataFrame, key: str, x: int, y: int, buckets: int | None = None) -> DataFrame:
    """Slice ``x`` of ``y`` (1 <= x <= y) by the integer ``key``; NULL keys fall in slice 1.

    A row is in slice x when ``key`` modulo y, taken non-negative, is x - 1.
    The slices are disjoint, cover the table, and are the same on every run.
    When the table's bucket count is given, ``y`` must divide it or be a
    multiple of it, so that a slice is a whole number of buckets (or a part of
    one bucket).
    """
    if not (1 <= x <= y):
        raise ValueError(f"slice {x} of {y} is not valid: need 1 <= x <= y")
    if buckets is not None and buckets % y != 0 and y % buckets != 0:
        raise ValueError(f"{y} slices do not line up with {buckets} buckets")
    k = F.col(key)
    in_slice = F.pmod(k, F.lit(y)) == F.lit(x - 1)
    return df.where(in_slice | (k.isNull() & F.lit(x == 1)))
