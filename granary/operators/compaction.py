"""Merging the small files that repeated loads leave in a partitioned table."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.tables import partition_columns, quote, table_info, table_location, write_options
from granary.session import unique_name

#: A merged partition has a file for each so many bytes.
FILE_BYTES = 128 << 20


def files_by_partition(rows: DataFrame, column: str) -> DataFrame:
    """Per value of the partition column: ``n_rows``, ``n_files``, their ``bytes``, and one ``file`` of them.

    ``rows`` are a table's or folder's as read; no column of theirs is.
    """
    files = rows.groupBy(column, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).agg(F.count("*").alias("n"))
    return files.groupBy(column).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files"), F.sum("bytes").alias("bytes"), F.min("file").alias("file"))


def merge_small_files(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge the files of each partition that has more than it needs; return the folders with the old files.

    A partition needs one file, or up to two for each ``file_bytes`` of its size; one that has
    no more stays untouched. The table has one partition column, of text. Nothing else may
    write to it meanwhile.

    Merged files are written to a folder of their own and counted; then the catalogue moves
    each partition to its new folder in one step. So readers and later runs find every row
    once, wherever a run stops. The old files are no part of the table any more, but running
    queries may still read them. They are the caller's to delete, which must be done before
    a merged partition is dropped and filled anew.
    """
    (column,) = partition_columns(spark, table)
    info = table_info(spark, table)
    left = []
    while True:
        found = files_by_partition(spark.table(table), column)
        crowded = found.where(F.col("n_files") > F.greatest(F.lit(1), F.floor(2 * F.col("bytes") / file_bytes))).collect()
        if not crowded:
            return left
        target = posixpath.join(table_location(spark, table), unique_name("_merged"))
        sizes = {r[column]: max(1, r["bytes"] // file_bytes) for r in crowded}
        _dealt(spark.table(table), column, sizes).write.format(info["Provider"]).options(**write_options(info)).partitionBy(column).save(target)
        copy = spark.read.format(info["Provider"]).schema(spark.table(table).schema).load(target)
        written = {r[column]: r for r in files_by_partition(copy, column).collect()}
        if {v: r["n_rows"] for v, r in written.items()} != {r[column]: r["n_rows"] for r in crowded}:
            raise RuntimeError(f"the merged files of {table} don't hold the rows of the old ones; the table was left as it is")
        for value, new in written.items():
            spec = "NULL" if value is None else f"'{quote(value)}'"
            spark.sql(f"ALTER TABLE {table} PARTITION ({column} = {spec}) SET LOCATION '{quote(_folder(new['file']))}'")
        spark.catalog.refreshTable(table)
        left += [_folder(r["file"]) for r in crowded]


def _dealt(rows: DataFrame, column: str, n_files: dict[str | None, int]) -> DataFrame:
    """The rows of the partitions in ``n_files``, each partition's dealt evenly to so many tasks at most."""
    chosen = F.col(column).isin([value for value in n_files if value is not None])
    if None in n_files:
        chosen |= F.col(column).isNull()
    # One row per partition of the catalogue.
    wanted = rows.sparkSession.createDataFrame(list(n_files.items()), "value string, n_files bigint")
    sized = rows.where(chosen).join(F.broadcast(wanted), F.col(column).eqNullSafe(F.col("value")))
    return sized.withColumn("piece", F.pmod(F.monotonically_increasing_id(), "n_files")).repartition(column, "piece").select(*rows.columns)


def _folder(file: str) -> str:
    return unquote(posixpath.dirname(file))
