"""Table snapshots: copy a table to a folder it can be restored from, and restore it.

A snapshot folder holds ``data/`` (the rows, laid out in the table's
partitions) and ``manifest/`` (one JSON line: schema, partition columns,
format and table properties). Restoring reads the rows using only the
manifest, so the snapshot does not depend on the catalog it came from. Both
parts are written through Spark, so the folder can live on any shared store.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from granary.operators.tables import clustered, partition_columns, quote


def export_table(spark: SparkSession, table: str, folder: str) -> dict:
    """Write ``table`` and its description to ``folder``; returns the manifest."""
    parts = partition_columns(spark, table)
    df = spark.table(table)
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    manifest = {
        "schema": json.loads(df.schema.json()),
        "partition_columns": parts,
        "format": "parquet",
        "properties": props,
        "source_table": table,
    }
    writer = (clustered(df, parts) if parts else df).write.mode("errorifexists").format("parquet")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(posixpath.join(folder, "data"))
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("errorifexists").text(
        posixpath.join(folder, "manifest")
    )
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(posixpath.join(folder, "manifest")).first()["value"])


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot's rows, typed and ordered by the manifest's schema."""
    manifest = read_manifest(spark, folder)
    schema = StructType.fromJson(manifest["schema"])
    rows = spark.read.schema(schema).format(manifest["format"]).load(posixpath.join(folder, "data"))
    return rows.select(*schema.fieldNames())


def import_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Create ``table`` from a snapshot with the same schema and partitioning.

    Importing into an existing table name is an error.
    """
    if spark.catalog.tableExists(table):
        raise ValueError(f"table {table} already exists")
    manifest = read_manifest(spark, folder)
    rows = read_snapshot(spark, folder)
    parts = manifest["partition_columns"]
    writer = (clustered(rows, parts) if parts else rows).write.format(manifest["format"]).mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(table)
    props = {k: v for k, v in manifest.get("properties", {}).items() if not k.startswith(("spark.", "transient_"))}
    if props:
        listed = ", ".join(f"'{quote(k)}' = '{quote(v)}'" for k, v in props.items())
        try:
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({listed})")
        except Exception:
            spark.sql(f"DROP TABLE {table}")  # made above; a half restored table would block a retry
            raise
    return spark.table(table)
