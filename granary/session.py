"""Session helpers: shared work folders, scratch databases and scoped settings.

Jobs that write tables or files need a folder every executor can reach. The
cluster names one in ``spark.checkpoint.dir``; all work folders live below it,
one fresh folder per run, so concurrent runs never collide and nothing is
removed that another run made.
"""

from __future__ import annotations

import contextlib
import posixpath
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    If the setting is absent, the checkpoint folder already given to the
    context is used. Failing that, a local session gets a folder below the
    warehouse, registered so that ``DataFrame.checkpoint`` works too; on a
    cluster that is an error, as executors would not share it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        root = posixpath.dirname(current.rstrip("/")) if current else None
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = posixpath.join(_strip_file_scheme(spark.conf.get("spark.sql.warehouse.dir")), "_granary")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return _strip_file_scheme(root)


def _strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job, below the shared root."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return posixpath.join(shared_root(spark), "granary_runs", f"{safe}_{uuid.uuid4().hex[:12]}")


def scratch_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a uniquely named database located in a fresh work folder.

    Managed tables created in it keep their files below that folder. Returns
    ``(database_name, folder)``.
    """
    folder = work_dir(spark, label)
    name = "granary_" + re.sub(r"[^A-Za-z0-9_]+", "_", label).lower() + "_" + uuid.uuid4().hex[:10]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}/db'")
    return name, folder


def unique_name(prefix: str) -> str:
    """A table or view name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set SQL settings for the duration of a block and restore them after.

    Keys use underscores for dots, e.g.
    ``session_conf(spark, spark_sql_sources_partitionOverwriteMode="dynamic")``.
    """
    keys = {k.replace("_", "."): v for k, v in settings.items()}
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame, written to the shared work folder and read back.

    It is computed once however often it is used, and a lost executor takes nothing with it.
    Its shuffle files are deleted when the table is written, before the next ones come.
    """
    path = work_dir(frame.sparkSession, label)
    with session_conf(frame.sparkSession, spark_sql_classic_shuffleDependency_fileCleanup_enabled="true"):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Spark's own file reader."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").limit(1).collect()
        return True
    except Exception as exc:  # the reader raises PATH_NOT_FOUND for a missing folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def data_file_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files below a folder; only file metadata is read."""
    sizes = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .load(path)
        .selectExpr("coalesce(sum(length), 0) AS n")
    )
    return int(sizes.first()["n"])


def suggested_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffles start wide enough that each partition holds about
    ``partition_bytes`` of input (never fewer than two waves of tasks) and
    adaptive execution coalesces small ones and splits skewed ones at run time.
    Scans read ``partition_bytes`` per task. Apply them when building the
    session; the library itself never changes a caller's session except for
    the duration of a single write (dynamic partition overwrite).
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
    }
