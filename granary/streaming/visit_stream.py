"""Cut web sessions into visits while the log arrives, whatever order its rows come in.

A micro-batch leaves one row per session and half-hour: the first and last time seen and the
number of pages. These rows are all the state there is. They add up across batches, so a row
counts however late it comes, and can join two visits into one. They lie in the output
folder under their batch's number and replace each other when a batch is repeated; nothing
grows in the memory of the stream, and no watermark closes a session.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from granary.plans.weblog_sessions import half_hours, visits
from granary.sources.tables import WEB_LOG_COLUMNS
from granary.streaming.files import process_new_files

_PARTS = "session_id string, day date, hour int, later_half boolean, first timestamp_ntz, last timestamp_ntz, n_pages bigint"


def visit_writer(out_dir: str):
    """The function that writes what a micro-batch adds to the visits."""

    def write(batch: DataFrame, batch_id: int) -> None:
        half_hours(batch).write.mode("overwrite").parquet(posixpath.join(out_dir, f"batch_id={batch_id}"))

    return write


def run_visit_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, write_batch=None, **options) -> None:
    """Process the log files that arrived since the last run, then stop; ``options`` are those of the file reader."""
    schema = ", ".join(f"{column} string" for column in WEB_LOG_COLUMNS)
    process_new_files(spark, source_dir, schema, write_batch or visit_writer(out_dir), checkpoint_dir, **options)


def read_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The visits in all rows processed so far: session, first and last time, and pages."""
    parts = spark.read.schema(_PARTS + ", batch_id bigint").parquet(out_dir).drop("batch_id")
    return visits(parts).select("session_id", "visit_start", "visit_end", "n_pages")
