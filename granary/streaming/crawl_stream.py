"""Clean crawl lines as they arrive, exactly once across stops and restarts.

New files land in a source folder (one sub-folder per crawl day, say). A
Structured Streaming query picks up files it has not seen, cleans them as the
batch cleaner does, and hands each micro-batch to ``foreachBatch``, which
writes

* the kept, cleaned lines to ``<out>/lines/batch_id=<n>/`` and
* the batch's kept and rejected counts to ``<out>/counts/batch_id=<n>/``.

Both writes overwrite their batch folder, so a batch that is replayed after a
failure replaces its own output instead of adding to it; the checkpoint
records which files and batches are done, so a restart resumes where the last
run stopped. Together this gives each input line exactly one effect.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import cleaning
from granary.streaming.files import process_new_files

CRAWL_SCHEMA = "crawl_day string, line string"


def batch_writer(out_dir: str):
    """The ``foreachBatch`` function that writes one micro-batch's lines and counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            f = cleaning.raw_fields(F.col("line"))
            ok = cleaning.is_complete(f)
            counts = batch.agg(F.count_if(ok).alias("kept"), F.count_if(~ok).alias("rejected"))
            counts.write.mode("overwrite").parquet(posixpath.join(out_dir, "counts", f"batch_id={batch_id}"))
            cleaning.clean_lines(batch).write.mode("overwrite").parquet(
                posixpath.join(out_dir, "lines", f"batch_id={batch_id}")
            )
        finally:
            batch.unpersist()

    return write


def run_clean_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, write_batch=None, **options) -> None:
    """Process every file now in ``source_dir`` that earlier runs have not, then stop.

    ``write_batch`` replaces the default :func:`batch_writer` (for instance to add side
    outputs); ``options`` are those of the file reader.
    """
    process_new_files(spark, source_dir, CRAWL_SCHEMA, write_batch or batch_writer(out_dir), checkpoint_dir, **options)


def cleaned_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All cleaned lines written so far."""
    lines = spark.read.schema("crawl_day string, line string, batch_id bigint").parquet(posixpath.join(out_dir, "lines"))
    return lines.select("crawl_day", "line")


def running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Kept and rejected line counts summed over all batches so far."""
    counts = spark.read.schema("kept bigint, rejected bigint, batch_id bigint").parquet(posixpath.join(out_dir, "counts"))
    return counts.agg(F.sum("kept").alias("kept"), F.sum("rejected").alias("rejected"), F.count(F.lit(1)).alias("batches"))
