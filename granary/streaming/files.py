"""Reading files as they arrive, each exactly once across stops and restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def process_new_files(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = 1000,
) -> None:
    """Hand every file now in ``source_dir`` that earlier runs have not seen to ``write_batch``, then stop.

    At most ``max_files_per_trigger`` files go into one micro-batch, so a large backlog is
    worked off in bounded batches. A batch that was stopped comes again under its number, so
    ``write_batch`` must replace what it wrote under it before.
    """
    reader = spark.readStream.format(source_format).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source_dir).writeStream.foreachBatch(write_batch)
    query = stream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"the stream over {source_dir} failed: {query.exception()}")
