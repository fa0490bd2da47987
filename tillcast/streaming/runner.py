"""Run a function on each micro-batch of an input table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import Table


def process_new_files(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame], None],
    files_per_batch: int | None = None,
) -> None:
    """Call `process_batch` on micro-batches of the files of `table` not yet committed in `checkpoint_dir`.

    An interrupted batch is replayed, so `process_batch` must be idempotent.
    """
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can be either a folder of part files or a single file.
    stream = reader.parquet(f"{input_dir}/{{{table.name}.parquet}}")
    query = (
        stream.writeStream.foreachBatch(lambda batch, _batch_id: process_batch(batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
