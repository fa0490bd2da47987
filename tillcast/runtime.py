"""Spark session configuration, the shared scratch folder, and checkpointing and concurrency helpers."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the project defaults. The caller sets master, memory and shuffle partitions."""
    return (
        SparkSession.builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Enlarge the codegen cache: one fit generates several hundred classes, which the next fold reuses.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which is shared by all executors.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if folder is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its upstream shuffle files without waiting for garbage collection."""
    checkpointed, rdd = checkpoint(df), df.rdd
    # Traverse the lineage first, because Spark only cleans dependencies it has already resolved.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def store_bucketed(
    df: DataFrame, keys: Sequence[str], prefix: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise `df` in the shared folder as Parquet bucketed by `keys`, with one bucket per shuffle partition.

    Unlike a checkpoint, this preserves the partitioning, so joins and windows on `keys` avoid a shuffle. It also
    allows column pruning, and predicate pushdown on the `sort_by` columns. The catalog entry is only needed to read
    the buckets back and is dropped immediately.
    """
    spark = df.sparkSession
    table_name = f"tillcast_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.bucketBy(num_buckets, *keys)
    (writer.sortBy(*sort_by) if sort_by else writer).saveAsTable(
        table_name, "parquet", path=new_temp_folder(spark, prefix)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def compute_task_count(
    spark: SparkSession, num_items: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks to use for `num_items` items.

    Uses the smallest multiple of the core count that keeps tasks within `max_per_task` items, reduced if necessary
    to give each task at least `min_per_task`. Always returns at least 1.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            num_items // min_per_task,
            cores * math.ceil(num_items / max_per_task / cores),
        ),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    width: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions on up to `width` threads and return their results in input order.

    This keeps cores busy during short or low-parallelism stages. The threads inherit job groups and tags.
    """
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable[..., Any],
    *iterables: Iterable[Any],
    width: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Map `action` over `iterables`, executing the calls with `run_concurrently`."""
    return run_concurrently(
        spark,
        *(partial(action, *args) for args in zip(*iterables, strict=True)),
        width=width,
    )
