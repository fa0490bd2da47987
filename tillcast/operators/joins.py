"""Lookup joins that handle skewed join keys, such as a store that accounts for a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillcast.runtime import checkpoint

BROADCAST_SETTING = "spark.tillcast.broadcastCells"
DEFAULT_BROADCAST_CELLS = 4_000_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Left- or inner-join `lookup` to `df` without shuffling all rows of a hot key to a single task.

    Uses a broadcast join if the lookup passes `fits_broadcast`, and a salted shuffle join otherwise.
    """
    if fits_broadcast(lookup, lookup_rows):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join if `df` passes `fits_broadcast`, and a sort-merge join otherwise. Assumes no key skew."""
    return broadcast(df) if fits_broadcast(df, row_count) else df.hint("merge")


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether `df` fits within `spark.tillcast.broadcastCells` cells of 8 bytes.

    By default this scans `df`, accounting for string and array lengths. Callers that know the rows are narrow can
    pass `row_count` to skip the scan.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_CELLS))
    )
    if row_count is not None:
        return row_count * len(df.columns) <= limit
    cells_per_row = sum(
        _cells(col(f"`{field.name}`"), field.dataType) for field in df.schema
    )
    return (df.select(F.sum(cells_per_row)).first()[0] or 0) <= limit


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Shuffle-join `lookup` to `df`, giving each key salt buckets in proportion to its share of the rows in `df`.

    Only the lookup rows of hot keys are replicated. The salt is derived from the input partition ID, so it can split
    even identical rows and is stable across task retries.
    """
    bucket_counts = broadcast(hot_keys(df, keys))
    n_buckets = coalesce("_spread", lit(1))
    left = df.join(bucket_counts, list(keys), "left").withColumn(
        "_salt", spark_partition_id() % n_buckets
    )
    right = lookup.join(bucket_counts, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        left.drop("_spread")
        .join(right.drop("_spread").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed half an average shuffle partition, with their salt bucket count in `_spread`.

    Buckets are sized at half a partition. The number of hot keys is always below twice the shuffle partition count.
    """
    total_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = checkpoint(df.groupBy(*keys).agg(count("*").alias("_rows")))
    n_buckets = ceil(
        col("_rows") / counts.select(F.sum("_rows")).scalar() * total_buckets
    ).cast("int")
    return checkpoint(
        counts.select(*keys, n_buckets.alias("_spread")).filter(col("_spread") > 1)
    )


def _cells(column: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            size = octet_length(column) / 8
        case ArrayType():
            size = aggregate(
                column, lit(0.0), lambda acc, x: acc + _cells(x, data_type.elementType)
            )
        case StructType():
            size = sum(
                (_cells(column[field.name], field.dataType) for field in data_type),
                lit(0),
            )
        case _:
            size = lit(0)
    return 1 + coalesce(size, lit(0))
