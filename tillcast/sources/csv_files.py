"""CSV readers and writers for plain tables, sorted tables and bundles that round-trip losslessly."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tillcast.functions.text import DATE_FORMAT
from tillcast.runtime import map_concurrently
from tillcast.sources import files

ROWS_PER_FILE = 1_000_000

# RFC 4180 quoting with whitespace preserved. Null is written as an empty field and the empty string as "".
_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Sentinel: Spark only distinguishes an empty field from a quoted empty string if `nullValue` matches neither.
_UNUSED_NULL_TEXT = "\0null\0"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files, each with a header, as a new version under `path`."""
    df.write.options(**_DIALECT).partitionBy(*partition_by).csv(
        files.new_version_path(df.sparkSession, path)
    )


def write_ordered_csv(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str | Column],
    columns: Sequence[str | Column] = ("*",),
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write `columns` so that reading the part files in name order yields rows sorted by `sort_by`.

    Up to `rows_per_file` rows are written as a single file. Larger inputs are range-partitioned across as many tasks
    as needed. `df` is evaluated more than once, so checkpoint expensive inputs first.
    """
    num_partitions = max(1, math.ceil(df.count() / rows_per_file))
    sorted_df = df.repartitionByRange(
        num_partitions, *partition_by, *sort_by
    ).sortWithinPartitions(*partition_by, *sort_by)
    write_csv(sorted_df.select(*columns), path, partition_by)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest complete version written by `write_csv`. Fail if a header or value does not match `schema`."""
    path = files.current_version_path(spark, path)
    struct = StructType.fromDDL(schema)
    needs_multiline = any(field.dataType == StringType() for field in struct)
    return spark.read.options(**_DIALECT).csv(
        path,
        struct,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_UNUSED_NULL_TEXT,
        multiLine=needs_multiline,
    )


def write_bundle(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Export tables concurrently, each to `<folder>/<name>`."""
    map_concurrently(
        spark, lambda name: write_csv(tables[name], f"{folder}/{name}"), tables
    )


def read_bundle(
    spark: SparkSession, folder: str, schemas: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read an exported bundle, or raise `FileNotFoundError` listing all missing tables."""
    missing = [name for name in schemas if not files.exists(spark, f"{folder}/{name}")]
    if missing:
        raise FileNotFoundError(f"the bundle in {folder} lacks: {', '.join(missing)}")
    return {
        name: read_csv(spark, f"{folder}/{name}", schema)
        for name, schema in schemas.items()
    }
