"""Idempotent appends and upserts on Parquet tables, with cost proportional to the number of changed rows."""

from __future__ import annotations

import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from tillcast.operators.joins import broadcast_if_small
from tillcast.runtime import checkpoint, create_small_dataframe
from tillcast.sources import files

# Partitioning strategies: SQL that derives a low-cardinality integer from the row key, or range partitioning by key.
BY_DATE = "unix_date(ds)"
BY_MONTH = "year(ds) * 100 + month(ds)"
UNPARTITIONED = "0"
BY_KEY_RANGE = "spark_partition_id()"

ROWS_PER_RANGE = 250_000
MAX_SEGMENTS = 8
# Maximum number of values of the first key column that a lookup pushes down to the Parquet reader.
MAX_PUSHED_VALUES = 256
_APPEND_COLUMN = "append_id"


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop(_APPEND_COLUMN)


def append(df: DataFrame, path: str) -> None:
    """Write rows to a new subfolder of an append-only table.

    Spark's append mode would also commit any task output that a killed job left in the table's `_temporary`
    folder, duplicating the rows that the rerun is writing.
    """
    df.write.parquet(f"{path}/{_APPEND_COLUMN}={uuid.uuid4()}")


def write_new_version(df: DataFrame, path: str) -> str:
    """Write a full snapshot as a new version of the table at `path` and return the version's folder."""
    version_path = files.new_version_path(df.sparkSession, path)
    df.write.parquet(version_path)
    return version_path


class _Segment(NamedTuple):
    """An immutable data folder, with each partition's row count and min/max of the first key column."""

    folder: str
    sizes: dict[str, int]
    spans: dict[str, list[int]]


class StoredTable:
    """A single-writer, merge-on-read table with one row per `key`. Files are never modified or deleted.

    An upsert writes only its own rows as a segment under `data`, then commits the list of live segments under
    `commits`, so an interrupted write leaves the table unchanged. Readers take the latest row per key. Above
    `MAX_SEGMENTS`, the newest segments of similar size are compacted, so each row is rewritten O(log n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partitioning: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = f"{schema}, version int"
        self._columns = StructType.fromDDL(schema).names
        self._partition = expr(partitioning).cast("int").alias("part")
        self._ranged = partitioning == BY_KEY_RANGE
        commits = [
            name
            for name in files.list_children(spark, f"{path}/commits")
            if name.endswith(".json")
        ]
        state = (
            files.read_json(spark, commits[-1])
            if commits
            else {"version": 0, "segments": []}
        )
        self._version = state["version"]
        self._segments = [_Segment(*entry) for entry in state["segments"]]

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return not self._version

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only `partitions`. The large base segment is not shuffled."""
        df = self._scan(self._segments[:1], partitions)
        delta_segments = self._segments[1:]
        if delta_segments:
            changes = self._scan(delta_segments, partitions)
            changed_keys = broadcast_if_small(
                changes.select(*self.key), _row_count(delta_segments)
            )
            df = df.join(changed_keys, self.key, "left_anti").unionByName(
                self._newest(changes)
            )
        return df.select(*self._columns)

    def lookup(self, batch: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the rows that match `batch` on the full key, or on the key columns in `on`, filtering at the scan.

        Partitions that the batch does not touch are pruned. Files are sorted by key, so a batch with few stores
        reads only the row groups and pages that contain those stores.
        """
        if self.is_new:
            return self.read()
        keys = batch.select(*(on or self.key)).distinct()
        if self._ranged:
            df = self._scan(self._ranges_touched_by(keys))
        else:
            df = self._scan(self._segments, None if on else self.partitions_of(batch))
        key_col = keys.columns[0]
        values = [
            value
            for (value,) in batch.select(key_col)
            .distinct()
            .limit(MAX_PUSHED_VALUES + 1)
            .collect()
        ]
        if len(values) <= MAX_PUSHED_VALUES:
            df = df.filter(col(key_col).isin(values))
        df = df.join(broadcast_if_small(keys), keys.columns, "left_semi")
        return (self._newest(df) if len(self._segments) > 1 else df).select(
            *self._columns
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows in `df`."""
        return [row.part for row in df.select(self._partition).distinct().collect()]

    def seed(self, df: DataFrame) -> None:
        """Load the initial data, unless the table already has a commit."""
        if self.is_new:
            self._commit([self._write(checkpoint(df) if self._ranged else df)])

    def seed_packed(
        self, series: DataFrame, expand: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Seed the table from series packed along the last key column. `expand` must unpack them without a shuffle.

        The series are range-partitioned first, so the expanded rows, however wide, are never written as shuffle data.
        """
        if not self._ranged:
            self.seed(expand(series))
        elif self.is_new:
            series, (*keys, packed_col) = checkpoint(series), self.key
            num_partitions = _range_count(
                series.select(F.sum(F.size(packed_col))).first()[0] or 0
            )
            self._commit(
                [
                    self._write(
                        expand(series.repartitionByRange(num_partitions, *keys)),
                        in_ranges=True,
                    )
                ]
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys in `df` must be unique. Empty input is a no-op."""
        df = checkpoint(df)
        if df.isEmpty():
            return
        self._commit([*self._segments, self._write(df)])
        if len(self._segments) > MAX_SEGMENTS:
            self._merge_newest_segments()

    def absent(self, batch: DataFrame) -> DataFrame:
        """Return the rows of `batch` whose key is not in the table."""
        return (
            batch
            if self.is_new
            else batch.join(self.lookup(batch).hint("merge"), self.key, "left_anti")
        )

    def _ranges_touched_by(self, keys: DataFrame) -> list[_Segment]:
        """Prune each segment to the partitions whose min/max range contains a first-column value from `keys`.

        Keys are bucketed by the partition boundaries, so the data collected to the driver scales with the number of
        partitions rather than the number of keys.
        """
        key_col = self.key[0]
        bounds = {
            float(end)
            for seg in self._segments
            for low, high in seg.spans.values()
            for end in (low, high + 1)
        }
        binner = Bucketizer(
            splits=[-math.inf, *sorted(bounds | {0.0}), math.inf],
            inputCol=key_col,
            outputCol="_bin",
        )
        binned = binner.transform(keys.select(key_col).dropna()).groupBy("_bin")
        key_ranges = sorted(
            binned.agg(
                F.min(key_col).alias("low"), F.max(key_col).alias("high")
            ).collect()
        )

        def overlaps_keys(low: int, high: int) -> bool:
            index = bisect_left(key_ranges, low, key=lambda row: row.high)
            return index < len(key_ranges) and key_ranges[index].low <= high

        return [
            seg._replace(
                sizes={
                    part: size
                    for part, size in seg.sizes.items()
                    if overlaps_keys(*seg.spans[part])
                }
            )
            for seg in self._segments
        ]

    def _scan(
        self, segments: Sequence[_Segment], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        folders = [
            f"{self.path}/data/{segment.folder}/part={part}"
            for segment in segments
            for part in segment.sizes
            if partitions is None or int(part) in partitions
        ]
        if not folders:
            return create_small_dataframe(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(*folders)

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.key)
            .agg(max_by(struct("*"), "version").alias("row"))
            .select("row.*")
        )

    def _merge_newest_segments(self) -> None:
        older = self._segments[:-2]
        to_compact = self._segments[-2:]
        while older and _row_count(older[-1:]) <= 2 * _row_count(to_compact):
            to_compact.insert(0, older.pop())
        self._commit([*older, self._write(self._newest(self._scan(to_compact)))])

    def _write(self, df: DataFrame, in_ranges: bool = False) -> _Segment:
        name = uuid.uuid4().hex
        folder = f"{self.path}/data/{name}"
        df = df.select(*self._columns, lit(self._version + 1).alias("version"))
        if self._ranged:
            output = (
                df
                if in_ranges
                else df.repartitionByRange(_range_count(df.count()), *self.key)
            )
            output = output.select("*", self._partition)
            aggs = [F.min(self.key[0]), F.max(self.key[0])]
        else:
            # Rebalancing writes few files per partition, but still splits a partition too large for a single task.
            output = df.select("*", self._partition).hint("rebalance", "part")
            aggs = []
        output.sortWithinPartitions("part", *self.key).write.partitionBy(
            "part"
        ).parquet(folder, compression="zstd")
        stats = (
            self.spark.read.schema(output.schema)
            .parquet(folder)
            .groupBy("part")
            .agg(count("*"), *aggs)
            .collect()
        )
        return _Segment(
            name,
            {str(row.part): row[1] for row in stats},
            {str(row.part): row[2:] for row in stats},
        )

    def _commit(self, segments: list[_Segment]) -> None:
        state = {"version": self._version + 1, "segments": segments}
        files.publish_json(
            self.spark, f"{self.path}/commits/{state['version']:010}.json", state
        )
        self._version, self._segments = state["version"], segments


def _range_count(num_rows: int) -> int:
    return max(1, math.ceil(num_rows / ROWS_PER_RANGE))


def _row_count(segments: Sequence[_Segment]) -> int:
    return sum(sum(segment.sizes.values()) for segment in segments)
