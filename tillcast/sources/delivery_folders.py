"""Read delivery folders into a DataFrame of numbered lines, regardless of file content or size.

Spark's text reader strips byte-order marks, skips hidden files and decompresses by extension, but a delivery must stay
intact so it can be returned to the sender. Tasks therefore read byte ranges directly through Arrow file systems. The
first pass counts the lines that start in each split, giving the second pass its line number offsets. The lines
themselves are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.runtime import checkpoint, create_small_dataframe
from tillcast.sources import files

LINES_SCHEMA = "line_id bigint, bundle_id bigint, file_name string, line_no bigint, line_text string"
SPLIT_BYTES = 16 << 20

_FILES_SCHEMA = (
    "folder string, bundle_id bigint, file_name string, size bigint, problem string"
)
_BUNDLE_FOLDER = re.compile(r"(?:bundle_id=)?(-?[0-9]{1,19})")
# Hadoop creates a .crc sidecar for every file it writes to the local file system.
_CHECKSUM_FILE = re.compile(r"\..+\.crc")
_SPLITS_PER_TASK = 8
_READ_AHEAD_BYTES = 1 << 16


class DeliveredFiles(NamedTuple):
    """The `lines` of all readable files, plus the folder, file name and problem of each `skipped` entry."""

    lines: DataFrame
    skipped: DataFrame


def read_delivery_folders(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DeliveredFiles:
    """Recursively read all files in the subfolders of `folder` that are named by bundle id.

    LF is the only line terminator, and a trailing LF does not add an empty line. Lines are unchanged, except that
    invalid UTF-8 bytes become U+FFFD. `line_id` increases by bundle, file name and `line_no`, regardless of
    `split_bytes`. Files are skipped as 'empty', 'unreadable' (if any split cannot be read) or 'outside_bundles'.
    """
    store = Store.at(spark, folder)
    entries = create_small_dataframe(spark, store.entries(), _FILES_SCHEMA).repartition(
        spark.sparkContext.defaultParallelism
    )
    file_listing = checkpoint(_flat_map(entries, store.list_bundle, entries.schema))

    total_bytes = file_listing.select(F.sum("size")).first()[0] or 0
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / split_bytes / _SPLITS_PER_TASK),
    )
    start_offsets = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits = file_listing.where(isnull("problem")).withColumn("start", start_offsets)
    splits = splits.withColumn("end", least(col("start") + split_bytes, "size"))
    splits = splits.repartition(num_tasks, "bundle_id", "file_name", "start")
    line_counts = checkpoint(
        _flat_map(
            splits,
            store.count_lines,
            StructType(list(splits.schema)).add("lines", "long"),
        )
    )

    file_window = Window.partitionBy("bundle_id", "file_name")
    line_offset = F.sum("lines").over(file_window.orderBy("start")) - col("lines")
    with_offsets = line_counts.withColumns(
        {"before": line_offset, "problem": F.max("problem").over(file_window)}
    )
    with_offsets = _with_line_id_offsets(
        with_offsets.where(isnull("problem") & (col("lines") > 0)), num_tasks
    )
    skipped = file_listing.unionByName(line_counts.select(*file_listing.columns)).where(
        isnotnull("problem")
    )
    return DeliveredFiles(
        with_offsets.mapInArrow(store.read_lines, LINES_SCHEMA),
        skipped.drop("size").distinct(),
    )


@dataclass(frozen=True)
class Store:
    """A root folder on an Arrow file system that executors can access directly."""

    file_system: fs.FileSystem
    root: str

    @staticmethod
    def at(spark: SparkSession, folder: str) -> Store:
        """Create a `Store` from a Spark folder path."""
        return Store(*files.arrow_location(spark, folder))

    def entries(self) -> list[tuple]:
        """Return one row per top-level entry, flagging anything other than a bundle folder as 'outside_bundles'."""
        rows = []
        for entry in self.file_system.get_file_info(fs.FileSelector(self.root)):
            name_match = (
                entry.type == fs.FileType.Directory
                and _BUNDLE_FOLDER.fullmatch(entry.base_name)
            )
            bundle_id = (
                int(name_match[1])
                if name_match and abs(int(name_match[1])) < 2**63
                else None
            )
            rows.append(
                (
                    entry.base_name,
                    bundle_id,
                    None,
                    None,
                    "outside_bundles" if bundle_id is None else None,
                )
            )
        if duplicate_ids := [
            n
            for n, count in Counter(row[1] for row in rows).items()
            if n is not None and count > 1
        ]:
            raise ValueError(
                f"{self.root} has several folders for the bundle(s) {sorted(duplicate_ids)}"
            )
        return rows

    def list_bundle(self, bundle: dict) -> list[dict]:
        """Recursively list a bundle's files, with paths relative to the bundle folder."""
        if bundle["problem"]:
            return [bundle]
        folder = f"{self.root}/{bundle['folder']}"
        try:
            entries = self.file_system.get_file_info(
                fs.FileSelector(folder, recursive=True)
            )
        except OSError:
            return [bundle | {"problem": "unreadable"}]
        sizes = {
            entry.path.removeprefix(f"{folder}/"): entry.size
            for entry in entries
            if entry.is_file and not _CHECKSUM_FILE.fullmatch(entry.base_name)
        }
        return [
            bundle | {"file_name": name, "size": n, "problem": None if n else "empty"}
            for name, n in sizes.items()
        ]

    def count_lines(self, split: dict) -> list[dict]:
        """Add `lines`, the number of lines that start in the split, or flag the split as 'unreadable'."""
        try:
            with self._open(split) as file:
                return [
                    split
                    | {
                        "lines": _up_to_last_byte(file, split).count(b"\n")
                        + (split["start"] == 0)
                    }
                ]
        except OSError:
            return [split | {"problem": "unreadable"}]

    def read_lines(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the lines that start in each split, reading past the split boundary to complete the last line."""
        for split in (row for batch in batches for row in batch.to_pylist()):
            with self._open(split) as file:
                parts, found_newline = [_up_to_last_byte(file, split)], False
                while not found_newline and (chunk := file.read(_READ_AHEAD_BYTES)):
                    part, found_newline, _ = chunk.partition(b"\n")
                    parts.append(part)
            lines = (
                b"".join(parts)
                .decode(errors="replace")
                .split("\n")[split["start"] > 0 :]
            )
            if len(lines) != split["lines"]:
                raise OSError(
                    f"{split['folder']}/{split['file_name']} changed while it was being read"
                )
            line_numbers = np.arange(1, len(lines) + 1)
            source_cols = {
                name: pa.repeat(split[name], len(lines))
                for name in ("bundle_id", "file_name")
            }
            line_cols = {"line_no": split["before"] + line_numbers, "line_text": lines}
            yield pa.record_batch(
                {"line_id": split["ids_before"] + line_numbers}
                | source_cols
                | line_cols
            )

    def _open(self, split: dict) -> pa.NativeFile:
        return self.file_system.open_input_file(
            f"{self.root}/{split['folder']}/{split['file_name']}"
        )


def _up_to_last_byte(file: pa.NativeFile, split: dict) -> bytes:
    """Read the split's byte range shifted back by one, so every LF read precedes a line that starts in the split."""
    file.seek(offset := max(split["start"] - 1, 0))
    return file.read(split["end"] - 1 - offset)


def _flat_map(
    df: DataFrame, func: Callable[[dict], list[dict]], schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [result for row in batch.to_pylist() for result in func(row)],
                arrow_schema,
            )

    return df.mapInArrow(map_batches, schema)


def _with_line_id_offsets(splits: DataFrame, num_tasks: int) -> DataFrame:
    """Add `ids_before`, the total line count of all preceding splits. Collects only one total per partition."""
    sort_by = ["bundle_id", "file_name", "start"]
    partitioned = checkpoint(
        splits.repartitionByRange(num_tasks, *sort_by).withColumn(
            "task", spark_partition_id()
        )
    )
    totals = dict(partitioned.groupBy("task").sum("lines").collect())
    offsets = " ".join(
        map(
            str,
            accumulate((totals.get(task, 0) for task in range(num_tasks)), initial=0),
        )
    )
    offset_in_task = F.sum("lines").over(
        Window.partitionBy("task").orderBy(*sort_by)
    ) - col("lines")
    task_offset = F.split(lit(offsets), " ").cast("array<bigint>")[col("task")]
    return partitioned.repartitionById(num_tasks, "task").withColumn(
        "ids_before", task_offset + offset_in_task
    )
