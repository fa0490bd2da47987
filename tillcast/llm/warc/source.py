"""The `warc` data source and its entry points, `read_warc` and `write_warc`.

Each row is one WARC record. The schema selects what is read: `path`, `offset`, `http_header`, `payload`, and any header
by its snake_case name, such as `warc_type`, as a string or long. Header filters are evaluated before the content block
is read, and blocks are skipped entirely if the schema has neither `http_header` nor `payload`. Missing headers are
null. A corrupt archive fails the read with an error that reports its path and position.

Options: `partitionBytes` for reading; `compression` (`gzip` or `none`), `maxFileBytes` and `splitBytes` for writing.
"""

from __future__ import annotations

import io
import json
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from tillcast.llm.warc.records import Record, format_record, scan_records
from tillcast.sources.files import qualify_path

DEFAULT_COLUMNS = (
    "warc_type string, warc_record_id string, warc_date string, warc_target_uri string, warc_payload_digest string, "
    "warc_refers_to string, content_type string, content_length long, http_header binary, payload binary"
)
_POSITION_COLUMNS = "path string, offset long"
_BLOCK_COLUMNS = ("http_header", "payload")
_READ_ONLY_COLUMNS = ("path", "offset", "content_length")
_ACRONYMS = ("warc", "id", "uri", "ip")
_INDEX_PREFIX = "_splits-"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession, path: str, columns: str = DEFAULT_COLUMNS, **options: object
) -> DataFrame:
    """Read a WARC file or folder, returning each record's `path` and `offset` followed by the requested `columns`.

    Enables `spark.sql.python.filterPushdown.enabled` for the session, as the source cannot be read without it.
    """
    _register(spark)
    position_schema = StructType.fromDDL(_POSITION_COLUMNS)
    data_fields = [
        field
        for field in StructType.fromDDL(columns)
        if field.name.lower() not in position_schema.names
    ]
    reader = (
        spark.read.format("warc")
        .schema(StructType([*position_schema, *data_fields]))
        .options(pushFilters=True, **options)
    )
    # Spark 4.1 only replans a Python source for queries with a filter; an unfiltered query would inherit the previous
    # query's filters. Pushdown is therefore enabled only here, where an always-true predicate forces replanning.
    return reader.load(qualify_path(spark, path)).where("offset >= 0")


def write_warc(records_df: DataFrame, folder: str, **options: object) -> None:
    """Append the rows as WARC records to the archives in `folder`."""
    _register(records_df.sparkSession)
    records_df.write.format("warc").mode("append").options(**options).save(
        qualify_path(records_df.sparkSession, folder)
    )


class WarcDataSource(api.DataSource):
    """Data source that reads a WARC file or folder and appends archives to a folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{_POSITION_COLUMNS}, {DEFAULT_COLUMNS}"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options, schema)


@dataclass
class WarcPartition(api.InputPartition):
    """The byte ranges read by one task, as (path, start, end) tuples."""

    ranges: list[tuple[str, int, int]]


class WarcReader(api.DataSourceReader):
    """Plans partitions of roughly equal size and reads the records that match the pushed-down filters."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self.location = options["path"]
        self.schema = schema
        self.partition_bytes = int(options.get("partitionBytes", 32 << 20))
        self.takes_filters = options.get("pushFilters") == "true"
        self.filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        if not self.takes_filters:
            return filters
        self.filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> Sequence[WarcPartition]:
        """Split files at indexed record boundaries, where available, and pack small ranges into shared partitions."""
        partitions = [WarcPartition([])]
        remaining_bytes = self.partition_bytes
        for path, start, end in self._ranges():
            if end - start > remaining_bytes and partitions[-1].ranges:
                partitions.append(WarcPartition([]))
                remaining_bytes = self.partition_bytes
            partitions[-1].ranges.append((path, start, end))
            remaining_bytes -= end - start
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._rows(*byte_range) for byte_range in partition.ranges
        ):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _ranges(self) -> Iterator[tuple[str, int, int]]:
        filesystem, root = _resolve_filesystem(self.location)
        root_info = filesystem.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
        splits: dict[str, list[int]] = {}
        for entry in entries:
            if entry.base_name.startswith(_INDEX_PREFIX):
                with filesystem.open_input_stream(entry.path) as index:
                    splits |= json.loads(index.read())
        for entry in sorted(entries, key=lambda entry: entry.path):
            if entry.is_file and (
                entry is root_info or entry.base_name.endswith((".warc", ".warc.gz"))
            ):
                for start, end in pairwise(
                    [*splits.get(entry.base_name, [0]), entry.size]
                ):
                    yield entry.path, start, end

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict[str, Any]]:
        needs_block = any(name in self.schema.names for name in _BLOCK_COLUMNS)
        with io.BufferedReader(
            _resolve_filesystem(self.location)[0].open_input_file(path), 1 << 18
        ) as file:
            try:
                for record in scan_records(file, start, end):
                    row = self._header_values(record) | {
                        "path": path,
                        "offset": record.offset,
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield (
                            row
                            | dict(
                                zip(_BLOCK_COLUMNS, record.read_block(), strict=True)
                            )
                            if needs_block
                            else row
                        )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def _header_values(self, record: Record) -> dict[str, Any]:
        values = {}
        for field in self.schema.fields:
            if field.name not in _BLOCK_COLUMNS:
                value = record.headers.get(field.name.lower().replace("_", "-"))
                if value is not None and isinstance(field.dataType, IntegralType):
                    value = int(value) if value.removeprefix("-").isdecimal() else None
                values[field.name] = value
        return values


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The files written by a successful task, each with the record offsets at which it can be split."""

    splits: dict[str, list[int]]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes separate `.open` files per task attempt and, on commit, renames only those of successful attempts."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        compression = options.get("compression", "gzip")
        if compression not in ("gzip", "none"):
            raise ValueError(f"compression must be gzip or none, not {compression}")
        self.location = options["path"]
        self.compress = compression == "gzip"
        self.max_file_bytes = int(options.get("maxFileBytes", 1 << 30))
        self.split_bytes = int(options.get("splitBytes", 32 << 20))
        self.headers = {
            name: "-".join(
                part.upper() if part in _ACRONYMS else part.capitalize()
                for part in name.split("_")
            )
            for name in schema.names
            if name not in _BLOCK_COLUMNS + _READ_ONLY_COLUMNS
        }

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, folder = _resolve_filesystem(self.location)
        filesystem.create_dir(folder)
        records = (self._format(row) for batch in iterator for row in batch.to_pylist())
        commit_message = WarcCommitMessage({})
        for first_record in records:
            name = f"part-{uuid.uuid4().hex}.warc" + (".gz" if self.compress else "")
            splits = commit_message.splits[name] = [0]
            with filesystem.open_output_stream(
                f"{folder}/{name}.open", compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    if file.tell() - splits[-1] >= self.split_bytes:
                        splits.append(file.tell())
                    file.write(record)
                    if file.tell() >= self.max_file_bytes:
                        break
        return commit_message

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, folder = _resolve_filesystem(self.location)
        filesystem.create_dir(folder)
        splits = {
            name: offsets
            for message in messages
            for name, offsets in message.splits.items()
        }
        for name in splits:
            filesystem.move(f"{folder}/{name}.open", f"{folder}/{name}")
        with filesystem.open_output_stream(
            f"{folder}/{_INDEX_PREFIX}{uuid.uuid4().hex}.json"
        ) as index:
            index.write(json.dumps(splits).encode())

    def _format(self, row: dict[str, Any]) -> bytes:
        block = b"".join(row.get(name) or b"" for name in _BLOCK_COLUMNS)
        return format_record(
            {header: row[name] for name, header in self.headers.items()},
            block,
            self.compress,
        )


def _register(spark: SparkSession) -> None:
    """Register the source. Spark looks it up in the thread's active session, so set that too: new threads have none."""
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a location. Hadoop formats local paths as `file:/path`, without escaping."""
    path = re.sub(r"^file:/+", "/", location)
    return (
        fs.FileSystem.from_uri(path)
        if re.match(r"\w+:/", path)
        else (fs.LocalFileSystem(), path)
    )


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(condition, (api.IsNull, api.IsNotNull, *_COMPARISONS))
    return is_supported and condition.attribute[0] not in _BLOCK_COLUMNS


def _evaluate_filter(condition: api.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate the condition against a row using SQL three-valued logic."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
