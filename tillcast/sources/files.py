"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import json
import logging
import re
import uuid
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
_VERSION_PREFIX = "edition-"
_VERSION_DIGITS = 6


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it can be stored and used from any working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths directly inside `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().toString() for status in file_system.listStatus(hadoop_path)
    )


def new_version_path(spark: SparkSession, output: str) -> str:
    """Return the path for the next version of `output`, which supersedes earlier versions once fully written.

    Overwriting in place would delete the old data first, leaving readers with no data if the job then failed.
    """
    latest_version = max(
        (int(path[-_VERSION_DIGITS:]) for path in _list_versions(spark, output)),
        default=0,
    )
    version_path = f"{output}/{_VERSION_PREFIX}{latest_version + 1:0{_VERSION_DIGITS}}"
    logger.info("delivering %s", version_path)
    return version_path


def current_version_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest complete version, or `output` itself if it is a file or an unversioned folder."""
    if not (version_paths := _list_versions(spark, output)):
        return output
    for version_path in reversed(version_paths):
        if is_complete(spark, version_path):
            return version_path
    raise FileNotFoundError(f"no write to {output} has finished")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for `path`, or None if it is not on a local or mounted file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def arrow_location(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return an Arrow file system (local, HDFS, S3, GCS or Azure) and path that Python workers can open directly."""
    if local_path := mounted_path(spark, path):
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", qualify_path(spark, path)))


def fingerprint(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of a file, or of each direct child of a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    entries = file_system.listStatus(hadoop_path)
    return sorted(
        (entry.getPath().toString(), entry.getLen(), entry.getModificationTime())
        for entry in entries
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder to a new path, streaming its contents."""
    sc = spark.sparkContext
    file_util = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        False,
        sc._jsc.hadoopConfiguration(),
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(content).encode())


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON document by renaming a temporary file. Raise `FileExistsError` if `path` exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))


def _list_versions(spark: SparkSession, output: str) -> list[str]:
    file_system, pattern = resolve_hadoop_path(
        spark, f"{output}/{_VERSION_PREFIX}{'[0-9]' * _VERSION_DIGITS}"
    )
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(pattern) or ()
    )
