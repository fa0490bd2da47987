"""Load and cache models and tables on each Python worker, bypassing driver memory."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark import SparkFiles
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import SparkSession

from tillcast.runtime import new_temp_folder
from tillcast.sources import files

_staging_lock = threading.Lock()
_staged_copies: dict[tuple[str, uuid.UUID], str] = {}


def make_cached_loader[Loaded](
    spark: SparkSession,
    name: str,
    path: str | None,
    load: Callable[[str | None], Loaded],
) -> Callable[[], Loaded]:
    """Return a loader for use in tasks that calls `load(local_path)` on first use and caches it per worker process.

    `name` identifies what `load` builds from the file or folder and is part of the cache key. Workers keep their most
    recent results across queries, and reload when the content of `path` changes.
    """
    cache_key = uuid.uuid5(
        uuid.NAMESPACE_URL, repr((name, path and files.fingerprint(spark, path)))
    )
    resolve_path = _local_path(spark, path, cache_key) if path else lambda: None

    def get_or_load() -> Loaded:
        if (value := ModelCache.get(cache_key)) is None:
            ModelCache.add(cache_key, value := load(resolve_path()))
        return value

    return get_or_load


def _local_path(
    spark: SparkSession, path: str, cache_key: uuid.UUID
) -> Callable[[], str]:
    """Return a local path resolver. Mounted paths are read in place; Spark copies others to each executor's disk."""
    if not (mounted_path := files.mounted_path(spark, path)):
        # Spark identifies distributed files by base name only, so stage a copy under a unique name first.
        with _staging_lock:
            if (
                staging_key := (spark.sparkContext.applicationId, cache_key)
            ) not in _staged_copies:
                files.copy(
                    spark, path, staged_path := new_temp_folder(spark, "worker-copy")
                )
                _staged_copies[staging_key] = staged_path
        path = _staged_copies[staging_key]
        mounted_path = files.mounted_path(spark, path)
    if mounted_path:
        return lambda: mounted_path
    spark.sparkContext.addFile(path, recursive=True)
    return lambda: SparkFiles.get(path.rpartition("/")[2])
