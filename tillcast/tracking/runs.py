"""Metric logging and reports for experiment runs.

An output folder's log is a regular `run_metrics` table, so `tracking.rankings` can query it directly. It is append-only
and partitioned by run, so an interrupted job loses no logged data and any number of runs can log concurrently.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

from tillcast.runtime import create_small_dataframe
from tillcast.sources import files
from tillcast.sources.csv_files import write_ordered_csv
from tillcast.sources.stored_table import append, read_or_empty
from tillcast.sources.tables import RUN_METRICS

LOG_SCHEMA = f"{RUN_METRICS.schema}, run_name string"
# Floating-point sums vary slightly with summation order, so values within this tolerance are not logged again.
_RELATIVE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Run:
    """An experiment run in an output folder. The same name and settings resume a run; new settings start a new one."""

    spark: SparkSession
    folder: str
    name: str
    group: str
    job_type: str
    settings: Mapping[str, Any] = field(default_factory=dict)

    @property
    def id(self) -> int:
        """The run ID used in the metrics log and the registry."""
        return stable_id(self.name, json.dumps(self.settings, sort_keys=True))

    def log_metrics(self, metrics: Mapping[str, float | None]) -> None:
        """Append metrics idempotently. A changed value, for example from newer data, supersedes the previous one."""
        rows = [
            (metric, None if value is None else float(value))
            for metric, value in metrics.items()
        ]
        self.log_metric_rows(
            create_small_dataframe(
                self.spark, rows, "metric string, metric_value double"
            ).coalesce(1)
        )

    def log_metric_rows(self, df: DataFrame) -> None:
        """Like `log_metrics`, but for a DataFrame of any size with `metric` and `metric_value` columns."""
        path = f"{log_path(self.folder)}/run_id={self.id}"
        if files.exists(self.spark, path):
            existing = _current(read_or_empty(self.spark, path, LOG_SCHEMA))
            value = col("metric_value")
            previous = col("held")
            unchanged = value.eqNullSafe(previous) | (
                F.abs(value - previous) <= _RELATIVE_TOLERANCE * F.abs(previous)
            )
            existing = existing.select(col("metric").alias("name"), value.alias("held"))
            df = df.join(
                existing, (col("metric") == col("name")) & unchanged, "left_anti"
            )
            if df.isEmpty():
                return
        else:
            files.write_json(
                self.spark, self.report_path("settings.json"), self.settings
            )
        now = lit(datetime.now(UTC))
        metadata_columns = {
            "entry_id": shiftrightunsigned(xxhash64(lit(self.id), "metric", now), 1),
            "run_name": lit(self.name),
            "run_group": lit(self.group),
            "job_type": lit(self.job_type),
            "logged_at": now,
        }
        append(df.withColumns(metadata_columns), path)

    def log_table(self, name: str, df: DataFrame, order_by: Sequence[str]) -> None:
        """Write a result table as a CSV report for this run. A rerun supersedes it with a new version."""
        write_ordered_csv(df, self.report_path(name), order_by)

    def report_path(self, name: str) -> str:
        """Return the path of the named report for this run."""
        return f"{self.folder}/reports/{self.name}/{self.id}/{name}"


def log_path(folder: str) -> str:
    """Return the path of an output folder's metrics log."""
    return f"{folder}/{RUN_METRICS.name}.parquet"


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest entry for each run and metric from an output folder's log."""
    return _current(read_or_empty(spark, log_path(folder), LOG_SCHEMA))


def stable_id(*parts: Any) -> int:
    """Hash `parts` to a deterministic, non-negative 63-bit ID."""
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8]) >> 1


def _current(entries: DataFrame) -> DataFrame:
    entry = struct(
        "logged_at", "entry_id", "run_name", "run_group", "job_type", "metric_value"
    )
    return (
        entries.groupBy("run_id", "metric")
        .agg(F.max(entry).alias("last"))
        .select("run_id", "metric", "last.*")
    )
