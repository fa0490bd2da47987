"""Schemas and readers for the input tables.

An input folder holds each table as Parquet (`sales_history.parquet`, a file or a folder). The five tables of a delivery
may instead be the CSV files that stores send (`train.csv` and so on). Schemas are never inferred. Reading the history,
covariates or stores for a model fails on incomplete keys or conflicting duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nanvl,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tillcast.functions.text import DATE_FORMAT
from tillcast.operators.keys import deduplicate_strict
from tillcast.operators.series import (
    distinct_by_series,
    pack_history,
    materialise_series,
)
from tillcast.panel import VALUE_COLUMNS, MEASURES, ROW_KEY, TARGET, Panel
from tillcast.runtime import checkpoint, run_concurrently
from tillcast.sources import files
from tillcast.sources.delivery_folders import LINES_SCHEMA, Store, read_delivery_folders


@dataclass(frozen=True)
class Table:
    """A table's name and schema. `copy_key` is the deduplication key that identifies redelivered rows."""

    name: str
    schema: str
    copy_key: tuple[str, ...] = ()
    csv_file: str | None = None
    csv_header: str | None = None


HISTORY = Table(
    "sales_history",
    "store bigint, dept bigint, ds date, weekly_sales double, is_holiday boolean",
    ROW_KEY,
    csv_file="train.csv",
    csv_header="Store,Dept,Date,Weekly_Sales,IsHoliday",
)
REQUESTS = Table(
    "forecast_requests",
    "store bigint, dept bigint, ds date, is_holiday boolean",
    ROW_KEY,
    csv_file="test.csv",
    csv_header="Store,Dept,Date,IsHoliday",
)
COVARIATES = Table(
    "store_features",
    f"store bigint, ds date, {', '.join(f'{name} double' for name in MEASURES)}, is_holiday boolean",
    ("store", "ds"),
    csv_file="features.csv",
    csv_header=(
        "Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,CPI,Unemployment,IsHoliday"
    ),
)
STORES = Table(
    "stores",
    "store bigint, store_type string, store_size bigint",
    ("store",),
    csv_file="stores.csv",
    csv_header="Store,Type,Size",
)
TEMPLATE = Table(
    "submission_template",
    "id string, weekly_sales double, line_no bigint",
    csv_file="sampleSubmission.csv",
    csv_header="Id,Weekly_Sales",
)
CSV_LINES = Table("csv_lines", LINES_SCHEMA)
FEED = Table(
    "sales_feed",
    "report_id bigint, store bigint, dept bigint, ds date, weekly_sales double, is_holiday boolean, "
    "reported_at timestamp",
    ("report_id",),
)
FORECAST_LOG = Table(
    "forecast_log",
    "store bigint, dept bigint, ds date, model_name string, cutoff date, yhat double",
    (*ROW_KEY, "model_name", "cutoff"),
)
RUN_METRICS = Table(
    "run_metrics",
    "entry_id bigint, run_id bigint, run_group string, job_type string, metric string, metric_value double, "
    "logged_at timestamp",
    ("entry_id",),
)
MODEL_ARTIFACTS = Table(
    "model_artifacts",
    "artifact_id bigint, artifact_name string, run_id bigint, aliases array<string>, metadata_json string, "
    "logged_at timestamp",
)
HOLIDAYS = Table("holiday_days", "holiday_date date, holiday_name string")
FROZEN_WEIGHTS = Table(
    "frozen_weights",
    "weight_id bigint, layer_no int, unit_no int, input_no int, weight double",
)

# The five tables of a delivery, keyed by the short names used in exports and reports.
BUNDLE = {
    "train": HISTORY,
    "test": REQUESTS,
    "features": COVARIATES,
    "stores": STORES,
    "sample_submission": TEMPLATE,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in one input folder."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists as either Parquet or CSV."""
        return files.exists(self.spark, self.path(table)) or (
            table.csv_file is not None
            and files.exists(self.spark, f"{self.folder}/{table.csv_file}")
        )

    def require(self, *tables: Table) -> None:
        """Fail fast with a single error that lists every missing table."""
        missing = [table for table in tables if not self.has(table)]
        if missing:
            names = (
                " or ".join(filter(None, (f"{table.name}.parquet", table.csv_file)))
                for table in missing
            )
            raise FileNotFoundError(f"{self.folder} lacks: {'; '.join(names)}")

    def read(self, table: Table) -> DataFrame:
        """Read a table without deduplicating it. For a versioned table, read the latest version."""
        if files.exists(self.spark, self.path(table)):
            return self.spark.read.schema(table.schema).parquet(
                files.current_version_path(self.spark, self.path(table))
            )
        self.require(table)
        return read_delivered_csv(self.spark, f"{self.folder}/{table.csv_file}", table)

    def read_any(self, name: str) -> DataFrame:
        """Read a user-supplied Parquet table using its stored schema."""
        return self.spark.read.parquet(
            files.current_version_path(self.spark, f"{self.folder}/{name}.parquet")
        )

    def delivered_lines(self) -> DataFrame:
        """Read the `csv_lines` table, falling back to the lines in the numbered delivery folders."""
        if self.has(CSV_LINES) or all(
            error for *_, error in Store.at(self.spark, self.folder).entries()
        ):
            return self.read(CSV_LINES)
        return read_delivery_folders(self.spark, self.folder).lines

    def distinct(self, table: Table) -> DataFrame:
        """Read a table and deduplicate it on its `copy_key`, if it has one."""
        df = self.read(table)
        return df.dropDuplicates(list(table.copy_key)) if table.copy_key else df

    def history(self, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
        """Return the keys and `columns` of the deduplicated history, partitioned by series."""
        return distinct_by_series(
            self.read(HISTORY).select(*ROW_KEY, *columns), checked=True
        )

    def series(self, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
        """Return the history packed into one row per series, including weeks with null sales."""
        return pack_history(self.read(HISTORY).select(*ROW_KEY, *columns))

    def observed_series(
        self, columns: Sequence[str] = VALUE_COLUMNS, keep_empty: bool = False
    ) -> DataFrame:
        """Return `series` without the weeks with null sales. Empty series are dropped unless `keep_empty` is set."""
        df = self.read(HISTORY)
        has_sales = isnotnull(TARGET)
        if keep_empty:
            return pack_history(df.select(*ROW_KEY, *columns), only=has_sales)
        return pack_history(df.filter(has_sales).select(*ROW_KEY, *columns))

    def sales_panel(self, series: DataFrame | None = None) -> Panel:
        """Materialise the history, or `series` if given, as a panel for forecasters that need no other tables."""
        return Panel(materialise_series(self.series() if series is None else series))

    def panel(self, series: DataFrame | None = None) -> Panel:
        """Materialise the history, or `series` if given, as a panel with covariates and stores."""
        self.require(*([HISTORY] if series is None else []), COVARIATES, STORES)
        tables = run_concurrently(
            self.spark,
            lambda: materialise_series(self.series() if series is None else series),
            lambda: checkpoint(
                deduplicate_strict(self.read(COVARIATES), COVARIATES.copy_key)
            ),
            lambda: checkpoint(deduplicate_strict(self.read(STORES), STORES.copy_key)),
        )
        return Panel(*tables)


def read_delivered_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a clean CSV delivery and map its headers to the table's columns. An invalid header or value fails the job.

    `NA`, `NaN` and empty fields are read as null. The template's `line_no` increases monotonically in file order.
    """
    fields = StructType.fromDDL(table.schema).fields
    header_fields = list(zip(table.csv_header.split(","), fields))
    df = spark.read.csv(
        path,
        StructType(
            [StructField(header, field.dataType) for header, field in header_fields]
        ),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="NA",
        dateFormat=DATE_FORMAT,
        escape='"',
    )
    columns = [
        (
            nanvl(header, lit(None)) if field.dataType == DoubleType() else col(header)
        ).alias(field.name)
        for header, field in header_fields
    ]
    if table is TEMPLATE:
        # Spark does not guarantee the order of file splits, so sort them before numbering the rows.
        with_position = df.select(
            "*", "_metadata.file_path", "_metadata.file_block_start"
        ).withColumn("position", monotonically_increasing_id())
        ordered = with_position.orderBy("file_path", "file_block_start", "position")
        return checkpoint(
            ordered.select(
                *columns, (monotonically_increasing_id() + 1).alias("line_no")
            )
        )
    return df.select(*columns)
