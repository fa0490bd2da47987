"""Streaming jobs on the weekly sales feed. Each stores its tables under `streams/<job>` in the output folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull

from tillcast.functions import metrics
from tillcast.operators import feed
from tillcast.operators.forecast_log import BATCH
from tillcast.operators.lags import rolling_names
from tillcast.operators.profiling import weekly_means
from tillcast.panel import VALUE_COLUMNS, ROW_KEY, SERIES
from tillcast.plans.maintenance import accept_reports
from tillcast.plans.steps import resolve_output_folder
from tillcast.sources.stored_table import (
    BY_DATE,
    BY_KEY_RANGE,
    UNPARTITIONED,
    StoredTable,
)
from tillcast.sources.tables import FEED, FORECAST_LOG, HISTORY, Inputs
from tillcast.streaming.runner import process_new_files

WEEKLY_MEAN_SCHEMA = (
    "ds date, series_count bigint, value_count bigint, mean_sales double"
)
ACCURACY_SCHEMA = "model_name string, cutoff date, ds date, scored_rows bigint, weight_sum bigint, wmae double, mae double"
TAIL_SCHEMA = (
    "store bigint, dept bigint, last_ds date, last_sales double, "
    + "".join(f"{name} double, " for name in rolling_names())
    + "tail array<struct<ds: date, reported_at: timestamp, report_id: bigint, weekly_sales: double>>"
)


def stream_feed_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest actuals for each series and week. An older report never overwrites a later correction."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/feed_upsert"
    actuals = _actuals_table(spark, folder)
    _upsert_actuals(actuals, input_dir, folder, files_per_batch)
    return actuals.read().select(*ROW_KEY, *VALUE_COLUMNS, "report_id")


def stream_weekly_mean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the mean of reported sales per week, recomputing it when actuals are corrected or retracted."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/weekly_mean"
    actuals = _actuals_table(spark, folder)
    means = StoredTable(
        spark, f"{folder}/means", WEEKLY_MEAN_SCHEMA, ["ds"], UNPARTITIONED
    )

    def refresh(dates: Sequence[int]) -> None:
        means.upsert(
            weekly_means(actuals.read(dates)).withColumnRenamed(
                "row_count", "series_count"
            )
        )

    _upsert_actuals(actuals, input_dir, folder, files_per_batch, refresh)
    return means.read()


def stream_forecast_accuracy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain error metrics per logged model, cutoff and week as actuals arrive or are corrected.

    New forecast log files are ingested once, deduplicated and partitioned by date, so a batch reads only its own dates.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/forecast_accuracy"
    actuals = _actuals_table(spark, folder)
    forecasts = StoredTable(
        spark,
        f"{folder}/forecasts",
        FORECAST_LOG.schema,
        FORECAST_LOG.copy_key,
        BY_DATE,
    )
    scores = StoredTable(
        spark, f"{folder}/scores", ACCURACY_SCHEMA, [*BATCH, "ds"], UNPARTITIONED
    )

    def refresh(dates: Sequence[int]) -> None:
        # Keep retracted actuals in the join, so a week that loses all its actuals is rewritten with a count of 0.
        joined = (
            forecasts.read(dates)
            .filter(isnotnull("yhat"))
            .join(actuals.read(dates).hint("merge"), list(ROW_KEY))
        )
        error_aggs = [
            *metrics.pooled_errors(),
            metrics.weight_sum().alias("weight_sum"),
        ]
        scores.upsert(joined.groupBy(*BATCH, "ds").agg(*error_aggs))

    def upsert_forecasts(batch: DataFrame) -> None:
        forecasts.upsert(batch.dropDuplicates(forecasts.key))
        if not actuals.is_new:
            refresh(forecasts.partitions_of(batch))

    process_new_files(
        spark, input_dir, FORECAST_LOG, f"{folder}/log_progress", upsert_forecasts
    )
    _upsert_actuals(actuals, input_dir, folder, files_per_batch, refresh)
    return scores.read().filter(col("scored_rows") > 0)


def stream_tail_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each series' latest sales value and rolling statistics for the next forecast.

    The table is seeded from the history and its state is bounded at 26 rows per series. Each batch writes only
    the series it contains.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/tail_stats"
    tails = StoredTable(spark, f"{folder}/tails", TAIL_SCHEMA, SERIES, BY_KEY_RANGE)
    history = feed.as_unreported(Inputs(spark, input_dir).read(HISTORY))
    tails.seed(feed.series_tails(history))

    def process_batch(reports: DataFrame) -> None:
        updates = accept_reports(reports, folder).drop("is_holiday")
        tails.upsert(
            feed.series_tails(
                tails.lookup(updates)
                .select(*SERIES, inline("tail"))
                .unionByName(updates)
            )
        )

    process_new_files(
        spark, input_dir, FEED, f"{folder}/progress", process_batch, files_per_batch
    )
    return tails.read().drop("tail")


def _actuals_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/figures", FEED.schema, ROW_KEY, BY_DATE)


def _upsert_actuals(
    actuals: StoredTable,
    input_dir: str,
    folder: str,
    files_per_batch: int | None,
    refresh: Callable[[Sequence[int]], None] | None = None,
) -> None:
    """Upsert the feed into `actuals`, calling `refresh` with the affected date partitions after each batch.

    A date is refreshed even if its reports change nothing, so a retried batch completes any work that the first
    attempt left unfinished.
    """

    def process_batch(reports: DataFrame) -> None:
        updates = accept_reports(reports, folder)
        actuals.upsert(
            feed.newer_than_stored(updates, actuals.lookup(updates)).drop("replaced")
        )
        if refresh:
            refresh(actuals.partitions_of(updates))

    process_new_files(
        actuals.spark,
        input_dir,
        FEED,
        f"{folder}/progress",
        process_batch,
        files_per_batch,
    )
