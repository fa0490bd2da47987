"""Jobs that evaluate, validate and post-process the forecasts in the forecast log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, isnotnull

from tillcast.models import SeasonalNaive
from tillcast.operators import forecast_log, submission
from tillcast.panel import ROW_KEY, TARGET
from tillcast.plans.steps import resolve_output_folder
from tillcast.runtime import checkpoint
from tillcast.sources.csv_files import write_ordered_csv
from tillcast.sources.tables import (
    FORECAST_LOG,
    HISTORY,
    REQUESTS,
    STORES,
    TEMPLATE,
    Inputs,
)


def metric_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score logged forecasts against actuals, per model and cutoff, with holiday-weighted and unweighted metrics."""
    return forecast_log.metric_report(
        _load_forecasts_with_actuals(Inputs(spark, input_dir))
    )


def series_score_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Macro-average each model's per-series scores, weighting all series equally regardless of size."""
    inputs = Inputs(spark, input_dir)
    return forecast_log.mean_series_score(
        inputs.distinct(FORECAST_LOG), inputs.read(HISTORY)
    )


def error_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each model's error by store, department, store type and forecast horizon in weeks."""
    inputs = Inputs(spark, input_dir)
    return forecast_log.error_breakdown(
        _load_forecasts_with_actuals(inputs).filter(isnotnull("yhat")),
        inputs.read(STORES),
    )


def skill_over_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each logged model with the seasonal baseline on the same rows, using only data up to its cutoff."""
    inputs = Inputs(spark, input_dir)
    panel = inputs.sales_panel(inputs.series([TARGET]))
    scored_df = _load_forecasts_with_actuals(inputs).filter(isnotnull("yhat"))
    return forecast_log.compare_with_baseline(
        SeasonalNaive().at_own_cutoffs(panel, scored_df, "baseline"), "baseline"
    )


def forecast_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each batch of forecasts by count, range and mean, before and after clipping at zero."""
    return forecast_log.summarise_forecasts(
        Inputs(spark, input_dir).distinct(FORECAST_LOG)
    )


def align_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each model's latest forecasts to the requests, leaving nulls for unmatched requests.

    The result is also written to `aligned/model_name=<name>` in template order. Requests not in the template sort last.
    """
    inputs = Inputs(spark, input_dir)
    aligned_df = checkpoint(
        forecast_log.align_to_requests(
            inputs.distinct(REQUESTS), inputs.read(FORECAST_LOG), inputs.read(TEMPLATE)
        )
    )
    path = f"{resolve_output_folder(spark, output_dir)}/aligned"
    write_ordered_csv(
        aligned_df,
        path,
        [asc_nulls_last("line_no"), *ROW_KEY],
        partition_by=["model_name"],
    )
    return aligned_df


def validate_submission(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each model's latest forecasts against the template: same row count, same IDs and no missing values."""
    inputs = Inputs(spark, input_dir)
    latest_df = forecast_log.newest_batches(inputs.read(FORECAST_LOG)).dropDuplicates(
        list(FORECAST_LOG.copy_key)
    )
    return submission.check_against_template(
        latest_df, inputs.read(TEMPLATE), by=forecast_log.BATCH
    )


def split_submission_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the template's string IDs into store, department and date, flagging malformed IDs."""
    return submission.split_ids(Inputs(spark, input_dir).read(TEMPLATE))


def append_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append forecasts, clipped at zero, to the history to form one continuous panel of actual and predicted sales."""
    inputs = Inputs(spark, input_dir)
    return forecast_log.extend_history(
        inputs.distinct(HISTORY), inputs.read(FORECAST_LOG)
    )


def _load_forecasts_with_actuals(inputs: Inputs) -> DataFrame:
    return forecast_log.join_actuals(
        inputs.distinct(FORECAST_LOG), inputs.read(HISTORY)
    )
