"""Jobs that prepare the sales history for models with a 52-step context and a 39-step forecast horizon.

All jobs drop weeks with null sales and treat the remaining rows as consecutive, ignoring date gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    col,
    create_map,
    explode,
    lit,
)

from tillcast.models.evaluation import simple_holdout_scores
from tillcast.operators import windows
from tillcast.operators.covariates import join_with_basic_imputation
from tillcast.operators.ranking import number_rows
from tillcast.operators.series import series_length, to_long_format, unpack
from tillcast.panel import (
    CONTEXT_LENGTH,
    FOLD_WEEKS,
    HORIZON,
    MEASURES,
    ROW_KEY,
    SERIES,
    TARGET,
)
from tillcast.plans.steps import log_coverage, resolve_output_folder
from tillcast.runtime import checkpoint
from tillcast.sources.tables import COVARIATES, REQUESTS, STORES, Inputs


def long_format_preparation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshape to long format, keep series long enough for training, and flag those long enough for evaluation.

    Logs the retained series and row counts to a preprocessing run.
    """
    series = checkpoint(Inputs(spark, input_dir).observed_series(keep_empty=True))
    log_coverage(
        resolve_output_folder(spark, output_dir), "long_format", series, CONTEXT_LENGTH
    )
    eligible_series = series.filter(series_length() >= CONTEXT_LENGTH).withColumn(
        "for_evaluation", series_length() >= CONTEXT_LENGTH + HORIZON
    )
    return to_long_format(
        unpack(eligible_series), extras=["is_holiday", "for_evaluation"]
    )


def tail_holdout(
    spark: SparkSession, input_dir: str, weeks: int = FOLD_WEEKS
) -> DataFrame:
    """Hold out the last `weeks` rows of each series, so the cutoff date varies by series."""
    holdout = windows.build_holdout(
        Inputs(spark, input_dir).observed_series(), horizon=weeks, context=1
    )
    return unpack(
        holdout.select(*ROW_KEY, "step", "cutoff", "train_rows", TARGET, "is_holiday")
    )


def context_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build per-series context windows: the last 52 values for serving, and the 52 before the last 39 for holdout."""
    skip_by_usage = create_map(lit("serve"), lit(0), lit("holdout"), lit(HORIZON))
    series = Inputs(spark, input_dir).observed_series([TARGET])
    series_by_usage = series.select("*", explode(skip_by_usage).alias("usage", "skip"))
    skip = col("skip")
    return series_by_usage.filter(series_length() >= CONTEXT_LENGTH + skip).select(
        *SERIES, "usage", *windows.build_context_columns(skip=skip)
    )


def training_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build all sliding windows of 52 inputs and 39 targets for each series."""
    return windows.build_sliding_windows(
        Inputs(spark, input_dir).observed_series([TARGET])
    )


def window_scaling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply standard and robust scaling to each series' latest context window, using that window's statistics."""
    return windows.scale_contexts(
        windows.get_latest_contexts(Inputs(spark, input_dir).observed_series([TARGET]))
    )


def trend_decompose(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each series' latest context window into a smoothed trend and a residual."""
    return windows.decompose_contexts(
        Inputs(spark, input_dir).observed_series([TARGET])
    )


def context_patches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each series' latest context window into five overlapping patches of 16 values, and summarise each."""
    return windows.patch_contexts(Inputs(spark, input_dir).observed_series([TARGET]))


def future_covariates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate the 39 weeks after each series' last observation and join the known future covariates."""
    inputs = Inputs(spark, input_dir)
    eligible_series = inputs.observed_series(columns=[]).filter(
        series_length() >= CONTEXT_LENGTH
    )
    last_dates = checkpoint(
        eligible_series.select(*SERIES, array_max("ds").alias("last_ds"))
    )
    joined = join_with_basic_imputation(
        windows.build_future_grid(last_dates),
        inputs.distinct(COVARIATES),
        inputs.read(STORES),
    )
    return joined.select(
        *ROW_KEY, "step", "is_holiday", *MEASURES, "store_type", "store_size"
    )


def request_readiness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many requests a window model can forecast per series, and the reason for incomplete coverage."""
    inputs = Inputs(spark, input_dir)
    return windows.check_request_coverage(
        inputs.read(REQUESTS), inputs.observed_series(columns=[])
    )


def horizon_holdout_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank simple untrained forecasters on the 39-step holdout. The best one is the baseline for window models."""
    scores = simple_holdout_scores(Inputs(spark, input_dir).observed_series())
    return number_rows(scores, "setting_rank", asc_nulls_last("wmae"), "setting")
