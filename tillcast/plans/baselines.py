"""Jobs for cross-validation folds and the two baseline forecasters that need no training."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.models import FixedLinear, SeasonalNaive
from tillcast.models.evaluation import FoldProtocol, backtest
from tillcast.operators import folds as fold_ops
from tillcast.operators.profiling import union_all
from tillcast.operators.series import truncate_at_cutoff
from tillcast.panel import FOLD_COUNT, FOLD_WEEKS, ROW_KEY, Panel
from tillcast.plans import steps
from tillcast.runtime import map_concurrently
from tillcast.sources.tables import HISTORY, REQUESTS, Inputs
from tillcast.tracking.registry import CANDIDATE, PRODUCTION, Registry
from tillcast.tracking.runs import Run, read_log

BASELINE_MODEL = "seasonal-naive"


def time_folds(
    spark: SparkSession,
    input_dir: str,
    folds: int = FOLD_COUNT,
    weeks: int = FOLD_WEEKS,
) -> DataFrame:
    """Return the date ranges and row counts of the expanding-window folds used by every backtest."""
    history_df = Inputs(spark, input_dir).history(columns=[])
    return fold_ops.fold_table(spark, fold_ops.time_folds(history_df, folds, weeks))


def fold_datasets(
    spark: SparkSession,
    input_dir: str,
    folds: int = FOLD_COUNT,
    weeks: int = FOLD_WEEKS,
) -> DataFrame:
    """Split the history into training and validation rows for each fold, masking the validation targets."""
    inputs = Inputs(spark, input_dir)
    # Only the fold dates are needed, so compute them from the source table to avoid a shuffle by series.
    return fold_ops.split_rows(
        inputs.history(), fold_ops.time_folds(inputs.read(HISTORY), folds, weeks)
    )


def seasonal_naive_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    folds: int = FOLD_COUNT,
    weeks: int = FOLD_WEEKS,
) -> DataFrame:
    """Backtest the seasonal naive model and return per-fold metrics, which are also logged and saved as a report."""
    panel = Inputs(spark, input_dir).sales_panel()
    protocol = FoldProtocol(folds, weeks)
    run = _baseline_run(spark, steps.resolve_output_folder(spark, output_dir), protocol)
    splits = protocol.split(panel)
    return steps.record_backtest(run, backtest(SeasonalNaive(), panel, splits), splits)


def metrics_log_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the baseline's fold results with their WMAE mean and standard deviation, and return the logged entries.

    Metrics are logged twice to simulate a job restart. Logging must be idempotent, leaving one entry per metric.
    """
    panel = Inputs(spark, input_dir).sales_panel()
    protocol = FoldProtocol()
    splits = protocol.split(panel)
    report = fold_ops.fold_report(backtest(SeasonalNaive(), panel, splits), splits)
    run = _baseline_run(spark, steps.resolve_output_folder(spark, output_dir), protocol)
    metrics = steps.fold_metrics(report)
    del metrics["cv_mae_mean"]
    run.log_table("folds", report, ["fold"])
    run.log_metrics(metrics)
    run.log_metrics(metrics)
    entries_df = read_log(spark, run.folder).filter(col("run_id") == run.id)
    return entries_df.select(
        "metric", "run_name", "run_group", "job_type", "metric_value"
    )


def seasonal_naive_submission(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast every request with last year's value or a fallback median, and write the submission file."""
    inputs = Inputs(spark, input_dir)
    inputs.require(HISTORY, REQUESTS)
    forecasts_df = (
        SeasonalNaive().fit(inputs.sales_panel()).predict(inputs.read(REQUESTS))
    )
    submission_df = steps.build_submission(inputs, forecasts_df)
    steps.write_submission(
        submission_df, steps.resolve_output_folder(spark, output_dir), BASELINE_MODEL
    )
    return submission_df.drop("requested")


def stored_baseline_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the previous baseline as 'production' and the current one as 'candidate', then score requests by alias.

    The first version excludes the most recent eight weeks. Registering the second updates 'latest' and leaves
    'production' unchanged, so the result shows side by side what a model promotion would change.
    """
    inputs = Inputs(spark, input_dir)
    forecaster = SeasonalNaive()
    panel = inputs.sales_panel()
    truncated_df = truncate_at_cutoff(
        panel.series, fold_ops.cutoff_before_newest(inputs.read(HISTORY), FOLD_WEEKS)
    )
    models = map_concurrently(spark, forecaster.fit, [Panel(truncated_df), panel])

    registry = Registry(spark, steps.resolve_output_folder(spark, output_dir))
    for model, aliases in zip(models, (PRODUCTION, CANDIDATE), strict=True):
        registry.publish(
            model,
            {BASELINE_MODEL: aliases},
            steps.model_metadata("seasonal_naive", forecaster),
        )

    def score_requests(alias: str) -> DataFrame:
        entry = registry.resolve(BASELINE_MODEL, alias)
        forecasts_df = entry.load(spark).predict(inputs.read(REQUESTS))
        return forecasts_df.select(
            lit(alias).alias("alias"),
            *ROW_KEY,
            lit(entry.version).alias("version"),
            "yhat",
        )

    return union_all(map_concurrently(spark, score_requests, PRODUCTION))


def recursive_linear_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast recursively with a fixed linear model, feeding each week's clipped prediction back into the features."""
    inputs = Inputs(spark, input_dir)
    return (
        FixedLinear()
        .fit(inputs.sales_panel())
        .predict(inputs.read(REQUESTS).select(*ROW_KEY))
    )


def recursive_linear_backtest(
    spark: SparkSession,
    input_dir: str,
    folds: int = FOLD_COUNT,
    weeks: int = FOLD_WEEKS,
) -> DataFrame:
    """Backtest the fixed linear model, recomputing medians per fold without leaking validation targets."""
    panel = Inputs(spark, input_dir).sales_panel()
    splits = FoldProtocol(folds, weeks).split(panel)
    return fold_ops.fold_report(backtest(FixedLinear(), panel, splits), splits)


def _baseline_run(spark: SparkSession, folder: str, protocol: FoldProtocol) -> Run:
    settings = SeasonalNaive().settings() | asdict(protocol)
    return Run(
        spark, folder, "seasonal_naive_cv", "classical", "cross_validation", settings
    )
