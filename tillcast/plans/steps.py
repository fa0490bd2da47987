"""Shared job steps: resolving the output folder, logging results and writing submissions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.models import Forecaster
from tillcast.operators.folds import Fold, fold_report, summary_columns
from tillcast.operators.forecast_log import summarise_forecasts
from tillcast.operators.profiling import coverage
from tillcast.operators.submission import fill_template
from tillcast.panel import TARGET
from tillcast.runtime import checkpoint, run_concurrently, new_temp_folder
from tillcast.sources.csv_files import write_ordered_csv
from tillcast.sources.tables import TEMPLATE, Inputs
from tillcast.tracking.registry import CANDIDATE, ModelVersion, Registry
from tillcast.tracking.runs import Run

logger = logging.getLogger(__name__)

Params = Mapping[str, Any] | None

FOLD_METRICS = ("fold", "train_rows", "valid_rows", "wmae", "mae", "holiday_wmae_part")
FORECAST_METRICS = (
    "rows_predicted",
    "prediction_min",
    "prediction_max",
    "prediction_mean",
)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new temporary path in the shared folder."""
    folder = str(output_dir) if output_dir else new_temp_folder(spark, "output")
    logger.info("writing to %s", folder)
    return folder


def validation_run(
    spark: SparkSession, folder: str, family: str, settings: Mapping[str, Any]
) -> Run:
    """Return a model family's cross-validation run. Models registered with the same settings reference this run."""
    return Run(spark, folder, f"{family}_cv", family, "cross_validation", settings)


def artifact_name(family: str) -> str:
    """Return the registry name of a model family."""
    return family.replace("_", "-")


def model_metadata(
    family: str, forecaster: Forecaster, val_wmae: float | None = None
) -> dict[str, Any]:
    """Build the registry metadata for a model."""
    return {
        "architecture": family,
        "val_wmae": val_wmae,
        "settings": forecaster.settings(),
    }


def fold_metrics(report: DataFrame) -> dict[str, float | None]:
    """Flatten a `fold_report` into per-fold metrics such as `fold_2_wmae`, plus summary metrics."""
    by_fold = {
        f"fold_{row.fold}_{name}": row[name]
        for row in report.collect()
        for name in FOLD_METRICS
    }
    return by_fold | report.coalesce(1).agg(*summary_columns()).first().asDict()


def record_backtest(
    run: Run,
    scored: DataFrame,
    folds: Sequence[Fold],
    extra_metrics: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Compute per-fold backtest metrics, log them to `run`, and return the fold report."""
    report = fold_report(scored, folds)
    run_concurrently(
        run.spark,
        lambda: run.log_metrics(fold_metrics(report) | dict(extra_metrics or {})),
        lambda: run.log_table("folds", report, ["fold"]),
    )
    return report


def log_coverage(folder: str, name: str, series: DataFrame, min_length: int) -> None:
    """Log to a preprocessing run how many series and rows pass the `min_length` filter."""
    counts = coverage(series, [min_length]).first().asDict()
    settings = {"min_length": counts.pop("min_length")}
    Run(
        series.sparkSession,
        folder,
        f"{name}_preprocessing",
        name,
        "preprocessing",
        settings,
    ).log_metrics(counts)


def restore_or_publish(
    inputs: Inputs, folder: str, name: str, alias: str, default: Forecaster | None
) -> ModelVersion:
    """Resolve a registered model. If `name` has no versions, fit and register `default` first, when provided."""
    registry = Registry(inputs.spark, folder)
    if default and not registry.holds(name):
        metadata = model_metadata(name.replace("-", "_"), default)
        registry.publish(default.fit(inputs.sales_panel()), {name: CANDIDATE}, metadata)
    return registry.resolve(name, alias)


def log_forecast_summary(
    run: Run, forecasts: DataFrame, extra_metrics: Mapping[str, float] | None = None
) -> None:
    """Log the count, range and mean of a batch of forecasts."""
    summary = (
        summarise_forecasts(forecasts, by=()).select(*FORECAST_METRICS).first().asDict()
    )
    run.log_metrics(summary | dict(extra_metrics or {}))


def build_submission(inputs: Inputs, forecasts: DataFrame) -> DataFrame:
    """Fill the input template with forecasts, or generate ids from the requests if there is no template."""
    return checkpoint(
        fill_template(
            forecasts, inputs.read(TEMPLATE) if inputs.has(TEMPLATE) else None
        )
    )


def write_submission(
    submission: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write `submissions/<name>` as CSV with the template's header and row order, partitioned by `partition_by`.

    A rerun writes a new version that supersedes the previous one.
    """
    column_mapping = zip(("id", TARGET), TEMPLATE.csv_header.split(","), strict=True)
    columns = [col(column).alias(header_name) for column, header_name in column_mapping]
    write_ordered_csv(
        submission,
        f"{folder}/submissions/{name}",
        ["line_no", "id"],
        [*partition_by, *columns],
        partition_by,
    )
