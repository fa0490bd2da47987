"""Test helpers for building inputs and reading outputs without Spark."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import week_date, is_holiday
from tillcast.operators.series import pack
from tillcast.runtime import create_small_dataframe
from tillcast.sources.tables import HISTORY

SERIES_KEY = ["store", "dept"]
ROW_KEY = [*SERIES_KEY, "ds"]


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, sorted by `sort_columns` if given."""
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def read_table(folder: str | Path, name: str) -> pd.DataFrame:
    """Read an input table and drop duplicate rows."""
    return pd.read_parquet(f"{folder}/{name}.parquet").drop_duplicates()


def read_observed_history(folder: str | Path) -> pd.DataFrame:
    """Read the distinct history rows with non-null sales, sorted by series and date."""
    return read_table(folder, "sales_history").dropna().sort_values(ROW_KEY)


def read_series_values(folder: str | Path) -> dict[tuple[int, int], np.ndarray]:
    """Read the non-null sales of each series in chronological order."""
    return {
        key: group.weekly_sales.to_numpy()
        for key, group in read_observed_history(folder).groupby(SERIES_KEY)
    }


def history_rows(series: dict[tuple[int, int], list | np.ndarray]) -> list[tuple]:
    """Build history rows for series that all start in week 0 and have no gaps."""
    return [
        (
            *key,
            week_date(week),
            None if value is None else float(value),
            is_holiday(week_date(week)),
        )
        for key, values in series.items()
        for week, value in enumerate(values)
    ]


def packed(
    spark: SparkSession, series: dict[tuple[int, int], list | np.ndarray]
) -> DataFrame:
    """Build a DataFrame of packed series from the output of `history_rows`."""
    return pack(create_small_dataframe(spark, history_rows(series), HISTORY.schema))


def get_latest_version_dir(output_dir: Path) -> Path:
    """Return the directory of the latest successfully written version of an output."""
    return max(output_dir.glob("edition-*/_SUCCESS")).parent


def read_csv_parts(output_dir: Path, partition: str = "") -> pd.DataFrame:
    """Read and concatenate the part files of a CSV output, or of one of its partitions, in filename order."""
    return pd.concat(
        map(
            pd.read_csv,
            sorted((get_latest_version_dir(output_dir) / partition).glob("part-*.csv")),
        ),
        ignore_index=True,
    )


def get_report_dir(folder: Path, run_name: str) -> Path:
    """Return the report directory for `run_name`, which must match exactly one run."""
    (report_dir,) = (folder / "reports" / run_name).iterdir()
    return report_dir


def fraction_within_factor_two(forecasts: pd.DataFrame, folder: str | Path) -> float:
    """Return the fraction of forecast series whose mean `yhat` is within a factor of 2 of their recent mean sales.

    The recent mean covers the last 52 observations. Series with fewer observations are excluded.
    """
    recent_means = {
        key: values[-52:].mean()
        for key, values in read_series_values(folder).items()
        if len(values) >= 52
    }
    forecast_means = forecasts.groupby(SERIES_KEY).yhat.mean().dropna()
    return np.mean(
        [
            0.5 <= mean / recent_means[key] <= 2
            for key, mean in forecast_means.items()
            if key in recent_means
        ]
    )


def read_logged_metrics(folder: str | Path, run_name: str) -> dict[str, float]:
    """Read a run's metrics, asserting that each was logged only once."""
    metrics_df = pd.read_parquet(f"{folder}/run_metrics.parquet")
    metrics_df = metrics_df[metrics_df.run_name == run_name]
    assert metrics_df.metric.is_unique
    return dict(zip(metrics_df.metric, metrics_df.metric_value, strict=True))


def wmae(actuals: pd.DataFrame, forecasts: pd.Series | np.ndarray | float) -> float:
    """Return the holiday-weighted mean absolute error over rows with non-null sales, or NaN if a forecast is missing."""
    errors = (actuals.weekly_sales - forecasts).abs()
    has_sales = actuals.weekly_sales.notna()
    return np.average(
        errors[has_sales], weights=np.where(actuals.is_holiday, 5, 1)[has_sales]
    )


def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the smallest value at which the cumulative weight reaches half of the total."""
    order = np.argsort(values)
    return values[order][
        np.argmax(np.cumsum(weights[order]) >= (0.5 - 1e-12) * weights.sum())
    ]
