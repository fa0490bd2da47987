"""Tests for panels whose keys and time steps differ from the weekly sales data."""

from datetime import date

import pandas as pd
import pytest

from tests.helpers import (
    get_latest_version_dir,
    read_csv_parts,
    get_report_dir,
    to_pandas,
)
from tillcast import cli
from tillcast.models.evaluation import FoldProtocol
from tillcast.operators.lags import calendar_lags
from tillcast.operators.series import build_panel
from tillcast.operators.windows import build_future_grid
from tillcast.panel import PanelSpec, TimeStep
from tillcast.plans import baselines
from tillcast.plans.panels import backtest_and_forecast
from tillcast.runtime import create_small_dataframe

VISITS = PanelSpec(["cutoff"], "day", "visits", step=TimeStep("day"), season=3)


def day(day_of_month):
    return date(2024, 3, day_of_month)


@pytest.fixture(scope="module")
def visits(spark):
    """Daily visits whose key name collides with an internal column. 'b' has a gap; 'new' starts in the last fold."""
    counts = {
        "a": {1: 10, 2: 20, 3: -30, 4: 40, 5: 50, 6: 60},
        "b": {1: 1, 3: 3, 5: 5},
        "new": {6: 7},
    }
    rows = [
        (key, day(day_of_month), count)
        for key, daily_counts in counts.items()
        for day_of_month, count in daily_counts.items()
    ]
    return create_small_dataframe(
        spark, rows + rows[:2], "cutoff string, day date, visits int"
    )


def test_daily_panel_with_string_key_matches_hand_computed_forecasts(visits, tmp_path):
    result_df = backtest_and_forecast(
        visits, VISITS, str(tmp_path), "visits", FoldProtocol(2, 2), horizon=2
    )

    assert result_df.columns == ["cutoff", "day", "fold", "visits", "yhat"]
    assert sorted((key, ds.day, *rest) for key, ds, *rest in result_df.collect()) == [
        ("a", 3, 1, -30, 15),
        ("a", 4, 1, 40, 10),
        ("a", 5, 2, 50, 20),
        ("a", 6, 2, 60, 0),
        ("a", 7, 0, None, 40),
        ("a", 8, 0, None, 50),
        ("b", 3, 1, 3, 1),
        ("b", 5, 2, 5, 2),
        ("b", 6, 0, None, 3),
        ("b", 7, 0, None, 3),
        ("new", 6, 2, 7, 6.5),
        ("new", 7, 0, None, 7),
        ("new", 8, 0, None, 7),
    ]
    report = read_csv_parts(get_report_dir(tmp_path, "visits_cv") / "folds")
    assert (
        report.wmae.tolist() == report.mae.tolist() == pytest.approx([77 / 3, 93.5 / 4])
    )
    assert list(
        pd.read_parquet(
            get_latest_version_dir(tmp_path / "tables" / "visits_forecasts")
        )
    ) == ["cutoff", "day", "yhat"]


def test_rejects_insufficient_history_missing_columns_and_invalid_specs(
    visits, tmp_path
):
    with pytest.raises(ValueError, match="need 8 dates"):
        backtest_and_forecast(
            visits, VISITS, str(tmp_path), "visits", FoldProtocol(3, 2)
        )
    with pytest.raises(ValueError, match="shop, ds, weekly_sales"):
        build_panel(visits, PanelSpec(["shop"]))
    with pytest.raises(ValueError, match="fallback levels"):
        PanelSpec(["shop"], fallbacks=[["region"]])
    with pytest.raises(ValueError, match="not 2 hour"):
        TimeStep.parse("2 hours")


@pytest.mark.parametrize(
    ("step", "dates"),
    [
        ("2 days", ["2024-02-25", "2024-02-27", "2024-02-29", "2024-03-02"]),
        ("week", ["2024-02-12", "2024-02-19", "2024-02-26", "2024-03-04"]),
        ("3 months", ["2023-08-15", "2023-11-15", "2024-02-15", "2024-05-15"]),
        ("month_end", ["2023-12-31", "2024-01-31", "2024-02-29", "2024-03-31"]),
    ],
)
def test_lags_and_future_dates_use_configured_time_step(spark, step, dates):
    first, _, third, fourth = map(date.fromisoformat, dates)
    spec = PanelSpec(["shop"], "last_ds", "sold", step=TimeStep.parse(step))
    sales_df = create_small_dataframe(
        spark,
        [("x", first, 1.0), ("x", third, 3.0)],
        "shop string, last_ds date, sold double",
    )

    latest_df = sales_df.withColumns(calendar_lags([1, 2], spec)).where("sold = 3")
    assert latest_df.select("lag_1", "lag_2").first() == (None, 1)
    assert build_future_grid(latest_df, 1, spec).collect() == [("x", fourth, 1)]


def test_sales_panel_specified_via_cli_matches_baseline_metrics(
    spark, awkward_dir, tmp_path
):
    spec_args = "--keys store dept --time ds --target weekly_sales --holiday is_holiday --fallbacks dept store".split()
    io_args = [
        "--input-dir",
        awkward_dir,
        "--table",
        "sales_history",
        "--output-dir",
        str(tmp_path),
    ]
    cli.main(["described_panel_forecast", *io_args, *spec_args])

    report = read_csv_parts(
        get_report_dir(tmp_path, "sales_history_cv") / "folds"
    ).select_dtypes("number")
    expected = to_pandas(baselines.seasonal_naive_backtest(spark, awkward_dir), "fold")[
        report.columns
    ]
    pd.testing.assert_frame_equal(report, expected, check_dtype=False, rtol=1e-12)
