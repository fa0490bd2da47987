"""Tests for the statistical models that are fitted per series."""

from datetime import timedelta

import numpy as np
import pytest

from tests.awkward_tables import week_date, write_table
from tests.helpers import (
    ROW_KEY,
    SERIES_KEY,
    history_rows,
    read_logged_metrics,
    read_observed_history,
    packed,
    read_csv_parts,
    get_report_dir,
    fraction_within_factor_two,
    to_pandas,
    wmae,
)
from tillcast.models.per_series import evaluate_series
from tillcast.models.sarima import Sarima
from tillcast.models.trend_seasonal import TrendSeasonal
from tillcast.plans import statistical
from tillcast.runtime import create_small_dataframe
from tillcast.sources.tables import HISTORY, HOLIDAYS

JOBS = {
    "sarima": statistical.sarima_series_evaluation,
    "trend_seasonal": statistical.trend_seasonal_series_evaluation,
}


@pytest.mark.parametrize("method", JOBS)
def test_model_outperforms_training_mean_on_most_series(
    spark, data_root, tmp_path, method
):
    input_dir = str(data_root / "sf0.01")
    results = to_pandas(
        JOBS[method](spark, input_dir, str(tmp_path)), *SERIES_KEY
    ).set_index(SERIES_KEY)

    win_count = 0
    for key, rows in read_observed_history(input_dir).groupby(SERIES_KEY):
        result, holdout = results.loc[key], rows.tail(8)
        assert result.n_rows == len(rows)
        if result.status == "ok":
            assert (result.forecasts >= 0).all()
            assert result.wmae == pytest.approx(wmae(holdout, result.forecasts))
            win_count += result.wmae < wmae(holdout, rows.weekly_sales.iloc[:-8].mean())
    assert win_count > 0.75 * results.eligible.sum()

    run_name = f"{method}_all_series"
    assert read_logged_metrics(tmp_path, run_name)["mean_series_wmae"] == pytest.approx(
        results.wmae.mean()
    )
    assert (
        read_csv_parts(get_report_dir(tmp_path, run_name) / "series").status.tolist()
        == results.status.tolist()
    )


@pytest.mark.parametrize(
    ("method", "longest_skipped"), [("sarima", 68), ("trend_seasonal", 28)]
)
def test_skips_short_series_and_fits_edge_cases(
    spark, awkward_dir, method, longest_skipped
):
    results = to_pandas(JOBS[method](spark, awkward_dir))
    assert {longest_skipped, longest_skipped + 1} <= set(results.n_rows)
    assert results.eligible.equals(results.n_rows > longest_skipped)
    assert (
        results.status.tolist()
        == np.where(results.eligible, "ok", "skipped_too_short").tolist()
    )
    assert results.eligible.equals(results.wmae.notna()) and results.eligible.equals(
        results.forecasts.notna()
    )


def test_selected_series_scores_match_full_evaluation(spark, sample_dir, tmp_path):
    selected = to_pandas(
        statistical.selected_series_experiment(spark, sample_dir, str(tmp_path)),
        "sales_rank",
    )
    best_sellers = (
        read_observed_history(sample_dir)
        .groupby(SERIES_KEY)
        .weekly_sales.sum()
        .nlargest(5)
        .index
    )

    for method, count in [("sarima", 3), ("trend_seasonal", 5)]:
        rows = selected[selected.method == method].set_index(SERIES_KEY)
        assert rows.index.equals(best_sellers[:count])
        assert rows.wmae.equals(
            to_pandas(JOBS[method](spark, sample_dir))
            .set_index(SERIES_KEY)
            .wmae[rows.index]
        )
        assert rows.method_mean_wmae.tolist() == pytest.approx(
            [rows.wmae.mean()] * count
        )
        assert (
            len(
                read_csv_parts(
                    get_report_dir(tmp_path, f"{method}_selected_series") / "series"
                )
            )
            == count
        )


def test_experiment_accepts_explicit_series_keys(spark, awkward_dir):
    results = statistical.selected_series_experiment(
        spark, awkward_dir, series=[(10, 29), (404, 404)]
    ).collect()
    assert {(row.method, row.dept, row.status) for row in results} == {
        ("sarima", 29, "skipped_too_short"),
        ("trend_seasonal", 29, "ok"),
    }


def test_failures_are_isolated_per_series(spark):
    class FailingModel:
        min_train_rows = 1

        def forecast(self, days, values, future_days):
            return [np.log(values[-1]) + 1 // int(values[0])] * len(future_days)

    series_df = packed(
        spark,
        {(1, 1): [1, 1, 3], (1, 2): [0, 1, 3], (1, 3): [1, -1, 3], (1, 4): [1, 3]},
    )
    results = (
        evaluate_series(series_df, FailingModel(), holdout=1).orderBy("dept").collect()
    )
    assert [(row.status, row.wmae) for row in results] == [
        ("ok", 2),
        ("failed: ZeroDivisionError", None),
        ("failed: not finite", None),
        ("skipped_too_short", None),
    ]


@pytest.mark.parametrize("method", [Sarima(), TrendSeasonal()])
def test_holdout_sales_do_not_leak_into_forecasts(spark, method):
    values = np.random.default_rng(5).normal(100, 10, 120)
    series_df = packed(
        spark, {(1, 1): values, (1, 2): np.concatenate([values[:-8], np.zeros(8)])}
    )
    first, second = evaluate_series(series_df, method).collect()
    assert first.forecasts == second.forecasts and first.wmae != second.wmae


def test_sarima_recovers_known_coefficients():
    ar = 0.5
    seasonal_ar = 0.7
    ma = 0.3
    seasonal_ma = -0.4
    season = 12
    shocks = np.random.default_rng(6).normal(size=3000)
    series = np.zeros(3000)
    for t in range(season + 1, len(series)):
        ar_term = ar * series[t - 1] + seasonal_ar * (
            series[t - season] - ar * series[t - season - 1]
        )
        ma_term = (
            shocks[t]
            + ma * shocks[t - 1]
            + seasonal_ma * (shocks[t - season] + ma * shocks[t - season - 1])
        )
        series[t] = ar_term + ma_term
    np.testing.assert_allclose(
        Sarima(season).fit(series), [-ar, -seasonal_ar, ma, seasonal_ma], atol=0.07
    )


def test_sarima_forecasts_match_difference_equation():
    values = np.random.default_rng(7).normal(size=70).cumsum() + 9 * (np.arange(70) % 4)
    method = Sarima(season=4)
    ar, seasonal_ar, ma, seasonal_ma = method.fit(np.diff(values))

    differences, shocks = [0.0] * 5, [0.0] * 5
    for observed in [*np.diff(values), *[None] * 8]:
        expected = ma * shocks[-1] + seasonal_ma * (shocks[-4] + ma * shocks[-5])
        expected -= ar * differences[-1] + seasonal_ar * (
            differences[-4] + ar * differences[-5]
        )
        differences.append(expected if observed is None else observed)
        shocks.append(differences[-1] - expected)

    forecasts = method.forecast(np.arange(70), values, np.arange(70, 78))
    np.testing.assert_allclose(forecasts, values[-1] + np.cumsum(differences[-8:]))


def test_recovers_trend_seasonality_and_midweek_holiday(spark):
    weeks = np.arange(150)
    is_holiday = weeks % 52 == 40
    true_sales = (1000 + 4 * weeks) * (
        1 + 0.3 * np.sin(2 * np.pi * weeks * 7 / 365.25) + 0.5 * is_holiday
    )
    series_df = packed(
        spark,
        {(1, 1): true_sales * np.random.default_rng(8).normal(1, 0.01, len(weeks))},
    )
    saturday_holidays = [
        (week_date(week) - timedelta(days=6), "Feast") for week in weeks[is_holiday]
    ]

    method = TrendSeasonal.for_calendar(
        create_small_dataframe(spark, saturday_holidays, HOLIDAYS.schema)
    )

    assert is_holiday[-8:].any()
    np.testing.assert_allclose(
        evaluate_series(series_df, method).first().forecasts, true_sales[-8:], rtol=0.03
    )


def test_each_series_uses_best_model_or_falls_back_to_baseline(
    spark, sample_dir, tmp_path
):
    forecasts = to_pandas(
        statistical.per_series_best_forecast(spark, sample_dir, str(tmp_path)), *ROW_KEY
    )

    report = read_csv_parts(
        get_report_dir(tmp_path, "per_series_best") / "series"
    ).set_index(SERIES_KEY)
    np.testing.assert_array_equal(
        report.holdout_wmae, report[["sarima_wmae", "trend_seasonal_wmae"]].min(axis=1)
    )
    best_methods = forecasts.join(report.winner, on=SERIES_KEY).winner.fillna(
        "seasonal_naive"
    )
    assert forecasts.method.equals(best_methods) and best_methods.nunique() == 3
    assert (
        read_logged_metrics(tmp_path, "per_series_best")
        == best_methods.value_counts().add_prefix("requests_").to_dict()
    )
    assert fraction_within_factor_two(forecasts, sample_dir) >= 0.8
    submission = read_csv_parts(tmp_path / "submissions" / "per-series-best")
    np.testing.assert_allclose(submission.Weekly_Sales, forecasts.yhat)

    history_by_series = read_observed_history(sample_dir).groupby(SERIES_KEY)
    for key, rows in forecasts[forecasts.method == "sarima"].groupby(SERIES_KEY):
        series_history = history_by_series.get_group(key)
        steps = np.array([(day - series_history.ds.max()).days // 7 for day in rows.ds])
        expected = Sarima().forecast(
            None, series_history.weekly_sales.to_numpy(), range(steps.max())
        )[steps - 1]
        np.testing.assert_allclose(rows.yhat, expected.clip(0), rtol=1e-9)


def test_holdout_length_and_seasonal_period_are_configurable(spark, tmp_path):
    write_table(
        tmp_path / "sales_history.parquet",
        HISTORY,
        history_rows({(1, 1): np.tile([9, 2, 5, 1, 30], 16)}),
    )
    correct_period, wrong_period, oversized_holdout = (
        statistical.sarima_series_evaluation(
            spark, str(tmp_path), weeks=weeks, period=period
        ).first()
        for weeks, period in ((10, 5), (10, 52), (20, 5))
    )
    assert (
        correct_period.wmae < 0.2 * wrong_period.wmae
        and oversized_holdout.status == "skipped_too_short"
    )
