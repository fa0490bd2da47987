"""Unit tests with small inputs and hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.awkward_tables import week_date
from tests.helpers import packed
from tillcast.functions import metrics
from tillcast.functions.calendar import calendar_columns, horizon_step, week_ending
from tillcast.models import FixedLinear
from tillcast.operators import lags
from tillcast.operators.covariates import weeks_imputed_by_date, weeks_imputed_by_store
from tillcast.operators.folds import fold_report, summary_columns, time_folds
from tillcast.operators.series import (
    from_long_format,
    filter_stores_and_depts,
    to_long_format,
    pack,
    unpack,
)
from tillcast.panel import WEEKLY, Panel
from tillcast.runtime import create_small_dataframe
from tillcast.sources.tables import COVARIATES, STORES

SALES_SCHEMA = "store bigint, dept bigint, ds date, weekly_sales double"
KEY_SCHEMA = "store bigint, dept bigint, ds date"


def column(df, name, *sort_columns):
    return [row[name] for row in df.orderBy(*sort_columns).collect()]


def test_row_and_calendar_lags_differ_after_gap(spark):
    sales_by_week = {0: 10, 1: 20, 3: 40, 4: 80}
    sales_df = create_small_dataframe(
        spark,
        [(1, 1, week_date(week), sales) for week, sales in sales_by_week.items()],
        SALES_SCHEMA,
    )
    row_lags_df, calendar_lags_df = (
        lags.with_lag_features(sales_df, [1], [4], by_calendar)
        for by_calendar in (False, True)
    )

    assert column(row_lags_df, "lag_1", "ds") == [None, 10, 20, 40]
    assert column(calendar_lags_df, "lag_1", "ds") == [None, 10, None, 40]
    assert column(row_lags_df, "rolling_mean_4", "ds") == pytest.approx(
        [None, 10, 15, 70 / 3]
    )
    assert column(row_lags_df, "rolling_std_4", "ds") == pytest.approx(
        [None, None, 7.0711, 15.2753], abs=1e-4
    )

    tail_stats = lags.join_tail_statistics(
        create_small_dataframe(spark, [(1, 1, week_date(9))], KEY_SCHEMA),
        pack(sales_df),
        [4],
    ).first()
    assert (tail_stats.rolling_mean_4, tail_stats.rolling_std_4) == pytest.approx(
        (37.5, 30.9570), abs=1e-4
    )


def test_recursive_forecast_uses_clipped_predictions_and_preserves_extra_columns(spark):
    estimator = FixedLinear({"lag_1": -1.0}, intercept=50.0, lags=[1], windows=[])
    model = estimator.fit(Panel(packed(spark, {(1, 1): [20, 80]})))
    requests = [
        (1, 1, week_date(week), line_no) for line_no, week in enumerate([3, 2, 6, 4])
    ]

    forecasts_df = model.predict(
        create_small_dataframe(spark, requests * 2, f"{KEY_SCHEMA}, line_no int")
    )

    # Week 2 is 50 - 80, clipped to 0, and week 3 uses that 0 as its lag.
    # Week 5 has no value, so week 6 falls back to the median lag of 20.
    assert column(forecasts_df, "yhat", "line_no") == [50, 0, 30, 0]


def test_metrics_weight_holidays_5x_and_propagate_null_forecasts(spark):
    def compute_metrics(last_forecast):
        rows = [(100, 110, 0), (200, 160, 1), (300, last_forecast, 0), (None, None, 1)]
        df = create_small_dataframe(
            spark, rows, "weekly_sales double, yhat double, is_holiday int"
        )
        return tuple(
            df.agg(
                metrics.wmae(),
                metrics.mae(),
                metrics.holiday_mae(),
                metrics.wmae_missing_as_zero_error(),
            ).first()
        )

    assert compute_metrics(330) == pytest.approx((240 / 7, 80 / 3, 40, 240 / 7))
    assert compute_metrics(None) == (None, None, 40, 30)


def test_fold_summary_uses_population_stddev(spark):
    folds_df = create_small_dataframe(
        spark, [(10, 1), (20, 2), (30, 6)], "wmae double, mae double"
    )
    assert tuple(folds_df.agg(*summary_columns()).first()) == pytest.approx(
        (20, 8.1650, 3), abs=1e-4
    )


def test_imputes_store_median_for_training_and_date_median_for_forecasting(spark):
    cpi = {(1, 0): 1, (1, 1): 3, (1, 2): None, (2, 0): None, (3, 0): 10, (3, 1): 20}
    covariates = [
        (store, week_date(week), *[None] * 7, value, None, False)
        for (store, week), value in cpi.items()
    ]
    tables = (
        create_small_dataframe(
            spark, [(store, 1, week_date(week)) for store, week in cpi], KEY_SCHEMA
        ),
        create_small_dataframe(spark, covariates, COVARIATES.schema),
        create_small_dataframe(spark, [], STORES.schema),
    )
    assert column(weeks_imputed_by_store(*tables), "cpi", "store", "ds") == [
        1,
        3,
        2,
        6.5,
        10,
        20,
    ]
    assert column(weeks_imputed_by_date(*tables), "cpi", "store", "ds") == [
        1,
        3,
        None,
        5.5,
        10,
        20,
    ]


def test_calendar_columns_use_iso_week_and_calendar_year(spark):
    expected = {
        date(2010, 1, 1): (2010, 53, {"is_month_start"}),
        date(2010, 12, 31): (
            2010,
            52,
            {"is_month_end", "is_year_end", "is_christmas_window"},
        ),
        date(2011, 11, 25): (
            2011,
            47,
            {"is_thanksgiving_window", "is_black_friday_week"},
        ),
        date(2012, 2, 10): (2012, 6, {"is_super_bowl_window"}),
    }
    for row in (
        create_small_dataframe(spark, zip(expected), "ds date")
        .withColumns(calendar_columns(col("ds")))
        .collect()
    ):
        flags = {
            name
            for name, value in row.asDict().items()
            if name.startswith("is_") and value
        }
        assert (row.year, row.week, flags) == expected[row.ds]


def test_horizon_starts_on_first_friday_at_least_one_week_after_cutoff(spark):
    cutoffs_df = create_small_dataframe(
        spark, [(week_date(0, days),) for days in (-1, 0, 1)], "ds date"
    )
    ds = col("ds")
    actual = cutoffs_df.select(
        week_ending(ds),
        WEEKLY.after(ds, lit(1)),
        horizon_step(ds, lit(week_date(40)), 39),
    ).collect()
    assert [tuple(row) for row in actual] == [
        (week_date(0), week_date(1), None)
    ] * 2 + [(week_date(1), week_date(2), 39)]


def test_three_folds_require_32_dates(spark):
    history_df = unpack(packed(spark, {(1, 1): range(32)}))
    fold_bounds = [
        (fold.train_end, fold.valid_start, fold.valid_end)
        for fold in time_folds(history_df)
    ]
    assert fold_bounds == [
        (week_date(start - 1), week_date(start), week_date(start + 7))
        for start in (8, 16, 24)
    ]
    with pytest.raises(ValueError, match="need 32 dates, but the history has 31"):
        time_folds(history_df.filter(col("ds") > week_date(0)))


def test_panel_rejects_history_without_target_column(spark):
    with pytest.raises(ValueError, match="no target column"):
        Panel(packed(spark, {(1, 1): [1]}).drop("weekly_sales"))


def test_long_format_round_trips(spark):
    history_df = unpack(packed(spark, {(-1, 2**40): [1.5, None]}))
    assert to_long_format(history_df).first().unique_id == f"-1_{2**40}"
    assert (
        from_long_format(to_long_format(history_df)).collect() == history_df.collect()
    )


def test_filters_series_by_store_and_department(spark):
    series_df = packed(spark, {(1, 1): [1], (1, 2): [1], (2, 1): [1]})
    assert [
        filter_stores_and_depts(series_df, *filters).count()
        for filters in [((), ()), ([1], ()), ([1], [2])]
    ] == [3, 2, 1]
