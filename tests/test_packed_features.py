"""Test that features derived from packed series match row-wise features and are never persisted or shuffled."""

import numpy as np
import pytest

from tests.awkward_tables import week_date
from tests.comparison import assert_same_rows
from tillcast.models import FixedLinear
from tillcast.operators import covariates, features, lags
from tillcast.operators.series import pack
from tillcast.panel import Panel
from tillcast.runtime import create_small_dataframe
from tillcast.sources.tables import COVARIATES, HISTORY, REQUESTS, STORES


@pytest.fixture(scope="module")
def history(spark):
    """Sales history with widely varying series lengths, gaps, null sales and runs of constant values."""
    rng = np.random.default_rng(21)
    rows = [
        (
            store,
            dept,
            week_date(week),
            rng.choice([None, 0.1, 0.1, rng.normal(1e5, 9)]),
            week % 9 == 0,
        )
        for store in (1, 2)
        for dept, num_weeks in enumerate((1, 3, 30, 90, 90))
        for week in range(num_weeks)
        if week == 0 or rng.random() < 0.8
    ]
    return create_small_dataframe(spark, rows, HISTORY.schema)


@pytest.fixture(scope="module")
def panel(spark, history):
    """Panel whose covariates have missing weeks and null values, and whose stores table lists only one store."""
    rng = np.random.default_rng(22)
    covariate_rows = [
        (
            store,
            week_date(week),
            *(value if value > 0.2 else None for value in rng.random(9)),
            week % 3 == 0,
        )
        for store in (1, 2)
        for week in range(5, 95)
    ]
    stores_df = create_small_dataframe(spark, [(1, "B", 900)], STORES.schema)
    return Panel(
        pack(history),
        create_small_dataframe(spark, covariate_rows, COVARIATES.schema),
        stores_df,
    )


@pytest.mark.parametrize("by_calendar", [False, True])
def test_matrix_matches_row_wise_joins_and_is_not_persisted(
    history, panel, monkeypatch, kept_columns, by_calendar
):
    monkeypatch.setattr(covariates, "SERIES_PER_COPY", 2)
    monkeypatch.setattr(covariates, "MIN_TASK_ROWS", 100)
    matrix = features.training_matrix(panel, by_calendar=by_calendar)
    assert not any("lag_1" in columns for columns in kept_columns)

    lagged_df = lags.with_lag_features(history, by_calendar=by_calendar)
    expected = features.base_features(
        lagged_df, panel.covariates, panel.stores
    ).toArrow()
    assert_same_rows(
        matrix.unfilled.select(*expected.column_names).toArrow(), expected, tolerance=0
    )
    for name in matrix.sales_features:
        assert matrix.medians[name] == np.median(expected[name].drop_null()), name


@pytest.fixture(scope="module")
def matrix(panel):
    return features.training_matrix(panel)


@pytest.fixture(scope="module")
def requests(spark):
    """Requests for weeks within and after the history, including an unseen department and an unseen store."""
    keys = [
        (store, dept, week)
        for store in (1, 2, 3)
        for dept in (0, 3, 9)
        for week in (70, 90, 91, 93, 96 + dept)
    ]
    return create_small_dataframe(
        spark,
        [(store, dept, week_date(week), week == 91) for store, dept, week in keys],
        REQUESTS.schema,
    )


def test_packed_exploratory_features_match_row_wise_features(history, panel):
    actual_df = covariates.exploratory_features(
        panel.series, panel.covariates, panel.stores, packed=True
    )
    expected_df = covariates.exploratory_features(
        history, panel.covariates, panel.stores
    )
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow(), tolerance=0)


def test_fixed_linear_computes_medians_without_persisting_features(
    history, panel, kept_columns
):
    model = FixedLinear().fit(panel)
    assert not any("lag_1" in columns for columns in kept_columns)

    lag_table = (
        lags.with_lag_features(history, model.lags, model.windows)
        .drop(*history.columns)
        .toArrow()
    )
    assert model.medians == {
        name: np.median(lag_table[name].drop_null()) for name in lag_table.column_names
    }


def test_packed_rolling_statistics_avoid_window_operator(history, plan_of):
    actual = lags.unpack_rolling_statistics(pack(history))
    assert "Window" not in plan_of(actual)

    actual, expected = (
        actual.toArrow(),
        history.withColumns(lags.rolling_statistics())
        .select(*actual.columns)
        .toArrow(),
    )
    assert_same_rows(actual, expected)
    assert (
        actual["rolling_std_4"].to_pylist().count(0)
        == expected["rolling_std_4"].to_pylist().count(0)
        > 0
    )


def test_store_covariates_are_sent_once_per_task_regardless_of_batch_size(
    matrix, configure
):
    assert (
        matrix.packed.series.filter(f"{covariates.PACKED_WEEKS} IS NOT NULL").count()
        == 2
    )
    expected = matrix.rows.toArrow()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert_same_rows(matrix.rows.toArrow(), expected, tolerance=0)


def test_narrowed_matrix_matches_matrix_built_with_fewer_lags(
    panel, matrix, kept_columns
):
    actual = matrix.narrowed((52, 1), (4,))
    assert not kept_columns

    expected = features.training_matrix(panel, (52, 1), (4,))
    assert (
        actual.rows.columns == expected.rows.columns
        and actual.medians == pytest.approx(expected.medians, rel=1e-12)
    )
    assert_same_rows(actual.rows.toArrow(), expected.rows.toArrow())
    with pytest.raises(ValueError, match="without lag_5"):
        matrix.narrowed((5,), ())
