"""Tests for looking up lagged sales while forecast requests are still packed into arrays."""

import numpy as np

from tests.awkward_tables import week_date
from tests.comparison import assert_same_rows
from tests.helpers import ROW_KEY
from tillcast.operators import features, lags
from tillcast.operators.series import pack
from tillcast.panel import Panel
from tillcast.runtime import create_small_dataframe
from tillcast.sources.tables import COVARIATES, HISTORY, REQUESTS, STORES


def test_request_matrix_matches_reference_without_row_level_joins(spark, plan_of):
    rng = np.random.default_rng(36)
    history_rows = [
        (
            1,
            dept,
            week_date(week),
            rng.choice([None, 0.1, 0.1, rng.normal(1e5, 9)]),
            False,
        )
        for dept, num_weeks in enumerate((1, 5, 70, 70))
        for week in range(2, 2 + num_weeks)
        if week % 11 != 7
    ]
    keys = [
        (store, dept, week)
        for store in (1, 2)
        for dept in (0, 1, 2, 3, 9, None)
        for week in (0, 3, 8, 59, 72, 75)
    ]
    request_rows = [(store, dept, week_date(week), False) for store, dept, week in keys]
    requests_df = create_small_dataframe(
        spark, [*request_rows, *request_rows[:9], (1, 2, None, False)], REQUESTS.schema
    )
    covariates_df = create_small_dataframe(
        spark,
        [(1, week_date(week), *rng.random(9), False) for week in range(74)],
        COVARIATES.schema,
    )
    series = pack(create_small_dataframe(spark, history_rows, HISTORY.schema))
    matrix = features.training_matrix(
        Panel(
            series,
            covariates_df,
            create_small_dataframe(spark, [(1, "B", 900)], STORES.schema),
        )
    )

    actual_df = features.request_matrix(requests_df, matrix)
    assert not any(
        "Join" in line and "dept#" in line and "ds#" in line
        for line in plan_of(actual_df).splitlines()
    )

    sales_features_df = lags.join_calendar_lags(
        lags.join_tail_statistics(requests_df.select(*ROW_KEY), series), series
    )
    expected_df = features.request_features(
        requests_df, matrix.panel, matrix.pooled
    ).join(sales_features_df, ROW_KEY)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(
        actual_df.toArrow(), expected_df.fillna(matrix.medians).toArrow(), tolerance=0
    )
