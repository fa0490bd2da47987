"""Test that equal-length series are fitted as one stacked batch without affecting each other's results."""

import numpy as np
import pytest

from tests.helpers import packed
from tillcast.models.per_series import evaluate_series
from tillcast.models.sarima import Sarima
from tillcast.models.trend_seasonal import TrendSeasonal


@pytest.mark.parametrize(
    "method", [Sarima(), TrendSeasonal({70: [0], 434: [0, 1], 840: [2]})]
)
def test_stacked_forecasts_match_individual_forecasts(method):
    rng = np.random.default_rng(32)
    days = 7 * np.sort([rng.choice(130, 109, replace=False) for _ in range(9)])
    values = np.vstack(
        [rng.normal(100, 10, (7, 101)), np.zeros(101), np.full(101, 3.0)]
    )
    forecast_args = days[:, :101], values, days[:, 101:]
    np.testing.assert_array_equal(
        method.forecast(*forecast_args), list(map(method.forecast, *forecast_args))
    )


def test_stacks_equal_length_series_and_isolates_failures(spark):
    class StackSizeModel:
        min_train_rows, stack_size = 1, 10

        def forecast(self, days, values, future_days):
            return np.full(future_days.shape, future_days.size // int(values.min()))

    sales = [[1, 1, 9], [1, 2, 9], [1, 3, 9], [1, 1, 1, 9], [0, 1, 1, 9]]
    series_df = packed(
        spark, {(1, dept): values for dept, values in enumerate(sales)}
    ).coalesce(1)
    results = sorted(evaluate_series(series_df, StackSizeModel(), holdout=1).collect())
    assert [row.forecasts for row in results] == [[3], [3], [3], [1], None]
    assert results[-1].status == "failed: ZeroDivisionError"
