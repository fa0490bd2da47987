"""Forecast error metrics as aggregate expressions, usable in any `agg`.

The metrics read the `weekly_sales`, `yhat` and `is_holiday` columns. Rows without an actual are not scored. A row with
an actual but no forecast makes the metric null, so a model cannot improve its score by omitting difficult rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from tillcast.panel import HOLIDAY_WEIGHT, TARGET


def holiday_weight(weight: float = HOLIDAY_WEIGHT) -> Column:
    """Return the sample weight for training and scoring: `weight` (default 5) for holiday weeks, otherwise 1."""
    return when(_is_holiday(), weight).otherwise(1)


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def wmae(forecast_col: str = "yhat") -> Column:
    """Compute the holiday-weighted mean absolute error."""
    return when(
        count_missing_forecasts(forecast_col) == 0,
        wmae_missing_as_zero_error(forecast_col),
    )


def wmae_missing_as_zero_error(forecast_col: str = "yhat") -> Column:
    """Compute `wmae` with zero error for missing forecasts. This understates the error; use it for comparison only."""
    return try_divide(
        F.sum(holiday_weight() * coalesce(_absolute_error(forecast_col), lit(0.0))),
        weight_sum(),
    )


def mae(forecast_col: str = "yhat") -> Column:
    """Compute the unweighted mean absolute error."""
    return when(
        count_missing_forecasts(forecast_col) == 0, avg(_absolute_error(forecast_col))
    )


def holiday_mae(forecast_col: str = "yhat") -> Column:
    """Compute the mean absolute error over holiday rows only."""
    has_all_forecasts = (
        count_if(_is_holiday() & _is_missing_forecast(forecast_col)) == 0
    )
    return when(
        has_all_forecasts, avg(when(_is_holiday(), _absolute_error(forecast_col)))
    )


def count_missing_forecasts(forecast_col: str = "yhat") -> Column:
    """Count the rows that have an actual but no forecast."""
    return count_if(_is_missing_forecast(forecast_col))


def weight_sum() -> Column:
    """Sum the weights of the rows that have an actual."""
    return F.sum(when(col(TARGET).isNotNull(), holiday_weight()))


def pooled_errors(forecast_col: str = "yhat") -> list[Column]:
    """Return the `scored_rows`, `wmae` and `mae` aggregate expressions."""
    return [
        count(TARGET).alias("scored_rows"),
        wmae(forecast_col).alias("wmae"),
        mae(forecast_col).alias("mae"),
    ]


def _is_holiday() -> Column:
    return col("is_holiday").cast("boolean")


def _is_missing_forecast(forecast_col: str) -> Column:
    return col(TARGET).isNotNull() & col(forecast_col).isNull()


def _absolute_error(forecast_col: str) -> Column:
    return F.abs(col(TARGET) - col(forecast_col))
