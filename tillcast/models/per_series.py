"""Statistical models fitted independently to each series, with the series distributed across Spark tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import Any, ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    nanvl,
    transform,
    when,
    zip_with,
)

from tillcast.batches import from_vectors, to_vectors
from tillcast.functions.arrays import array_sum, array_tail
from tillcast.operators.series import (
    join_known_sales,
    series_length,
    pack,
    scalar_columns,
    unpack,
)
from tillcast.panel import (
    DAYS_PER_WEEK,
    FOLD_WEEKS,
    HOLIDAY_WEIGHT,
    ROW_KEY,
    SERIES,
    TARGET,
)

OK = "ok"
TOO_SHORT = "skipped_too_short"
FAILED = "failed: "

# The `SeriesMethod.forecast` arguments for one series, and the resulting status and optional forecasts.
_Problem = tuple[np.ndarray, np.ndarray, np.ndarray]
_Outcome = tuple[str, np.ndarray | None]


class SeriesMethod(Protocol):
    """Interface for a single-series forecasting method, evaluated on series with over `min_train_rows` training rows.

    If `counts_rows` is true, the method ignores dates and forecasts consecutive weekly steps.
    A method that defines `stack_size` also accepts batches of up to that many equal-length series, one per matrix row,
    and must return the same forecasts as it would for each series individually.
    """

    min_train_rows: int
    counts_rows: ClassVar[bool]

    def forecast(
        self, days: np.ndarray, values: np.ndarray, future_days: np.ndarray
    ) -> np.ndarray:
        """Return one forecast per element of `future_days`. Dates are given as days since 1970-01-01."""

    def settings(self) -> dict[str, Any]:
        """Return the settings as plain values for the run metadata."""


def evaluate_series(
    series: DataFrame, method: SeriesMethod, holdout: int = FOLD_WEEKS
) -> DataFrame:
    """Fit `method` to each packed series, holding out the last `holdout` rows for scoring.

    Returns `n_rows`, `eligible` and `status`, plus `forecasts` (clipped at zero) and `wmae` when the status is 'ok'.
    An exception or non-finite forecast fails only the affected series. Holdout sales are never passed to the method.
    """

    def fit_batch(dates: pa.Array, values: pa.Array) -> pa.Array:
        inputs = {
            idx: (
                days[:-holdout].astype(np.int64),
                sales,
                days[-holdout:].astype(np.int64),
            )
            for idx, (days, sales) in enumerate(
                zip(to_vectors(dates), to_vectors(values))
            )
            if len(sales) > method.min_train_rows
        }
        outcomes = dict(_try_forecasts(method, inputs))
        results = [outcomes.get(idx, (TOO_SHORT, None)) for idx in range(len(dates))]
        return pa.array(
            results,
            pa.struct([("status", pa.string()), ("forecasts", pa.list_(pa.float64()))]),
        )

    # Mark the UDF as non-deterministic so the optimiser does not re-evaluate it for a filter on its result.
    udf = arrow_udf(
        fit_batch, "status string, forecasts array<double>"
    ).asNondeterministic()
    fitted = series.withColumn(
        "fit",
        udf("ds", F.slice(TARGET, 1, greatest(series_length() - holdout, lit(0)))),
    )

    weights = transform(
        array_tail(col("is_holiday"), holdout),
        lambda flag: when(flag, HOLIDAY_WEIGHT).otherwise(1),
    )
    errors = zip_with(
        array_tail(col(TARGET), holdout),
        "fit.forecasts",
        lambda actual, yhat: F.abs(actual - yhat),
    )
    wmae = array_sum(
        zip_with(weights, errors, lambda weight, error: weight * error)
    ) / array_sum(weights)
    return fitted.select(
        *scalar_columns(series),
        series_length().cast("bigint").alias("n_rows"),
        (series_length() > method.min_train_rows + holdout).alias("eligible"),
        "fit.status",
        "fit.forecasts",
        when(col("fit.status") == OK, wmae).alias("wmae"),
    )


def forecast_with_winners(
    series: DataFrame, requests: DataFrame, methods: Mapping[str, SeriesMethod]
) -> DataFrame:
    """Refit each series' `winner` method on its full history and forecast the distinct requests.

    Returns each request with its series' scalar columns and `yhat`. `yhat` is null if the requested date is not after
    the end of the history, the series has no winner, or the fit fails.
    """

    def refit_batch(
        winners: pa.Array, dates: pa.Array, values: pa.Array, request_dates: pa.Array
    ) -> pa.Array:
        history, requested = (
            [days.astype(np.int64) for days in to_vectors(arr)]
            for arr in (dates, request_dates)
        )
        predictions = [np.full(len(days), np.nan) for days in requested]
        inputs_by_method = defaultdict(dict)
        for idx, (winner, days, sales) in enumerate(
            zip(winners.to_pylist(), history, to_vectors(values))
        ):
            if winner and len(future_days := requested[idx][requested[idx] > days[-1]]):
                weekly_grid = (
                    np.arange(days[-1], future_days[-1], DAYS_PER_WEEK) + DAYS_PER_WEEK
                )
                inputs_by_method[winner][idx] = (
                    days,
                    sales,
                    weekly_grid if methods[winner].counts_rows else future_days,
                )
        for winner, inputs in inputs_by_method.items():
            for idx, (status, forecasts) in _try_forecasts(methods[winner], inputs):
                if status == OK:
                    is_future, (*_, forecast_days) = (
                        requested[idx] > history[idx][-1],
                        inputs[idx],
                    )
                    predictions[idx][is_future] = forecasts[
                        np.searchsorted(forecast_days, requested[idx][is_future])
                    ]
        return from_vectors(predictions)

    extra_columns = [name for name in scalar_columns(series) if name not in SERIES]
    joined = join_known_sales(
        pack(requests.select(*ROW_KEY)), series, extras=extra_columns
    )
    forecasts = arrow_udf(refit_batch, "array<double>")(
        "winner", "known.ds", "known.sales", "ds"
    )
    return unpack(joined.withColumn("yhat", forecasts).drop("known")).withColumn(
        "yhat", nanvl("yhat", lit(None))
    )


def _try_forecasts(
    method: SeriesMethod, inputs: Mapping[int, _Problem]
) -> Iterator[tuple[int, _Outcome]]:
    """Forecast series in batches of equal shape to amortise NumPy call overhead, which dominates on short series."""
    indices_by_shape = defaultdict(list)
    batch_size = getattr(method, "stack_size", 1)
    for idx, args in inputs.items():
        indices_by_shape[tuple(map(len, args))].append(idx)
    for group in indices_by_shape.values():
        for indices in batched(group, batch_size):
            yield from zip(
                indices,
                _try_forecast_batch(method, [inputs[idx] for idx in indices]),
                strict=True,
            )


def _try_forecast_batch(
    method: SeriesMethod, inputs: Sequence[_Problem]
) -> list[_Outcome]:
    days, values, future_days = (
        inputs[0] if len(inputs) == 1 else map(np.stack, zip(*inputs, strict=True))
    )
    try:
        with np.errstate(all="ignore"):
            forecasts = method.forecast(days, values, future_days)
        forecasts = np.asarray(forecasts, dtype=float).reshape(
            len(inputs), future_days.shape[-1]
        )
    except Exception as error:
        if len(inputs) == 1:
            return [(FAILED + type(error).__name__, None)]
        return [
            outcome
            for args in inputs
            for outcome in _try_forecast_batch(method, [args])
        ]
    outcomes = zip(
        np.isfinite(forecasts).all(axis=1), np.maximum(forecasts, 0.0), strict=True
    )
    return [
        (OK, clipped) if is_finite else (FAILED + "not finite", None)
        for is_finite, clipped in outcomes
    ]
