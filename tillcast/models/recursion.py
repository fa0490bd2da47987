"""Recursive multi-step forecasting: each week-ahead forecast feeds the lags and rolling statistics of the next.

Series are independent, so the whole horizon is computed in one pass: Spark joins each series' history to its
requests, and each task vectorises the forecast steps across its series. Running one Spark job per forecast week would
instead read and write the state of every series at each step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, flatten, transform

from tillcast.batches import flat_values, from_flat, list_sizes
from tillcast.functions.arrays import as_doubles
from tillcast.operators.lags import lag_feature_names
from tillcast.operators.series import join_known_sales, pack, unpack
from tillcast.panel import SALES, PanelSpec

# Maps named feature vectors, one element per series, to that week's forecasts.
Rule = Callable[[Mapping[str, np.ndarray]], np.ndarray]

# Number of series forecast at a time. Bounds task memory regardless of the Arrow batch size.
SERIES_PER_CHUNK = 2000
# Larger than any date range in days, so that series index and date combine into one sortable integer key.
_SERIES_KEY_STRIDE = 2**33


@dataclass(frozen=True)
class RecursiveForecaster:
    """Multi-step forecaster that applies a one-step-ahead `rule` recursively.

    The rule receives the request columns named in `known_features`, calendar lags, and rolling statistics of the rows
    preceding the request. Missing lags and statistics are NaN; see `fill_missing_features`.
    """

    rule: Rule
    lags: Sequence[int]
    windows: Sequence[int]
    known_features: Sequence[str] = ()
    floor: bool = True
    spec: PanelSpec = SALES

    def forecast(
        self, series: DataFrame, requests: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return `keep_cols` and `yhat` for the distinct requests, given the packed history `series`.

        Only requested dates are forecast, in date order. Each forecast is upserted into its series' history,
        replacing any actual, so an in-sample request never uses values from its own date or later.
        """
        packed = pack(
            requests.select(
                *keep_cols, as_doubles(self.known_features).alias("features")
            ),
            self.spec.keys,
        )
        joined = join_known_sales(packed, series, self.spec.keys)
        return self.forecast_packed(joined, keep_cols, flatten("features"), flat_values)

    def forecast_packed(
        self,
        requests: DataFrame,
        keep_cols: Sequence[str],
        features: Column,
        decode: Callable[[pa.Array], np.ndarray],
    ) -> DataFrame:
        """Forecast packed requests returned by `join_known_sales`, like `forecast` but without a shuffle.

        Within a task, `decode` converts a chunk of the `features` column into each request's `known_features`.
        """

        def forecast_batch(*columns: pa.Array) -> pa.Array:
            offsets = range(0, len(columns[0]), SERIES_PER_CHUNK)
            chunks = (
                [column.slice(offset, SERIES_PER_CHUNK) for column in columns]
                for offset in offsets
            )
            return pa.concat_arrays(
                [
                    self._advance(*arrays, decode(raw_features))
                    for *arrays, raw_features in chunks
                ]
            )

        history_times, request_times = (
            transform(dates, self.spec.step.position) for dates in ("known.ds", "ds")
        )
        forecasts = arrow_udf(forecast_batch, "array<double>")(
            history_times, "known.sales", request_times, features
        )
        return unpack(requests.select(*keep_cols, forecasts.alias("yhat")))

    def _advance(
        self,
        history_ds: pa.Array,
        history_sales: pa.Array,
        ds: pa.Array,
        features: np.ndarray,
    ) -> pa.Array:
        """Return one list of forecasts per series, using a single timeline of all rows sorted by series and date."""
        history_keys = _series_date_keys(history_ds)
        request_keys = _series_date_keys(ds)
        timeline = np.union1d(history_keys, request_keys)
        # The extra trailing element is a NaN sentinel; missing rows map to it through index -1.
        sales = np.full(len(timeline) + 1, np.nan)
        sales[np.searchsorted(timeline, history_keys)] = flat_values(history_sales)

        request_counts = list_sizes(ds)
        request_offsets = np.cumsum(request_counts) - request_counts
        series_offsets = np.searchsorted(
            timeline, np.arange(len(ds)) * _SERIES_KEY_STRIDE - _SERIES_KEY_STRIDE // 2
        )
        row_indices = np.searchsorted(timeline, request_keys)
        feature_matrix = features.reshape(len(row_indices), len(self.known_features))

        for step in range(request_counts.max()):
            is_active = request_counts > step
            request_indices = request_offsets[is_active] + step
            inputs = dict(
                zip(self.known_features, feature_matrix[request_indices].T, strict=True)
            )
            inputs |= self._sales_features(
                timeline, sales, row_indices[request_indices], series_offsets[is_active]
            )
            forecasts = self.rule(inputs)
            sales[row_indices[request_indices]] = (
                np.maximum(forecasts, 0.0) if self.floor else forecasts
            )
        return from_flat(sales[row_indices], request_counts)

    def _sales_features(
        self,
        timeline: np.ndarray,
        sales: np.ndarray,
        row_indices: np.ndarray,
        series_offsets: np.ndarray,
    ) -> dict[str, np.ndarray]:
        columns = []
        for lag in self.lags:
            lag_keys = timeline[row_indices] - lag * self.spec.step.span
            lag_idx = np.searchsorted(timeline, lag_keys)
            columns.append(sales[np.where(timeline[lag_idx] == lag_keys, lag_idx, -1)])
        for window_size in self.windows:
            window_idx = row_indices[:, None] - np.arange(window_size, 0, -1)
            columns.extend(
                _mean_and_std(
                    sales[
                        np.where(window_idx >= series_offsets[:, None], window_idx, -1)
                    ]
                )
            )
        return dict(
            zip(lag_feature_names(self.lags, self.windows), columns, strict=True)
        )


def fill_missing_features(
    features: Mapping[str, np.ndarray], defaults: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Replace NaNs in each feature vector with that feature's value in `defaults`, or 0 if it has none."""
    return {
        name: np.where(np.isnan(values), defaults.get(name, 0.0), values)
        for name, values in features.items()
    }


def _series_date_keys(dates: pa.Array) -> np.ndarray:
    series_indices = np.repeat(np.arange(len(dates)), list_sizes(dates))
    return series_indices * _SERIES_KEY_STRIDE + flat_values(dates).astype(np.int64)


def _mean_and_std(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise mean and sample standard deviation, ignoring NaNs. Each is NaN given too few values."""
    counts = np.isfinite(windows).sum(axis=1)
    mean = np.nansum(windows, axis=1) / np.where(counts > 0, counts, np.nan)
    sum_squares = np.nansum((windows - mean[:, None]) ** 2, axis=1)
    return mean, np.sqrt(sum_squares / np.where(counts > 1, counts - 1, np.nan))
