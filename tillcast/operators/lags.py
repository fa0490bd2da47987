"""Per-series lags and rolling statistics, computed only from rows before the current one.

All windows here share one partitioning, so together they need at most one shuffle. The features are many times
larger than the sales data, so prefer shuffling a full history as packed series and adding the features last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tillcast.batches import iter_series_chunks, flat_values, list_sizes, explode_series
from tillcast.functions.arrays import array_mean, array_std, array_tail
from tillcast.operators.quantiles import derived_medians
from tillcast.operators.series import join_known_sales, pack, lagged_sales, unpack
from tillcast.panel import (
    DAYS_PER_WEEK,
    LAGS,
    SALES,
    SEASON,
    SERIES,
    TARGET,
    WINDOWS,
    PanelSpec,
)


def lag_names(lags: Sequence[int] = LAGS) -> list[str]:
    """Return the column names produced by `row_lags` and `calendar_lags`."""
    return [f"lag_{lag}" for lag in lags]


def rolling_names(windows: Sequence[int] = WINDOWS) -> list[str]:
    """Return the column names produced by `rolling_statistics` and `with_tail_statistics`."""
    return [
        f"rolling_{statistic}_{size}"
        for size in windows
        for statistic in ("mean", "std")
    ]


def lag_feature_names(
    lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> list[str]:
    """Return the column names added by `with_lag_features`."""
    return [*lag_names(lags), *rolling_names(windows)]


def row_lags(
    lags: Sequence[int] = LAGS, value: str = TARGET, keys: Sequence[str] = SERIES
) -> dict[str, Column]:
    """Build `lag_k` as the value k rows earlier, regardless of date gaps. Used for training."""
    window = _date_ordered_window(keys)
    return dict(
        zip(
            lag_names(lags),
            (F.lag(value, lag).over(window) for lag in lags),
            strict=True,
        )
    )


def calendar_lags(
    lags: Sequence[int] = LAGS, spec: PanelSpec = SALES
) -> dict[str, Column]:
    """Build `lag_k` as the target exactly k time steps earlier, or null if that row is absent. Used for forecasting."""
    window = Window.partitionBy(*spec.keys).orderBy(spec.step.position(spec.time))
    span = spec.step.span
    frames = (window.rangeBetween(-span * lag, -span * lag) for lag in lags)
    return dict(
        zip(
            lag_names(lags),
            (F.max(spec.target).over(frame) for frame in frames),
            strict=True,
        )
    )


def rolling_statistics(
    windows: Sequence[int] = WINDOWS, value: str = TARGET, keys: Sequence[str] = SERIES
) -> dict[str, Column]:
    """Build the mean and sample standard deviation over up to n preceding rows per window size n, ignoring nulls."""
    frames = [_date_ordered_window(keys).rowsBetween(-size, -1) for size in windows]
    columns = (
        statistic(value).over(frame)
        for frame in frames
        for statistic in (avg, stddev_samp)
    )
    return dict(zip(rolling_names(windows), columns, strict=True))


def unpack_rolling_statistics(
    series: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Explode packed series into row keys and `rolling_statistics`. Intended for windows of a few dozen rows.

    A sliding frame is re-aggregated for every row, so this uses cumulative sums shared across window sizes instead.
    Deviations are taken from the latest non-null value, which is in every non-empty window, so constant values give
    a standard deviation of exactly 0.
    """
    df = series.select(*SERIES, TARGET, posexplode("ds").alias("_row", "ds"))
    lagged = [get(TARGET, col("_row") - lag) for lag in range(1, max(windows) + 1)]
    zero = lit(0.0)
    values = [coalesce(x, zero) for x in lagged]
    counts = [x.isNotNull().cast("double") for x in lagged]
    deltas = [coalesce(x - col("_newest"), zero) for x in lagged]
    cumsums = [
        list(accumulate(terms))
        for terms in (counts, values, deltas, (x * x for x in deltas))
    ]

    def mean_and_std(size: int) -> tuple[Column, Column]:
        count, total, delta_sum, delta_sq_sum = (cumsum[size - 1] for cumsum in cumsums)
        m2 = greatest(
            delta_sq_sum - delta_sum * delta_sum / greatest(count, lit(1.0)), zero
        )
        return try_divide(total, count), sqrt(try_divide(m2, greatest(count - 1, zero)))

    columns = zip(
        rolling_names(windows),
        (column for size in windows for column in mean_and_std(size)),
        strict=True,
    )
    with_latest = df.withColumn("_newest", coalesce(*lagged))
    return with_latest.select(
        *SERIES, "ds", *(column.alias(name) for name, column in columns)
    )


def with_lag_features(
    df: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    by_calendar: bool = False,
) -> DataFrame:
    """Add `rolling_statistics` and `row_lags` (`calendar_lags` if `by_calendar`) to deduplicated history rows."""
    return df.withColumns(
        (calendar_lags if by_calendar else row_lags)(lags) | rolling_statistics(windows)
    )


def unpack_with_lag_features(
    series: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Explode packed series and add the `with_lag_features` columns, preserving order without a shuffle or sort."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_series_chunks(batches, TARGET):
            yield pa.record_batch(
                explode_series(chunk) | lag_feature_arrays(chunk, lags, windows)
            )

    return series.mapInArrow(expand_batches, lagged_schema(series, lags, windows))


def lagged_schema(
    series: DataFrame, lags: Sequence[int], windows: Sequence[int]
) -> StructType:
    """Return the schema of the unpacked series with the lag feature fields appended."""
    lag_fields = (
        StructField(name, DoubleType())
        for name in dict.fromkeys(lag_feature_names(lags, windows))
    )
    return StructType([*unpack(series).schema, *lag_fields])


def lag_feature_arrays(
    series: pa.RecordBatch,
    lags: Sequence[int],
    windows: Sequence[int],
    by_calendar: bool = False,
) -> dict[str, pa.Array]:
    """Compute lag features for a batch of packed series on an executor, bit-identical to `with_lag_features`."""
    sales = series[TARGET].flatten().cast(pa.float64())
    sizes = list_sizes(series[TARGET])
    row_indices = np.arange(len(sales))
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    position = row_indices - starts
    values = sales.fill_null(0.0).to_numpy()
    is_valid = sales.is_valid().to_numpy(zero_copy_only=False)

    def compute_lag(lag: int) -> pa.Array:
        if not by_calendar:
            return pa.array(
                np.roll(values, lag), mask=~np.roll(is_valid, lag) | (position < lag)
            )
        row_keys = (starts << 33) + flat_values(series["ds"]).astype(np.int64)
        indices = np.searchsorted(row_keys, lag_keys := row_keys - lag * DAYS_PER_WEEK)
        return pa.array(
            values[indices], mask=~is_valid[indices] | (row_keys[indices] != lag_keys)
        )

    def compute_rolling(size: int) -> tuple[pa.Array, pa.Array]:
        # Apply Welford's algorithm from the oldest row in the window to the newest.
        count, total, mean, m2 = np.zeros((4, len(sales)))
        for lag in range(min(size, sizes.max()), 0, -1):
            has_value = np.roll(is_valid, lag) & (position >= lag)
            lagged = np.roll(values, lag)
            count += has_value
            total += np.where(has_value, lagged, 0.0)
            delta = np.where(has_value, lagged - mean, 0.0)
            mean += (mean_update := delta / np.maximum(count, 1))
            m2 += delta * (delta - mean_update)
        std = np.sqrt(m2 / np.maximum(count - 1, 1))
        return pa.array(total / np.maximum(count, 1), mask=count < 1), pa.array(
            std, mask=count < 2
        )

    columns = [
        *map(compute_lag, lags),
        *(column for size in windows for column in compute_rolling(size)),
    ]
    return dict(zip(lag_feature_names(lags, windows), columns, strict=True))


def lag_feature_medians(
    series: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    by_calendar: bool = False,
) -> dict[str, float]:
    """Return each lag feature's exact median over all rows of the packed series, or 0 if it is always null."""

    def compute_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, pa.Array]]:
        return (
            lag_feature_arrays(chunk, lags, windows, by_calendar)
            for chunk in iter_series_chunks(batches, TARGET)
        )

    names = lag_feature_names(lags, windows)
    input_columns = ["ds", TARGET] if by_calendar else [TARGET]
    return dict.fromkeys(names, 0.0) | derived_medians(
        series.select(*input_columns), compute_features, names
    )


def with_tail_statistics(
    df: DataFrame, values: Column, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add the `rolling_statistics` for the position just after the end of the `values` array."""
    # Store each tail in its own column so the array is sliced once rather than on every reference.
    tails = {
        f"_tail_{size}": array_compact(array_tail(col("_newest"), size))
        for size in windows
    }
    columns = (
        column
        for tail in map(col, tails)
        for column in (array_mean(tail), array_std(tail, sample=True))
    )
    with_tails = df.withColumn(
        "_newest", array_tail(values, max(windows, default=0))
    ).withColumns(tails)
    return with_tails.withColumns(
        dict(zip(rolling_names(windows), columns, strict=True))
    ).drop("_newest", *tails)


def join_tail_statistics(
    requests: DataFrame, series: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add `rolling_statistics` to each distinct request, using its series' history strictly before the request date.

    Requests with the same preceding history, such as all future weeks of a series, share one computation.
    """
    joined = join_known_sales(pack(requests), series)
    fields = [name for name in requests.columns if name not in SERIES]

    def count_prior_rows(ds: Column) -> Column:
        prior_count = F.size(F.filter("known.ds", lambda known_ds: known_ds < ds))
        total_count = coalesce(array_size("known.ds"), lit(0))
        return when(ds <= try_element_at("known.ds", lit(-1)), prior_count).otherwise(
            total_count
        )

    indexed = joined.withColumn(
        "requests", arrays_zip(*fields, transform("ds", count_prior_rows).alias("seen"))
    )
    prefixes = indexed.withColumn("seen", explode(array_distinct("requests.seen")))
    prefix_stats = with_tail_statistics(
        prefixes, F.slice("known.sales", 1, col("seen")), windows
    )
    matching_requests = F.filter(
        "requests", lambda request: request["seen"] == col("seen")
    )
    names = rolling_names(windows)
    return prefix_stats.select(*SERIES, inline(matching_requests), *names).select(
        *requests.columns, *names
    )


def join_calendar_lags(
    requests: DataFrame, series: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add `calendar_lags` to each request, where available in the packed history."""
    lag_columns = (
        lagged_sales(lag).alias(name)
        for lag, name in zip(lags, lag_names(lags), strict=True)
    )
    return join_known_sales(requests, series).select(*requests.columns, *lag_columns)


def request_lag_arrays(
    series: pa.RecordBatch, lags: Sequence[int], windows: Sequence[int]
) -> dict[str, pa.Array]:
    """Compute the `join_tail_statistics` and `join_calendar_lags` columns on an executor.

    `series` is a batch of packed requests with history attached by `join_known_sales`.
    """
    known_ds, known_sales = series["known"].flatten()
    series_ids = np.arange(len(series))
    sizes = list_sizes(known_ds)
    sales = known_sales.flatten().cast(pa.float64())
    request_series_ids = np.repeat(series_ids, list_sizes(series["ds"]))
    request_keys = (request_series_ids << 33) + flat_values(series["ds"]).astype(
        np.int64
    )
    history_keys = (np.repeat(series_ids, sizes) << 33) + flat_values(known_ds).astype(
        np.int64
    )
    history_keys = np.append(history_keys, np.iinfo(np.int64).max)
    # Deduplicate history prefixes so that requests with the same preceding rows share one computation.
    ends = np.searchsorted(history_keys, request_keys)
    _, unique_indices, inverse = np.unique(
        ends + request_series_ids, return_index=True, return_inverse=True
    )
    starts, ends = (np.cumsum(sizes) - sizes)[request_series_ids[unique_indices]], ends[
        unique_indices
    ]

    def compute_lag(lag: int) -> pa.Array:
        indices = np.searchsorted(
            history_keys, lag_keys := request_keys - lag * DAYS_PER_WEEK
        )
        return sales.take(pa.array(indices, mask=history_keys[indices] != lag_keys))

    def compute_rolling(size: int) -> tuple[pa.Array, pa.Array]:
        indices = ends + np.arange(-size, 0)[:, None]
        window_sales = sales.take(
            pa.array(indices.ravel(), mask=(indices < starts).ravel())
        )
        is_valid = (
            window_sales.is_valid()
            .to_numpy(zero_copy_only=False)
            .reshape(indices.shape)
        )
        values = window_sales.fill_null(0.0).to_numpy().reshape(indices.shape)
        count = is_valid.sum(axis=0)
        mean = sum(values) / np.maximum(count, 1)
        std = np.sqrt(
            sum(np.where(is_valid, values - mean, 0.0) ** 2) / np.maximum(count - 1, 1)
        )
        varies = (
            is_valid
            & ~np.isnan(values)
            & (values != values.max(0, where=is_valid, initial=-np.inf))
        ).any(axis=0)
        return pa.array(mean, mask=count < 1), pa.array(
            np.where(varies, std, 0.0), mask=count < 2
        )

    columns = [
        *map(compute_lag, lags),
        *(column.take(inverse) for size in windows for column in compute_rolling(size)),
    ]
    return dict(zip(lag_feature_names(lags, windows), columns, strict=True))


def seasonal_difference(
    df: DataFrame,
    period: int = SEASON,
    value: str = TARGET,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Return each value minus the value `period` rows earlier as `sales_diff`, with the earlier date as `base_ds`."""
    window = _date_ordered_window(keys)
    return df.select(
        *keys,
        "ds",
        F.lag("ds", period).over(window).alias("base_ds"),
        (col(value) - F.lag(value, period).over(window)).alias("sales_diff"),
    ).filter(col("sales_diff").isNotNull())


def lag_mismatches(series: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Count, per lag, the rows where `row_lags` and `calendar_lags` match, differ, or are null on one or both sides.

    Both are looked up in the packed series, so a task holds one series at a time and needs no sort.
    """

    def build_pair(lag: int) -> Column:
        row_index = col("_row") - lag
        lag_date = date_sub("_date", lag * DAYS_PER_WEEK)
        search_index = when(
            lag_date >= get("ds", 0), array_position("ds", lag_date).cast("int") - 1
        )
        calendar_index = when(get("ds", row_index) == lag_date, row_index).otherwise(
            search_index
        )
        return struct(
            get(TARGET, row_index).alias("row"),
            get(TARGET, calendar_index).alias("calendar"),
        )

    df = series.select("ds", TARGET, posexplode("ds").alias("_row", "_date"))
    pairs = df.select(
        *(
            build_pair(lag).alias(name)
            for lag, name in zip(lags, lag_names(lags), strict=True)
        )
    )

    def summarize_lag(lag: int) -> Column:
        row_lag = col(f"lag_{lag}.row")
        calendar_lag = col(f"lag_{lag}.calendar")
        return struct(
            lit(lag).alias("lag"),
            count_if(row_lag == calendar_lag).alias("both_equal"),
            count_if(row_lag != calendar_lag).alias("both_differ"),
            count_if(row_lag.isNotNull() & calendar_lag.isNull()).alias("row_only"),
            count_if(row_lag.isNull() & calendar_lag.isNotNull()).alias(
                "calendar_only"
            ),
            count_if(row_lag.isNull() & calendar_lag.isNull()).alias("neither"),
            avg(when(row_lag != calendar_lag, F.abs(row_lag - calendar_lag))).alias(
                "mean_abs_difference"
            ),
        )

    return pairs.agg(array(*map(summarize_lag, lags)).alias("tallies")).select(
        inline("tallies")
    )


def _date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ds")
