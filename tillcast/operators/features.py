"""Feature matrix for the global week-ahead models, and the fitted state needed to build features for new requests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    NumericType,
    StructField,
    StructType,
)

from tillcast.batches import iter_series_chunks, explode_series
from tillcast.functions.calendar import calendar_columns
from tillcast.operators.covariates import (
    FREQUENCY_COLUMN,
    MEDIAN_IMPUTED_COLUMNS,
    PACKED_WEEKS,
    chunks_with_weeks,
    join_imputed,
    join_packed_weeks,
    join_store_weeks,
    packed_week_fields,
    weeks_imputed_by_date,
    weeks_imputed_by_store,
)
from tillcast.operators.hierarchy import (
    ENCODED_COLUMNS,
    join_pooled_statistics,
    pooled_statistics,
    target_encode,
    with_series_statistics,
)
from tillcast.operators.lags import (
    lag_feature_arrays,
    lag_feature_medians,
    lag_feature_names,
    lag_names,
    lagged_schema,
    request_lag_arrays,
    rolling_names,
)
from tillcast.operators.quantiles import column_medians
from tillcast.operators.series import (
    join_known_sales,
    series_length,
    pack,
    unpack,
    unpack_dates,
)
from tillcast.panel import VALUE_COLUMNS, LAGS, ROW_KEY, SERIES, TARGET, WINDOWS, Panel
from tillcast.runtime import checkpoint, run_concurrently

# Executor-side function that explodes a batch of packed series into columns with one element per series and date.
Expansion = Callable[[pa.RecordBatch], dict[str, pa.Array]]


class PackedFeatures(NamedTuple):
    """Packed series joined to their store weeks, the function that expands them, and the `fields` it adds."""

    series: DataFrame
    expand: Expansion
    fields: list[StructField]


class _Features(NamedTuple):
    """Checkpointed features at one grain, and their medians over all history rows."""

    rows: DataFrame
    medians: dict[str, float]


@dataclass(frozen=True)
class TrainingMatrix:
    """One feature row per history row of `panel`, with the fitted statistics and imputation medians.

    The rows are never materialized: each read of `unfilled` expands them from `packed`.
    """

    panel: Panel
    lags: Sequence[int]
    windows: Sequence[int]
    by_calendar: bool
    medians: dict[str, float]
    pooled: DataFrame
    row_count: int
    packed: PackedFeatures

    @property
    def lay_out(
        self,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, pa.Array]]]:
        """An executor-side function that expands a partition of `packed.series` into columns, one chunk at a time."""
        expand = self.packed.expand
        args = (self.lags, self.windows, self.by_calendar)
        return lambda batches: (
            expand(chunk) | lag_feature_arrays(chunk, *args)
            for chunk in chunks_with_weeks(batches)
        )

    @cached_property
    def unfilled(self) -> DataFrame:
        """The feature matrix before median imputation."""
        schema = lagged_schema(
            self.packed.series.drop(PACKED_WEEKS), self.lags, self.windows
        )
        expand = self.lay_out
        types = {field.name: field.dataType for field in (*schema, *self.packed.fields)}

        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(columns).select(list(types))
                for columns in expand(batches)
            )

        return self.packed.series.mapInArrow(
            expand_batches, StructType([StructField(*field) for field in types.items()])
        )

    @property
    def rows(self) -> DataFrame:
        """The feature matrix after median imputation. A missing target stays null."""
        return self.unfilled.fillna(self.medians)

    @property
    def known_features(self) -> list[str]:
        """Features known in advance: numeric and boolean columns, keys included, except target and `sales_features`."""
        return [
            name
            for name in numeric_columns(self.unfilled)
            if name not in (TARGET, *self.sales_features)
        ]

    @property
    def sales_features(self) -> list[str]:
        """Features derived from past sales, and therefore from earlier predictions when forecasting."""
        return lag_feature_names(self.lags, self.windows)

    def narrowed(self, lags: Sequence[int], windows: Sequence[int]) -> TrainingMatrix:
        """Return the matrix restricted to a subset of its lags and windows, without recomputing anything."""
        available = set(self.sales_features)
        requested = set(lag_feature_names(lags, windows))
        if missing := requested - available:
            raise ValueError(
                f"the matrix was built without {', '.join(sorted(missing))}"
            )
        medians = {
            name: median
            for name, median in self.medians.items()
            if name not in available - requested
        }
        return replace(self, lags=lags, windows=windows, medians=medians)


def training_matrix(
    panel: Panel,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    by_calendar: bool = False,
) -> TrainingMatrix:
    """Build the 61 default features: keys, covariates, calendar, row lags, rolling and hierarchy statistics.

    Statistics and medians are fitted on `panel` alone, so restrict it to the training period first when backtesting.
    Each nullable feature is imputed with its median over all history rows, or 0 if it is always null. Series and
    store-week features are computed and joined at their own grain, and the series are exploded into rows last.

    `by_calendar` measures lags in weeks instead of rows. The two differ after a missing week.
    """
    spark = panel.series.sparkSession
    extra_columns = [
        name
        for name in numeric_columns(unpack(panel.series))
        if name not in (*SERIES, *VALUE_COLUMNS)
    ]
    row_count = panel.series.select(F.sum(series_length())).first()[0] or 0

    def checkpoint_with_medians(
        df: DataFrame, columns: Sequence[str], frequency: str | None = None
    ) -> _Features:
        stored = checkpoint(df)
        return _Features(
            stored,
            dict.fromkeys(columns, 0.0)
            | column_medians(stored, columns, frequency, row_count),
        )

    def fit_encoding() -> tuple[DataFrame, DataFrame, dict[str, float]]:
        pooled = checkpoint(pooled_statistics(panel.series, row_count=row_count))
        encoded = join_pooled_statistics(with_series_statistics(panel.series), pooled)
        per_series = encoded.select(
            *ENCODED_COLUMNS, series_length().alias(FREQUENCY_COLUMN)
        )
        return (
            pooled,
            encoded,
            checkpoint_with_medians(
                per_series, ENCODED_COLUMNS, FREQUENCY_COLUMN
            ).medians,
        )

    def fit_medians() -> dict[str, float]:
        extra = (
            column_medians(unpack(panel.series), extra_columns, most_values=row_count)
            if extra_columns
            else {}
        )
        return (
            lag_feature_medians(panel.series, lags, windows, by_calendar)
            | dict.fromkeys(extra_columns, 0.0)
            | extra
        )

    def impute_covariates() -> _Features:
        per_week = weeks_imputed_by_store(
            unpack(panel.series), panel.covariates, panel.stores, row_count
        )
        return checkpoint_with_medians(
            per_week, MEDIAN_IMPUTED_COLUMNS, FREQUENCY_COLUMN
        )

    (pooled, encoded, series_medians), row_medians, weeks = run_concurrently(
        spark, fit_encoding, fit_medians, impute_covariates
    )
    packed = with_known_features(encoded, weeks.rows, shared=True)
    medians = row_medians | weeks.medians | series_medians
    return TrainingMatrix(
        panel, lags, windows, by_calendar, medians, pooled, row_count, packed
    )


def with_known_features(
    series: DataFrame, weeks: DataFrame, shared: bool = False
) -> PackedFeatures:
    """Attach calendar features and the store `weeks` derived from `series` to the packed series.

    The calendar has only one row per date, like a single series, so it is collected and sent in the task closure.
    With `shared` weeks, the chunks to expand must come from `chunks_with_weeks`.
    """
    dates = weeks.select("ds").distinct().withColumns(calendar_columns(col("ds")))
    join_weeks = partial(join_packed_weeks, series, weeks, shared=shared)
    joined, calendar = run_concurrently(series.sparkSession, join_weeks, dates.toArrow)

    def expand(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        columns = explode_series(chunk)
        week_structs = columns.pop(PACKED_WEEKS)
        calendar_rows = calendar.take(pc.index_in(columns["ds"], calendar["ds"]))
        columns |= {
            field.name: values
            for field, values in zip(
                week_structs.type, week_structs.flatten(), strict=True
            )
        }
        return columns | {
            name: calendar_rows[name].combine_chunks()
            for name in calendar_rows.column_names
        }

    return PackedFeatures(
        joined, expand, [*packed_week_fields(joined, shared), *dates.drop("ds").schema]
    )


def request_features(requests: DataFrame, panel: Panel, pooled: DataFrame) -> DataFrame:
    """Return distinct requests with the features known in advance. The caller imputes any remaining nulls."""
    packed_requests = checkpoint(pack(requests))
    weeks = weeks_imputed_by_date(
        unpack(packed_requests), panel.covariates, panel.stores
    )
    df = join_store_weeks(
        unpack(target_encode(packed_requests, panel.series, pooled)), weeks
    )
    return df.withColumns(calendar_columns(col("ds")))


def packed_request_features(
    requests: DataFrame, panel: Panel, pooled: DataFrame
) -> PackedFeatures:
    """Return `request_features` packed into one row per series, with its history from `join_known_sales`."""
    packed_requests = checkpoint(pack(requests))
    weeks = weeks_imputed_by_date(
        unpack(packed_requests), panel.covariates, panel.stores
    )
    with_history = join_known_sales(
        packed_requests,
        with_series_statistics(panel.series),
        extras=ENCODED_COLUMNS[:2],
    )
    return with_known_features(join_pooled_statistics(with_history, pooled), weeks)


def request_matrix(requests: DataFrame, matrix: TrainingMatrix) -> DataFrame:
    """Build all of the matrix's features for each distinct request, using only historical sales.

    This is the model input for a series' first forecast week. In later weeks, the model's own forecasts replace the
    medians imputed here for the short lags. As in training, the series are exploded into rows last.
    """
    series, expand, fields = packed_request_features(
        requests, matrix.panel, matrix.pooled
    )
    lags, windows = matrix.lags, matrix.windows
    schema = unpack(series.drop("known", PACKED_WEEKS)).schema
    types = {
        field.name: field.dataType
        for field in (*(schema[name] for name in ROW_KEY), *schema, *fields)
    }
    types |= dict.fromkeys([*rolling_names(windows), *lag_names(lags)], DoubleType())

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_series_chunks(batches, "ds"):
            columns = expand(chunk.drop_columns("known")) | request_lag_arrays(
                chunk, lags, windows
            )
            yield pa.record_batch(columns).select(list(types))

    df = series.mapInArrow(
        expand_batches, StructType([StructField(*field) for field in types.items()])
    )
    return df.dropna(subset=list(ROW_KEY)).fillna(matrix.medians)


def base_features(df: DataFrame, covariates: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the features that do not depend on sales: imputed covariates, store attributes and calendar columns."""
    return join_imputed(df, covariates, stores).withColumns(calendar_columns(col("ds")))


def packed_base_features(
    series: DataFrame, covariates: DataFrame, stores: DataFrame
) -> PackedFeatures:
    """Add `base_features` to packed series, keeping one row per series."""
    row_count = series.select(F.sum(series_length())).first()[0] or 0
    return with_known_features(
        series,
        weeks_imputed_by_store(unpack_dates(series), covariates, stores, row_count),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean columns, which can be used as features."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
