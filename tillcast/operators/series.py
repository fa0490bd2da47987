"""Operators for the packed layout: one row per series, with each non-key column stored as an array in date order.

Packing takes a single shuffle. Rows are deduplicated map-side, however many duplicates there are, and series keys
are shuffled once instead of once per week. Downstream per-series operations need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    nullifzero,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillcast.functions.text import ID_SEPARATOR, series_id
from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.keys import assert_unique_dates
from tillcast.panel import SERIES, TARGET, WEEKLY, Panel, PanelSpec, TimeStep
from tillcast.runtime import store_bucketed


def pack(
    df: DataFrame, keys: Sequence[str] = SERIES, only: Column | None = None
) -> DataFrame:
    """Collect the distinct rows of each series into parallel arrays, oldest first, preserving column names.

    Rows that fail the `only` predicate are dropped, but their series is kept, with empty arrays if no rows match.
    """
    fields = ["ds", *(name for name in df.columns if name not in (*keys, "ds"))]
    row_struct = struct(*fields) if only is None else when(only, struct(*fields))
    collected_df = df.groupBy(*keys).agg(
        sort_array(collect_set(row_struct)).alias("rows")
    )
    return collected_df.select(*keys, *(f"rows.`{name}`" for name in fields))


def pack_history(
    df: DataFrame, keys: Sequence[str] = SERIES, only: Column | None = None
) -> DataFrame:
    """Pack rows for lag computation. Evaluating the result fails if a key is incomplete or has conflicting rows."""
    return pack(df, keys, only).filter(assert_unique_dates(col("ds"), keys))


def build_panel(df: DataFrame, spec: PanelSpec) -> Panel:
    """Build a materialised `Panel` from any table, renaming its columns to the standard names for `spec`."""
    standard_spec = spec.standard()
    series_df = pack_history(spec.with_standard_names(df), standard_spec.keys)
    return Panel(
        store_bucketed(series_df, standard_spec.keys, "series"), spec=standard_spec
    )


def unpack(series_df: DataFrame) -> DataFrame:
    """Explode packed series into one row per array position, repeating the scalar columns. Inverse of `pack`."""
    exploded = inline(arrays_zip(*_array_columns(series_df)))
    return series_df.select(*scalar_columns(series_df), exploded).select(
        *series_df.columns
    )


def unpack_dates(series_df: DataFrame) -> DataFrame:
    """Unpack only the row keys and the holiday flag, if present. Other array columns may have different lengths."""
    return unpack(
        series_df.select(
            *(
                name
                for name in series_df.columns
                if name in (*SERIES, "ds", "is_holiday")
            )
        )
    )


def distinct_by_series(df: DataFrame, checked: bool = False) -> DataFrame:
    """Deduplicate rows and partition them by series, so that per-series operations need no further shuffle.

    If `checked` is set, keys are validated as in `pack_history`.
    """
    row_struct = struct(*(name for name in df.columns if name not in SERIES))
    collected_df = df.groupBy(*SERIES).agg(collect_set(row_struct).alias("rows"))
    collected_df = (
        collected_df.filter(assert_unique_dates(col("rows.ds")))
        if checked
        else collected_df
    )
    return collected_df.select(*SERIES, inline("rows")).select(*df.columns)


def materialise_series(series_df: DataFrame) -> DataFrame:
    """Materialise packed series bucketed by their keys, so that joins and windows on them avoid another shuffle."""
    return store_bucketed(series_df, SERIES, "series")


def series_length() -> Column:
    """Return the number of rows in a packed series."""
    return size("ds")


def join_known_sales(
    df: DataFrame,
    series_df: DataFrame,
    keys: Sequence[str] = SERIES,
    extras: Sequence[str] = (),
) -> DataFrame:
    """Left-join each series' packed history to its rows as `known.ds` and `known.sales`; null if it has no history.

    Both sides grow with the data, so the merge hint stops Spark from broadcasting one whose size it underestimates.
    """
    history_df = series_df.select(
        *keys, struct("ds", col(TARGET).alias("sales")).alias("known"), *extras
    )
    return df.join(history_df.hint("merge"), list(keys), "left")


def lagged_sales(lag: int, ds: Column | str = "ds", step: TimeStep = WEEKLY) -> Column:
    """Return the sales exactly `lag` steps before the row's date, or null if missing. Requires `join_known_sales`."""
    position = array_position("known.ds", step.shift(ds, -lag))
    return get("known.sales", position.cast("int") - 1)


def slice_series(
    series_df: DataFrame, start: Column | int, length: Column | int
) -> DataFrame:
    """Keep `length` rows of each series from the 1-based position `start`; a negative `start` counts from the end."""
    with_bounds_df = series_df.withColumns(
        {"_start": lit(start), "_count": lit(length)}
    )
    sliced_cols = {
        name: F.slice(name, col("_start"), col("_count"))
        for name in _array_columns(series_df)
    }
    return with_bounds_df.withColumns(sliced_cols).drop("_start", "_count")


def truncate_at_cutoff(series_df: DataFrame, cutoff: Column | date) -> DataFrame:
    """Truncate each series to dates on or before `cutoff`. Series that start later are kept with empty arrays."""
    # Most series have a row on the cutoff date, and looking it up is much cheaper than comparing every date.
    cutoff_pos = nullifzero(array_position("ds", lit(cutoff)).cast("int"))
    return slice_series(
        series_df,
        1,
        coalesce(cutoff_pos, size(F.filter("ds", lambda ds: ds <= lit(cutoff)))),
    )


def filter_series(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows, packed or unpacked, whose series key appears in `keys_df`."""
    return df.join(keys_df.select(*SERIES).distinct(), list(SERIES), "left_semi")


def first_and_last_series(df: DataFrame, count: int) -> DataFrame:
    """Keep the rows of the first and last `count` series in lexicographic ID order, without shuffling the rows."""
    keys_df = df.select(*SERIES).distinct()
    selected_df = (
        keys_df.orderBy(series_id())
        .limit(count)
        .union(keys_df.orderBy(series_id().desc()).limit(count))
    )
    return df.join(
        broadcast_if_small(selected_df, 2 * count), list(SERIES), "left_semi"
    )


def filter_stores_and_depts(
    df: DataFrame, stores: Sequence[int] = (), depts: Sequence[int] = ()
) -> DataFrame:
    """Filter to the given stores and departments; an empty list allows all. The filter is pushed down to the scan."""
    for name, allowed in zip(SERIES, (stores, depts), strict=True):
        if allowed:
            df = df.filter(col(name).isin(list(allowed)))
    return df


def to_long_format(df: DataFrame, extras: Sequence[str] = ("is_holiday",)) -> DataFrame:
    """Convert rows to the long format used by forecasting libraries: `unique_id`, `ds`, `y` and any `extras`."""
    return df.select(
        series_id().alias("unique_id"), "ds", col(TARGET).alias("y"), *extras
    )


def from_long_format(df: DataFrame) -> DataFrame:
    """Invert `to_long_format` for tables returned by other tools, preserving any additional columns."""
    id_parts = split("unique_id", ID_SEPARATOR, len(SERIES))
    keys = (
        get(id_parts, index).cast("bigint").alias(name)
        for index, name in enumerate(SERIES)
    )
    return df.select(*keys, "*").drop("unique_id").withColumnRenamed("y", TARGET)


def scalar_columns(series_df: DataFrame) -> list[str]:
    """Return the names of the non-array columns of packed series, including the keys."""
    return [
        field.name
        for field in series_df.schema
        if not isinstance(field.dataType, ArrayType)
    ]


def _array_columns(series_df: DataFrame) -> list[str]:
    return [
        field.name
        for field in series_df.schema
        if isinstance(field.dataType, ArrayType)
    ]
