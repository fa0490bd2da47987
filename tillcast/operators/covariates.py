"""Join weekly covariates and store attributes to sales rows, and impute missing values.

Medians weight every sales row equally, so stores with more departments carry more weight. They are computed at
store-week grain, using the sales row count as a frequency weight. At that grain, even the largest store has at most
one row per calendar date.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    map_from_entries,
    percentile,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast.batches import iter_series_chunks, flat_values, list_sizes
from tillcast.functions.calendar import calendar_parts
from tillcast.operators.joins import join_lookup
from tillcast.operators.quantiles import column_medians, exact_quantiles, stack_columns
from tillcast.operators.series import unpack
from tillcast.panel import DAYS_PER_WEEK, MARKDOWNS, MEASURES, SERIES, STORE_TYPES
from tillcast.runtime import checkpoint, compute_task_count

STORE_WEEK_KEY = ("store", "ds")
ECONOMIC_COLUMNS = ("cpi", "unemployment")
MEDIAN_IMPUTED_COLUMNS = ("temperature", "fuel_price", *ECONOMIC_COLUMNS, "store_size")
MISSING_FLAGS = tuple(f"{name}_missing" for name in MARKDOWNS)
IMPUTED_COLUMNS = (*MEASURES, "store_size", *MISSING_FLAGS, "type_ordinal")
FREQUENCY_COLUMN = "sales_rows"
PACKED_WEEKS = "store_weeks"
# Target number of series per salt bucket. Each bucket gets one copy of its store's weekly data.
SERIES_PER_COPY = 64
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 2_000_000


def join_covariates(
    df: DataFrame, covariates: DataFrame, stores: DataFrame, match_holiday: bool = False
) -> DataFrame:
    """Join weekly covariates and store attributes to `df` without imputation.

    With `match_holiday`, the holiday flag is part of the join key, so covariate rows with a different flag are
    ignored. If `df` has no holiday flag column, it is taken from the covariates.
    """
    keys = _join_keys(match_holiday)
    return join_store_weeks(df, _store_weeks(df, covariates, stores, keys), keys)


def join_with_basic_imputation(
    df: DataFrame,
    covariates: DataFrame,
    stores: DataFrame,
    match_holiday: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Join as in `join_covariates`, imputing markdowns with 0 and cpi and unemployment with their global medians.

    With `packed`, `df` holds packed series, which are unpacked only after the join to reduce shuffle volume.
    """
    keys = _join_keys(match_holiday)
    weeks = _store_weeks(unpack(df) if packed else df, covariates, stores, keys)
    imputed = weeks.fillna(
        dict.fromkeys(MARKDOWNS, 0.0)
        | column_medians(weeks, ECONOMIC_COLUMNS, FREQUENCY_COLUMN)
    )
    if packed:
        return unpack(join_packed_weeks(df, imputed, keys)).select(
            *df.columns, f"{PACKED_WEEKS}.*"
        )
    return join_store_weeks(df, imputed, keys)


def exploratory_features(
    df: DataFrame, covariates: DataFrame, stores: DataFrame, packed: bool = False
) -> DataFrame:
    """Build the exploratory table: holiday-matched covariates with basic imputation, plus week, month and year."""
    date_parts = calendar_parts(col("ds"))
    joined = join_with_basic_imputation(
        df, covariates, stores, match_holiday=True, packed=packed
    )
    return joined.withColumns(
        {name: date_parts[name] for name in ("week", "month", "year")}
    )


def join_imputed(df: DataFrame, covariates: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `IMPUTED_COLUMNS` for training, imputed by `weeks_imputed_by_store`."""
    return join_store_weeks(df, weeks_imputed_by_store(df, covariates, stores))


def weeks_imputed_by_store(
    df: DataFrame,
    covariates: DataFrame,
    stores: DataFrame,
    row_count: int | None = None,
) -> DataFrame:
    """Return `IMPUTED_COLUMNS` per store-week in `df`, imputing with the store median, then the global median.

    Both medians are computed from observed values only. Pass `row_count` if it is known.
    """
    weeks = _store_weeks(df, covariates, stores, STORE_WEEK_KEY)
    fallback = column_medians(
        weeks, MEDIAN_IMPUTED_COLUMNS, FREQUENCY_COLUMN, row_count
    )
    window = Window.partitionBy("store")
    imputed_cols = {
        name: coalesce(
            name,
            percentile(name, 0.5, col(FREQUENCY_COLUMN)).over(window),
            lit(fallback.get(name)),
        )
        for name in MEDIAN_IMPUTED_COLUMNS
    }
    return _flag_and_encode(weeks.withColumns(imputed_cols))


def weeks_imputed_by_date(
    df: DataFrame, covariates: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return `IMPUTED_COLUMNS` per store-week for forecasting, imputing each date independently with its median."""
    weeks = _store_weeks(df, covariates, stores, STORE_WEEK_KEY)
    unpivoted = stack_columns(
        weeks, MEDIAN_IMPUTED_COLUMNS, keep=["ds", FREQUENCY_COLUMN]
    )
    medians = (
        exact_quantiles(
            unpivoted, ["ds", "column_no"], "value", frequency=FREQUENCY_COLUMN
        )
        .groupBy("ds")
        .agg(
            map_from_entries(collect_list(struct("column_no", "median"))).alias(
                "medians"
            )
        )
    )
    imputed_cols = {
        name: coalesce(name, col("medians")[idx])
        for idx, name in enumerate(MEDIAN_IMPUTED_COLUMNS)
    }
    imputed = (
        join_lookup(weeks, checkpoint(medians), ["ds"])
        .withColumns(imputed_cols)
        .drop("medians")
    )
    return _flag_and_encode(imputed)


def join_store_weeks(
    df: DataFrame, weeks: DataFrame, keys: Sequence[str] = STORE_WEEK_KEY
) -> DataFrame:
    """Join a store-week table back to the sales rows it was derived from."""
    value_columns = [
        name for name in weeks.columns if name not in (*keys, FREQUENCY_COLUMN)
    ]
    return join_lookup(df, weeks.drop(FREQUENCY_COLUMN), keys).select(
        *df.columns, *value_columns
    )


def join_packed_weeks(
    series: DataFrame,
    weeks: DataFrame,
    keys: Sequence[str] = STORE_WEEK_KEY,
    shared: bool = False,
) -> DataFrame:
    """Join a store-week table to packed series, adding a `PACKED_WEEKS` array with one struct per date.

    Only series and store-weeks are shuffled, never the joined rows. Stores with many series are salted to avoid skew.
    With `shared`, only the first series in each salt bucket holds the store's weekly data, and `chunks_with_weeks`
    looks it up by date for every series. This greatly reduces the data transferred to Python.
    """
    n_salts = (
        ceil(F.max(FREQUENCY_COLUMN) / SERIES_PER_COPY).cast("int").alias("_copies")
    )
    stores = checkpoint(
        weeks.groupBy("store").agg(
            n_salts, F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN)
        )
    )
    is_skewed = col("_copies") > 1
    n_salts = coalesce("_copies", lit(1))
    row_count, skewed_count = stores.select(
        F.sum(FREQUENCY_COLUMN), count_if(is_skewed)
    ).first()
    n_partitions = compute_task_count(
        series.sparkSession, row_count or 0, MIN_TASK_ROWS, MAX_TASK_ROWS
    )
    salted_key = ["store", "_copy"]

    def salt_rows(df: DataFrame, salt: Column) -> DataFrame:
        enriched = join_lookup(
            df,
            stores.filter(is_skewed).drop(FREQUENCY_COLUMN),
            ["store"],
            lookup_rows=skewed_count,
        )
        return enriched.withColumn("_copy", salt).repartition(n_partitions, *salted_key)

    def encode_key(row: Column) -> Column:
        return 2 * unix_date(row["ds"]) + (
            row["is_holiday"].cast("int") if "is_holiday" in keys else 0
        )

    def lookup_week(week_key: Column) -> Column:
        # Up to a store's first missing week, the index can be computed from the date, avoiding a linear search.
        expected_idx = ((week_key - get("_codes", 0) + 1) / (2 * DAYS_PER_WEEK)).cast(
            "int"
        )
        fallback_idx = array_position("_codes", week_key).cast("int") - 1
        return get(
            "_weeks",
            when(get("_codes", expected_idx) == week_key, expected_idx).otherwise(
                fallback_idx
            ),
        )

    values = struct(
        *(name for name in weeks.columns if name not in (*keys, FREQUENCY_COLUMN))
    )
    entries = sort_array(
        collect_list(
            struct(encode_key(struct(*keys)).alias("_codes"), values.alias("_weeks"))
        )
    )
    lookups = (
        salt_rows(weeks, explode(sequence(lit(0), n_salts - 1)))
        .groupBy(*salted_key)
        .agg(entries.alias("entries"))
    )
    salted = salt_rows(series, pmod(xxhash64(*SERIES), n_salts).cast("int"))
    if shared:
        ranked = salted.withColumn(
            "_turn", row_number().over(Window.partitionBy(*salted_key).orderBy(*SERIES))
        )
        shared_weeks = when(col("_turn") == 1, coalesce("entries", array())).alias(
            PACKED_WEEKS
        )
        joined = ranked.join(lookups.hint("merge"), salted_key, "left").select(
            *ranked.columns, shared_weeks
        )
        return joined.sortWithinPartitions(*salted_key, "_turn").select(
            *series.columns, PACKED_WEEKS
        )
    joined = salted.join(
        lookups.select(*salted_key, "entries._codes", "entries._weeks").hint("merge"),
        salted_key,
        "left",
    )
    week_keys = transform(
        arrays_zip(*(name for name in keys if name != "store")), encode_key
    )
    return joined.select(
        *series.columns, transform(week_keys, lookup_week).alias(PACKED_WEEKS)
    )


def chunks_with_weeks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's series via `iter_series_chunks`, expanding `shared` weekly data into per-series `PACKED_WEEKS`."""
    carryover = []
    for batch in filter(len, batches):
        lookups = pa.concat_arrays([*carryover, batch[PACKED_WEEKS].drop_null()])
        lookup_ids = (
            np.cumsum(batch[PACKED_WEEKS].is_valid().to_numpy(zero_copy_only=False))
            + len(carryover)
            - 1
        )
        (week_keys, weeks), carryover = lookups.flatten().flatten(), [lookups[-1:]]
        lookup_keys = (
            np.repeat(np.arange(len(lookups)), list_sizes(lookups)) << 33
        ) + week_keys.to_numpy() // 2
        lookup_keys = np.append(lookup_keys, np.iinfo(np.int64).max)
        for chunk in iter_series_chunks(
            [
                batch.drop_columns(PACKED_WEEKS).append_column(
                    "_owner", pa.array(lookup_ids)
                )
            ],
            "ds",
        ):
            sizes = list_sizes(chunk["ds"])
            row_keys = (
                np.repeat(chunk["_owner"].to_numpy(), sizes) << 33
            ) + flat_values(chunk["ds"]).astype(np.int64)
            indices = np.searchsorted(lookup_keys, row_keys)
            matched_weeks = weeks.take(
                pa.array(indices, mask=lookup_keys[indices] != row_keys)
            )
            packed = pa.ListArray.from_arrays(np.cumsum([0, *sizes]), matched_weeks)
            yield chunk.drop_columns("_owner").append_column(PACKED_WEEKS, packed)


def packed_week_fields(joined: DataFrame, shared: bool = False) -> StructType:
    """Return the schema of the per-date struct added by `join_packed_weeks`."""
    element_type = joined.schema[PACKED_WEEKS].dataType.elementType
    return element_type["_weeks"].dataType if shared else element_type


def type_ordinal(store_type: Column) -> Column:
    """Encode store types 'A', 'B' and 'C' (exact match) as 0, 1 and 2, and anything else as -1."""
    return (
        coalesce(array_position(lit(list(STORE_TYPES)), store_type), lit(0)) - 1
    ).cast("int")


def _join_keys(match_holiday: bool) -> tuple[str, ...]:
    return (*STORE_WEEK_KEY, "is_holiday") if match_holiday else STORE_WEEK_KEY


def _store_weeks(
    df: DataFrame, covariates: DataFrame, stores: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the rows of `df` by `keys`, then left join the covariates and store attributes."""
    if "is_holiday" in df.columns and "is_holiday" not in keys:
        covariates = covariates.drop("is_holiday")
    row_counts = df.groupBy(*keys).agg(count("*").alias(FREQUENCY_COLUMN))
    return checkpoint(
        row_counts.join(covariates, list(keys), "left").join(stores, "store", "left")
    )


def _flag_and_encode(weeks: DataFrame) -> DataFrame:
    flags = {
        flag: isnull(name).cast("int")
        for flag, name in zip(MISSING_FLAGS, MARKDOWNS, strict=True)
    }
    encoded = weeks.withColumns(
        flags | {"type_ordinal": type_ordinal(col("store_type"))}
    )
    return encoded.fillna(0.0, list(MARKDOWNS)).drop("store_type")
