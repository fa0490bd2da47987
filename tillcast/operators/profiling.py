"""Data profiling for tables and the sales panel: sizes, missing values, distributions and join integrity checks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    dayname,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillcast.operators.hierarchy import SKETCH_ACCURACY
from tillcast.operators.quantiles import exact_quantiles, stack_columns
from tillcast.operators.ranking import number_rows
from tillcast.operators.series import series_length
from tillcast.panel import ROW_KEY, SERIES, STORE_TYPES, TARGET, WEEK_ENDS_ON
from tillcast.runtime import create_small_dataframe, compute_task_count

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# A HyperLogLog sketch with 2^15 buckets has a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
MIN_TASK_KEYS, MAX_TASK_KEYS = 50_000, 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row and column counts, column names, null count and date range."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        ds = col("ds") if "ds" in df.columns else lit(None).cast("date")
        return df.select(
            lit(name).alias("name"),
            F.count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            lit(", ".join(df.columns)).alias("column_names"),
            sum(map(_null_count, df.columns)).alias("null_cells"),
            F.min(ds).alias("first_ds"),
            F.max(ds).alias("last_ds"),
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count and null fraction of every column, with one scan per table."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        nulls_by_column = map_from_arrays(
            lit(df.columns), array(*map(_null_count, df.columns))
        )
        return df.agg(
            F.count("*").alias("row_count"), nulls_by_column.alias("nulls")
        ).select(
            lit(name).alias("table_name"),
            "row_count",
            explode("nulls").alias("column_name", "null_count"),
        )

    null_share = try_divide("null_count", "row_count").alias("null_share")
    counts_df = union_all(count_nulls(name, df) for name, df in tables.items())
    return counts_df.select(
        "table_name", "column_name", "row_count", "null_count", null_share
    )


def column_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    labels_df, values_df = _unpivot_numeric_columns(tables)
    agg_funcs = {
        "mean_value": avg,
        "std_value": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    extras = {name: agg_func("value") for name, agg_func in agg_funcs.items()}
    summary_df = exact_quantiles(
        values_df, ["column_no"], "value", QUARTILES, extras=extras
    )
    columns = [
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return _join_column_labels(labels_df, summary_df, columns).fillna(
        {"value_count": 0}
    )


def approximate_column_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each numeric column's exact count, min and max, and its approximate quartiles and distinct count."""
    labels_df, values_df = _unpivot_numeric_columns(tables)
    quartiles = percentile_approx("value", list(QUARTILES.values()), SKETCH_ACCURACY)
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("value"), DISTINCT_SKETCH_BITS)
    )
    summary_df = values_df.groupBy("column_no").agg(
        *_count_and_range(),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        approx_distinct.alias("approx_distinct"),
    )
    return _join_column_labels(labels_df, summary_df, summary_df.columns[1:]).fillna(
        {"value_count": 0, "approx_distinct": 0}
    )


def integrity_report(
    df: DataFrame, covariates: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one row counting duplicate keys, dates off the weekly grid, and keys without covariates or a known store.

    `df` is checked as stored and aggregated to counts per store and week before any join. Nearly all keys are
    distinct, so the scan pre-aggregates duplicates only within each batch, and the number of partitions for the
    final aggregation scales with the row count.
    """

    def count_rows_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_key = pa.table(batch).group_by(ROW_KEY, use_threads=False)
            batch_counts = by_key.aggregate([("copies", "sum"), ("is_holiday", "max")])
            yield from batch_counts.rename_columns(batch.schema.names).to_batches()

    keys_df = df.select(*ROW_KEY, lit(1).cast("bigint").alias("copies"), "is_holiday")
    num_partitions = compute_task_count(
        df.sparkSession, df.count(), MIN_TASK_KEYS, MAX_TASK_KEYS
    )
    partial_df = keys_df.mapInArrow(
        count_rows_per_key, keys_df.schema.toNullable()
    ).repartition(num_partitions, "store", "ds")
    key_counts_df = partial_df.groupBy(*ROW_KEY).agg(
        F.sum("copies").alias("copies"), F.max("is_holiday").alias("is_holiday")
    )
    weekly_counts_df = key_counts_df.groupBy("store", "ds", "is_holiday").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("keys"),
        count_if(col("copies") > 1).alias("repeated"),
    )
    holiday_flags_df = covariates.select(
        "store", "ds", col("is_holiday").alias("covariate_flag")
    )
    store_flags_df = stores.select(
        "store",
        coalesce(col("store_type").isin(*STORE_TYPES), lit(False)).alias("typed"),
    )

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    def count_keys_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("keys")))

    report_df = (
        weekly_counts_df.join(holiday_flags_df, ["store", "ds"], "left")
        .join(store_flags_df, "store", "left")
        .agg(
            sum_or_zero("copies").alias("row_count"),
            sum_or_zero("keys").alias("key_count"),
            sum_or_zero("repeated").alias("repeated_keys"),
            count_keys_where(dayname("ds") != WEEK_ENDS_ON).alias("non_friday"),
            count_keys_where(isnull("covariate_flag")).alias("no_covariates"),
            count_keys_where(col("covariate_flag") != col("is_holiday")).alias(
                "flag_conflicts"
            ),
            count_keys_where(isnull("typed")).alias("no_store"),
            count_keys_where(~col("typed")).alias("unknown_type"),
        )
    )
    series_count = df.select(*SERIES).distinct().agg(F.count("*")).scalar()
    return report_df.select(
        *report_df.columns[:3],
        series_count.alias("series_count"),
        *report_df.columns[3:],
    )


def weekly_means(df: DataFrame) -> DataFrame:
    """Compute mean sales per date. A series with no row on a date is excluded rather than counted as 0."""
    return df.groupBy("ds").agg(F.count("*").alias("row_count"), *_count_and_mean())


def holiday_effect(df: DataFrame) -> DataFrame:
    """Compute mean sales for holiday and non-holiday rows, and the ratio of each to the non-holiday mean."""
    means_df = df.groupBy("is_holiday").agg(*_count_and_mean())
    with_baseline_df = means_df.agg(
        collect_list(struct("*")).alias("means"),
        F.max(when(~col("is_holiday"), col("mean_sales"))).alias("regular"),
    )
    ratio = try_divide("mean_sales", "regular").alias("ratio_to_regular")
    return with_baseline_df.select(inline("means"), "regular").select(
        *means_df.columns, ratio
    )


def coverage(series: DataFrame, min_lengths: Sequence[int]) -> DataFrame:
    """For each minimum length, count the packed series that meet it and the rows they contain."""
    length = series_length()

    def build_coverage_struct(min_length: int) -> Column:
        return struct(
            lit(min_length).alias("min_length"),
            F.count("*").alias("series_total"),
            count_if(length >= min_length).alias("series_kept"),
            count_if(length < min_length).alias("series_dropped"),
            coalesce(F.sum(when(length >= min_length, length)), lit(0)).alias(
                "rows_kept"
            ),
        )

    return series.agg(
        array(*map(build_coverage_struct, min_lengths)).alias("tallies")
    ).select(inline("tallies"))


def top_series(df: DataFrame, count: int) -> DataFrame:
    """Return the top `count` series by total sales rounded to cents; ties go to the lower store, then department."""
    totals_df = (
        df.filter(col(TARGET).isNotNull())
        .groupBy(*SERIES)
        .agg(
            F.round(F.sum(TARGET), 2).alias("total_sales"), F.count("*").alias("n_rows")
        )
    )
    order = [desc("total_sales"), *SERIES]
    ranked_df = number_rows(
        totals_df.orderBy(*order).limit(count), "sales_rank", *order
    )
    return ranked_df.select(*SERIES, "sales_rank", "total_sales", "n_rows")


def head_and_tail(df: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the first and last `count` rows by `order`, with `side` set to 'head' or 'tail', without a full sort."""

    def take_side(name: str, sort_cols: Sequence[Column]) -> DataFrame:
        numbered_df = number_rows(df.orderBy(*sort_cols).limit(count), "row_no", *order)
        return numbered_df.select(lit(name).alias("side"), "row_no", *df.columns)

    return take_side("head", [asc(name) for name in order]).union(
        take_side("tail", [desc(name) for name in order])
    )


def _null_count(name: str) -> Column:
    return count_if(isnull(name))


def _count_and_mean() -> list[Column]:
    return [F.count(TARGET).alias("value_count"), avg(TARGET).alias("mean_sales")]


def _count_and_range() -> list[Column]:
    return [
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def _unpivot_numeric_columns(
    tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return a lookup of numeric column names and their unpivoted non-null values, both keyed by `column_no`."""
    labels, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        unpivoted_dfs.append(stack_columns(df, numeric_cols, first=len(labels)))
        labels += [
            (column_no, table_name, name)
            for column_no, name in enumerate(numeric_cols, len(labels))
        ]
    values_df = union_all(unpivoted_dfs).filter(col("value").isNotNull())
    return (
        create_small_dataframe(
            values_df.sparkSession,
            labels,
            "column_no int, table_name string, column_name string",
        ),
        values_df,
    )


def _join_column_labels(
    labels_df: DataFrame, summary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return labels_df.join(summary_df, "column_no", "left").select(
        "table_name", "column_name", *columns
    )
