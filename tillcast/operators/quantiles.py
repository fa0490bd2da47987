"""Exact quantiles for groups of any size.

Spark's `median` and `percentile` collect all of a group's values in one task, which fails for a large store or the
whole chain. Groups are therefore counted first, and only those with at most `spark.tillcast.maxSortedValues` values
are collected and sorted.

Larger groups use iterative histogram refinement. The value range is split into bins, the bins are counted without
shuffling the values, and only bins that contain a target rank are kept. This narrows the search several thousandfold
per scan, until the bins are small enough to enumerate their distinct values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    asinh,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillcast.batches import flat_values
from tillcast.functions.arrays import as_doubles
from tillcast.operators.joins import join_lookup
from tillcast.runtime import checkpoint, create_small_dataframe

SORT_LIMIT_SETTING = "spark.tillcast.maxSortedValues"
DEFAULT_SORT_LIMIT = 1_000_000
BINS_PER_SCAN = 4096
# Slightly below 0.5, so exact ties resolve the same way regardless of the order in which weights are summed.
_MEDIAN_WEIGHT_THRESHOLD = 0.5 - 1e-12
# Doubles that differ only in these bits are within 1% of each other.
_LOW_BITS_MASK = (1 << 45) - 1
BUCKETED_SCHEMA = (
    "bucket bigint, groups array<bigint>, values array<double>, weights array<double>"
)
# A prime, so group IDs that follow a pattern are still distributed evenly.
_NUM_BUCKETS = 127
_RUN_SCHEMA = "_part double, _least double, _most double, _times bigint"

# Maps each output column name to its quantile.
Quantiles = Mapping[str, float]
MEDIAN = {"median": 0.5}
# Takes chunks joined to their bins and the bin key columns; returns those columns plus `_RUN_SCHEMA`.
_RunBuilder = Callable[[DataFrame, list[str]], DataFrame]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Quantiles = MEDIAN,
    frequency: str | None = None,
    extras: Mapping[str, Column] | None = None,
    most_values: int | None = None,
) -> DataFrame:
    """Return `value_count`, one column per quantile, and any `extras` for each group with a non-null value.

    Quantile q is the sorted value at zero-based position q * (n - 1), interpolated linearly. `value_col` holds a
    number or, more efficiently, an array of doubles per row. `frequency` names a column with each row's repeat count.
    `extras` are additional aggregates over the rows with a value, computed in the same scans. Keys must not be null.
    `most_values` is a known upper bound on group size; if it is within the sort limit, the counting scan is skipped.
    """
    limit = _sort_limit(df)
    chunks = _as_chunks(df, value_col, frequency)
    agg_exprs = [F.sum(size("_values") * col("_times")).alias("value_count")]
    agg_exprs += [aggregate.alias(name) for name, aggregate in (extras or {}).items()]

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        if frequency and not _is_array(df, value_col):
            return _quantiles_by_counting(
                small_df.groupBy(*keys), value_col, agg_exprs, quantiles
            )
        return _quantiles_by_sorting(
            small_df.groupBy(*keys),
            _collect_values(df, value_col, frequency),
            agg_exprs,
            quantiles,
        )

    if most_values is not None and most_values <= limit:
        return aggregate_small_groups(chunks)
    bounds = F.min(array_min("_values")).alias("_low"), F.max(
        array_max("_values")
    ).alias("_high")
    group_stats = checkpoint(chunks.groupBy(*keys).agg(*agg_exprs, *bounds))
    is_large = col("value_count") > limit
    group_count, large_count = group_stats.agg(count("*"), count_if(is_large)).first()
    if not large_count:
        return aggregate_small_groups(chunks)

    large_groups = group_stats.where(is_large)
    build_runs = (
        _sorted_runs if _is_array(df, value_col) and not frequency else _singleton_runs
    )
    large_quantiles = _quantiles_by_bin_refinement(
        chunks, large_groups, large_count, keys, quantiles, limit, build_runs
    )
    large_result = large_groups.join(large_quantiles, list(keys)).drop("_low", "_high")
    if large_count == group_count:
        return large_result
    flagged_chunks = join_lookup(
        chunks, large_groups.select(*keys, "_low"), keys, lookup_rows=large_count
    )
    return aggregate_small_groups(flagged_chunks.where(isnull("_low"))).unionByName(
        large_result
    )


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), first: int = 0
) -> DataFrame:
    """Unpivot `columns` into rows with a double `value` and a `column_no` index starting at `first`."""
    stacked_df = df.select(
        *keep, posexplode(as_doubles(columns)).alias("column_no", "value")
    )
    return stacked_df.withColumn("column_no", col("column_no") + first)


def column_medians(
    df: DataFrame,
    columns: Sequence[str],
    frequency: str | None = None,
    most_values: int | None = None,
) -> dict[str, float]:
    """Return the exact median of each column with a non-null value. All columns share the same scans."""
    if (most_values or 0) > _sort_limit(df):
        return derived_medians(
            df.select(*columns, *filter(None, [frequency])), iter, columns, frequency
        )
    stacked_df = stack_columns(df, columns, [frequency] if frequency else [])
    medians = exact_quantiles(
        stacked_df, ["column_no"], "value", frequency=frequency, most_values=most_values
    )
    return {columns[row.column_no]: row.median for row in medians.collect()}


def derived_medians(
    df: DataFrame,
    derive: Callable[
        [Iterator[pa.RecordBatch]], Iterable[Mapping[str, pa.Array] | pa.RecordBatch]
    ],
    columns: Sequence[str],
    frequency: str | None = None,
) -> dict[str, float]:
    """Compute `column_medians` for columns that `derive` produces from each partition, without materializing them.

    The first scan builds a histogram on the values' leading bits, which bounds each median. The second counts the
    distinct values after clipping them to those bounds, which leaves the median unchanged.
    """

    def count_values(transform: Callable[[int, np.ndarray], np.ndarray]) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in derive(batches):
                for col_idx, name in enumerate(columns):
                    values = transform(
                        col_idx,
                        batch[name]
                        .drop_null()
                        .cast(pa.float64(), safe=False)
                        .to_numpy(),
                    )
                    distinct, counts = np.unique(values, return_counts=True)
                    if frequency:
                        frequencies = (
                            batch[frequency]
                            .filter(batch[name].is_valid())
                            .fill_null(0)
                            .to_numpy()
                        )
                        counts = np.bincount(
                            np.searchsorted(distinct, values), frequencies
                        ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "column_no": np.full(len(counts), col_idx),
                            "value": distinct,
                            "times": counts,
                        }
                    )

        return df.mapInArrow(
            count_partition, "column_no bigint, value double, times bigint"
        ).where(col("times") > 0)

    coarse_counts = count_values(
        lambda _, values: (values.view(np.int64) & ~_LOW_BITS_MASK).view(np.float64)
    )
    histogram = (
        coarse_counts.groupBy("column_no", "value")
        .agg(F.sum("times").alias("times"))
        .toArrow()
        .to_pandas()
    )
    (low, high), max_candidates = np.zeros((2, len(columns))), 0
    for col_idx, bins in histogram.sort_values("value").groupby("column_no"):
        cum_counts = bins.times.cumsum().to_numpy()
        median_bins = bins.iloc[
            np.unique(
                np.searchsorted(
                    cum_counts,
                    [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2],
                    "right",
                )
            )
        ]
        bin_values = median_bins.value.to_numpy()
        widths = np.nan_to_num(np.spacing(np.abs(bin_values)) * _LOW_BITS_MASK)
        low[col_idx], high[col_idx] = (
            bin_values[0] - widths[0],
            bin_values[-1] + widths[-1],
        )
        max_candidates = max(max_candidates, int(median_bins.times.sum()))

    # NaN sorts as the largest value: `maximum` propagates it and `fmin` clips it to the upper bound.
    clipped_counts = count_values(
        lambda col_idx, values: np.fmin(np.maximum(values, low[col_idx]), high[col_idx])
    )
    clipped_counts = (
        clipped_counts
        if max_candidates <= _sort_limit(df)
        else checkpoint(clipped_counts)
    )
    medians = exact_quantiles(
        clipped_counts,
        ["column_no"],
        "value",
        frequency="times",
        most_values=max_candidates,
    )
    return {columns[row.column_no]: row.median for row in medians.collect()}


def weighted_medians(
    df: DataFrame, group_col: str, value_col: str, weight_col: str
) -> dict[int, float]:
    """Return each group's smallest value at which the cumulative weight reaches half of the total.

    The first scan bins the finite values by order of magnitude, which needs no bounds. Each later scan keeps only the
    bin containing the median, until it is small enough to enumerate. Only one row per group is collected to the
    driver. Intended for at most a few thousand groups.
    """
    spark, value = df.sparkSession, col(value_col)
    limit = _sort_limit(df)
    candidates = df.withColumn("_wanted", lit(None).cast("double"))
    bin_id = floor(4 * asinh(1024 * value))
    medians = {}
    window = Window.partitionBy(group_col)
    bounds = (F.min(value_col).alias("_low"), F.max(value_col).alias("_high"))
    while True:
        bins = candidates.groupBy(group_col, "_wanted", bin_id.alias("_part"))
        bins = bins.agg(
            *bounds, F.sum(weight_col).alias(weight_col), count("*").alias("_n")
        )
        weight_below = F.sum(weight_col).over(
            window.orderBy("_low").rowsBetween(Window.unboundedPreceding, -1)
        )
        remaining = coalesce(
            "_wanted", _MEDIAN_WEIGHT_THRESHOLD * F.sum(weight_col).over(window)
        ) - coalesce(weight_below, lit(0.0))
        eligible_bins = (
            bins.withColumn("_wanted", remaining)
            .where(col("_wanted") > 0)
            .groupBy(group_col)
        )
        median_bins = eligible_bins.agg(
            F.max(struct("_low", "_high", "_n", "_wanted")).alias("bin")
        ).select(group_col, "bin.*")
        bin_rows = median_bins.collect()
        medians |= {row[group_col]: row["_low"] for row in bin_rows}
        if not (unresolved := [row for row in bin_rows if row["_low"] < row["_high"]]):
            return medians
        candidates = join_lookup(
            df,
            create_small_dataframe(spark, unresolved, median_bins.schema),
            [group_col],
            "inner",
            len(unresolved),
        )
        candidates = candidates.where(value.between(col("_low"), col("_high")))
        bin_id = _part(value, col("_n") > limit)


def bucket_by_group(
    groups: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    """Bucket positive-weight values by group ID, returning one `BUCKETED_SCHEMA` row per non-empty bucket."""
    buckets = (groups % _NUM_BUCKETS).astype(np.uint8)
    valid_idx = np.flatnonzero(weights > 0)
    order = valid_idx[buckets[valid_idx].argsort(kind="stable")]
    sizes = np.bincount(buckets[valid_idx])
    offsets = np.cumsum([0, *sizes[sizes > 0]], dtype=np.int32)
    arrays = (
        pa.ListArray.from_arrays(offsets, array[order])
        for array in (groups, values, weights)
    )
    return pa.record_batch(
        [np.flatnonzero(sizes), *arrays], ["bucket", "groups", "values", "weights"]
    )


def bucketed_weighted_medians(df: DataFrame) -> dict[int, float]:
    """Compute `weighted_medians` for the output of `bucket_by_group`.

    Small buckets are sorted within a task; large buckets use histogram refinement.
    """
    array_cols = ["groups", "values", "weights"]

    def compute_bucket_medians(bucket: pa.Table) -> pa.Table:
        groups, values, weights = (
            flat_values(bucket[name].combine_chunks()) for name in array_cols
        )
        order = np.lexsort((values, groups))
        median_indices = []
        for row_indices in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            cum_weights = weights[row_indices].cumsum()
            median_indices.append(
                row_indices[
                    np.searchsorted(
                        cum_weights, _MEDIAN_WEIGHT_THRESHOLD * cum_weights[-1]
                    )
                ]
            )
        return pa.table(
            {"group": groups[median_indices], "median": values[median_indices]}
        )

    try:
        sizes = df.persist().groupBy("bucket").agg(F.sum(size("values")).alias("size"))
        large_buckets = [
            row.bucket for row in sizes.where(col("size") > _sort_limit(df)).collect()
        ]
        is_large = col("bucket").isin(large_buckets)
        small_result = (
            df.where(~is_large)
            .groupBy("bucket")
            .applyInArrow(compute_bucket_medians, "group bigint, median double")
        )
        large_df = df.where(is_large).select(inline(arrays_zip(*array_cols)))
        return dict(small_result.collect()) | (
            weighted_medians(large_df, *array_cols) if large_buckets else {}
        )
    finally:
        df.unpersist()


def _sort_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SORT_LIMIT_SETTING, str(DEFAULT_SORT_LIMIT)))


def _is_array(df: DataFrame, value_col: str) -> bool:
    return isinstance(df.schema[value_col].dataType, ArrayType)


def _as_chunks(df: DataFrame, value_col: str, frequency: str | None) -> DataFrame:
    """Keep rows with a value and a positive frequency, adding `_values` (null-free array) and `_times` (frequency)."""
    if _is_array(df, value_col):
        values = (
            array_compact(value_col)
            if df.schema[value_col].dataType.containsNull
            else col(value_col)
        )
        has_value = isnotnull(array_max(value_col))
    else:
        values = F.array(col(value_col).cast("double"))
        has_value = isnotnull(value_col)
    repeat_count = (col(frequency) if frequency else lit(1)).cast("bigint")
    return df.where(has_value & (repeat_count > 0)).withColumns(
        {"_values": values, "_times": repeat_count}
    )


def _collect_values(df: DataFrame, value_col: str, frequency: str | None) -> Column:
    """Build the aggregate expression that collects all values from a group's chunks into one array."""
    if frequency:
        return flatten(
            collect_list(flatten(array_repeat("_values", col(frequency).cast("int"))))
        )
    if _is_array(df, value_col):
        return flatten(collect_list("_values"))
    return collect_list(col(value_col).cast("double"))


def _quantiles_by_counting(
    grouped: GroupedData,
    value_col: str,
    agg_exprs: Sequence[Column],
    quantiles: Quantiles,
) -> DataFrame:
    """Compute quantiles with `percentile`, which stores each distinct value once regardless of its frequency."""
    value = col(value_col).cast("double")
    return grouped.agg(
        *agg_exprs,
        *(
            percentile(value, q, col("_times")).alias(name)
            for name, q in quantiles.items()
        ),
    )


def _quantiles_by_sorting(
    grouped: GroupedData,
    collect_expr: Column,
    agg_exprs: Sequence[Column],
    quantiles: Quantiles,
) -> DataFrame:
    aggregated_df = grouped.agg(*agg_exprs, sort_array(collect_expr).alias("_sorted"))
    columns = _quantile_columns(
        quantiles, lambda rank: get("_sorted", rank.cast("int"))
    )
    return aggregated_df.select("*", *columns).drop("_sorted")


def _quantiles_by_bin_refinement(
    chunks: DataFrame,
    group_stats: DataFrame,
    bin_count: int,
    keys: Sequence[str],
    quantiles: Quantiles,
    limit: int,
    build_runs: _RunBuilder,
) -> DataFrame:
    """Compute quantiles by repeatedly splitting the bins that contain a target rank.

    A bin spans `_low` to `_high` and contains `_inside` values; `_before` counts the group's values below it.
    """
    values = chunks.select(*keys, "_times", "_values")
    initial_counts = {"_before": lit(0), "_inside": col("value_count")}
    bins = group_stats.select(*keys, "value_count", "_low", "_high").withColumns(
        initial_counts
    )
    is_oversized = (col("_inside") > limit) & (col("_low") < col("_high"))
    has_target_rank = greatest(
        *(
            _contains_rank(rank)
            for quantile in quantiles.values()
            for rank in _bounding_ranks(quantile)
        )
    )

    oversized_count = bin_count
    while oversized_count:
        bins = checkpoint(
            _split_bins(values, bins, bin_count, keys, is_oversized, build_runs).where(
                has_target_rank
            )
        )
        bin_count, oversized_count = bins.agg(
            count("*"), count_if(is_oversized)
        ).first()

    single_value_bins = _split_bins(
        values, bins, bin_count, keys, is_oversized, build_runs
    ).where(has_target_rank)
    columns = _quantile_columns(
        quantiles, lambda rank: F.max(when(_contains_rank(rank), col("_low")))
    )
    return (
        single_value_bins.groupBy(*keys, "value_count")
        .agg(*columns)
        .drop("value_count")
    )


def _split_bins(
    chunks: DataFrame,
    bins: DataFrame,
    bin_count: int,
    keys: Sequence[str],
    is_oversized: Column,
    build_runs: _RunBuilder,
) -> DataFrame:
    joined = join_lookup(chunks, bins, keys, "inner", bin_count).withColumn(
        "_crowded", is_oversized
    )
    sub_bins = (
        build_runs(joined, [*keys, "value_count", "_before"])
        .groupBy(*keys, "value_count", col("_before").alias("_offset"), "_part")
        .agg(
            F.min("_least").alias("_low"),
            F.max("_most").alias("_high"),
            F.sum("_times").alias("_inside"),
        )
        .repartition(*keys)
    )
    cum_count = F.sum("_inside").over(
        Window.partitionBy(*keys, "_offset").orderBy("_low")
    )
    return sub_bins.withColumn(
        "_before", col("_offset") + cum_count - col("_inside")
    ).drop("_part", "_offset")


def _singleton_runs(joined: DataFrame, names: list[str]) -> DataFrame:
    """Emit a separate run for each value within a bin's bounds."""
    value = col("_least")
    in_range_df = joined.withColumn("_least", explode("_values")).where(
        value.between(col("_low"), col("_high"))
    )
    return in_range_df.select(
        *names,
        _part(value, col("_crowded")).alias("_part"),
        value,
        value.alias("_most"),
        "_times",
    )


def _sorted_runs(joined: DataFrame, names: list[str]) -> DataFrame:
    """Emit one run per sub-bin in each Arrow batch, to avoid exploding the arrays into one row per value."""

    def build_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(names)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            for row_indices in indexed_keys.group_by(
                names, use_threads=False
            ).aggregate([("_row", "list")])["_row_list"]:
                bin_batch = batch.take(row_indices.values)
                low, high, is_oversized = (
                    bin_batch[name][0].as_py() for name in ("_low", "_high", "_crowded")
                )
                values = np.sort(
                    flat_values(bin_batch["_values"]).astype(np.float64, copy=False)
                )
                values = values[
                    np.searchsorted(values, low) : np.searchsorted(
                        values, high, "right"
                    )
                ]
                if len(values):
                    sub_bins = (
                        _sub_bin_indices(values, low, high) if is_oversized else values
                    )
                    run_ends = np.flatnonzero(
                        np.append(sub_bins[1:] != sub_bins[:-1], True)
                    )
                    run_lengths = np.diff(run_ends, prepend=-1)
                    run_arrays = {
                        "_part": sub_bins[run_ends],
                        "_least": values[run_ends - run_lengths + 1],
                        "_most": values[run_ends],
                    }
                    key_arrays = {
                        name: pa.repeat(bin_batch[name][0], len(run_ends))
                        for name in names
                    }
                    yield pa.record_batch(
                        key_arrays | run_arrays | {"_times": run_lengths}
                    )

    schema = StructType(
        [*joined.select(*names).schema, *StructType.fromDDL(_RUN_SCHEMA)]
    ).toNullable()
    return joined.select(*names, "_low", "_high", "_crowded", "_values").mapInArrow(
        build_partition_runs, schema
    )


def _sub_bin_indices(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Return the sub-bin index of each value in an oversized bin (the NumPy equivalent of `_part`)."""
    scale = max(abs(low), abs(high))
    return np.floor(
        (values / scale - low / scale) / (high / scale - low / scale) * BINS_PER_SCAN
    )


def _part(value: Column, is_oversized: Column) -> Column:
    """Return the sub-bin key: an equal-width sub-bin index for oversized bins, otherwise the value itself."""
    low, high = col("_low"), col("_high")
    # Divide by the larger absolute bound first so the bin width cannot overflow.
    scale = greatest(F.abs(low), F.abs(high))
    fraction = (value / scale - low / scale) / (high / scale - low / scale)
    return when(is_oversized, floor(fraction * BINS_PER_SCAN).cast("double")).otherwise(
        value
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether a bin contains the value at this zero-based rank in its group."""
    return (rank - col("_before")).between(0, col("_inside") - 1)


def _quantile_position(quantile: float) -> Column:
    return (col("value_count") - 1) * quantile


def _bounding_ranks(quantile: float) -> tuple[Column, Column]:
    return floor(_quantile_position(quantile)), ceil(_quantile_position(quantile))


def _quantile_columns(
    quantiles: Quantiles, value_at_rank: Callable[[Column], Column]
) -> list[Column]:
    def interpolate(quantile: float) -> Column:
        lower, upper = map(value_at_rank, _bounding_ranks(quantile))
        fraction = _quantile_position(quantile) % 1
        return when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return [interpolate(quantile).alias(name) for name, quantile in quantiles.items()]
