"""Mean and median sales at four hierarchy levels: series, store, department and global."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    count,
    create_map,
    explode,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    size,
    struct,
    to_json,
    when,
    zip_with,
)

from tillcast.functions.arrays import array_mean, array_median, array_sum
from tillcast.functions.text import series_id
from tillcast.operators.joins import join_lookup
from tillcast.operators.quantiles import exact_quantiles
from tillcast.operators.series import truncate_at_cutoff
from tillcast.panel import SALES, SERIES, TARGET, PanelSpec
from tillcast.runtime import checkpoint

STATISTICS = ("mean", "median")
ENCODED_COLUMNS = tuple(
    f"{level}_{name}"
    for level in ("store_dept", "store", "dept", "global")
    for name in STATISTICS
)

# At this accuracy, the rank error of a quantile sketch is at most 1/2000 of the group's row count.
SKETCH_ACCURACY = 2000
_POOL_KEY = ("level", "member")


def with_series_statistics(series: DataFrame) -> DataFrame:
    """Add `store_dept_mean` and `store_dept_median` to packed series; null for a series with no observed values."""
    values = col("_observed")
    statistics = {
        "store_dept_mean": array_mean(values),
        "store_dept_median": array_median(values),
    }
    return (
        series.withColumn("_observed", array_compact(TARGET))
        .withColumns(statistics)
        .drop("_observed")
    )


def pooled_statistics(
    series: DataFrame, by: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Compute `value_count`, `mean` and exact `median` per `level` ('store', 'dept', 'global') and `member`.

    `by` lists additional grouping columns, such as a backtest cutoff. `row_count` is the number of history rows, if
    already known, and serves as an upper bound on group size.
    """
    mean = F.sum("total") / F.sum(size(TARGET))
    values = _explode_by_level(series, by)
    return exact_quantiles(
        values, [*by, *_POOL_KEY], TARGET, extras={"mean": mean}, most_values=row_count
    )


def join_pooled_statistics(
    df: DataFrame, pooled: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the store, department and global mean and median to each row. Unseen stores or departments get nulls."""
    level_counts = dict(pooled.groupBy("level").count().collect())
    for level in ("store", "dept", "global"):
        statistics = pooled.filter(col("level") == level)
        join_keys = [*by, level] if level in SERIES else list(by)
        if join_keys:
            renamed = (col(name).alias(f"{level}_{name}") for name in STATISTICS)
            lookup = statistics.withColumnRenamed("member", level).select(
                *join_keys, *renamed
            )
            df = join_lookup(
                df, lookup, join_keys, lookup_rows=level_counts.get(level, 0)
            )
        else:
            df = df.withColumns(
                {
                    f"{level}_{name}": statistics.select(name).scalar()
                    for name in STATISTICS
                }
            )
    return df


def fallback_medians(
    gaps: DataFrame, series: DataFrame, gap_count: int, spec: PanelSpec = SALES
) -> DataFrame:
    """Add a fallback `median`, as of the cutoff, to each `cutoff` and series in `gaps`.

    Uses the first fallback level with data by the cutoff, or else the whole panel. The level is selected first, so
    medians are computed only for the groups that are used.
    """
    first_observed = array_min(
        zip_with("ds", TARGET, lambda ds, sales: when(sales.isNotNull(), ds))
    )
    pools = posexplode(
        array(*(to_json(struct(*level)) for level in spec.fallbacks), lit(""))
    ).alias(*_POOL_KEY)
    members = series.withColumn("since", first_observed).select(
        "ds", TARGET, "since", pools
    )
    start_dates = members.groupBy(*_POOL_KEY).agg(F.min("since").alias("since"))
    candidates = join_lookup(
        gaps.select("*", pools), checkpoint(start_dates), _POOL_KEY, "inner"
    ).filter("since <= cutoff")
    nearest = min_by(struct(*_POOL_KEY), "level")
    selected = checkpoint(
        candidates.groupBy(*gaps.columns)
        .agg(nearest.alias("pool"))
        .select(*gaps.columns, "pool.*")
    )

    keys = ["cutoff", *_POOL_KEY]
    values = truncate_at_cutoff(
        join_lookup(
            members, selected.select(*keys).distinct(), _POOL_KEY, "inner", gap_count
        ),
        col("cutoff"),
    )
    medians = exact_quantiles(values, keys, TARGET)
    return join_lookup(selected, medians, keys, "inner", gap_count).select(
        *gaps.columns, "median"
    )


def target_encode(df: DataFrame, series: DataFrame, pooled: DataFrame) -> DataFrame:
    """Add all `ENCODED_COLUMNS` to `df`, preferably packed. A level without history gives nulls, with no fallback."""
    series_stats = with_series_statistics(series).select(
        *SERIES, "store_dept_mean", "store_dept_median"
    )
    joined = join_pooled_statistics(
        df.join(series_stats.hint("merge"), list(SERIES), "left"), pooled
    )
    return joined.select(*df.columns, *ENCODED_COLUMNS)


def statistics_report(series: DataFrame) -> DataFrame:
    """Return the statistics for all four levels in one table, keyed by `level` and a string `group_key`."""
    series_stats = with_series_statistics(series).select(
        lit("series"),
        series_id(),
        size(array_compact(TARGET)),
        "store_dept_mean",
        "store_dept_median",
    )
    pooled = pooled_statistics(series).select(
        "level",
        _group_key(),
        "value_count",
        col("mean").alias("mean_sales"),
        col("median").alias("median_sales"),
    )
    return pooled.union(series_stats).filter(col("value_count") > 0)


def approximate_medians(
    series: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate store, department and global medians with mergeable sketches, in one scan instead of two."""
    values = _explode_by_level(series).withColumn(TARGET, explode(TARGET))
    medians = values.groupBy("level", "member").agg(
        count("*").alias("value_count"),
        percentile_approx(TARGET, 0.5, accuracy).alias("approx_median"),
    )
    return medians.select("level", _group_key(), "value_count", "approx_median")


def _explode_by_level(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Emit each series' non-null values and their `total` once per level: store, department and global."""
    values = series.withColumn(TARGET, array_compact(TARGET)).withColumn(
        "total", array_sum(col(TARGET))
    )
    return values.select(*by, _explode_pool_keys(), TARGET, "total")


def _explode_pool_keys() -> Column:
    """Generate the `level` and `member` keys of the three groups a series belongs to."""
    members = create_map(
        lit("store"), "store", lit("dept"), "dept", lit("global"), lit(0)
    )
    return explode(members).alias(*_POOL_KEY)


def _group_key() -> Column:
    return (
        when(col("level") == "global", "all")
        .otherwise(col("member").cast("string"))
        .alias("group_key")
    )
