"""Context windows, holdouts and sliding windows over packed series, for multi-week forecasting models.

Positions count rows, not weeks: gaps in a series are never filled. These operators are projections of the packed
rows, so only those that join requests, such as `join_forecasts_to_requests`, need a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    inline,
    lit,
    nullifzero,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillcast.functions.arrays import array_mean, array_median, array_std
from tillcast.functions.calendar import horizon_step
from tillcast.operators.series import (
    distinct_by_series,
    series_length,
    pack,
    slice_series,
)
from tillcast.panel import (
    CONTEXT_LENGTH,
    HORIZON,
    ROW_KEY,
    SALES,
    SERIES,
    TARGET,
    PanelSpec,
)

SCALERS = ("standard", "robust")
TREND_POINTS = 25
PATCH_LENGTH = 16
PATCH_STRIDE = 8


def build_context_columns(
    length: int = CONTEXT_LENGTH, skip: Column | int = 0
) -> list[Column]:
    """Build the `first_ds`, `last_ds` and `context` columns for the `length` values before the last `skip` values."""
    start = series_length() - skip - (length - 1)
    return [
        element_at("ds", start).alias("first_ds"),
        element_at("ds", start + (length - 1)).alias("last_ds"),
        F.slice(TARGET, start, length).alias("context"),
    ]


def get_latest_contexts(
    series_df: DataFrame, length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return the latest `length` values of each series, dropping shorter series."""
    return series_df.filter(series_length() >= length).select(
        *SERIES, *build_context_columns(length)
    )


def build_holdout(
    series_df: DataFrame, horizon: int = HORIZON, context: int = CONTEXT_LENGTH
) -> DataFrame:
    """Build a holdout set from the last `horizon` rows of each series, numbered by the `step` array.

    The result also includes the preceding `context` values, their last date as `cutoff`, and the total number of
    rows before the holdout as `train_rows`. Series shorter than `context + horizon` are dropped.
    """
    _, cutoff, values = build_context_columns(context, skip=horizon)
    eligible_df = series_df.filter(series_length() >= context + horizon).withColumn(
        "before",
        struct(
            cutoff.alias("cutoff"),
            (series_length() - horizon).cast("bigint").alias("train_rows"),
            values,
        ),
    )
    holdout_df = slice_series(eligible_df, -horizon, horizon)
    return holdout_df.select(
        *series_df.columns, _positions(horizon).alias("step"), "before.*"
    )


def drop_holdout_rows(series_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Drop the last `horizon` rows of each series, leaving the training data for a model scored on `build_holdout`."""
    return slice_series(
        series_df.filter(series_length() > horizon), 1, series_length() - horizon
    )


def build_sliding_windows(
    series_df: DataFrame, context: int = CONTEXT_LENGTH, horizon: int = HORIZON
) -> DataFrame:
    """Build every window of `context` `inputs` followed by `horizon` `targets`, with a stride of one row."""
    origin = col("origin")
    origins_df = series_df.filter(series_length() >= context + horizon).withColumn(
        "origin", explode(sequence(lit(context), series_length() - horizon))
    )
    return origins_df.select(
        *SERIES,
        element_at("ds", origin).alias("origin_ds"),
        element_at("ds", origin + horizon).alias("end_ds"),
        F.slice(TARGET, origin - (context - 1), context).alias("inputs"),
        F.slice(TARGET, origin + 1, horizon).alias("targets"),
    )


def scale_contexts(contexts_df: DataFrame) -> DataFrame:
    """Scale each context with both `SCALERS`, returning the `center` and `scale` needed for the inverse transform.

    'standard' uses the mean and population standard deviation; 'robust' uses the median and the median absolute
    deviation. A scale of 0 is replaced with 1.
    """
    values = col("context")
    center = col("center")
    is_robust = col("scaler") == "robust"
    centered_df = (
        contexts_df.withColumn("scaler", explode(lit(list(SCALERS))))
        .withColumn(
            "center",
            when(is_robust, array_median(values)).otherwise(array_mean(values)),
        )
        .withColumn("deviations", transform(values, lambda value: value - center))
    )
    spread = when(
        is_robust,
        array_median(transform("deviations", lambda deviation: F.abs(deviation))),
    ).otherwise(array_std(values, sample=False))
    scaled_df = centered_df.withColumn(
        "scale", coalesce(nullifzero(spread), lit(1.0))
    ).withColumn(
        "scaled", transform("deviations", lambda deviation: deviation / col("scale"))
    )
    return scaled_df.select(*SERIES, "scaler", "center", "scale", "scaled")


def decompose_contexts(
    series_df: DataFrame, length: int = CONTEXT_LENGTH, window_size: int = TREND_POINTS
) -> DataFrame:
    """Decompose each context into a centered moving average `trend` and a `remainder`, with one row per value.

    Each context is edge-padded by repeating its first and last values.
    """
    pad_width = window_size // 2
    contexts_df = slice_series(
        series_df.filter(series_length() >= length).select(*ROW_KEY, TARGET),
        -length,
        length,
    )
    left_pad, right_pad = (
        array_repeat(element_at(TARGET, position), pad_width) for position in (1, -1)
    )
    padded_df = contexts_df.withColumn("padded", concat(left_pad, TARGET, right_pad))
    exploded_df = padded_df.select(
        *SERIES,
        "padded",
        inline(arrays_zip("ds", _positions(length).alias("pos"), TARGET)),
    )
    # Average the differences from the current value so that a constant segment has a remainder of exactly 0.
    remainder = (
        sum(
            col(TARGET) - col("padded")[col("pos") + (offset - 1)]
            for offset in range(window_size)
        )
        / window_size
    )
    return exploded_df.withColumn("remainder", remainder).select(
        *ROW_KEY,
        "pos",
        TARGET,
        (col(TARGET) - col("remainder")).alias("trend"),
        "remainder",
    )


def patch_contexts(
    series_df: DataFrame,
    length: int = CONTEXT_LENGTH,
    patch_length: int = PATCH_LENGTH,
    stride: int = PATCH_STRIDE,
) -> DataFrame:
    """Split each context into overlapping patches and compute the mean and standard deviation of each.

    The last patch ends at the latest value.
    """
    num_patches = (length - patch_length) // stride + 1
    numbered_df = series_df.filter(series_length() >= length).withColumn(
        "patch_no", explode(_positions(num_patches))
    )
    patches_df = numbered_df.select(
        *SERIES,
        "patch_no",
        *build_context_columns(
            patch_length, skip=(num_patches - col("patch_no")) * stride
        ),
    ).withColumnRenamed("context", "patch")
    patch = col("patch")
    return patches_df.withColumns(
        {"patch_mean": array_mean(patch), "patch_std": array_std(patch, sample=False)}
    )


def build_future_grid(
    contexts_df: DataFrame, horizon: int = HORIZON, spec: PanelSpec = SALES
) -> DataFrame:
    """Build one row per series and forecast `step`, with the dates that follow that series' `last_ds`."""
    steps_df = contexts_df.withColumn("step", explode(_positions(horizon)))
    return steps_df.select(
        *spec.keys,
        spec.step.after(col("last_ds"), col("step")).alias(spec.time),
        "step",
    )


def join_forecasts_to_requests(
    requests_df: DataFrame, forecasts_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Add `step` and `yhat` to each distinct request, with nulls where no forecast covers it.

    `forecasts_df` has one row per series, with its `last_ds` and the `yhat` array.
    """
    yhat_df = forecasts_df.select(*SERIES, "last_ds", "yhat").hint("merge")
    joined_df = distinct_by_series(requests_df).join(yhat_df, list(SERIES), "left")
    with_step_df = joined_df.withColumn(
        "step", horizon_step(col("last_ds"), col("ds"), horizon)
    )
    return with_step_df.select(
        *requests_df.columns, "step", get("yhat", col("step") - 1).alias("yhat")
    )


def check_request_coverage(
    requests_df: DataFrame,
    series_df: DataFrame,
    context: int = CONTEXT_LENGTH,
    horizon: int = HORIZON,
) -> DataFrame:
    """Count the requests a window model can forecast per requested series, with a `status` explaining any shortfall."""
    history_df = series_df.select(
        *SERIES, series_length().alias("history_rows"), array_max("ds").alias("last_ds")
    )
    joined_df = pack(requests_df.select(*ROW_KEY)).join(
        history_df.hint("merge"), list(SERIES), "left"
    )
    num_in_horizon = size(
        F.filter("ds", lambda ds: horizon_step(col("last_ds"), ds, horizon).isNotNull())
    )
    counts_df = joined_df.select(
        *SERIES,
        series_length().cast("bigint").alias("request_count"),
        coalesce("history_rows", lit(0)).cast("bigint").alias("history_rows"),
        "last_ds",
        when(col("history_rows") >= context, num_in_horizon)
        .otherwise(0)
        .cast("bigint")
        .alias("covered_requests"),
    )
    status = (
        when(col("history_rows") == 0, "unseen")
        .when(col("history_rows") < context, "too_short")
        .when(col("covered_requests") == 0, "not_covered")
        .when(col("covered_requests") < col("request_count"), "partly_covered")
        .otherwise("covered")
    )
    return counts_df.withColumn("status", status)


def _positions(count: int) -> Column:
    return sequence(lit(1), lit(count))
