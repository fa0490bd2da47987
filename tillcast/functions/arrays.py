"""Statistics over short numeric arrays, such as the values of one time series."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    col,
    greatest,
    lit,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)


def as_doubles(column_names: Sequence[str]) -> Column:
    """Combine numeric or boolean columns into an array of doubles."""
    return array(*(col(name).cast("double") for name in column_names)).cast(
        "array<double>"
    )


def literal_doubles(values: Iterable[float]) -> Column:
    """Build a constant array from one string literal, so it stays a single plan node regardless of length."""
    return split(lit(" ".join(str(float(value)) for value in values)), " ").cast(
        "array<double>"
    )


def array_tail(values: Column, count: int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(F.size(values) - (count - 1), lit(1)), count)


def array_sum(values: Column) -> Column:
    """Return the sum of an array, or 0 if it is empty. Elements must be non-null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty. Elements must be non-null."""
    return try_divide(array_sum(values), F.size(values))


def array_std(values: Column, *, sample: bool) -> Column:
    """Return the sample or population standard deviation, exactly 0 for a constant array. Elements must be non-null."""
    # Store the mean in the accumulator, because an expression inside the lambda is re-evaluated for every element.
    sum_of_squares = aggregate(
        values,
        struct(array_mean(values).alias("mean"), lit(0.0).alias("total")),
        lambda acc, x: struct(
            acc["mean"].alias("mean"),
            (acc["total"] + (x - acc["mean"]) * (x - acc["mean"])).alias("total"),
        ),
    )["total"]
    divisor = F.size(values) - int(sample)
    return when(
        divisor > 0,
        when(is_constant(values), 0.0).otherwise(sqrt(sum_of_squares / divisor)),
    )


def array_median(values: Column) -> Column:
    """Return the exact median of an array, or null if it is empty.

    For an even length, the two middle values are averaged. Elements must be non-null.
    """
    size = F.size(values)
    return when(
        size > 0,
        array_mean(
            F.slice(sort_array(values), ceil(size / 2).cast("int"), 2 - size % 2)
        ),
    )


def is_constant(values: Column) -> Column:
    """Check whether all values in the array are equal."""
    return array_min(values) == array_max(values)
