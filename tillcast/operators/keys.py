"""Key constraints that all joins and lags rely on: keys are non-null, and rows sharing a key are exact duplicates.

The checks run in the same query plan as deduplication, so they add no extra scan or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    first,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    raise_error,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillcast.operators.joins import join_lookup
from tillcast.panel import SERIES
from tillcast.runtime import checkpoint


class BadKeyError(ValueError):
    """Raised when key validation finds a null key column or conflicting rows for the same key."""


def assert_unique_dates(dates: Column, keys: Sequence[str] = SERIES) -> Column:
    """Return a predicate that passes valid series and fails the job on a null key or a null or duplicate date."""
    invalid_dates = F.filter(
        dates, lambda ds, index: ds.isNull() | (array_position(dates, ds) <= index)
    )
    reported_date = when(size(invalid_dates) > 0, get(invalid_dates, 0)).otherwise(
        get(dates, 0)
    )
    is_valid = _is_complete(keys) & (
        size(array_except(dates, array(lit(None).cast("date")))) == size(dates)
    )
    return _assert_valid_key(is_valid, struct(*keys, reported_date.alias("ds")))


def deduplicate_strict(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates. Evaluating the result fails if a key contains a null or has conflicting rows."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    values = (first(name).alias(name) for name in df.columns if name not in keys)
    deduped = df.groupBy(*keys).agg(
        (F.min(row_hash) == F.max(row_hash)).alias("_agree"), *values
    )
    return deduped.filter(
        _assert_valid_key(_is_complete(keys) & col("_agree"), struct(*keys))
    ).select(*df.columns)


def classify_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct row with its count in `copies` and a `status`: 'null_key', 'conflict' or 'ok'.

    If a key has several distinct rows, all are marked as conflicts; none takes precedence. Nulls compare as equal.
    """
    deduped = checkpoint(df.groupBy(*df.columns).agg(F.count("*").alias("copies")))
    conflicts = (
        deduped.filter(_is_complete(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    flagged = join_lookup(
        deduped,
        checkpoint(conflicts.select(*keys, lit("conflict").alias("status"))),
        keys,
    )
    return flagged.withColumn(
        "status",
        coalesce("status", when(_is_complete(keys), "ok").otherwise("null_key")),
    )


def require_valid_keys(classified: DataFrame, keys: Sequence[str]) -> None:
    """Raise `BadKeyError` if any `classify_keys` row is not 'ok', giving the row count and smallest key per status."""
    invalid_by_status = classified.filter(col("status") != "ok").groupBy("status")
    violations = sorted(
        invalid_by_status.agg(
            F.count("*"), _key_to_json(F.min(struct(*keys)))
        ).collect()
    )
    if violations:
        raise BadKeyError(
            "; ".join(
                f"{count} {status} row(s), such as {key}"
                for status, count, key in violations
            )
        )


def _is_complete(keys: Sequence[str]) -> Column:
    return least(lit(True), *map(isnotnull, keys))


def _key_to_json(key: Column) -> Column:
    return to_json(key, {"ignoreNullFields": "false"})


def _assert_valid_key(is_valid: Column, key: Column) -> Column:
    suffix = " is incomplete or has rows that disagree; the job ingest_typed_panel sets such rows aside"
    return when(is_valid, True).otherwise(
        raise_error(concat(lit("the key "), _key_to_json(key), lit(suffix)))
    )
