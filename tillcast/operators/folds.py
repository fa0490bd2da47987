"""Expanding-window cross-validation. All series share the same split dates, and training always precedes validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillcast.functions import metrics
from tillcast.panel import FOLD_COUNT, FOLD_WEEKS, ROW_KEY, TARGET
from tillcast.runtime import create_small_dataframe

FOLD_SCHEMA = "fold int, train_start date, train_end date, valid_start date, valid_end date, train_rows bigint, valid_rows bigint"


@dataclass(frozen=True)
class Fold:
    """One train/validation split. Folds are numbered from 1, oldest first, and all bounds are inclusive."""

    number: int
    train_start: date
    train_end: date
    valid_start: date
    valid_end: date
    train_rows: int
    valid_rows: int

    def validates(self) -> Column:
        """Return a predicate matching the rows in this fold's validation period."""
        return col("ds").between(self.valid_start, self.valid_end)


def time_folds(
    df: DataFrame, n_folds: int = FOLD_COUNT, weeks: int = FOLD_WEEKS
) -> list[Fold]:
    """Split the last `n_folds * weeks` distinct dates into validation periods. Each fold trains on all earlier rows.

    Raises ValueError if the first fold has fewer than `weeks` training dates. Only per-date row counts are collected.
    """
    if n_folds < 1 or weeks < 1:
        raise ValueError("the number of folds and their length must be at least 1")
    counts_by_date = dict(df.groupBy("ds").count().collect())
    dates = sorted(counts_by_date)
    required = (n_folds + 1) * weeks
    if len(dates) < required:
        raise ValueError(
            f"{n_folds} fold(s) of length {weeks} need {required} dates, but the history has {len(dates)}"
        )

    def build_fold(
        number: int, train_dates: list[date], valid_dates: list[date]
    ) -> Fold:
        row_counts = (
            sum(counts_by_date[day] for day in days)
            for days in (train_dates, valid_dates)
        )
        return Fold(
            number,
            train_dates[0],
            train_dates[-1],
            valid_dates[0],
            valid_dates[-1],
            *row_counts,
        )

    starts = range(len(dates) - n_folds * weeks, len(dates), weeks)
    return [
        build_fold(number, dates[:start], dates[start : start + weeks])
        for number, start in enumerate(starts, 1)
    ]


def cutoff_before_newest(df: DataFrame, weeks: int) -> date:
    """Return the last date before the latest `weeks` distinct dates, or `date.min` if there is none."""
    latest_dates = df.select("ds").distinct().orderBy(desc("ds")).take(weeks + 1)
    return latest_dates[-1].ds if len(latest_dates) > weeks else date.min


def fold_table(spark: SparkSession, folds: Sequence[Fold]) -> DataFrame:
    """Return each fold's date bounds and row counts as a DataFrame."""
    return create_small_dataframe(spark, map(astuple, folds), FOLD_SCHEMA)


def validation_rows(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the rows in any fold's validation period, with the fold number in `fold`."""
    fold_number = coalesce(*(when(fold.validates(), fold.number) for fold in folds))
    return df.withColumn("fold", fold_number).filter(col("fold").isNotNull())


def split_rows(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Emit each row once per fold that uses it, with `split` 'train' or 'valid'. Validation targets are set to null."""
    assignments = (
        struct(
            lit(fold.number).alias("fold"),
            when(col("ds") <= fold.train_end, "train")
            .when(fold.validates(), "valid")
            .alias("split"),
        )
        for fold in folds
    )
    assigned = df.select("*", inline(array(*assignments))).filter(
        col("split").isNotNull()
    )
    masked_target = when(col("split") == "train", col(TARGET))
    return assigned.select(
        "fold", *ROW_KEY, "split", masked_target.alias(TARGET), "is_holiday"
    )


def fold_report(scored: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return `fold_table` with error metrics. `scored` holds validation rows with `fold`, actuals and `yhat`."""
    fold_metrics = scored.groupBy("fold").agg(
        metrics.wmae().alias("wmae"),
        metrics.mae().alias("mae"),
        metrics.holiday_mae().alias("holiday_wmae_part"),
    )
    scores_by_fold = {number: scores for number, *scores in fold_metrics.collect()}
    rows = [
        (*astuple(fold), *scores_by_fold.get(fold.number, [None] * 3)) for fold in folds
    ]
    return create_small_dataframe(
        scored.sparkSession,
        rows,
        f"{FOLD_SCHEMA}, wmae double, mae double, holiday_wmae_part double",
    )


def summary_columns() -> list[Column]:
    """Return aggregates of the fold metrics, weighting folds equally and using the population standard deviation."""
    return [
        avg("wmae").alias("cv_wmae_mean"),
        stddev_pop("wmae").alias("cv_wmae_std"),
        avg("mae").alias("cv_mae_mean"),
    ]
