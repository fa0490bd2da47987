"""Shared definitions: key columns, default settings and the `Panel` that models are trained on.

A *series* is the weekly sales of one department in one store. A series has at most one row per date, so its size is
bounded by the date range regardless of the size of the chain. It is the only group that must fit in memory; stores,
departments, dates and the chain as a whole are treated as unbounded. A `PanelSpec` describes a panel with different
keys or a different time step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    last_day,
    lit,
    month,
    nanvl,
    next_day,
    unix_date,
    year,
)

SERIES = ("store", "dept")
ROW_KEY = ("store", "dept", "ds")
TARGET = "weekly_sales"
VALUE_COLUMNS = (TARGET, "is_holiday")

# Weekly covariates known in advance for each store; markdowns are promotion spend.
MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
MEASURES = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")
STORE_TYPES = ("A", "B", "C")

# Defaults for feature engineering, validation and scoring. Lengths are in weeks.
SEED = 42
FOLD_COUNT = 3
FOLD_WEEKS = 8
LAGS = (1, 2, 3, 4, 8, 13, 26, 52)
WINDOWS = (4, 8, 13, 26)
HOLIDAY_WEIGHT = 5
SEASON = 52
CONTEXT_LENGTH = 52
HORIZON = 39

DAYS_PER_WEEK = 7
WEEK_ENDS_ON = "Fri"


@dataclass(frozen=True)
class TimeStep:
    """The frequency of a series: `count` units of 'day', 'week', 'month' or 'month_end'.

    'month' preserves the day of the month; 'month_end' is for panels dated on the last day of the month. If set,
    `ends_on` anchors future dates to that weekday instead of continuing from the last date in the series.
    """

    unit: str = "week"
    count: int = 1
    ends_on: str | None = None

    def __post_init__(self) -> None:
        if self.unit not in ("day", "week", "month", "month_end") or self.count < 1:
            raise ValueError(
                f"a step is one or more days, weeks, months or month_ends, not {self.count} {self.unit}"
            )

    @staticmethod
    def parse(text: str) -> TimeStep:
        """Parse a time step from a string such as 'day' or '3 months'."""
        count, _, unit = text.rpartition(" ")
        return TimeStep(unit.removesuffix("s"), int(count or 1))

    @property
    def span(self) -> int:
        """The length of one step in `position` units (days or months)."""
        return self.count * (DAYS_PER_WEEK if self.unit == "week" else 1)

    def position(self, ds: Column | str) -> Column:
        """Convert a date to a month index for monthly units, or to days since the Unix epoch otherwise."""
        return (
            year(ds) * 12 + month(ds)
            if self.unit.startswith("month")
            else unix_date(ds)
        )

    def shift(self, ds: Column | str, steps: Column | int) -> Column:
        """Shift a date forward by `steps` time steps, or backward if `steps` is negative."""
        shifted = (add_months if self.unit.startswith("month") else date_add)(
            ds, steps * self.span
        )
        return last_day(shifted) if self.unit == "month_end" else shifted

    def after(self, last_ds: Column, steps: Column) -> Column:
        """Return the forecast date `steps` time steps after the end of a series."""
        return self.shift(
            next_day(date_sub(last_ds, 1), self.ends_on) if self.ends_on else last_ds,
            steps,
        )


@dataclass(frozen=True)
class PanelSpec:
    """A panel's columns, frequency (`step`) and seasonal period in steps (`season`).

    Without a `holiday` column, all rows are weighted equally. `fallbacks` lists the grouping keys, in priority order,
    whose median is used for a series with no history. The global median is always the final fallback.
    """

    keys: Sequence[str]
    time: str = "ds"
    target: str = TARGET
    holiday: str | None = None
    step: TimeStep = TimeStep()
    season: int = SEASON
    fallbacks: Sequence[Sequence[str]] = ()

    def __post_init__(self) -> None:
        if (
            not self.keys
            or self.season < 1
            or not all(level and {*level} <= {*self.keys} for level in self.fallbacks)
        ):
            raise ValueError(
                "a panel needs keys, a season of at least one step, and fallback levels made of its keys"
            )

    @staticmethod
    def restore(values: Mapping[str, Any]) -> PanelSpec:
        """Deserialise a spec from the output of `dataclasses.asdict`."""
        return PanelSpec(**{**values, "step": TimeStep(**values["step"])})

    def standard(self) -> PanelSpec:
        """Return this spec with the standard column names, which never collide with operators' internal columns."""
        name_map = self._standard_names()
        keys, *fallbacks = (
            [name_map[key] for key in level] for level in (self.keys, *self.fallbacks)
        )
        return replace(
            self,
            keys=keys,
            time="ds",
            target=TARGET,
            holiday="is_holiday",
            fallbacks=fallbacks,
        )

    def with_standard_names(self, df: DataFrame) -> DataFrame:
        """Select, cast and rename the panel's columns to match `standard`. NaN targets become null."""
        required = [*self.keys, self.time, self.target, *filter(None, [self.holiday])]
        if missing := [name for name in required if name not in df.columns]:
            raise ValueError(f"the panel lacks the column(s) {', '.join(missing)}")
        columns = {name: col(f"`{name}`") for name in required}
        target = nanvl(columns[self.target].cast("double"), lit(None))
        holiday = columns.get(self.holiday, lit(False)).cast("boolean")
        typed_df = df.select(
            *map(columns.get, self.keys),
            columns[self.time].cast("date"),
            target,
            holiday,
        )
        return typed_df.toDF(*self._standard_names().values(), "is_holiday")

    def with_own_names(self, df: DataFrame) -> DataFrame:
        """Restore the original names of the key, time and target columns."""
        original_names = {
            standard: name for name, standard in self._standard_names().items()
        }
        return df.toDF(*(original_names.get(name, name) for name in df.columns))

    def _standard_names(self) -> dict[str, str]:
        return {key: f"key_{index}" for index, key in enumerate(self.keys)} | {
            self.time: "ds",
            self.target: TARGET,
        }


WEEKLY = TimeStep("week", ends_on=WEEK_ENDS_ON)
SALES = PanelSpec(
    SERIES, holiday="is_holiday", step=WEEKLY, fallbacks=(("dept",), ("store",))
)


@dataclass(frozen=True)
class Panel:
    """Training data for a forecaster.

    `series` is the history with one row per series, as produced by `operators.series.pack`. `covariates` has one row
    per store and week, and `stores` one row per store; forecasters that use neither accept `None`. `SeasonalNaive` and
    `FixedLinear` support any `spec`; the other forecasters require `SALES`.
    """

    series: DataFrame
    covariates: DataFrame | None = None
    stores: DataFrame | None = None
    spec: PanelSpec = SALES

    def __post_init__(self) -> None:
        if TARGET not in self.series.columns:
            raise ValueError(f"the history has no target column {TARGET!r}")
