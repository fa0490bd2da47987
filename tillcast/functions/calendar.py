"""Calendar features and date arithmetic for weekly forecast steps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    floor,
    month,
    quarter,
    sin,
    weekofyear,
    when,
    year,
)

from tillcast.panel import DAYS_PER_WEEK, SEASON, WEEK_ENDS_ON

# Inclusive ISO week ranges in which retail demand deviates from its usual level.
RETAIL_WINDOWS = {
    "is_super_bowl_window": (5, 7),
    "is_labor_day_window": (35, 37),
    "is_thanksgiving_window": (46, 48),
    "is_christmas_window": (50, 52),
    "is_black_friday_week": (47, 48),
}
CYCLICAL_TERMS = ("week_sin", "week_cos", "month_sin", "month_cos")


def calendar_parts(ds: Column) -> dict[str, Column]:
    """Extract date parts. Only `week` follows ISO rules, so 2021-01-01 has year 2021 and week 53."""
    return {
        "year": year(ds),
        "month": month(ds),
        "week": weekofyear(ds),
        "day": dayofmonth(ds),
        "quarter": quarter(ds),
        "dayofyear": dayofyear(ds),
    }


def period_flags(ds: Column) -> dict[str, Column]:
    """Return 0/1 flags for month start, month end and year end, based on the exact date rather than its week."""
    next_day = date_add(ds, 1)
    return {
        "is_month_start": (dayofmonth(ds) == 1).cast("int"),
        "is_month_end": (dayofmonth(next_day) == 1).cast("int"),
        "is_year_end": (dayofyear(next_day) == 1).cast("int"),
    }


def cyclical_terms(ds: Column) -> dict[str, Column]:
    """Encode week and month as sine/cosine pairs, so the features are continuous across year boundaries."""
    angles = (weekofyear(ds) * math.tau / SEASON, month(ds) * math.tau / 12)
    return dict(
        zip(
            CYCLICAL_TERMS,
            (trig_fn(angle) for angle in angles for trig_fn in (sin, cos)),
            strict=True,
        )
    )


def retail_windows(ds: Column) -> dict[str, Column]:
    """Return a 0/1 flag for each entry in `RETAIL_WINDOWS`."""
    week = weekofyear(ds)
    return {
        name: week.between(*week_range).cast("int")
        for name, week_range in RETAIL_WINDOWS.items()
    }


def calendar_columns(ds: Column) -> dict[str, Column]:
    """Return all 18 calendar features as a mapping for `withColumns`."""
    return (
        calendar_parts(ds) | period_flags(ds) | cyclical_terms(ds) | retail_windows(ds)
    )


def week_ending(ds: Column) -> Column:
    """Return the week-ending date: the first Friday on or after `ds`."""
    return F.next_day(date_sub(ds, 1), WEEK_ENDS_ON)


def horizon_step(last_ds: Column, ds: Column, horizon: int) -> Column:
    """Return the forecast step of `ds`, or null if it is not a Friday within the `horizon`.

    Step 1 is the first Friday at least one week after `last_ds`.
    """
    weeks = datediff(ds, week_ending(last_ds)) / DAYS_PER_WEEK
    return when((weeks == floor(weeks)) & weeks.between(1, horizon), weeks.cast("int"))
