"""Per-series model of trend * (1 + yearly seasonality + holiday effects), based on Taylor and Letham (2018)."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from tillcast.functions.calendar import week_ending

DAYS_PER_YEAR = 365.25
# The holiday calendar is sent to every task, so larger calendars are rejected.
MAX_HOLIDAY_WEEKS = 100_000

# Prior standard deviations, with sales scaled by their mean absolute value and time scaled to [0, 1]. The prior for
# Fourier order k decays as 1 / k^2, which keeps the seasonality smooth for series shorter than two years.
LEVEL_PRIOR = 10.0
SLOPE_PRIOR = 1.0
SLOPE_CHANGE_PRIOR = 0.05
SEASON_PRIOR = 0.3
HOLIDAY_PRIOR = 0.3
# Residuals beyond this many standard deviations are downweighted so that outliers do not distort the fit.
HUBER_BOUND = 1.5
# Maximum total number of normal-equation matrix elements for one batch of series.
_CELLS_PER_BATCH = 65_536


@dataclass(frozen=True)
class TrendSeasonal:
    """A piecewise linear trend with multiplicative Fourier and holiday terms, fitted on calendar dates.

    `holidays` maps each week-ending date, in days since the epoch, to the IDs of the holidays in that week.
    """

    holidays: dict[int, list[int]] = field(default_factory=dict)
    changepoints: int = 25
    changepoint_range: float = 0.8
    yearly_waves: int = 10
    passes: int = 6
    min_train_rows: int = 20
    counts_rows: ClassVar[bool] = False

    @staticmethod
    def for_calendar(holidays_df: DataFrame) -> TrendSeasonal:
        """Create a model from a table of `holiday_date` and `holiday_name`, assigning each date to its week."""
        weeks = holidays_df.select(
            unix_date(week_ending(F.col("holiday_date"))), "holiday_name"
        ).distinct()
        entries = sorted(weeks.take(MAX_HOLIDAY_WEEKS + 1))
        if len(entries) > MAX_HOLIDAY_WEEKS:
            raise ValueError(
                f"the holiday calendar has more than {MAX_HOLIDAY_WEEKS:,} entries"
            )
        holiday_ids: dict[str, int] = {}
        holidays: dict[int, list[int]] = {}
        for day, name in entries:
            holidays.setdefault(day, []).append(
                holiday_ids.setdefault(name, len(holiday_ids))
            )
        return TrendSeasonal(holidays)

    def settings(self) -> dict[str, Any]:
        """Return the settings as plain values."""
        return vars(self) | {
            "holidays": len(self.holidays),
            "seasonality": "yearly, multiplicative",
        }

    @property
    def stack_size(self) -> int:
        """Maximum number of series to pass to `forecast` in one batch."""
        n_terms = max(
            self.changepoints + 2, 2 * self.yearly_waves + self._holiday_count
        )
        return max(1, _CELLS_PER_BATCH // n_terms**2)

    def forecast(
        self, days: np.ndarray, values: np.ndarray, future_days: np.ndarray
    ) -> np.ndarray:
        """Fit the trend and the seasonal and holiday effects by alternating ridge regressions, then extrapolate."""
        n_train = values.shape[-1]
        scale = np.abs(values).mean(axis=-1, keepdims=True)
        scale[scale == 0] = 1.0
        sales = values / scale
        all_days = np.concatenate([days, future_days], axis=-1)
        trend_terms = self._trend_terms(
            (all_days - days[..., :1]) / (days[..., -1:] - days[..., :1])
        )
        distinct_days, inverse_indices = np.unique(all_days, return_inverse=True)
        effect_terms = self._effect_terms(distinct_days)[
            inverse_indices.reshape(all_days.shape)
        ]

        factor = np.ones(all_days.shape)
        weights = np.ones(sales.shape)
        variance = sales.var(axis=-1, keepdims=True) + 1e-9
        for _ in range(self.passes):
            trend = _fit_predict_ridge(trend_terms, factor, sales, weights, variance)
            factor = 1 + _fit_predict_ridge(
                effect_terms, trend, sales - trend[..., :n_train], weights, variance
            )
            residuals = np.abs(sales - (trend * factor)[..., :n_train])
            variance = (weights * residuals**2).mean(axis=-1, keepdims=True) + 1e-9
            weights = 1 / np.maximum(1, residuals / (HUBER_BOUND * np.sqrt(variance)))
        return scale * (trend * factor)[..., n_train:]

    @property
    def _holiday_count(self) -> int:
        return max(chain.from_iterable(self.holidays.values()), default=-1) + 1

    def _trend_terms(self, time: np.ndarray) -> np.ndarray:
        """Build the level, slope and changepoint terms, scaled by their priors so they can share one ridge penalty."""
        knots = (
            np.arange(1, self.changepoints + 1)
            * self.changepoint_range
            / max(self.changepoints, 1)
        )
        time_col = time[..., None]
        slope_changes = SLOPE_CHANGE_PRIOR * np.maximum(time_col - knots, 0)
        return np.concatenate(
            [
                np.full(time_col.shape, LEVEL_PRIOR),
                SLOPE_PRIOR * time_col,
                slope_changes,
            ],
            axis=-1,
        )

    def _effect_terms(self, days: np.ndarray) -> np.ndarray:
        """Build the yearly Fourier terms and one indicator per holiday, scaled by their priors."""
        orders = np.arange(1, self.yearly_waves + 1)
        angles = 2 * np.pi * days[:, None] * orders / DAYS_PER_YEAR
        priors = SEASON_PRIOR / orders**2
        indices = [
            (row, col)
            for row, day in enumerate(days.tolist())
            for col in self.holidays.get(day, ())
        ]
        rows, cols = np.array(indices, dtype=int).reshape(-1, 2).T
        indicators = np.zeros((len(days), self._holiday_count))
        indicators[rows, cols] = HOLIDAY_PRIOR
        return np.column_stack(
            [priors * np.sin(angles), priors * np.cos(angles), indicators]
        )


def _fit_predict_ridge(
    design: np.ndarray,
    scale: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Fit a weighted ridge regression of `target` on `design` times `scale`, and predict all days without `scale`."""
    n_train = target.shape[-1]
    sqrt_weights = np.sqrt(weights)
    weighted_design = (
        design[..., :n_train, :] * (scale[..., :n_train] * sqrt_weights)[..., None]
    )
    gram = weighted_design.mT @ weighted_design
    diagonal = np.arange(design.shape[-1])
    gram[..., diagonal, diagonal] += penalty
    return (
        design
        @ np.linalg.solve(gram, weighted_design.mT @ (target * sqrt_weights)[..., None])
    )[..., 0]
