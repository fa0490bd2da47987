"""Seasonal ARIMA (1,1,1)(1,0,1) for one series, fitted by conditional sum of squares (Box and Jenkins 1970).

With backshift operator B, the differenced series w and the innovations e satisfy

    (1 + a B)(1 + A B^season) w = (1 + m B)(1 + M B^season) e

Coefficient vectors hold a, A, m and M in that order. Pre-sample values are assumed to be zero.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any, ClassVar

import numpy as np

from tillcast.panel import SEASON

STARTING_COEFFICIENTS = (0.0, -0.5, -0.5, 0.0)


@dataclass(frozen=True)
class Sarima:
    """SARIMA model that uses row order and ignores date gaps. Neither stationarity nor invertibility is enforced."""

    season: int = SEASON
    max_iterations: int = 80
    tolerance: float = 1e-4
    min_train_rows: int = 60
    counts_rows: ClassVar[bool] = True
    stack_size: ClassVar[int] = 256

    def settings(self) -> dict[str, Any]:
        """Return the settings as plain values."""
        return asdict(self) | {
            "order": [1, 1, 1],
            "seasonal_order": [1, 0, 1, self.season],
        }

    def forecast(
        self, days: np.ndarray, values: np.ndarray, future_days: np.ndarray
    ) -> np.ndarray:
        """Fit the model and forecast with future innovations set to zero."""
        differences = np.diff(values)
        ar_coeffs, ma_coeffs = np.split(self.fit(differences).T[..., None], 2)
        # Compute the innovations implied by zero future differences, then solve for the differences that cancel
        # them. The inverse AR filter may be explosive, so it is applied only to the forecast horizon.
        padded = np.concatenate([differences, np.zeros(np.shape(future_days))], axis=-1)
        innovations = self._times(self._over(padded, *ma_coeffs), *ar_coeffs)[
            ..., differences.shape[-1] :
        ]
        return values[..., -1:] - self._over(
            self._times(innovations, *ma_coeffs), *ar_coeffs
        ).cumsum(axis=-1)

    def fit(self, differences: np.ndarray) -> np.ndarray:
        """Estimate the coefficients by minimising the sum of squared residuals with Levenberg-Marquardt.

        Batched series are optimised together, each with its own damping, and leave the active set as they converge.
        """
        batch = np.atleast_2d(differences)
        coefficients, active = np.tile(
            STARTING_COEFFICIENTS, (len(batch), 1)
        ), np.flatnonzero(batch.any(axis=1))
        batch = batch[active] / np.abs(batch[active]).max(
            axis=1, keepdims=True, initial=0
        )
        damping = np.full(len(active), 0.01)
        resid, jacobian = self._shocks_and_slopes(batch, coefficients[active])
        for _ in range(self.max_iterations):
            if not len(active):
                break
            cost = np.vecdot(resid, resid)
            damped_hessian = jacobian @ jacobian.mT + np.multiply.outer(
                damping * cost, np.eye(jacobian.shape[1])
            )
            trial_coeffs = (
                coefficients[active]
                + np.linalg.solve(damped_hessian, -jacobian @ resid[..., None])[..., 0]
            )
            trial_resid, trial_jacobian = self._shocks_and_slopes(batch, trial_coeffs)
            improvement = 1 - np.vecdot(trial_resid, trial_resid) / cost
            accepted = improvement >= 0
            coefficients[active[accepted]] = trial_coeffs[accepted]
            resid[accepted], jacobian[accepted] = (
                trial_resid[accepted],
                trial_jacobian[accepted],
            )
            damping *= np.where(accepted, 1 / 4, 8)
            unconverged = ~(accepted & (improvement <= self.tolerance))
            active, batch, damping, resid, jacobian = (
                x[unconverged] for x in (active, batch, damping, resid, jacobian)
            )
        return coefficients.reshape(*differences.shape[:-1], -1)

    def _shocks_and_slopes(
        self, differences: np.ndarray, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each series' residuals and their Jacobian, laid out with one row per coefficient."""
        ar, seasonal_ar, ma, seasonal_ma = coefficients.T[..., None]
        filtered = self._over(differences, ma, seasonal_ma)
        resid = self._times(filtered, ar, seasonal_ar)
        derivatives = [
            _shift(_apply_lag_polynomial(filtered, seasonal_ar, self.season), 1),
            _shift(_apply_lag_polynomial(filtered, ar, 1), self.season),
            -_shift(_invert_lag_polynomial(resid, ma, 1), 1),
            -_shift(
                _invert_lag_polynomial(resid, seasonal_ma, self.season), self.season
            ),
        ]
        return resid, np.stack(derivatives, axis=1)

    def _times(
        self, series: np.ndarray, nonseasonal: np.ndarray, seasonal: np.ndarray
    ) -> np.ndarray:
        return _apply_lag_polynomial(
            _apply_lag_polynomial(series, nonseasonal, 1), seasonal, self.season
        )

    def _over(
        self, series: np.ndarray, nonseasonal: np.ndarray, seasonal: np.ndarray
    ) -> np.ndarray:
        return _invert_lag_polynomial(
            _invert_lag_polynomial(series, nonseasonal, 1), seasonal, self.season
        )


def _shift(series: np.ndarray, lag: int) -> np.ndarray:
    return np.concatenate([np.zeros((*series.shape[:-1], lag)), series], axis=-1)[
        ..., : series.shape[-1]
    ]


def _apply_lag_polynomial(
    series: np.ndarray, coefficient: np.ndarray, lag: int
) -> np.ndarray:
    return series + coefficient * _shift(series, lag)


def _invert_lag_polynomial(
    series: np.ndarray, coefficient: np.ndarray, lag: int
) -> np.ndarray:
    """Invert `_apply_lag_polynomial` by convolving with the inverse filter's impulse response, a geometric series."""
    batch = np.atleast_2d(series)
    (n_series, length), kernels = batch.shape, np.zeros(batch.shape)
    kernels[:, 0] = 1.0
    kernels[:, lag::lag] = np.full(
        (n_series, (length - 1) // lag), -coefficient
    ).cumprod(axis=1)
    return np.array(
        [np.convolve(*pair)[:length] for pair in zip(batch, kernels, strict=True)]
    ).reshape(series.shape)
