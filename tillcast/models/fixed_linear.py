"""A recursive forecaster with fixed coefficients: an interpretable baseline whose forecasts can be checked by hand."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from tillcast.models.base import FittedModel
from tillcast.models.recursion import RecursiveForecaster, fill_missing_features
from tillcast.operators.lags import lag_feature_medians
from tillcast.panel import Panel, PanelSpec

DEFAULT_COEFFICIENTS = {
    "lag_1": 0.6,
    "lag_2": -0.1,
    "lag_52": 0.3,
    "rolling_mean_4": 0.2,
    "rolling_std_4": -0.1,
}
DEFAULT_INTERCEPT = -200.0


@dataclass(frozen=True)
class FixedLinear:
    """A fixed linear model over `lags` and `windows`. Fitting only learns the medians used to impute missing values."""

    coefficients: Mapping[str, float] = field(default_factory=DEFAULT_COEFFICIENTS.copy)
    intercept: float = DEFAULT_INTERCEPT
    lags: Sequence[int] = (1, 2, 52)
    windows: Sequence[int] = (4,)

    def fit(self, panel: Panel) -> FixedLinearModel:
        """Compute each feature's median over the history, defaulting to 0 if the feature is always missing."""
        medians = lag_feature_medians(panel.series, self.lags, self.windows)
        return FixedLinearModel(
            panel.series, asdict(panel.spec), medians, **self.settings()
        )

    def settings(self) -> dict[str, Any]:
        """Return the settings as plain values."""
        return asdict(self)


@dataclass(frozen=True)
class FixedLinearModel(FittedModel):
    """A fitted `FixedLinear`: its coefficients, the packed history to forecast from, and the feature medians."""

    history: DataFrame
    spec: dict[str, Any]
    medians: dict[str, float]
    coefficients: dict[str, float]
    intercept: float
    lags: Sequence[int]
    windows: Sequence[int]

    def predict(self, requests_df: DataFrame) -> DataFrame:
        """Forecast recursively by week, clipping at zero. Series without history start from the feature medians."""
        coefficients = self.coefficients
        intercept = self.intercept
        medians = self.medians

        def predict_step(features: Mapping[str, np.ndarray]) -> np.ndarray:
            imputed = fill_missing_features(features, medians)
            return (
                sum(weight * imputed[name] for name, weight in coefficients.items())
                + intercept
            )

        forecaster = RecursiveForecaster(
            predict_step, self.lags, self.windows, spec=PanelSpec.restore(self.spec)
        )
        return forecaster.forecast(self.history, requests_df, requests_df.columns)
