"""Forecasters. Each is fitted on a `Panel` and returns a `FittedModel` that predicts from raw requests."""

from tillcast.models.base import FittedModel, Forecaster, NotFittedError
from tillcast.models.fixed_linear import FixedLinear

__all__ = [
    "FittedModel",
    "FixedLinear",
    "Forecaster",
    "NotFittedError",
]
