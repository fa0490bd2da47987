"""Forecasting, evaluation and validation as `pyspark.ml` stages, for use in a custom `Pipeline`."""

__all__ = []
