"""Jobs for seasonality and stationarity diagnostics, at chain level and per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, when

from tillcast.operators.diagnostics import chain_variants, correlogram, unit_root_test
from tillcast.operators.lags import seasonal_difference
from tillcast.operators.series import series_length
from tillcast.panel import SEASON, TARGET
from tillcast.sources.tables import Inputs

DIFFERENCED_MAX_LAG = 40


def chain_correlogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ACF and PACF of chain-wide mean sales, before and after seasonal differencing."""
    max_lag = when(col("variant") == "raw", SEASON).otherwise(DIFFERENCED_MAX_LAG)
    return correlogram(
        chain_variants(Inputs(spark, input_dir).history([TARGET])),
        max_lag,
        keys=["variant"],
    )


def chain_stationarity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test chain-wide mean sales for a unit root, before and after seasonal differencing."""
    return unit_root_test(
        chain_variants(Inputs(spark, input_dir).history([TARGET])), keys=["variant"]
    )


def seasonal_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove yearly seasonality from each series by subtracting the value 52 rows earlier."""
    return seasonal_difference(Inputs(spark, input_dir).history([TARGET]))


def series_acf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each series' autocorrelation for lags up to one year, with 95% significance bands."""
    return correlogram(Inputs(spark, input_dir).observed_series([TARGET])).drop(
        "pacf", "pacf_band"
    )


def series_pacf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each series' partial autocorrelation for lag selection, up to one year or half its length if shorter."""
    max_lag = least(lit(SEASON), (series_length() / 2).cast("int"))
    return correlogram(
        Inputs(spark, input_dir).observed_series([TARGET]), max_lag
    ).drop("acf", "acf_band")


def series_adf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test every series for a unit root."""
    return unit_root_test(Inputs(spark, input_dir).observed_series([TARGET]))
