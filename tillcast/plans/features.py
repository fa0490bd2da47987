"""Feature engineering jobs that build individual feature groups or the full feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.calendar import calendar_columns
from tillcast.operators import covariates, features, hierarchy, lags
from tillcast.operators.ranking import number_rows
from tillcast.operators.series import pack, materialise_series, unpack
from tillcast.panel import ROW_KEY, TARGET
from tillcast.runtime import checkpoint
from tillcast.sources.tables import COVARIATES, HISTORY, REQUESTS, STORES, Inputs


def join_covariates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join weekly covariates and store attributes to the history without imputing missing values."""
    panel = Inputs(spark, input_dir).panel()
    return covariates.join_covariates(
        unpack(panel.series), panel.covariates, panel.stores
    )


def impute_covariates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join covariates and store attributes to the history, flag and impute missing values, and encode store type."""
    inputs = Inputs(spark, input_dir)
    inputs.require(HISTORY, COVARIATES, STORES)
    keys_df = unpack(checkpoint(inputs.series(columns=[])))
    imputed_df = covariates.join_imputed(
        keys_df, inputs.distinct(COVARIATES), inputs.read(STORES)
    )
    return imputed_df.select(*ROW_KEY, *covariates.IMPUTED_COLUMNS)


def calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a date dimension for history and request dates: date parts, cyclical terms and retail holiday windows."""
    inputs = Inputs(spark, input_dir)
    dates_df = (
        inputs.read(HISTORY)
        .select("ds")
        .union(inputs.read(REQUESTS).select("ds"))
        .distinct()
    )
    return number_rows(dates_df, "date_no", "ds").withColumns(
        calendar_columns(col("ds"))
    )


def row_lags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the training lags: sales a fixed number of rows earlier in each series."""
    return Inputs(spark, input_dir).history([TARGET]).withColumns(lags.row_lags())


def calendar_lags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the inference lags: sales an exact number of weeks earlier in each series."""
    return Inputs(spark, input_dir).history([TARGET]).withColumns(lags.calendar_lags())


def lag_mismatch_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how often date gaps make row-based training lags differ from calendar-based inference lags."""
    return lags.lag_mismatches(Inputs(spark, input_dir).series([TARGET]))


def rolling_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute rolling means and standard deviations over each series' preceding rows, excluding the current row."""
    return lags.unpack_rolling_statistics(Inputs(spark, input_dir).series([TARGET]))


def tail_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each request with the mean and standard deviation of its series' most recent history rows."""
    inputs = Inputs(spark, input_dir)
    return lags.join_tail_statistics(
        inputs.read(REQUESTS).select(*ROW_KEY), inputs.series([TARGET])
    )


def target_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Target-encode each request with historical mean and median sales at series, store, department and chain level."""
    inputs = Inputs(spark, input_dir)
    series_df = materialise_series(inputs.observed_series([TARGET]))
    requests_df = pack(inputs.read(REQUESTS).select(*ROW_KEY))
    return unpack(
        hierarchy.target_encode(
            requests_df, series_df, checkpoint(hierarchy.pooled_statistics(series_df))
        )
    )


def training_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the training matrix for the tree models: each history row's date, target and 61 imputed features."""
    return features.training_matrix(Inputs(spark, input_dir).panel()).rows


def request_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the 61 training features for each request from the history alone, imputing with the training medians."""
    inputs = Inputs(spark, input_dir)
    matrix = features.training_matrix(inputs.panel())
    columns = [name for name in matrix.rows.columns if name != TARGET]
    return features.request_matrix(inputs.read(REQUESTS), matrix).select(*columns)
