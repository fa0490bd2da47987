"""Jobs that query experiment tracking data. They accept any output folder written by this library as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import MODEL_ARTIFACTS, RUN_METRICS, Inputs
from tillcast.tracking import rankings


def cv_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each logged run's fold scores: mean and standard deviation of WMAE, and mean MAE."""
    return rankings.summarise_runs(Inputs(spark, input_dir).read(RUN_METRICS))


def leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank logged runs by validation error within each validation protocol, and select the stored model to promote."""
    inputs = Inputs(spark, input_dir)
    return rankings.rank_runs(inputs.read(RUN_METRICS), inputs.read(MODEL_ARTIFACTS))


def resolve_model_aliases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each model name and alias to the version it currently points to."""
    return rankings.resolve_aliases(Inputs(spark, input_dir).read(MODEL_ARTIFACTS))
