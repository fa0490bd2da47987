"""Queries on the metrics log and registry manifest: fold summaries, the leaderboard and current aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from tillcast.functions.text import get_json_field, full_match
from tillcast.operators.folds import summary_columns
from tillcast.operators.joins import join_lookup
from tillcast.operators.ranking import count_lower
from tillcast.panel import FOLD_COUNT
from tillcast.runtime import checkpoint

DEFAULT_ALIAS = "latest"
RANK_DECIMALS = 6


def get_latest_validation_metrics(log: DataFrame) -> DataFrame:
    """Return the latest logged value for each cross-validation run and metric, even if it is null."""
    entries = log.filter(col("job_type") == "cross_validation").groupBy(
        "run_id", "metric"
    )
    return entries.agg(
        F.max(struct("logged_at", "entry_id", "metric_value"))["metric_value"].alias(
            "metric_value"
        )
    )


def summarise_runs(log: DataFrame) -> DataFrame:
    """Return the mean and spread of fold scores for each run with at least one scored fold."""
    scores = get_latest_validation_metrics(
        log.filter(col("metric").startswith("fold_"))
    ).select(
        "run_id",
        *(
            when(
                full_match(col("metric"), f"fold_[0-9]+_{name}"), col("metric_value")
            ).alias(name)
            for name in ("wmae", "mae")
        ),
    )
    summaries = scores.groupBy("run_id").agg(
        count("wmae").alias("fold_count"), *summary_columns()
    )
    return summaries.filter(col("fold_count") > 0)


def rank_runs(
    log: DataFrame, manifest: DataFrame, fold_count: int = FOLD_COUNT
) -> DataFrame:
    """Rank runs by WMAE within each `protocol`, and mark the best run with a model artifact as `promoted`.

    'folds' covers runs with exactly `fold_count` fold scores and 'holdout' covers runs with a `val_wmae`. The two use
    different horizons and series, so they are never compared. Tied scores share a rank.
    """
    scores = checkpoint(
        _protocol_scores(log, fold_count).withColumn(
            "rounded", F.round("wmae", RANK_DECIMALS)
        )
    )
    ranks = count_lower(scores, "protocol", ["rounded"])
    latest_artifacts = manifest.groupBy("run_id").agg(_latest_artifact_id())
    ranked = checkpoint(
        join_lookup(scores, ranks, ["protocol", "rounded"])
        .join(latest_artifacts, "run_id", "left")
        .select(
            "protocol",
            "run_id",
            "wmae",
            (col("lower_rows") + 1).cast("int").alias("model_rank"),
            "artifact_id",
        )
    )
    eligible = ranked.filter(isnotnull("artifact_id")).groupBy("protocol")
    best = eligible.agg(
        F.min(struct("model_rank", "run_id"))["run_id"].alias("run_id"),
        lit(True).alias("promoted"),
    )
    return join_lookup(ranked, best, ["protocol", "run_id"], lookup_rows=2).fillna(
        {"promoted": False}
    )


def get_alias_targets(manifest: DataFrame) -> DataFrame:
    """Return the latest `artifact_id` for each artifact name and alias."""
    aliases = when(array_size("aliases") > 0, array_compact("aliases")).otherwise(
        lit([DEFAULT_ALIAS])
    )
    return (
        manifest.withColumn("alias", explode(aliases))
        .groupBy("artifact_name", "alias")
        .agg(_latest_artifact_id())
    )


def resolve_aliases(manifest: DataFrame) -> DataFrame:
    """Return `get_alias_targets` with each target's version (zero-based per name), `architecture` and `val_wmae`."""
    versions = count_lower(manifest, "artifact_name", ["logged_at", "artifact_id"])
    metadata = col("metadata_json")
    return (
        get_alias_targets(manifest)
        .join(versions.select("artifact_id", "lower_rows"), "artifact_id")
        .join(manifest.select("artifact_id", metadata).hint("merge"), "artifact_id")
        .select(
            "artifact_name",
            "alias",
            col("lower_rows").cast("int").alias("version"),
            "artifact_id",
            get_json_field(metadata, "architecture", "string").alias("architecture"),
            get_json_field(metadata, "val_wmae", "double").alias("val_wmae"),
        )
    )


def _protocol_scores(log: DataFrame, fold_count: int) -> DataFrame:
    def get_metric_value(metric: str) -> Column:
        return F.max(when(col("metric") == metric, col("metric_value")))

    mean_wmae = (
        sum(get_metric_value(f"fold_{fold}_wmae") for fold in range(1, fold_count + 1))
        / fold_count
    )
    has_more_folds = bool_or(col("metric") == f"fold_{fold_count + 1}_wmae")
    runs = get_latest_validation_metrics(
        log.filter(col("metric").endswith("_wmae"))
    ).groupBy("run_id")
    scores = runs.agg(
        when(~has_more_folds, mean_wmae).alias("folds"),
        get_metric_value("val_wmae").alias("holdout"),
    )
    return scores.unpivot("run_id", ["folds", "holdout"], "protocol", "wmae").filter(
        isnotnull("wmae")
    )


def _latest_artifact_id() -> Column:
    return F.max(struct("logged_at", "artifact_id"))["artifact_id"].alias("artifact_id")
