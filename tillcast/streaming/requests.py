"""Streaming job that scores forecast requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import SeasonalNaive
from tillcast.operators.series import distinct_by_series
from tillcast.panel import ROW_KEY, SERIES
from tillcast.plans.baselines import BASELINE_MODEL
from tillcast.plans.steps import resolve_output_folder, restore_or_publish
from tillcast.runtime import checkpoint
from tillcast.sources.stored_table import BY_DATE, BY_KEY_RANGE, StoredTable
from tillcast.sources.tables import REQUESTS, Inputs
from tillcast.streaming.runner import process_new_files
from tillcast.tracking.rankings import DEFAULT_ALIAS

ANSWER_SCHEMA = f"{REQUESTS.schema}, yhat double"


def stream_request_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming requests with the registered seasonal baseline, writing each forecast exactly once.

    The baseline is fitted and registered only if the output folder has none yet. Each batch reads only the existing
    forecasts for its dates and the history for its stores, using a copy of the history range-partitioned by store.
    """
    folder = resolve_output_folder(spark, output_dir)
    entry = restore_or_publish(
        Inputs(spark, input_dir), folder, BASELINE_MODEL, DEFAULT_ALIAS, SeasonalNaive()
    )
    model = entry.load(spark)
    job_dir = f"{folder}/streams/request_scoring"
    forecasts = StoredTable(
        spark, f"{job_dir}/forecasts", ANSWER_SCHEMA, ROW_KEY, BY_DATE
    )
    history = StoredTable(
        spark,
        f"{job_dir}/history{entry.version}",
        model.history.schema.toDDL(),
        SERIES,
        BY_KEY_RANGE,
    )
    history.seed(model.history)

    def process_batch(requests: DataFrame) -> None:
        new_requests = checkpoint(forecasts.absent(distinct_by_series(requests)))
        forecasts.upsert(
            replace(model, history=history.lookup(new_requests)).predict(new_requests)
        )

    process_new_files(
        spark,
        input_dir,
        REQUESTS,
        f"{job_dir}/progress",
        process_batch,
        files_per_batch,
    )
    return forecasts.read()
