"""Jobs that ingest and export data deliveries.

Jobs that read raw CSV lines accept a folder containing either the `csv_lines` table or numbered delivery folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, greatest, lit
from pyspark.sql.types import StructType

from tillcast.functions.text import request_id
from tillcast.models import SeasonalNaive
from tillcast.operators.forecast_log import summarise_forecasts
from tillcast.operators.joins import join_lookup
from tillcast.operators.keys import classify_keys, require_valid_keys
from tillcast.operators.profiling import inventory, union_all
from tillcast.operators.series import pack
from tillcast.operators.submission import mismatches_with_own_templates
from tillcast.panel import SERIES, TARGET, Panel
from tillcast.plans.steps import (
    FORECAST_METRICS,
    resolve_output_folder,
    write_submission,
)
from tillcast.runtime import checkpoint, run_concurrently, map_concurrently
from tillcast.sources import csv_files, deliveries
from tillcast.sources.delivery_folders import read_delivery_folders
from tillcast.sources.stored_table import write_new_version
from tillcast.sources.tables import (
    BUNDLE,
    COVARIATES,
    CSV_LINES,
    FEED,
    HISTORY,
    REQUESTS,
    STORES,
    Inputs,
    Table,
)
from tillcast.tracking.runs import Run


def ingest_delivery_folders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest numbered folders of untrusted files into the `ingested/csv_lines` table, one row per line.

    Empty and unreadable files are listed in `reports/skipped_files`. Reruns are idempotent: both outputs are replaced.
    """
    read_result = read_delivery_folders(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    table_path, _ = run_concurrently(
        spark,
        lambda: write_new_version(
            read_result.lines, f"{folder}/ingested/{CSV_LINES.name}.parquet"
        ),
        lambda: csv_files.write_csv(
            read_result.skipped, f"{folder}/reports/skipped_files"
        ),
    )
    return spark.read.schema(CSV_LINES.schema).parquet(table_path)


def ingest_typed_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = (HISTORY.name, FEED.name),
    keys: Sequence[str] = (),
    values: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Union and deduplicate typed tables, quarantining rows with incomplete or conflicting keys.

    Returns each distinct row with its `copies` and `status`. 'ok' rows are written to `ingested` under the first
    table's name, and the rest to `quarantine`; a rerun replaces both. The sales, requests, covariates and stores tables
    have default `keys` and `values`. With `strict`, an invalid key fails the job before anything is written.
    """
    inputs, name = Inputs(spark, input_dir), tables[0]
    table_spec = next((table for table in BUNDLE.values() if table.name == name), None)
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(table_spec.schema)}
        if table_spec
        else {}
    )
    if not (keys := keys or (table_spec and table_spec.copy_key)):
        raise ValueError(f"name the key columns of {name}")
    sources = {table: inputs.read_any(table) for table in tables}
    columns = [
        *keys,
        *(
            column
            for column in values or types or sources[name].columns
            if column not in keys
        ),
    ]
    if missing := [
        f"{table}.{col}"
        for table in tables
        for col in columns
        if col not in sources[table].columns
    ]:
        raise ValueError(f"the input lacks the column(s) {', '.join(missing)}")

    typed_columns = [
        F.col(column).cast(types[column]) if column in types else F.col(column)
        for column in columns
    ]
    classified_df = checkpoint(
        classify_keys(
            union_all(df.select(*typed_columns) for df in sources.values()), keys
        )
    )
    if strict:
        require_valid_keys(classified_df, keys)
    is_ok = F.col("status") == "ok"
    _write_ingested(
        classified_df.filter(is_ok).select(*columns),
        classified_df.filter(~is_ok),
        output_dir,
        name,
    )
    return classified_df


def raw_bundle_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every delivery for the five expected CSV files and profile each file.

    Each incomplete delivery is reported once in `reports/incomplete_bundles`, with all of its missing files.
    """
    return _write_inventory_reports(
        Inputs(spark, input_dir).delivered_lines(),
        resolve_output_folder(spark, output_dir),
    )


def ingest_sales_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw sales lines into a typed `sales_history` table with unique keys, quarantining invalid lines."""
    return _ingest(spark, input_dir, output_dir, HISTORY, strict)


def ingest_features_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw covariate lines into a typed `store_features` table, parsing missing-value markers as nulls."""
    return _ingest(spark, input_dir, output_dir, COVARIATES, strict)


def ingest_requests_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw request lines into a typed `forecast_requests` table with unique keys, quarantining invalid lines."""
    return _ingest(spark, input_dir, output_dir, REQUESTS, strict)


def ingest_stores_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw store lines into a typed `stores` table with one row per store, quarantining invalid lines."""
    return _ingest(spark, input_dir, output_dir, STORES, strict)


def csv_bundle_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five input tables as a CSV bundle, read them back with their schemas, and return an inventory."""
    inputs = Inputs(spark, input_dir)
    inputs.require(*BUNDLE.values())
    folder = f"{resolve_output_folder(spark, output_dir)}/bundle"
    csv_files.write_bundle(
        spark, folder, {name: inputs.read(table) for name, table in BUNDLE.items()}
    )
    return inventory(
        csv_files.read_bundle(
            spark, folder, {name: table.schema for name, table in BUNDLE.items()}
        )
    )


def delivery_to_submission(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each complete delivery independently with the seasonal baseline, and populate its submission template.

    A bundle is marked `delivered` and written to `submissions/deliveries` only if its template matches the requests
    one-to-one and no forecast is missing. Failed checks are reported in `reports/delivery_checks`. All bundles are
    processed in the same Spark jobs.
    """
    folder = resolve_output_folder(spark, output_dir)
    by = ["bundle_id"]
    raw_df = Inputs(spark, input_dir).delivered_lines()
    complete_df = checkpoint(
        _write_inventory_reports(raw_df, folder)
        .filter("bundle_complete")
        .select(*by)
        .distinct()
    )
    lines = join_lookup(raw_df, complete_df, by, "inner")

    def parse_and_quarantine(table: Table) -> DataFrame:
        classified_df = checkpoint(deliveries.classify_lines(lines, table, by))
        is_ok = F.col("status") == "ok"
        rejected_df = classified_df.filter(~is_ok).select(*lines.columns, "status")
        write_new_version(rejected_df, f"{folder}/quarantine/deliveries/{table.name}")
        return classified_df.filter(is_ok).select(
            *by, *StructType.fromDDL(table.schema).names
        )

    history_df, requests_df = map_concurrently(
        spark, parse_and_quarantine, [HISTORY, REQUESTS]
    )
    model = SeasonalNaive().fit(Panel(checkpoint(pack(history_df, [*by, *SERIES]))), by)
    forecasts_df = checkpoint(model.predict(requests_df))
    templates_df = deliveries.extract_template_lines(lines)

    checks_df = complete_df.join(
        mismatches_with_own_templates(forecasts_df, templates_df, by), by, "left"
    ).fillna(0)
    checks_df = checkpoint(
        checks_df.withColumn("delivered", greatest(*checks_df.drop(*by).columns) == 0)
    )
    preds_df = forecasts_df.select(
        *by, request_id().alias("id"), F.col("yhat").alias(TARGET)
    )
    submission_df = checkpoint(
        join_lookup(
            join_lookup(templates_df, preds_df, [*by, "id"]),
            checks_df.select(*by, "delivered"),
            by,
        )
    )

    summaries_df = summarise_forecasts(forecasts_df, by).join(
        checks_df.filter("delivered"), by, "left_semi"
    )
    long_df = summaries_df.unpivot(by, list(FORECAST_METRICS), "metric", "metric_value")
    metrics_df = long_df.select(
        concat_ws("_", lit("bundle"), *by, "metric").alias("metric"), "metric_value"
    )
    run_concurrently(
        spark,
        lambda: csv_files.write_ordered_csv(
            checks_df, f"{folder}/reports/delivery_checks", by
        ),
        lambda: write_submission(
            submission_df.filter("delivered"), folder, "deliveries", by
        ),
        lambda: Run(
            spark, folder, "deliveries", "seasonal_naive", "submission"
        ).log_metric_rows(metrics_df),
    )
    return submission_df.select("line_id", *by, "id", TARGET, "delivered")


def _ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    table: Table,
    strict: bool,
) -> DataFrame:
    """Write 'ok' rows to `ingested` and all other lines to `quarantine`; return every line's status.

    Both outputs are fully rebuilt, so reruns are idempotent. With `strict`, any line that is not 'ok' fails the job
    before anything is written.
    """
    lines = Inputs(spark, input_dir).delivered_lines()
    classified_df = checkpoint(deliveries.classify_lines(lines, table))
    if strict:
        deliveries.require_valid_lines(classified_df)

    is_ok = F.col("status") == "ok"
    valid_df = classified_df.filter(is_ok).drop("status", *lines.columns)
    _write_ingested(
        valid_df,
        classified_df.filter(~is_ok).select(*lines.columns, "status"),
        output_dir,
        table.name,
    )
    return classified_df.select("line_id", "status", *valid_df.columns)


def _write_ingested(
    valid_df: DataFrame, rejected_df: DataFrame, output_dir: str | None, table_name: str
) -> None:
    folder = resolve_output_folder(valid_df.sparkSession, output_dir)
    run_concurrently(
        valid_df.sparkSession,
        lambda: write_new_version(valid_df, f"{folder}/ingested/{table_name}.parquet"),
        lambda: write_new_version(rejected_df, f"{folder}/quarantine/{table_name}"),
    )


def _write_inventory_reports(lines: DataFrame, folder: str) -> DataFrame:
    inventory_df = checkpoint(deliveries.build_bundle_inventory(lines))
    csv_files.write_csv(
        deliveries.incomplete_bundles(inventory_df),
        f"{folder}/reports/incomplete_bundles",
    )
    return inventory_df
