"""Tests for CSV I/O: delivery bundles, exports, ingestion and forecast files."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.awkward_tables import week_date, write_table
from tests.helpers import (
    ROW_KEY,
    get_latest_version_dir,
    history_rows,
    read_csv_parts,
    read_table,
    to_pandas,
)
from tillcast.plans import baselines, deliveries, monitoring
from tillcast.sources import csv_files
from tillcast.sources.deliveries import InvalidDeliveryError
from tillcast.sources.tables import (
    BUNDLE,
    COVARIATES,
    HISTORY,
    REQUESTS,
    STORES,
    TEMPLATE,
    Inputs,
)


def test_bundle_round_trip_preserves_schema_and_rows(spark, awkward_dir, tmp_path):
    deliveries.csv_bundle_round_trip(spark, awkward_dir, str(tmp_path))
    loaded_dfs = csv_files.read_bundle(
        spark,
        f"{tmp_path}/bundle",
        {name: table.schema for name, table in BUNDLE.items()},
    )
    for name, table in BUNDLE.items():
        original_df = Inputs(spark, awkward_dir).read(table)
        assert loaded_dfs[name].schema == original_df.schema
        assert Counter(loaded_dfs[name].collect()) == Counter(
            original_df.collect()
        ), name


@pytest.mark.parametrize(
    "text",
    [
        "store,store_type,store_size\n1,A,large\n",
        "store,store_size,store_type\n1,5,7\n",
    ],
)
def test_read_bundle_fails_on_invalid_value_or_header(spark, tmp_path, text):
    (tmp_path / "stores").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_bundle(spark, str(tmp_path), {"stores": STORES.schema})[
            "stores"
        ].collect()


def test_job_results_match_for_csv_and_parquet_inputs(
    spark, sample_dir, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 5000)
    for table in BUNDLE.values():
        pdf = pd.read_parquet(f"{sample_dir}/{table.name}.parquet")
        pdf = (
            pdf.sort_values("line_no").drop(columns="line_no")
            if table is TEMPLATE
            else pdf
        )
        pdf.to_csv(
            tmp_path / table.csv_file,
            header=table.csv_header.split(","),
            index=False,
            na_rep="NA",
        )

    from_csv, from_parquet = (
        to_pandas(
            baselines.seasonal_naive_submission(spark, input_dir), "line_no"
        ).drop(columns="line_no")
        for input_dir in (str(tmp_path), sample_dir)
    )
    pd.testing.assert_frame_equal(from_csv, from_parquet)


def test_missing_value_markers_are_parsed_as_null(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}" + COVARIATES.csv_header,
        '1,"2023-01-06",NA,NaN,,1,2,3,4,5,6.5,TRUE',
    ]
    (tmp_path / "features.csv").write_text("\r\n".join(lines), encoding="utf-8")
    row = Inputs(spark, str(tmp_path)).read(COVARIATES).first()
    assert row[2:] == (None, None, None, 1, 2, 3, 4, 5, 6.5, True)


def test_ingestion_stores_each_line_exactly_once_across_reruns(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        statuses = to_pandas(
            deliveries.ingest_sales_csv(spark, sample_dir, str(tmp_path)), *ROW_KEY
        )

    accepted = (
        statuses[statuses.status == "ok"]
        .drop(columns=["line_id", "status"])
        .reset_index(drop=True)
    )
    ingested = to_pandas(Inputs(spark, f"{tmp_path}/ingested").read(HISTORY), *ROW_KEY)
    pd.testing.assert_frame_equal(ingested, accepted, check_dtype=False)

    raw_lines = read_table(sample_dir, "csv_lines").set_index("line_id").line_text
    quarantined = pd.read_parquet(
        get_latest_version_dir(tmp_path / "quarantine" / "sales_history")
    )
    assert sorted(quarantined.line_id) == sorted(
        statuses[statuses.status != "ok"].line_id
    )
    assert quarantined.line_text.tolist() == raw_lines[quarantined.line_id].tolist()


def test_strict_ingestion_fails_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(
        InvalidDeliveryError, match="1 duplicate line.*1 malformed line"
    ):
        deliveries.ingest_features_csv(spark, awkward_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_each_incomplete_delivery_is_reported_once(spark, awkward_dir, tmp_path):
    deliveries.raw_bundle_inventory(spark, awkward_dir, str(tmp_path))
    report = read_csv_parts(tmp_path / "reports" / "incomplete_bundles").sort_values(
        "bundle_id"
    )
    common_missing_files = "features.csv, sampleSubmission.csv, stores.csv, test.csv"
    assert report.missing_files.tolist() == [
        common_missing_files,
        f"{common_missing_files}, train.csv",
    ]


def test_ordered_csv_preserves_order_across_part_files(spark, tmp_path):
    shuffled_df = spark.range(1000).orderBy(F.hash("id"))
    csv_files.write_ordered_csv(
        shuffled_df, str(tmp_path / "out"), ["id"], rows_per_file=300
    )
    assert len(list(get_latest_version_dir(tmp_path / "out").glob("*.csv"))) == 4
    assert read_csv_parts(tmp_path / "out").id.tolist() == list(range(1000))


def test_writes_are_atomic_and_preserve_existing_files(spark, tmp_path):
    output_dir = str(tmp_path)
    failing_df = spark.range(1).select(raise_error("stopped").cast("long").alias("id"))
    (tmp_path / "notes.txt").write_text("someone else's file")

    def read_ids():
        return sorted(
            row.id for row in csv_files.read_csv(spark, output_dir, "id long").collect()
        )

    def assert_write_fails():
        with pytest.raises(Exception, match="stopped"):
            csv_files.write_csv(failing_df, output_dir)

    assert_write_fails()
    with pytest.raises(FileNotFoundError, match="has finished"):
        read_ids()
    csv_files.write_csv(spark.range(3), output_dir)
    existing_files = set(tmp_path.rglob("*.csv"))
    assert_write_fails()
    assert read_ids() == [0, 1, 2]
    csv_files.write_csv(spark.range(5, 7), output_dir)
    assert read_ids() == [5, 6]
    assert (
        existing_files < set(tmp_path.rglob("*.csv"))
        and (tmp_path / "notes.txt").exists()
    )


def test_submission_follows_template_and_is_replaced_on_rerun(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        result = to_pandas(
            baselines.seasonal_naive_submission(spark, sample_dir, str(tmp_path)),
            "line_no",
        )
    submission = read_csv_parts(tmp_path / "submissions" / "seasonal-naive")
    assert list(submission.columns) == ["Id", "Weekly_Sales"]
    assert (
        submission.Id.tolist()
        == read_table(sample_dir, "submission_template")
        .sort_values("line_no")
        .id.tolist()
    )
    assert submission.Weekly_Sales.tolist() == pytest.approx(
        result.weekly_sales.tolist()
    )


def test_submission_ids_are_derived_from_requests_without_template(spark, tmp_path):
    write_table(
        tmp_path / "sales_history.parquet",
        HISTORY,
        history_rows({(2, 1): [5], (10, 1): [7]}),
    )
    requests = [(store, 1, week_date(52), False) for store in (10, 2, 2)]
    write_table(tmp_path / "forecast_requests.parquet", REQUESTS, requests)
    baselines.seasonal_naive_submission(spark, str(tmp_path), str(tmp_path / "out"))
    submission = read_csv_parts(tmp_path / "out" / "submissions" / "seasonal-naive")
    assert submission.values.tolist() == [["2_1_2021-06-04", 5], ["10_1_2021-06-04", 7]]


def test_aligned_forecasts_are_written_in_template_order_per_model(
    spark, sample_dir, tmp_path
):
    aligned = to_pandas(
        monitoring.align_forecast(spark, sample_dir, str(tmp_path)), "line_no"
    )
    for model_name, forecasts in aligned.groupby("model_name"):
        assert (
            read_csv_parts(
                tmp_path / "aligned", f"model_name={model_name}"
            ).line_no.tolist()
            == forecasts.line_no.tolist()
        )
