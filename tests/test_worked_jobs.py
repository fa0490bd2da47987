"""End-to-end job tests with small inputs and hand-computed expected values."""

from itertools import count
from statistics import median

import pandas as pd
import pytest

from tests.awkward_tables import week_date, write_table
from tests.helpers import get_latest_version_dir, read_logged_metrics, read_csv_parts
from tillcast.operators.series import pack
from tillcast.plans import baselines, deliveries, features, monitoring, windows
from tillcast.sources.tables import (
    COVARIATES,
    CSV_LINES,
    FORECAST_LOG,
    HISTORY,
    REQUESTS,
    STORES,
    TEMPLATE,
)


def write_tables(folder, rows_by_table):
    for table, rows in rows_by_table.items():
        write_table(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def covariates(
    store, week, temperature=None, markdown=None, cpi=None, is_holiday=False
):
    return (
        store,
        week_date(week),
        temperature,
        None,
        markdown,
        None,
        None,
        None,
        None,
        cpi,
        None,
        is_holiday,
    )


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


@pytest.fixture(scope="module")
def short_chain(tmp_path_factory):
    """Input tables where series 1_1 has sales of 10, 20 (holiday week), a gap, then 40, and 10_1 has 100, then null."""
    history = [
        (1, 1, week_date(week), sales, week == 1)
        for week, sales in ((0, 10), (0, 10), (1, 20), (3, 40))
    ]
    history += [(10, 1, week_date(0), 100, False), (10, 1, week_date(1), None, True)]
    log_rows = [
        (1, 1, week_date(week), "a", week_date(0), yhat)
        for week, yhat in ((1, 26), (1, 26), (2, -4), (3, 28))
    ]
    log_rows += [
        (10, 1, week_date(0), "a", week_date(-1), 99),
        (10, 1, week_date(1), "b", week_date(0), 5),
    ]
    log_rows += [
        (1, 1, week_date(3), "b", week_date(0), None),
        (1, 1, week_date(2), "b", week_date(0), 7),
    ]
    log_rows += [
        (1, 1, week_date(4), "b", week_date(3), 44),
        (7, 1, week_date(4, 1), "b", week_date(3), None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("short"),
        {
            HISTORY: history,
            REQUESTS: [(1, 1, week_date(4), False), (7, 1, week_date(4, 1), False)],
            COVARIATES: [
                covariates(1, 0, 50),
                covariates(1, 1, 70),
                covariates(1, 4, 65, markdown=3),
            ],
            STORES: [(1, "B", 500), (10, "b", 900)],
            TEMPLATE: [
                ("1_1_2020-07-03", 0, 1),
                ("01_2_2020-07-03", 0, 2),
                ("1_1_2020-02-30", 0, 3),
            ],
            FORECAST_LOG: log_rows,
        },
    )


@pytest.fixture(scope="module")
def long_chain(tmp_path_factory):
    """Input tables where departments 1 to 4 of store 1 have sales of 0, 1, 2, ... for 91, 60, 52 and 51 weeks."""
    weeks_by_dept = {1: 91, 2: 60, 3: 52, 4: 51}
    return write_tables(
        tmp_path_factory.mktemp("long"),
        {
            HISTORY: [
                (1, dept, week_date(week), week, week == 90)
                for dept in weeks_by_dept
                for week in range(weeks_by_dept[dept])
            ],
            REQUESTS: [
                (1, dept, week_date(week), False)
                for dept in range(1, 6)
                for week in (98, 99)
            ],
            COVARIATES: [
                covariates(1, 52, cpi=1),
                covariates(1, 91, cpi=4),
                covariates(1, 129, 70, 5, 9, True),
            ],
            STORES: [(1, "x", 5)],
        },
    )


def test_error_breakdown_groups_by_four_dimensions(spark, short_chain):
    actual = monitoring.error_breakdown(spark, short_chain).collect()
    # Model a has errors of 6 (holiday week) and 12 in store 1, and 1 in store 10. Model b has no scorable forecast.
    store_1_metrics = (2, (5 * 6 + 12) / 6, 9)
    store_10_metrics = (1, 1, 1)
    assert {
        (row.model_name, row.dimension, row.group_key): (
            row.scored_rows,
            row.wmae,
            row.mae,
        )
        for row in actual
    } == {
        ("a", "store", "1"): store_1_metrics,
        ("a", "store", "10"): store_10_metrics,
        ("a", "store_type", "B"): store_1_metrics,
        ("a", "store_type", "other"): store_10_metrics,
        ("a", "dept", "1"): (3, 43 / 7, 19 / 3),
        ("a", "weeks_ahead", "1"): (2, 31 / 6, 3.5),
        ("a", "weeks_ahead", "3"): (1, 12, 12),
    }


def test_mean_score_weights_series_equally(spark, short_chain):
    columns = (
        "model_name",
        "series_ok",
        "series_failed",
        "series_skipped",
        "mean_series_wmae",
    )
    # Model a scores 7 and 1. Model b has a null forecast for a week of 1_1, and no matching actuals for 10_1 or 7_1.
    actual = rows_of(monitoring.series_score_mean(spark, short_chain), *columns)
    assert actual == [("a", 2, 0, 0, 4), ("b", 0, 1, 2, None)]


def test_forecast_summary_aggregates_each_batch(spark, short_chain):
    summary_df = (
        monitoring.forecast_summary(spark, short_chain)
        .where(f"cutoff = '{week_date(0)}'")
        .drop("cutoff")
    )
    assert rows_of(summary_df) == [
        ("a", 3, 0, 1, week_date(1), week_date(3), -4, 28, 50 / 3, 18),
        ("b", 3, 1, 0, week_date(1), week_date(3), 5, 7, 6, 6),
    ]


def test_appends_forecasts_only_for_keys_missing_from_history(spark, short_chain):
    extended_df = monitoring.append_forecasts(spark, short_chain)
    appended_rows = rows_of(
        extended_df.where("source = 'forecast'"), "model_name", "ds", "weekly_sales"
    )
    assert (
        appended_rows == [("a", week_date(2), 0), ("b", week_date(4), 44)]
        and extended_df.count() == 7
    )


def test_validates_latest_forecasts_per_model_against_template(spark, short_chain):
    checks_df = monitoring.validate_submission(spark, short_chain)
    assert rows_of(checks_df) == [
        ("a", week_date(0), 3, 3, 3, 3, 0, False),
        ("b", week_date(3), 2, 3, 2, 1, 1, False),
    ]


def test_parses_template_ids(spark, short_chain):
    assert rows_of(monitoring.split_submission_ids(spark, short_chain)) == [
        ("01_2_2020-07-03", True, 1, 2, week_date(4), "1_2"),
        ("1_1_2020-02-30", False, None, None, None, None),
        ("1_1_2020-07-03", True, 1, 1, week_date(4), "1_1"),
    ]


def test_lag_audit_detects_gap(spark, short_chain):
    audit_df = features.lag_mismatch_audit(spark, short_chain).where("lag <= 3")
    assert rows_of(audit_df) == [
        (1, 2, 0, 1, 0, 2, None),
        (2, 0, 1, 0, 0, 4, 10),
        (3, 0, 0, 0, 1, 4, None),
    ]


def test_request_features_fall_back_to_training_medians(spark, short_chain):
    known, unseen = (
        features.request_matrix(spark, short_chain).orderBy("store").collect()
    )
    # The training values are 10, 20 and 100 for lag_1, only 10 for lag_2, and 10, 15 and 100 for rolling_mean_4.
    expected = {
        "lag_1": (40, 20),
        "lag_2": (10, 10),
        "lag_3": (20, 0),
        "rolling_mean_4": (70 / 3, 15),
        "store_dept_median": (20, 20),
        "dept_median": (30, 30),
        "temperature": (65, 60),
        "markdown1": (3, 0),
        "markdown1_missing": (0, 1),
        "type_ordinal": (1, -1),
        "day": (3, 4),
    }
    assert {name: (known[name], unseen[name]) for name in expected} == expected


def test_request_readiness_reports_coverage_status(spark, long_chain):
    readiness_df = windows.request_readiness(spark, long_chain)
    assert rows_of(
        readiness_df, "dept", "history_rows", "covered_requests", "status"
    ) == [
        (1, 91, 2, "covered"),
        (2, 60, 1, "partly_covered"),
        (3, 52, 0, "not_covered"),
        (4, 51, 0, "too_short"),
        (5, 0, 0, "unseen"),
    ]


def test_joins_covariates_to_future_weeks(spark, long_chain):
    grid_df = windows.future_covariates(spark, long_chain)
    last_steps_df = grid_df.where("dept = 1 AND step > 37")
    actual = rows_of(
        last_steps_df,
        "step",
        "ds",
        "is_holiday",
        "temperature",
        "markdown1",
        "cpi",
        "store_type",
    )
    # CPI is non-null in four future rows, with values 1, 4, 4 and 9.
    assert actual == [
        (38, week_date(128), None, None, 0, 4, "x"),
        (39, week_date(129), True, 70, 5, 9, "x"),
    ]
    assert grid_df.count() == 3 * 39


def test_holdout_sweep_ranks_baselines_on_increasing_series(spark, long_chain):
    actual = rows_of(
        windows.horizon_holdout_sweep(spark, long_chain),
        "setting_rank",
        "setting",
        "mae",
        "wmae",
    )
    # The holdout values average 71, and the last one (90) falls in a holiday week.
    mae_by_setting = {
        f"mean_{window_size}": 71 - (51 - (window_size - 1) / 2)
        for window_size in (4, 8, 13, 26, 52)
    }
    expected = [
        (name, mae, pytest.approx(mae + 4 * 19 / 43))
        for name, mae in mae_by_setting.items()
    ] + [("seasonal", 52, 52)]
    assert [row[1:] for row in actual] == expected


def test_each_delivery_is_forecast_and_validated_independently(spark, tmp_path):
    def make_bundle(sales, submission_ids):
        return {
            "train.csv": [
                f"1,1,2020-06-05,{sales},false",
                "1,1,2020-06-05,99,false",
                "junk",
            ],
            "test.csv": ["1,1,2021-06-04,false", "1,2,2021-06-04,false"],
            "sampleSubmission.csv": [
                f' "{submission_id}",0' for submission_id in submission_ids
            ]
            + [" \r"],
            "features.csv": [],
            "stores.csv": [],
        }

    first_id = "1_1_2021-06-04"
    second_id = "1_2_2021-06-04"
    bundles = {
        1: make_bundle(5, [second_id, first_id]),
        2: make_bundle(7, [first_id, first_id, "x"]),
        3: make_bundle("NA", [first_id, second_id]),
    }
    bundles[4] = {"sampleSubmission.csv": [first_id]}
    line_ids = count()
    lines = [
        (next(line_ids), bundle_id, file_name, line_no, text)
        for bundle_id, files in bundles.items()
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(["header", *file_lines], 1)
    ]

    result_df = deliveries.delivery_to_submission(
        spark, write_tables(tmp_path, {CSV_LINES: lines}), str(tmp_path)
    )

    assert [tuple(row)[1:] for row in result_df.orderBy("line_id").collect()] == [
        (1, second_id, 5, True),
        (1, first_id, 5, True),
        *[(2, first_id, 7, False)] * 2,
        (2, "x", None, False),
        (3, first_id, None, False),
        (3, second_id, None, False),
    ]
    output_dir = tmp_path / "submissions" / "deliveries"
    (partition_dir,) = get_latest_version_dir(output_dir).glob("bundle_id=*")
    assert read_csv_parts(output_dir, partition_dir.name).to_dict("list") == {
        "Id": [second_id, first_id],
        "Weekly_Sales": [5, 5],
    }
    checks = (
        read_csv_parts(tmp_path / "reports" / "delivery_checks").to_numpy().tolist()
    )
    assert checks == [
        [1, 0, 0, 0, 0, True],
        [2, 1, 1, 1, 0, False],
        [3, 0, 0, 0, 2, False],
    ]
    assert read_csv_parts(
        tmp_path / "reports" / "incomplete_bundles"
    ).bundle_id.tolist() == [4]
    assert (
        len(
            pd.read_parquet(
                get_latest_version_dir(
                    tmp_path / "quarantine" / "deliveries" / "sales_history"
                )
            )
        )
        == 6
    )
    summary = {
        "rows_predicted": 2,
        "prediction_min": 5,
        "prediction_max": 5,
        "prediction_mean": 5,
    }
    assert read_logged_metrics(tmp_path, "deliveries") == {
        f"bundle_1_{name}": value for name, value in summary.items()
    }


def test_joins_covariates_without_imputation(spark, short_chain):
    joined_df = features.join_covariates(spark, short_chain)
    assert rows_of(
        joined_df, "store", "weekly_sales", "is_holiday", "temperature", "store_type"
    ) == [
        (1, 10, False, 50, "B"),
        (1, 20, True, 70, "B"),
        (1, 40, False, None, "B"),
        (10, 100, False, None, "b"),
        (10, None, True, None, "b"),
    ]


def test_fold_datasets_mask_validation_sales(spark, short_chain):
    folds_df = baselines.fold_datasets(spark, short_chain, folds=2, weeks=1).where(
        "store = 1"
    )
    assert sorted(folds_df.select("fold", "ds", "split", "weekly_sales").collect()) == [
        (1, week_date(0), "train", 10),
        (1, week_date(1), "valid", None),
        (2, week_date(0), "train", 10),
        (2, week_date(1), "train", 20),
        (2, week_date(3), "valid", None),
    ]


def test_scores_logged_forecasts_against_actuals(spark, short_chain):
    assert sorted(
        monitoring.metric_report(spark, short_chain).collect(), key=lambda row: row[:2]
    ) == [
        ("a", week_date(-1), 1, 0, 1, 1, None, 1),
        ("a", week_date(0), 2, 0, (5 * 6 + 12) / 6, 9, 6, 7),
        ("b", week_date(0), 1, 1, None, None, None, 0),
    ]


def test_logs_baseline_metrics_once_per_fold(spark, long_chain):
    entries = rows_of(
        baselines.metrics_log_append(spark, long_chain), "metric", "metric_value"
    )
    expected = {
        "fold_1_wmae": 52,
        "fold_1_train_rows": 67 + 60 + 52 + 51,
        "cv_wmae_mean": 52,
        "cv_wmae_std": 0,
    }
    assert (
        expected.items() <= dict(entries).items()
        and len(entries) == len(dict(entries)) == 3 * 6 + 2
    )


def test_each_alias_predicts_from_its_model_version_history(spark, tmp_path):
    history = [(1, 1, week_date(week), week, False) for week in range(13)]
    input_dir = write_tables(
        tmp_path, {HISTORY: history, REQUESTS: [(1, 1, week_date(52 + 10), False)]}
    )
    scored_df = baselines.stored_baseline_scoring(spark, input_dir)
    assert rows_of(scored_df, "alias", "version", "yhat") == [
        ("latest", 1, 10),
        ("production", 0, 2),
    ]


def test_linear_backtest_forecasts_recursively(spark, tmp_path):
    # The model predicts 600 - 100 + 200 - 200 = 500, and then 300 - 100 + 175 - 25 - 200 = 150.
    input_dir = write_tables(
        tmp_path,
        {HISTORY: [(1, 1, week_date(week), 1000, week == 5) for week in range(6)]},
    )
    (fold,) = baselines.recursive_linear_backtest(
        spark, input_dir, folds=1, weeks=2
    ).collect()
    assert fold[5:] == pytest.approx((4, 2, (500 + 5 * 850) / 6, 675, 850))


def test_request_and_store_ingestion_parses_lines_and_flags_invalid_rows(
    spark, tmp_path
):
    files = {
        "test.csv": [
            "header",
            '1, "2",2020-06-05,TRUE\r',
            "1,2,2020-06-05,FALSE",
            "1,2,2020-13-05,FALSE",
        ],
        "stores.csv": ["header", "1,A,NA", "1,B,5", "2,C"],
    }
    lines = [
        (1, file_name, line_no, text)
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    input_dir = write_tables(
        tmp_path, {CSV_LINES: [(line_id, *line) for line_id, line in enumerate(lines)]}
    )

    assert rows_of(deliveries.ingest_requests_csv(spark, input_dir)) == [
        (1, "ok", 1, 2, week_date(0), True),
        (2, "duplicate", 1, 2, week_date(0), False),
        (3, "malformed", None, None, None, None),
    ]
    expected_stores = [
        (5, "ok", 1, "A", None),
        (6, "duplicate", 1, "B", 5),
        (7, "malformed", None, None, None),
    ]
    assert rows_of(deliveries.ingest_stores_csv(spark, input_dir)) == expected_stores
