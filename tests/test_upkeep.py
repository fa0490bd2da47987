"""Test that stored tables and streams reach the same state regardless of batching, batch order or interruptions."""

import re
import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.awkward_tables import week_date, timestamp_at, write_table
from tests.helpers import SERIES_KEY, history_rows, read_table, to_pandas
from tillcast.operators.lags import with_lag_features
from tillcast.runtime import create_small_dataframe
from tillcast.sources import files, stored_table
from tillcast.sources.stored_table import BY_KEY_RANGE, StoredTable
from tillcast.sources.tables import FEED, FORECAST_LOG, HISTORY, REQUESTS
from tillcast.streaming import reports, requests


class IncrementalInput:
    """A copy of an input directory in which one table arrives incrementally as part files."""

    def __init__(self, source_dir, folder, table, num_parts):
        self.folder = str(folder)
        self.target = folder / f"{table.name}.parquet"
        shutil.copytree(
            source_dir, folder, ignore=shutil.ignore_patterns(self.target.name)
        )
        self.target.mkdir()
        source_table = pq.read_table(Path(source_dir) / self.target.name)
        self.waiting = [
            source_table.take(indices)
            for indices in np.array_split(np.arange(len(source_table)), num_parts)
        ]

    def deliver(self, num_parts):
        for _ in range(num_parts):
            pq.write_table(
                self.waiting.pop(), self.target / f"part-{len(self.waiting)}.parquet"
            )


def fail_before_commit(monkeypatch, table_name):
    """Simulate a job crash after new rows are written to the named table but before they are committed."""
    original_publish = files.publish_json

    def publish_or_fail(spark, path, content):
        if f"/{table_name}/commits/" in path:
            files.write_json(spark, f"{path}.draft", "cut o")
            raise OSError("stopped")
        original_publish(spark, path, content)

    monkeypatch.setattr(files, "publish_json", publish_or_fail)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def rows_written_since(previous_mtimes, folder):
    """Count the rows in new Parquet files, asserting that no existing Parquet file was modified."""
    current_mtimes = get_file_mtimes(folder)
    assert all(
        current_mtimes[path] == mtime
        for path, mtime in previous_mtimes.items()
        if path.suffix == ".parquet"
    )
    return sum(
        pq.read_metadata(path).num_rows
        for path in current_mtimes.keys() - previous_mtimes.keys()
        if path.suffix == ".parquet"
    )


@pytest.fixture
def upserts(monkeypatch):
    """Record the latest DataFrame passed to `upsert`, keyed by table name."""
    latest_upserts = {}
    original_upsert = StoredTable.upsert

    def record_upsert(table, df):
        latest_upserts[Path(table.path).name] = df
        original_upsert(table, df)

    monkeypatch.setattr(StoredTable, "upsert", record_upsert)
    return latest_upserts


def test_weekly_score_is_removed_when_all_actuals_are_retracted(spark, tmp_path):
    write_table(
        tmp_path / "forecast_log.parquet",
        FORECAST_LOG,
        [(1, 1, week_date(1), "plan", week_date(0), 7.0)],
    )
    scores = []
    for report_id, sales in enumerate([10.0, None]):
        report = (report_id, 1, 1, week_date(1), sales, False, timestamp_at(report_id))
        write_table(
            tmp_path / "sales_feed.parquet" / f"{report_id}.parquet", FEED, [report]
        )
        result_df = reports.stream_forecast_accuracy(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        scores.append([row.mae for row in result_df.collect()])
    assert scores == [[3.0], []]


@pytest.fixture
def short_history(tmp_path):
    write_table(
        tmp_path / "sales_history.parquet",
        HISTORY,
        history_rows({(1, 1): [1, 2, 3, 4], (1, 2): [5, None, 7]}),
    )
    return tmp_path


def write_sales_report(folder, report_id, week, sales, issued):
    row = (report_id, 1, 1, week_date(week), sales, False, timestamp_at(issued))
    write_table(folder / "sales_feed.parquet" / f"{report_id}.parquet", FEED, [row])


@pytest.mark.parametrize(
    ("job", "rows_written"),
    [
        (reports.stream_weekly_mean, 2),
        (reports.stream_tail_stats, 1),
    ],
)
def test_new_report_writes_one_row_per_table_and_rerun_writes_none(
    spark, short_history, job, rows_written
):
    output_dir = short_history / "out"
    for week in range(2, 6):
        write_sales_report(short_history, week, week=week, sales=9.0, issued=1)
    job(spark, str(short_history), str(output_dir))

    previous_mtimes = get_file_mtimes(output_dir)
    write_sales_report(short_history, 9, week=5, sales=1.0, issued=2)
    for _ in range(2):
        job(spark, str(short_history), str(output_dir))
        assert rows_written_since(previous_mtimes, output_dir) == rows_written


def test_report_batch_prunes_forecast_and_actual_partitions_by_date(
    spark, tmp_path, upserts
):
    log_rows = [
        (1, 1, week_date(week), "plan", week_date(0), 7.0) for week in (1, 2, 3)
    ]
    write_table(
        tmp_path / "forecast_log.parquet" / "first.parquet", FORECAST_LOG, log_rows
    )
    for week in (1, 3):
        write_sales_report(tmp_path, week, week=week, sales=10.0, issued=1)
        reports.stream_forecast_accuracy(spark, str(tmp_path), str(tmp_path / "out"))
    epoch_day = (week_date(3) - date(1970, 1, 1)).days
    assert [Path(file).parent.name for file in upserts["scores"].inputFiles()] == [
        f"part={epoch_day}"
    ] * 2

    late_rows = [(1, 1, week_date(1), "late", week_date(0), 9)]
    write_table(
        tmp_path / "forecast_log.parquet" / "late.parquet", FORECAST_LOG, late_rows
    )
    scores_df = reports.stream_forecast_accuracy(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert sorted((row.model_name, row.mae) for row in scores_df.collect()) == [
        ("late", 1),
        ("plan", 3),
        ("plan", 3),
    ]


def test_request_batch_filters_history_before_shuffle(
    spark, short_history, upserts, plan_of
):
    write_table(
        short_history / "forecast_requests.parquet",
        REQUESTS,
        [(1, 2, week_date(9), False)],
    )
    assert requests.stream_request_scoring(spark, str(short_history)).first().yhat == 6

    plan = plan_of(upserts["forecasts"])
    below_last_shuffle = plan[: plan.index("/history0/")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("BroadcastHashJoin .* LeftSemi", below_last_shuffle)


def test_compaction_keeps_latest_rows_without_rewriting_base_segment(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return StoredTable(
            spark, f"{tmp_path}/table", "id bigint, value int", ["id"], "id / 50"
        )

    def make_df(num_rows, value):
        return spark.range(0, num_rows, 1, 1).withColumn("value", lit(value))

    monkeypatch.setattr(stored_table, "MAX_SEGMENTS", 3)
    open_table().seed(make_df(100, 0))
    previous_mtimes = get_file_mtimes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_before_commit(patch, "table")
        open_table().upsert(make_df(5, -1))
    for num_rows in (4, 3, 2, 1):
        open_table().upsert(make_df(num_rows, num_rows))
    open_table().seed(make_df(3, 0))

    assert [row.value for row in open_table().read().orderBy("id").collect()] == [
        1,
        2,
        3,
        4,
    ] + [0] * 96
    assert rows_written_since(previous_mtimes, tmp_path) == 5 + 10 + 4
    result_df = open_table().lookup(make_df(2, 9))
    assert sorted(result_df.collect()) == [(0, 1), (1, 2)]
    assert [Path(file).parent.name for file in result_df.inputFiles()] == ["part=0"] * 3


def test_small_lookup_pushes_store_filter_down_to_sorted_files(
    spark, tmp_path, monkeypatch, plan_of
):
    table = StoredTable(
        spark,
        f"{tmp_path}/table",
        "store bigint, dept bigint",
        ["store", "dept"],
        "dept % 2",
    )
    table.seed(
        spark.range(0, 400, 1, 3).selectExpr(
            "id * 37 % 100 AS store", "id DIV 100 AS dept"
        )
    )
    for path in tmp_path.rglob("*.parquet"):
        assert pd.read_parquet(path).store.is_monotonic_increasing

    keys_df = create_small_dataframe(
        spark, [(7,), (7,), (93,), (None,), (500,)], "store bigint"
    )
    expected = [(store, dept) for store in (7, 93) for dept in range(4)]
    result_df = table.lookup(keys_df, ["store"])
    assert re.search(r"PushedFilters: \[.*In\(store", plan_of(result_df))
    assert sorted(result_df.collect()) == expected
    assert table.lookup(keys_df.limit(0), ["store"]).collect() == []

    monkeypatch.setattr(stored_table, "MAX_PUSHED_VALUES", 1)
    assert sorted(table.lookup(keys_df, ["store"]).collect()) == expected


def test_large_lookup_prunes_files_by_key_range(spark, tmp_path, monkeypatch):
    def open_table():
        return StoredTable(
            spark,
            f"{tmp_path}/table",
            "store bigint, dept bigint, value int",
            SERIES_KEY,
            BY_KEY_RANGE,
        )

    monkeypatch.setattr(stored_table, "ROWS_PER_RANGE", 300)
    # Skew the data so that store 0 has a third of the rows.
    skewed_df = spark.range(-3000, 6000).selectExpr(
        "greatest(id DIV 2, 0) AS store", "id AS dept", "0 AS value"
    )
    open_table().seed(skewed_df)
    open_table().upsert(skewed_df.where("store = 2900").withColumn("value", lit(1)))
    keys_df = skewed_df.where("store BETWEEN 1000 AND 1149 OR store >= 2850")

    result_df = open_table().lookup(keys_df)

    assert (
        keys_df.select("store").distinct().count()
        == 300
        > stored_table.MAX_PUSHED_VALUES
    )
    assert sorted(result_df.collect()) == [
        (store, dept, store == 2900) for store, dept, _ in sorted(keys_df.collect())
    ]
    assert (
        len(result_df.inputFiles()) <= 6 and len(open_table().read().inputFiles()) == 31
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 600
    )
