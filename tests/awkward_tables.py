"""Small input tables that cover edge cases. All data is synthetic."""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.sources import tables

FIRST_FRIDAY = date(2020, 6, 5)
WEEKS = 150
LARGE_ID = 2**40 + 7
STORES = [
    (1, "A", 9000),
    (2, " B ", None),
    (3, "", 400),
    (10, None, 700),
    (77, 'N"A,\r\né', 5),
    (78, "NA", 0),
]

_SUPPLIERS = tables.Table("supplier", "s_suppkey bigint, s_name string")
_SHIPMENTS = tables.Table(
    "lineitem", "l_suppkey bigint, l_shipdate date, l_quantity double"
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def week_date(week: int, days: int = 0) -> date:
    """Return the Friday of the given zero-based week, offset by `days`."""
    return FIRST_FRIDAY + timedelta(weeks=int(week), days=days)


def is_holiday(day: date) -> bool:
    """Return whether the date falls in one of the four annual holiday weeks."""
    return day.isocalendar().week in (6, 36, 47, 52)


def timestamp_at(minutes: int) -> datetime:
    """Return a UTC timestamp `minutes` after a fixed base time, for logs and reports."""
    return datetime(2023, 6, 1, tzinfo=UTC) + timedelta(minutes=int(minutes))


def write_table(path: Path, table: tables.Table, rows: Iterable[Sequence[Any]]) -> None:
    """Write rows as one Parquet file with the table's schema."""
    fields = (field.split() for field in table.schema.split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_edge_case_tables(folder: Path, sample_dir: Path) -> None:
    """Write all input tables to `folder`, copying the frozen weights from `sample_dir`."""
    rng = np.random.default_rng(7)
    history = _make_history_rows(rng)
    requests = _make_request_rows()
    rows_by_table = {
        tables.HISTORY: history + history[::9] + history[:1] * 1500,
        tables.REQUESTS: requests + requests[::5],
        tables.TEMPLATE: _make_template_rows(requests),
        tables.COVARIATES: _make_covariate_rows(rng),
        tables.STORES: STORES,
        tables.CSV_LINES: _make_csv_line_rows(),
        tables.FEED: _make_feed_rows(rng, history),
        tables.FORECAST_LOG: _make_forecast_log_rows(rng, history, requests),
        tables.RUN_METRICS: _make_run_metric_rows(rng),
        tables.MODEL_ARTIFACTS: _make_artifact_rows(),
        tables.HOLIDAYS: [
            (date(year, 12, day), "Winter Feast")
            for year in range(2020, 2024)
            for day in (25, 26)
        ],
        _SUPPLIERS: [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "late")],
        _SHIPMENTS: _make_shipment_rows(np.random.default_rng(8)),
    }
    for table, rows in rows_by_table.items():
        write_table(
            folder / f"{table.name}.parquet",
            table,
            (rows[i] for i in rng.permutation(len(rows))),
        )
    shutil.copyfile(
        sample_dir / "frozen_weights.parquet", folder / "frozen_weights.parquet"
    )


def _make_history_rows(rng: np.random.Generator) -> list[tuple]:
    def sample_seasonal_sales(level: float, week: int) -> float:
        holiday_lift = 1.3 if is_holiday(week_date(week)) else 1.0
        return round(
            level
            * holiday_lift
            * (1 + 0.3 * np.sin(week * 2 * np.pi / 52) + rng.normal(0, 0.04)),
            2,
        )

    all_weeks = range(WEEKS)
    series = {
        (1, 1): {
            week_date(week): sample_seasonal_sales(9000, week) for week in all_weeks
        },
        (1, 2): {
            week_date(week): sample_seasonal_sales(2000, week)
            for week in all_weeks
            if week % 11 and not 70 < week < 80
        },
        (1, LARGE_ID): {
            week_date(week): None if week % 7 == 2 else sample_seasonal_sales(700, week)
            for week in all_weeks
        },
        (2, 1): {week_date(week): 0.1 for week in all_weeks},
        (2, 2): {week_date(week): None for week in all_weeks},
        (2, 3): {week_date(week): round(100.1 + 0.1 * week, 2) for week in all_weeks},
        (3, 1): {
            week_date(week): 45.5 if week % 13 == 0 else 0.0 for week in all_weeks
        },
        (3, 2): {
            week_date(week): -sample_seasonal_sales(300, week) for week in all_weeks
        },
        (3, 3): {
            week_date(week, week % 3 - 2): sample_seasonal_sales(5000, week)
            for week in range(120)
        },
        (-4, 0): {week_date(WEEKS - 1): 12.0},
        (LARGE_ID, 1): {
            week_date(week): sample_seasonal_sales(40000, week)
            for week in range(WEEKS - 10)
        },
        (LARGE_ID + 1, 99): {
            week_date(week): sample_seasonal_sales(800, week)
            for week in range(WEEKS - 12, WEEKS)
        },
    }
    for n_weeks in (8, 9, 28, 29, 51, 52, 68, 69, 90, 91):
        series[10, n_weeks] = {
            week_date(week): sample_seasonal_sales(1500, week)
            for week in range(WEEKS - n_weeks, WEEKS)
        }
    return [
        (*key, day, sales, is_holiday(day))
        for key, sales_by_date in series.items()
        for day, sales in sales_by_date.items()
    ]


def _make_request_rows() -> list[tuple]:
    future_dates = [week_date(week) for week in range(WEEKS, WEEKS + 41)]
    past_dates = [
        week_date(0),
        week_date(-3),
        week_date(75),
        week_date(100),
        week_date(101),
        week_date(101, 2),
        week_date(WEEKS - 1),
    ]
    dates_by_series = {
        (1, 1): future_dates,
        (1, 2): past_dates + future_dates[::3],
        (1, LARGE_ID): [
            *future_dates[:5],
            week_date(WEEKS + 2, 3),
            week_date(WEEKS + 53),
        ],
        (3, 3): [week_date(week) for week in range(118, 124)] + future_dates[:12],
        **{
            key: future_dates[:4]
            for key in [
                (2, 1),
                (2, 2),
                (3, 1),
                (3, 2),
                (10, 51),
                (10, 52),
                (LARGE_ID, 1),
                (-4, 0),
            ]
        },
        **{unseen_key: future_dates[:3] for unseen_key in [(55, 1), (1, 55), (55, 55)]},
    }
    return [
        (*key, day, is_holiday(day))
        for key, days in dates_by_series.items()
        for day in days
    ]


def _make_template_rows(requests: list[tuple]) -> list[tuple]:
    # Deliberately malformed ids.
    malformed_ids = [
        "",
        "1_1",
        "01_001_2023-04-21",
        "1_1_2023-02-30",
        "1_1_2023-4-21",
        "1_1_2023-04-21\n",
        " 1_1_2023-04-21",
    ]
    malformed_ids += [
        "1_1_2023-04-21_",
        "１_1_2023-04-21",
        "1" * 19 + "_1_2023-04-21",
        "1_1_0000-01-01",
        'a,"b"',
        "\\N",
    ]
    ids = [f"{store}_{dept}_{day}" for store, dept, day, _ in requests[2:]][
        ::-1
    ] + malformed_ids
    return [
        (row_id, None if i % 9 == 0 else 1e-7 * i, 3 * i + 1)
        for i, row_id in enumerate(ids)
    ]


def _make_covariate_rows(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for store in (1, 2, 3, LARGE_ID):
        for week in range(WEEKS + 39):
            values = [
                None if rng.random() < 0.2 else round(rng.normal(50, 30), 2)
                for _ in range(9)
            ]
            values[7] = None if week > WEEKS + 30 else values[7]
            values[8] = None if store == 2 else values[8]
            if (week + store) % 17:
                rows.append(
                    (
                        store,
                        week_date(week),
                        *values,
                        is_holiday(week_date(week)) != (week % 29 == 0),
                    )
                )
    return rows + rows[::6]


def _make_csv_line_rows() -> list[tuple]:
    # A mix of valid and deliberately malformed lines.
    sales = [
        "1,1,2023-01-06,10.5,FALSE",
        '"1", 2 ,"2023-01-06",NA,True\r',
        "01,1,2023-01-06,-3,true",
        "",
        " \r",
        '""',
    ]
    sales += [
        "Store,Dept,Date,Weekly_Sales,IsHoliday",
        "1,3,2023-02-29,1,false",
        "1,3,2024-02-29,,false",
        "\t",
    ]
    sales += [
        "1,4,2023-01-06,1e3,false",
        "1,4,2023-01-06,1.,false",
        "1,4,2023-01-06,nan,false",
        "1,4,2023-01-06,1,yes",
    ]
    sales += [
        "１,4,2023-01-06,1,false",
        "1,4,2023-01-06,1",
        "1,4,2023-01-06,1,false,",
        "NA,4,2023-01-06,1,false",
    ]
    sales += [
        "9" * 18 + ",4,2023-01-06,NaN,false",
        "9" * 19 + ",4,2023-01-06,1,false",
        "x" * 12_000,
    ]
    sales += [
        "1,5,2023-01-06,1\N{LINE SEPARATOR},false",
        "1,5,2023-01-06,1,falſe",
        "1,5,1500-03-01,1,false",
    ]
    covariates = [
        "1,2023-01-06,1,2,NA,,NaN,-4.5,0,8,9,TRUE",
        "1,2023-01-06,,,,,,,,,,false",
        "1,2",
    ]
    lines_by_file = {
        (1, "train.csv"): ['\N{BYTE ORDER MARK}"Store", Dept,,Date\r', *sales],
        (1, "test.csv"): [
            "Store,Dept,Date,IsHoliday",
            "1,1,2023-06-02,FALSE",
            "1,1,2023-06-02,TRUE",
            "1,1,,TRUE",
        ],
        (1, "features.csv"): ["Store", *covariates],
        (1, "stores.csv"): [
            "Store,Type,Size",
            "1,A,100",
            "2,NA,NA",
            "1,B,5",
            "3,C,1.5",
        ],
        (1, "sampleSubmission.csv"): [""],
        (2, "train.csv"): [None, "1,1,2023-01-06,99,FALSE"],
        (2, "Stores.CSV"): ["Store,Type,Size", "9,A,1"],
        (LARGE_ID, "notes.txt"): ["nothing"],
    }
    rows = [
        (*key, line_no, line)
        for key, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, 1)]


def _make_feed_rows(rng: np.random.Generator, history: list[tuple]) -> list[tuple]:
    keys = [(1, 1), (1, 2), (2, 2), (LARGE_ID, 1), (55, 55), (None, 1), (1, None)]
    weeks = [3, 75, *range(WEEKS - 4, WEEKS + 4)]
    reports = []
    for _ in range(160):
        day = None if rng.random() < 0.03 else week_date(rng.choice(weeks))
        sales = None if rng.random() < 0.15 else round(rng.normal(500, 400), 2)
        key = keys[rng.integers(len(keys))]
        reports.append(
            (*key, day, sales, rng.random() < 0.3, timestamp_at(rng.integers(4)))
        )
    reports += [
        (*row, timestamp_at(0))
        for row in history
        if row[:2] == (1, LARGE_ID) and row[2] >= week_date(WEEKS - 2)
    ]
    reports += [
        (1, 1, week_date(WEEKS + 9), 5.0, False, timestamp_at(0)),
        (1, 1, week_date(WEEKS + 9), None, False, timestamp_at(1)),
    ]
    rows = [(report_id, *report) for report_id, report in enumerate(reports, 1)]
    return rows + rows[::7]


def _make_forecast_log_rows(
    rng: np.random.Generator, history: list[tuple], requests: list[tuple]
) -> list[tuple]:
    keys = sorted(
        {row[:3] for row in history if row[2] > week_date(WEEKS - 25)}
        | {row[:3] for row in requests}
    )
    batches = [
        ("plan", WEEKS - 1, 0),
        ("plan", WEEKS - 20, 0),
        ("Plan", WEEKS - 20, 0.02),
    ]
    batches += [("é/=x ", 60, 0.3), ("", -9, 0)]
    rows = [
        (
            *key,
            name,
            week_date(week),
            None if rng.random() < null_rate else round(rng.normal(900, 900), 1),
        )
        for name, week, null_rate in batches
        for key in keys
        if rng.random() < 0.7
    ]
    return [
        *rows,
        *rows[::8],
        (404, 404, week_date(WEEKS), "silent", week_date(0), None),
    ]


def _make_run_metric_rows(rng: np.random.Generator) -> list[tuple]:
    metric_names = ["fold_1_wmae", "fold_2_wmae", "fold_3_wmae"] * 5 + [
        "fold_1_mae",
        "fold_2_mae",
        "val_wmae",
        "val_wmae",
    ]
    metric_names += [
        "fold_4_wmae",
        "fold_01_wmae",
        "fold_1_wmae\n",
        "fold_１_wmae",
        "fold_1_holiday_wmae",
        "VAL_WMAE",
    ]
    entries = [
        (
            entry_id,
            int(rng.integers(60)),
            None,
            "cross_validation" if rng.random() < 0.9 else "Cross_Validation",
            metric_names[rng.integers(len(metric_names))],
            (
                None
                if rng.random() < 0.08
                else float(rng.choice([10.0, 10.0000001, 20.0, 30.5]))
            ),
            timestamp_at(rng.integers(3)),
        )
        for entry_id in range(700)
    ]
    return entries + entries[::10]


def _make_artifact_rows() -> list[tuple]:
    # The metadata deliberately includes truncated JSON, wrong value types and trailing characters.
    metadata = [
        '{"architecture": "trees", "val_wmae": 12.5}',
        ' {\n "val_wmae": 7, "architecture": "caf\\u00e9"\n}\n',
        '{"architecture": 5, "val_wmae": "12.5"}',
        '{"architecture": null, "val_wmae": true}',
        '{"nested": {"architecture": "x", "val_wmae": 1}, "Architecture": "y", "val_wmae": -1.5e3}',
        '{"architecture": "trees", "val_wmae": 12.5',
        '{"architecture": "trees", "val_wmae": 12.5} x',
        '{"architecture": "trees", "val_wmae": 12.5}]',
        '{"architecture": "trees"},{"val_wmae": 1}',
        '[{"architecture": "trees"}]',
        "{'architecture': 'trees'}",
        "",
        None,
    ]
    aliases = [
        None,
        [],
        ["latest", "latest", "Production"],
        [None],
        ["production", None],
        ["candidate "],
    ]
    unique_name_rows = [
        (f"model {i}", i, None, text, timestamp_at(0))
        for i, text in enumerate(metadata)
    ]
    shared_name_rows = [
        (
            "best",
            i % 40 or None,
            aliases[i % 6],
            metadata[i % 13],
            timestamp_at(i * 7 % 5),
        )
        for i in range(60)
    ]
    return [
        (LARGE_ID - i, *row)
        for i, row in enumerate(unique_name_rows + shared_name_rows)
    ]


def _make_shipment_rows(rng: np.random.Generator) -> list[tuple]:
    """Build line items covering unknown and unnamed suppliers, returns, invalid quantities and a late-starting supplier."""
    quantities = [None, float("nan"), float("inf"), -40.0, *map(float, range(12))]
    rows = [
        (
            int(rng.integers(6)),
            week_date(0, int(rng.integers(1100))),
            quantities[rng.integers(len(quantities))],
        )
        for _ in range(2500)
    ]
    return [
        *rows,
        *rows[:50],
        (None, week_date(3), 1.0),
        (1, None, 1.0),
        (6, week_date(0, 1099), 5.0),
    ]
