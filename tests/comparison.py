"""Helpers for comparing a job's output with its DuckDB reference query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats use `tolerance` as both `atol` and `rtol`."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not _is_float_or_list_type(field.type)
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in (*exact_columns, *float_columns)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"{name}: the nulls differ"
        if name in exact_columns:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.diff(expected_col)[:300]}"
        else:
            values = [
                column.drop_null().to_numpy() for column in (actual_col, expected_col)
            ]
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, equal_nan=False, err_msg=name
            )


def _is_float_or_list_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)
