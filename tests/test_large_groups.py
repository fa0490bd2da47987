"""Tests for quantiles, joins and ranks on data with skewed keys."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.helpers import to_pandas, weighted_median
from tillcast.operators import profiling
from tillcast.operators.joins import (
    BROADCAST_SETTING,
    fits_broadcast,
    hot_keys,
    join_lookup,
)
from tillcast.operators.quantiles import (
    SORT_LIMIT_SETTING,
    column_medians,
    exact_quantiles,
    weighted_medians,
)
from tillcast.runtime import create_small_dataframe
from tillcast.sources.tables import COVARIATES, STORES

QUANTILES = {"least": 0.0, "p25": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1.0}


def make_edge_case_groups():
    rng = np.random.default_rng(1)
    return {
        "normal": rng.normal(0, 1000, 3001),
        "mostly zero": np.where(rng.random(2000) < 0.7, 0.0, rng.normal(0, 5, 2000)),
        "constant": np.full(500, 0.1),
        "two values": np.repeat([-1.0, 3.0], 200),
        "far outliers": np.concatenate(
            [rng.random(900), [1e15, -1e9, 1.7e308, -1.7e308]]
        ),
        "neighbouring doubles": 1 + np.spacing(1.0) * rng.integers(0, 3, 400),
        "single": np.array([7.0]),
        "even": np.array([1.0, 2.0, 3.0, 10.0]),
    }


@pytest.mark.parametrize("sort_limit", [1_000_000, 20])
@pytest.mark.parametrize("layout", ["numbers", "arrays", "frequencies"])
def test_exact_quantiles_match_numpy(spark, configure, layout, sort_limit):
    configure(SORT_LIMIT_SETTING, sort_limit)
    groups = make_edge_case_groups()
    if layout == "arrays":
        rows = [
            (key, [*chunk, None], 1)
            for key, values in groups.items()
            for chunk in np.array_split(values, 7)
        ]
        rows += [("no values", [None], 1), ("no values", None, 1)]
    elif layout == "frequencies":
        rows = [
            (key, *pair)
            for key, values in groups.items()
            for pair in zip(*np.unique(values, return_counts=True))
        ]
        rows += [("no values", None, 5), ("single", 99.0, 0)]
    else:
        rows = [
            (key, value, 1) for key, values in groups.items() for value in values
        ] + [("no values", None, 1)]
    schema = f"key string, value {'array<double>' if layout == 'arrays' else 'double'}, times bigint"
    frequency_col = "times" if layout == "frequencies" else None

    actual = exact_quantiles(
        create_small_dataframe(spark, rows, schema),
        ["key"],
        "value",
        QUANTILES,
        frequency_col,
    ).collect()

    assert sorted(row.key for row in actual) == sorted(groups)
    for row in actual:
        assert row.value_count == len(groups[row.key])
        expected = np.quantile(groups[row.key], list(QUANTILES.values()))
        np.testing.assert_allclose(
            [row[name] for name in QUANTILES], expected, rtol=1e-13, err_msg=row.key
        )


@pytest.mark.parametrize(("sort_limit", "gathered"), [(100, True), (99, False)])
def test_known_group_size_uses_collect_list_only_within_sort_limit(
    spark, configure, plan_of, sort_limit, gathered
):
    configure(SORT_LIMIT_SETTING, sort_limit)
    medians_df = exact_quantiles(
        spark.range(100).withColumn("key", lit(1)), ["key"], "id", most_values=100
    )
    assert ("collect_list" in plan_of(medians_df)) == gathered
    assert medians_df.first().median == 49.5


def test_column_medians_omits_all_null_and_empty_columns(spark):
    df = create_small_dataframe(
        spark, [(1, None), (2, None), (3, None), (10, None)], "a bigint, b double"
    )
    assert column_medians(df, ["a", "b"]) == {"a": 2.5}
    assert column_medians(df.limit(0), ["a", "b"]) == {}


@pytest.fixture
def skewed_rows(spark):
    """Return a skewed DataFrame in which half of the rows are identical rows for store 1."""
    return spark.range(0, 24_000, 1, 48).select(
        when(col("id") % 2 == 0, 1).otherwise(col("id")).alias("store")
    )


def test_only_hot_keys_are_salted(skewed_rows):
    assert [tuple(row) for row in hot_keys(skewed_rows, ["store"]).collect()] == [
        (1, 9)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_salts_hot_key_when_lookup_exceeds_broadcast_limit(
    spark, configure, skewed_rows, how
):
    configure(BROADCAST_SETTING, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lookup_df = spark.range(3000).select(
        col("id").alias("store"), (col("id") * 2).alias("size")
    )

    joined_df = join_lookup(skewed_rows, lookup_df, ["store"], how)

    joined_pdf = to_pandas(joined_df.withColumn("task", spark_partition_id()), "store")
    pd.testing.assert_frame_equal(
        joined_pdf.drop(columns="task"),
        to_pandas(skewed_rows.join(lookup_df, "store", how), "store"),
    )
    assert (
        joined_pdf[joined_pdf.store == 1].task.value_counts(normalize=True).max() < 0.5
    )


@pytest.mark.parametrize("sort_limit", [10**6, 2])
def test_weighted_medians_match_sort_based_reference(spark, configure, sort_limit):
    configure(SORT_LIMIT_SETTING, sort_limit)
    rng = np.random.default_rng(6)
    group_values = [
        rng.normal(0, 1, 500),
        7 + 1e-13 * np.arange(300),
        rng.integers(3, size=90),
        np.array([-1e300, 5]),
    ]
    groups = [(values, rng.lognormal(0, 2, len(values))) for values in group_values] + [
        (np.arange(6.0), np.full(6, 0.1))
    ]
    rows = [
        (group_id, *map(float, pair))
        for group_id, group in enumerate(groups)
        for pair in zip(*group, strict=True)
    ]

    actual = weighted_medians(
        create_small_dataframe(spark, rows, "leaf int, miss double, load double"),
        "leaf",
        "miss",
        "load",
    )

    assert (
        actual
        == {group_id: weighted_median(*group) for group_id, group in enumerate(groups)}
        and actual[4] == 2
    )


@pytest.mark.parametrize(
    "content",
    ["repeat('x', 800)", "sequence(1, 100)", "struct(array(repeat('x', 800)))"],
)
def test_broadcast_limit_accounts_for_row_width(spark, configure, content):
    configure(BROADCAST_SETTING, 200)
    assert [
        fits_broadcast(spark.range(num_rows).selectExpr(f"{content} AS wide"))
        for num_rows in (0, 1, 2)
    ] == [1, 1, 0]


@pytest.mark.parametrize("frequency", [None, "times"])
def test_bracketed_column_medians_match_numpy(spark, frequency):
    groups = [
        *make_edge_case_groups().values(),
        np.array([-5.0, -4.99, -4.98, np.nan]),
        np.array([1, np.inf, np.inf]),
    ]
    columns = [f"column_{i}" for i in range(len(groups))]
    counts = np.arange(3001) % 3 + 1
    rows = [
        (
            *(values[i] if i < len(values) else None for values in groups),
            None,
            counts[i],
        )
        for i in range(len(counts))
    ]
    df = create_small_dataframe(
        spark,
        rows,
        ", ".join(f"{name} double" for name in [*columns, "empty"]) + ", times bigint",
    )

    actual = column_medians(df, [*columns, "empty"], frequency, most_values=10**9)

    expanded_groups = (
        np.repeat(values, counts[: len(values)] if frequency else 1)
        for values in groups
    )
    assert actual == {
        name: np.median(np.where(np.isnan(values), np.inf, values))
        for name, values in zip(columns, expanded_groups)
    }


def test_integrity_report_partition_count_scales_with_key_count(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(profiling, "MIN_TASK_KEYS", 100)
    monkeypatch.setattr(profiling, "MAX_TASK_KEYS", 100)
    week_expr = "date_add(DATE '2021-01-01', 7 * int(least(id, 999))) AS ds"
    df = spark.range(0, 1700, 1, 3).selectExpr(
        "1L AS store", "1L AS dept", week_expr, "false AS is_holiday"
    )

    report_df = profiling.integrity_report(
        df,
        *(
            create_small_dataframe(spark, [], table.schema)
            for table in (COVARIATES, STORES)
        ),
    )

    assert ", 17), REPARTITION_BY_NUM" in plan_of(report_df)
    assert report_df.first()[:4] == (1700, 1000, 1, 1)
