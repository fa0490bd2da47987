"""Tests for exact top-k vector search."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpora import add_conflicting_columns
from tillcast.llm.search import quantise, top_k_search
from tillcast.runtime import create_small_dataframe


def search(spark, rows, k, **block_sizes):
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    vectors_df = add_conflicting_columns(
        embeddings_df.withColumn("vector", quantise("embedding", 64))
    )
    return sorted(
        map(
            tuple,
            top_k_search(
                vectors_df.filter(col("vec_id") % 5 == 0), vectors_df, k, **block_sizes
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    ("dimensions", "density", "size"),
    [(6, 1, 0.03), (300, 0.03, 1e4)],
    ids=["ties", "sparse"],
)
def test_tiled_search_matches_brute_force(spark, dimensions, density, size):
    rng = np.random.default_rng(1)
    matrix = rng.normal(0, size, (150, dimensions)) * (
        rng.random((150, dimensions)) < density
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -20))
    vectors |= {
        200: None,
        205: [1.0, None],
        210: [float("nan")],
        215: [float("-inf")],
        220: [],
        225: [-0.001, 2.0],
    }

    actual = search(
        spark,
        [*vectors.items(), (0, vectors[0]), (None, [9.0])],
        7,
        query_block=16,
        candidate_block=60,
    )

    valid_vectors = brute_force.quantise_vectors(vectors, 64)
    assert actual == brute_force.top_k(
        [vec_id for vec_id in valid_vectors if vec_id % 5 == 0], valid_vectors, 7
    )


def test_search_shuffles_only_queries_without_replication(spark, plan_of):
    vectors_df = spark.range(100).selectExpr("id AS vec_id", "array(id, 1) AS vector")
    result_df = top_k_search(
        vectors_df.filter("vec_id < 50"),
        vectors_df,
        2,
        query_block=5,
        candidate_block=10,
    )
    plan = plan_of(result_df)
    assert (plan.count("Exchange"), plan.count("Scan"), plan.count("Generate")) == (
        1,
        1,
        0,
    )
    assert spark.read.parquet(*result_df.inputFiles()).count() == 50


def test_returns_all_candidates_when_fewer_than_k_and_clamps_overflowing_scores(spark):
    actual = search(spark, [(0, [1e15]), (1, [1e15]), (2, [-1 / 64])], 20)
    assert actual == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -64 * 10**15)]


@pytest.mark.parametrize("rows", [[], [(5, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_neighbours(spark, rows):
    assert search(spark, rows, 3) == []
