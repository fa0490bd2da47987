"""Tests for the histogram-based forests used on large panels, with exhaustive split search on small data as reference."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles

from tests.helpers import packed
from tillcast.runtime import checkpoint_and_release
from tillcast.sources.tables import COVARIATES, STORES

NUM_ROWS = 3000


def make_synthetic_data(cardinalities):
    """Return binned features of the given cardinalities, labels based on three of them, and weights from 1 to 1e10."""
    rng = np.random.default_rng(7)
    bins = np.array(
        [rng.integers(cardinality, size=NUM_ROWS) for cardinality in cardinalities],
        np.uint16,
    )
    labels = (
        np.sin(bins[0] / 5) + bins[1] * (bins[-1] > 9) + rng.normal(0, 0.3, NUM_ROWS)
    )
    return (
        bins,
        labels,
        10 ** (10 * bins[0] / cardinalities[0]) * rng.uniform(1, 2, NUM_ROWS),
    )


def best_split_gain(bins, labels, weights, sample_counts, min_samples_leaf):
    """Return the largest reduction in weighted squared error with at least `min_samples_leaf` samples per child."""
    left_masks = [
        column <= threshold for column in bins for threshold in np.unique(column)
    ]
    valid_masks = (
        mask
        for mask in left_masks
        if min(sample_counts[mask].sum(), sample_counts[~mask].sum())
        >= min_samples_leaf
    )
    return max((split_gain(mask, labels, weights) for mask in valid_masks), default=0)


def split_gain(left_mask, labels, weights):
    (left_mean, left_weight), (right_mean, right_weight) = (
        np.average(labels[mask], None, weights[mask], True)
        for mask in (left_mask, ~left_mask)
    )
    return (
        left_weight
        * right_weight
        / (left_weight + right_weight)
        * (left_mean - right_mean) ** 2
    )


def test_checkpoint_and_release_preserves_rows_and_removes_shuffle_files(spark):
    def list_shuffle_files():
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*.data")
        )

    existing_files, df = list_shuffle_files(), spark.range(100, numPartitions=2)
    (shuffled_df := df.repartition(3)).collect()
    (block_manager_dir,) = {
        path.parents[1] for path in list_shuffle_files() - existing_files
    }
    existing_files, checkpointed_df = list_shuffle_files(), checkpoint_and_release(
        df.repartition(4)
    )
    assert not [
        path
        for path in list_shuffle_files() - existing_files
        if block_manager_dir in path.parents
    ]
    assert sorted(checkpointed_df.collect()) == sorted(shuffled_df.collect())
