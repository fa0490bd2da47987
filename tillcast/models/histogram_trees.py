"""Histogram-based regression trees for datasets too large for MLlib to cache, grown with one Spark job per level.

Splits are chosen by weighted variance reduction, as in MLlib. Tasks build a histogram only for the smaller child of
each split; its sibling's is obtained by subtraction from the parent's (Ke et al. 2017).

Trees grown together often make the same splits. The histogram of a shared node is computed once, and each tree then
subtracts its few out-of-bag examples. Sets of examples are stored as packed bitmasks, eight examples per byte.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from tillcast.models.binned import Binned
from tillcast.models.examples import Block, Examples

CACHE_LIMIT_SETTING = "spark.tillcast.maxCachedExamples"
DEFAULT_CACHE_LIMIT = 1_000_000
# The histograms of a level must fit in one task's memory, which rules out very deep trees.
MAX_HISTOGRAM_BINS = 5_000_000
_NO_SPLIT = np.iinfo(np.int32).max
# Node histograms are built in batches small enough to fit in the CPU cache.
_EXAMPLES_PER_BATCH = 32_768
_TALLIES_PER_BATCH = 64
_SPLIT_CACHE_SIZE = 256
# A joint histogram over two features is only worthwhile when there are several examples per joint bin.
_MIN_PAIRED_EXAMPLES, _MAX_JOINT_BINS = 6000, 1024

# Offset to the right child (0 for a leaf), feature index, threshold, and leaf value.
Node = tuple[int, int, float, float]


class _HistogramUpdate(NamedTuple):
    """Rows whose histogram is multiplied by `sign` and added to `slot` for each of `trees`."""

    trees: list[int]
    slot: int
    sign: int
    rows: np.ndarray


class _BinnedColumn(NamedTuple):
    """An encoded column for a `span` of bins. Its `codes` are below `size`; for a bundle, `spread` maps them to bins.

    For a feature pair, the codes index the flattened `grid` of their joint bins.
    """

    codes: np.ndarray
    size: int
    span: slice
    spread: np.ndarray | None = None
    grid: tuple[int, int] | None = None

    def by_bin(self, code_sums: np.ndarray) -> np.ndarray:
        """Convert per-code sums to per-bin sums for this column's span."""
        if self.grid:
            cells = code_sums.reshape(*code_sums.shape[:-1], *self.grid)
            return np.concatenate([cells.sum(axis=-1), cells.sum(axis=-2)], axis=-1)
        return code_sums if self.spread is None else code_sums @ self.spread


@dataclass(frozen=True)
class Trees:
    """Tree splits stored by level: each node's split feature and the highest bin that goes left.

    Node n has children 2n and 2n + 1. An unsplit node sends all rows left, so all leaves are on the same level.
    """

    count: int
    levels: tuple[tuple[np.ndarray, np.ndarray], ...] = ()

    @property
    def width(self) -> int:
        """The number of node positions at the leaf level."""
        return 1 << len(self.levels)

    def reached(
        self, bins: np.ndarray
    ) -> Iterator[tuple[int, int, list[int], np.ndarray]]:
        """Yield each node's level and index, the trees that reach it by the same splits, and its row bitmask."""
        get_split_mask = lru_cache(_SPLIT_CACHE_SIZE)(
            lambda feature, split_bin: np.packbits(bins[feature] > split_bin)
        )
        stack = [
            (0, 0, list(range(self.count)), np.packbits(np.ones(bins.shape[1], bool)))
        ]
        while stack:
            level, node, trees, node_mask = stack.pop()
            yield level, node, trees, node_mask
            if level == len(self.levels):
                continue
            (features, split_bins), trees_by_split = self.levels[level], defaultdict(
                list
            )
            for tree in trees:
                if (split_bin := split_bins.item(tree, node)) != _NO_SPLIT:
                    trees_by_split[features.item(tree, node), split_bin].append(tree)
            for split, tree_group in trees_by_split.items():
                right = node_mask & get_split_mask(*split)
                stack += [
                    (level + 1, 2 * node, tree_group, node_mask ^ right),
                    (level + 1, 2 * node + 1, tree_group, right),
                ]

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every example, one array per tree."""
        row_count = bins.shape[1]
        right_masks = np.zeros(
            (self.count, len(self.levels), (row_count + 7) // 8), np.uint8
        )
        for level, node, trees, node_mask in self.reached(bins):
            for tree in trees if node % 2 else ():
                right_masks[tree, level - 1] |= node_mask
        for tree_masks in right_masks:
            leaves = np.zeros(row_count, np.min_scalar_type(self.width - 1))
            for level_mask in tree_masks:
                leaves += leaves + np.unpackbits(level_mask, count=row_count)
            yield leaves.astype(np.intp)

    def nodes(
        self, thresholds: Sequence[np.ndarray], leaf_values: np.ndarray
    ) -> list[list[Node]]:
        """Return each tree's nodes in preorder, with predictions taken from `leaf_values`."""

        def build_subtree(tree: int, level: int, node: int) -> list[Node]:
            if (
                level == len(self.levels)
                or (split_bin := self.levels[level][1][tree, node]) == _NO_SPLIT
            ):
                return [
                    (
                        0,
                        0,
                        0.0,
                        float(leaf_values[tree, node << (len(self.levels) - level)]),
                    )
                ]
            feature = int(self.levels[level][0][tree, node])
            left = build_subtree(tree, level + 1, 2 * node)
            split = len(left) + 1, feature, float(thresholds[feature][split_bin]), 0.0
            return [split, *left, *build_subtree(tree, level + 1, 2 * node + 1)]

        return [build_subtree(tree, 0, 0) for tree in range(self.count)]


def can_grow(
    estimator: DecisionTreeRegressor | GBTRegressor,
    feature_count: int,
    tree_count: int = 1,
) -> bool:
    """Return whether `tree_count` trees of the estimator's depth can be grown together within `MAX_HISTOGRAM_BINS`."""
    node_count = tree_count * 2 ** (estimator.getMaxDepth() - 1)
    return node_count * feature_count * estimator.getMaxBins() <= MAX_HISTOGRAM_BINS


def subset_size(
    estimator: GBTRegressor | RandomForestRegressor, feature_count: int
) -> int:
    """Return the number of candidate features per node under the estimator's feature subset strategy."""
    strategy = estimator.getFeatureSubsetStrategy().lower()
    sizes = {
        "all": feature_count,
        "auto": feature_count / 3,
        "onethird": feature_count / 3,
        "sqrt": feature_count**0.5,
        "log2": math.log2(feature_count),
    }
    if strategy in sizes:
        return max(1, math.ceil(sizes[strategy]))
    return (
        int(strategy)
        if strategy.isdigit()
        else math.ceil(float(strategy) * feature_count)
    )


def fit_tree(
    estimator: DecisionTreeRegressor, examples: Examples, row_count: int
) -> dict[str, Any]:
    """Fit and serialise one tree using the estimator's settings. Each leaf predicts the weighted mean of its labels."""
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    binned = Binned.of(examples, row_count, estimator.getMaxBins(), rng)
    tree = grow_trees(estimator, binned, rng)

    def compute_leaf_sums(blocks: Iterator[Block]) -> np.ndarray:
        sums = np.zeros((2, tree.width))
        for block in blocks:
            (leaves,) = tree.leaves(block.features)
            sums += [
                np.bincount(leaves, values, tree.width)
                for values in (block.weights, block.weights * block.labels)
            ]
        return sums

    weight_sums, label_sums = binned.total(compute_leaf_sums, (2, 1, tree.width))
    return serialise_trees(
        tree.nodes(
            binned.thresholds, label_sums / np.where(weight_sums > 0, weight_sums, 1)
        )
    )


def serialise_trees(trees: Sequence[Sequence[Node]]) -> dict[str, Any]:
    """Convert trees to the format expected by `mllib_export.scorer`."""
    columns = map(list, zip(*(node for tree in trees for node in tree), strict=True))
    roots = np.cumsum([0, *map(len, trees)])[:-1].tolist()
    return {"roots": roots} | dict(
        zip(("hop", "feature", "threshold", "value"), columns, strict=True)
    )


def grow_trees(
    estimator: DecisionTreeRegressor | GBTRegressor,
    binned: Binned,
    rng: np.random.Generator,
    tree_count: int = 1,
    row_share: float = 1.0,
    features_per_node: int | None = None,
    on_signs: bool = False,
) -> Trees:
    """Grow `tree_count` trees within the estimator's limits, on the labels or their signs, each with its own sample."""
    bin_counts = [
        len(thresholds) + 1 if len(thresholds) else 0
        for thresholds in binned.thresholds
    ]
    spans = {
        feature: slice(end - size, end)
        for feature, (size, end) in enumerate(zip(bin_counts, np.cumsum(bin_counts)))
        if size
    }
    trees = Trees(tree_count)
    seeds = rng.integers(2**32, size=tree_count)
    slots = np.zeros((tree_count, 1), np.intp)
    is_active = np.full((tree_count, 1), bool(spans))
    histograms = None
    while len(trees.levels) < estimator.getMaxDepth() and is_active.any():
        shape = 3, tree_count, max(trees.width // 2, 1), sum(bin_counts)
        slot_histograms = binned.total(
            partial(
                _build_histograms,
                trees,
                slots,
                spans,
                shape,
                row_share,
                seeds,
                on_signs,
            ),
            shape,
        )
        if histograms is None:
            min_weight = (
                estimator.getMinWeightFractionPerNode()
                * slot_histograms[1].sum(-1, keepdims=True)
                / len(spans)
            )
            histograms = slot_histograms
        else:
            histograms -= slot_histograms
            histograms = np.repeat(histograms, 2, axis=2)
            tree, node = np.nonzero(slots >= 0)
            histograms[:, tree, node] = slot_histograms[:, tree, node // 2]
        ranks = rng.random((len(bin_counts), *is_active.shape)).argsort(axis=0)
        candidate_mask = is_active & (ranks < (features_per_node or len(bin_counts)))
        features, split_bins, right_is_smaller = _best_splits(
            estimator, histograms, spans, candidate_mask, min_weight
        )
        trees = replace(trees, levels=(*trees.levels, (features, split_bins)))
        children = np.arange(trees.width)
        is_active = np.repeat(split_bins != _NO_SPLIT, 2, axis=1)
        slots = np.where(
            is_active & (np.repeat(right_is_smaller, 2, axis=1) == children % 2),
            children // 2,
            -1,
        )
    return trees


def _build_histograms(
    trees: Trees,
    slots: np.ndarray,
    spans: dict[int, slice],
    shape: tuple[int, ...],
    row_share: float,
    seeds: np.ndarray,
    on_signs: bool,
    blocks: Iterator[Block],
) -> np.ndarray:
    """Sum row counts, weights and weighted labels per bin for each node that has a slot."""
    sums = np.zeros(shape)
    for block in blocks:
        paired_columns = _pair_columns(unpaired_columns := list(_columns(block, spans)))
        for batch in _batch_updates(
            _histogram_updates(trees, slots, block, row_share, seeds)
        ):
            columns = (
                paired_columns
                if len(batch[0].rows) >= _MIN_PAIRED_EXAMPLES
                else unpaired_columns
            )
            bin_totals = _compute_bin_totals(
                [update.rows for update in batch], block, columns, shape[-1], on_signs
            )
            for update, histogram in zip(batch, bin_totals.swapaxes(0, 1), strict=True):
                for tree in update.trees:
                    sums[:, tree, update.slot] += update.sign * histogram
    return sums


def _columns(block: Block, spans: dict[int, slice]) -> Iterator[_BinnedColumn]:
    unbundled = {
        feature: _BinnedColumn(block.features[feature], span.stop - span.start, span)
        for feature, span in spans.items()
    }
    for features, codes in block.bundles:
        if bundled := [
            unbundled.pop(feature) for feature in features if feature in spans
        ]:
            row_by_code = np.zeros(int(codes.max()) + 1, np.intp)
            row_by_code[codes] = np.arange(len(codes))
            code_to_bins = np.hstack(
                [
                    column.codes[row_by_code, None] == np.arange(column.size)
                    for column in bundled
                ]
            )
            yield _BinnedColumn(
                codes,
                len(code_to_bins),
                slice(bundled[0].span.start, bundled[-1].span.stop),
                code_to_bins.astype(float),
            )
    yield from unbundled.values()


def _pair_columns(columns: list[_BinnedColumn]) -> list[_BinnedColumn]:
    """Merge adjacent single-feature columns into pairs, leaving other columns unchanged."""
    merged = columns[:1]
    for column in columns[1:]:
        prev = merged[-1]
        joint_size = merged[-1].size * column.size
        are_single_features = (
            prev.spread is None and column.spread is None and not prev.grid
        )
        if (
            are_single_features
            and prev.span.stop == column.span.start
            and joint_size <= _MAX_JOINT_BINS
        ):
            codes = prev.codes.astype(np.uint16) * np.uint16(column.size) + column.codes
            merged[-1] = _BinnedColumn(
                codes,
                joint_size,
                slice(prev.span.start, column.span.stop),
                grid=(prev.size, column.size),
            )
        else:
            merged.append(column)
    return merged


def _histogram_updates(
    trees: Trees, slots: np.ndarray, block: Block, row_share: float, seeds: np.ndarray
) -> Iterator[_HistogramUpdate]:
    def to_indices(mask: np.ndarray) -> np.ndarray:
        if 4 * np.count_nonzero(mask) > len(mask):
            return np.unpackbits(mask).view(bool).nonzero()[0]
        (byte_indices,) = (mask != 0).nonzero()
        (bit_indices,) = np.unpackbits(mask.take(byte_indices)).view(bool).nonzero()
        return byte_indices.take(bit_indices >> 3) << 3 | bit_indices & 7

    sample_masks = [np.packbits(block.drawn(row_share, seed)) for seed in seeds]
    for level, node, tree_group, node_mask in trees.reached(block.features):
        active_trees = (
            [tree for tree in tree_group if slots[tree, node] >= 0]
            if level == len(trees.levels)
            else []
        )
        if 1 + len(active_trees) * (1 - row_share) < len(active_trees) * row_share:
            yield _HistogramUpdate(active_trees, node // 2, 1, to_indices(node_mask))
            yield from (
                _HistogramUpdate(
                    [tree], node // 2, -1, to_indices(node_mask & ~sample_masks[tree])
                )
                for tree in active_trees
            )
        else:
            yield from (
                _HistogramUpdate(
                    [tree], node // 2, 1, to_indices(node_mask & sample_masks[tree])
                )
                for tree in active_trees
            )


def _batch_updates(
    updates: Iterator[_HistogramUpdate],
) -> Iterator[list[_HistogramUpdate]]:
    """Group small updates into batches, and yield each large update as its own batch."""
    batch, row_count = [], 0
    for update in updates:
        if len(update.rows) >= _MIN_PAIRED_EXAMPLES:
            yield [update]
        elif len(update.rows):
            batch.append(update)
            if (
                row_count := row_count + len(update.rows)
            ) >= _EXAMPLES_PER_BATCH or len(batch) == _TALLIES_PER_BATCH:
                yield batch
                batch, row_count = [], 0
    if batch:
        yield batch


def _compute_bin_totals(
    row_sets: list[np.ndarray],
    block: Block,
    columns: list[_BinnedColumn],
    bin_count: int,
    on_signs: bool,
) -> np.ndarray:
    """Sum row counts, weights and weighted labels per bin for each set of rows."""
    rows = np.concatenate(row_sets)
    ends = np.cumsum([column.size for column in columns])
    labels = block.labels.take(rows)
    weights = block.weights.take(rows)
    # One complex addition accumulates both weight and count. Signs need no label sum, as each sign has its own layer.
    layers = np.zeros((3 if on_signs else 1, len(row_sets), ends[-1]), complex)
    offsets = np.repeat(np.arange(len(row_sets)) * ends[-1], list(map(len, row_sets)))
    label_sums = np.zeros(layers.shape[1:])
    terms = [(layers.ravel(), weights + 1j)]
    if on_signs:
        offsets += (np.sign(labels).astype(np.intp) + 1) * label_sums.size
    else:
        terms.append((label_sums.ravel(), weights * labels))
    for column, end in zip(columns, ends, strict=True):
        indices = offsets + column.codes.take(rows)
        for accumulator, values in terms:
            np.add.at(accumulator[end - column.size :], indices, values)

    combined = layers.sum(axis=0)
    bin_totals = np.empty((3, len(row_sets), bin_count))
    code_sums = np.stack(
        [
            combined.imag,
            combined.real,
            layers[2].real - layers[0].real if on_signs else label_sums,
        ]
    )
    for column, end in zip(columns, ends, strict=True):
        bin_totals[..., column.span] = column.by_bin(
            code_sums[..., end - column.size : end]
        )
    return bin_totals


def _best_splits(
    estimator: DecisionTreeRegressor | GBTRegressor,
    histograms: np.ndarray,
    spans: dict[int, slice],
    candidate_mask: np.ndarray,
    min_weight: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate feature, its split bin, and whether the right child has fewer rows."""
    node_shape = candidate_mask.shape[1:]
    features = np.zeros(node_shape, np.intp)
    split_bins = np.full(node_shape, _NO_SPLIT, np.int32)
    best_gains = np.zeros(node_shape)
    right_is_smaller = np.zeros(node_shape, bool)
    for feature, span in spans.items():
        cumulative = histograms[..., span].cumsum(axis=-1)
        left = cumulative[..., :-1]
        parent = cumulative[..., -1:]
        right = parent - left
        row_count, weight = np.minimum(left[:2], right[:2])
        with np.errstate(all="ignore"):
            means = left[2] / left[1], right[2] / right[1]
            # Cast to single precision to discard rounding differences caused by summation order.
            gains = (
                left[1] / parent[1] * right[1] / parent[1] * (means[0] - means[1]) ** 2
            ).astype(np.float32)
            has_gain = (gains >= estimator.getMinInfoGain()) & ~np.isclose(
                *means, rtol=1e-9, atol=0
            )
        is_valid = (
            (row_count >= estimator.getMinInstancesPerNode())
            & (weight >= min_weight)
            & (weight > 0)
        )
        gains = np.where(is_valid & has_gain, gains, 0)
        improved = np.nonzero(
            candidate_mask[feature] & (gains.max(axis=-1) > best_gains)
        )
        index = (*improved, gains[improved].argmax(axis=-1))
        (
            features[improved],
            split_bins[improved],
            best_gains[improved],
            right_is_smaller[improved],
        ) = (feature, index[-1], gains[index], right[0][index] < left[0][index])
    return features, split_bins, right_is_smaller
