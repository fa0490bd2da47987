"""Candidate generation with chosen-path trees, based on Christiani, Pagh and Sivertsen.

Each node uses its path hash to sample an average of 1 / similarity signature positions, and partitions its documents
by their MinHash value at each one. A similar pair therefore shares one path on average at every depth, while other
pairs diverge. Small nodes are compared exhaustively, and independent trees increase recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tillcast.batches import list_sizes
from tillcast.llm.duplicates.components import local_connected_components
from tillcast.llm.duplicates.shingles import SIGNATURE_SIZE, signature_matrix
from tillcast.llm.frames import materialise
from tillcast.llm.texts import mix, offsets_of, segment_ids
from tillcast.operators.joins import join_lookup

# Node sizes are computed after each stride of a few levels. From the second stride on, each large node is branched
# twice to compensate for the recall lost with depth.
LEVELS_PER_STRIDE = 4
MAX_STRIDES = 6
_REPLICATION_FACTOR = 2
# A large node is oversized if it retains so much of its parent that its members' mean similarity is near the threshold.
_OVERSIZED_NODE_SLACK = 0.95


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that a pair with the given `similarity` shares a candidate group with probability `recall`."""

    similarity: float
    recall: float
    leaf_size: int

    def candidate_groups(self, signatures: DataFrame) -> DataFrame:
        """Group potentially similar sets, turning (`id`, `signature`) rows into (`group`, `id`) rows.

        A group is a connected component of similar signatures within a leaf, or an entire node that branching cannot
        shrink. It is keyed by its minimum id, which deduplicates most repeats across trees; `finds` counts occurrences.
        """
        roots = array(
            *(struct(lit(tree << 32), lit(None)) for tree in range(self.trees))
        )
        frontier = signatures.withColumn(
            "nodes", roots.cast("array<struct<node: long, size: long>>")
        )
        leaves, oversized = [], []
        for stride in range(1, MAX_STRIDES + 1):
            small, large = self._descend(frontier)
            leaves.append(small)
            is_dense = (
                col("size") / col("parent_size")
                >= (_OVERSIZED_NODE_SLACK * self.similarity) ** LEVELS_PER_STRIDE
            )
            is_oversized = is_dense.eqNullSafe(True) | lit(stride == MAX_STRIDES)
            oversized.append(large.filter(is_oversized).select("group", "id"))
            if large.filter(~is_oversized).isEmpty():
                break
            frontier = materialise(
                _replicate_large_nodes(large.filter(~is_oversized)).join(
                    signatures, "id"
                ),
                "frontier",
            )
        groups = reduce(
            DataFrame.union,
            oversized,
            self._compare_leaves(reduce(DataFrame.union, leaves), signatures),
        )
        return materialise(
            groups.groupBy("group", "id").agg(F.count("*").alias("finds")),
            "candidate-groups",
        )

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching MinHash values. This filter uses up to 10% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    @property
    def trees(self) -> int:
        """The number of trees needed to reach `recall` for a pair that must share a path down to the maximum depth."""
        agreement = np.arange(SIGNATURE_SIZE + 1)
        int_part, frac_part = divmod(1 / self.similarity, 1)
        survival = np.ones(len(agreement))
        for _ in range(MAX_STRIDES):
            survival = 1 - (1 - survival) ** _REPLICATION_FACTOR
            for _ in range(LEVELS_PER_STRIDE):
                loss_prob = 1 - survival * agreement / SIGNATURE_SIZE
                survival = 1 - loss_prob**int_part * (
                    1 - frac_part + frac_part * loss_prob
                )
        miss_prob = 1 - survival * (agreement >= self.min_agreement)
        pmf = self._agreement_odds()
        return next(
            n_trees
            for n_trees in count(1)
            if pmf @ miss_prob**n_trees <= 1 - self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching MinHash values for a pair exactly at the threshold."""
        n, p = SIGNATURE_SIZE, self.similarity
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _descend(self, frontier: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Expand the frontier by one stride; return the `ids` of non-singleton leaves and the members of large nodes.

        Node sizes are computed before ids are collected, so a large node is never gathered in a single task.
        """
        members = frontier.mapInArrow(
            self._branch, "node long, id long, parent_size long"
        )
        sizes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("id").alias("group")
        )
        sizes = materialise(sizes.filter(col("size") > self.leaf_size), "large-nodes")
        with_sizes = join_lookup(members, sizes, ["node"])

        small = with_sizes.filter(isnull("size")).select("node", "id")
        non_singletons = small.withColumn(
            "size", F.count("*").over(Window.partitionBy("node"))
        ).filter("size > 1")
        leaves = non_singletons.groupBy("node").agg(
            sort_array(collect_list("id")).alias("ids")
        )
        return leaves, materialise(
            with_sizes.filter(isnotnull("size")), "large-node-members"
        )

    def _branch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minhashes = signature_matrix(batch["signature"])
            nodes = batch["nodes"].flatten()
            rows = segment_ids(offsets_of(list_sizes(batch["nodes"])))
            paths = mix(nodes.field("node").to_numpy())
            parents = np.arange(len(nodes))
            for _ in range(LEVELS_PER_STRIDE):
                forks = np.flatnonzero(paths / 2.0**64 < 1 / self.similarity - 1)
                choices = mix(np.append(paths, ~paths[forks]))
                parents = np.append(parents, parents[forks])
                paths = mix(
                    choices + minhashes[rows[parents], choices % SIGNATURE_SIZE]
                )
            ids = batch["id"].take(rows[parents])
            sizes = nodes.field("size").take(parents)
            yield pa.record_batch(
                {"node": paths.view(np.int64), "id": ids, "parent_size": sizes}
            )

    def _compare_leaves(self, leaves: DataFrame, signatures: DataFrame) -> DataFrame:
        # Many trees produce identical leaves, so deduplicate them before comparing.
        unique_leaves = leaves.groupBy("ids").agg(F.min("node").alias("node"))
        members = unique_leaves.select("node", explode("ids").alias("id")).join(
            signatures, "id"
        )
        nodes = members.groupBy("node").agg(
            sort_array(collect_list(struct("id", "signature"))).alias("members")
        )
        return nodes.mapInArrow(self._clumps, "group long, id long")

    def _clumps(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare signatures pairwise within each node and yield the connected components of the matching pairs."""
        threshold = self.min_agreement
        for batch in batches:
            members = batch["members"].flatten()
            offsets = offsets_of(list_sizes(batch["members"]))
            ids = members.field("id").to_numpy()
            minhashes = signature_matrix(members.field("signature"))
            rows = np.arange(len(ids))
            ends = offsets[1:][segment_ids(offsets)]
            labels = rows.copy()
            for shift in range(1, np.diff(offsets).max(initial=0)):
                rows = rows[rows + shift < ends[rows]]
                pending = rows[labels[rows] != labels[rows + shift]]
                matched = pending[
                    np.count_nonzero(
                        minhashes[pending] == minhashes[pending + shift], axis=1
                    )
                    >= threshold
                ]
                labels = local_connected_components(
                    labels[matched], labels[matched + shift], len(ids)
                )[labels]
            has_match = np.bincount(labels)[labels] > 1
            yield pa.record_batch(
                {"group": ids[labels[has_match]], "id": ids[has_match]}
            )


def _replicate_large_nodes(members: DataFrame) -> DataFrame:
    """Return the `nodes` to expand next for each `id`: independently salted replicas of each of its large nodes."""
    replicas = (
        struct(xxhash64("node", lit(salt)).alias("node"), "size")
        for salt in range(_REPLICATION_FACTOR)
    )
    return members.groupBy("id").agg(
        flatten(collect_list(array(*replicas))).alias("nodes")
    )
