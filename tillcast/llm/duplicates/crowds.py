"""Prune large candidate clusters (keyed by `crowd`) with an exact bound that avoids most pairwise comparisons.

Pages generated from one template may all fall just below the similarity threshold, and comparing them takes quadratic
time. However, a shingle unique to one member cannot be in any intersection. Counting these takes linear time and gives
each member's `reach`, the size of the largest set it could match. The smaller set of a similar pair must have a `reach`
of at least its own size; such a member is called an anchor, and a cluster without anchors has no edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.llm.duplicates.shingles import JaccardSimilarity, shingle_sets
from tillcast.llm.frames import materialise
from tillcast.operators.joins import join_lookup

_MIN_TEXT_WEIGHT = 400
_SHINGLE_COUNT_SCHEMA = "crowd long, id long, shingle long, holders long"


def blocks_for(which: Column, block_shingles: int) -> Column:
    """Aggregate the block count for rows matching `which`. A minimum weight per text bounds the texts per block."""
    weight = greatest("n_shingles", lit(_MIN_TEXT_WEIGHT))
    return least(
        ceil(F.sum(weight * which.cast("int")) / block_shingles), count_if(which)
    )


def prune_candidate_clusters(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int,
) -> DataFrame:
    """Prune (`crowd`, `id`, `n_shingles`, `loose`) rows so that every edge with a `loose` endpoint still has one.

    Members that cannot match any anchor are dropped. If there are fewer anchors than remaining `loose` members, the
    flag moves to the anchors. Clusters whose `loose` members fit in one block already compare in linear time and are
    left unchanged.
    """
    loose = col("loose")
    block_counts = members.groupBy("crowd").agg(
        blocks_for(lit(True), block_shingles).alias("blocks"),
        blocks_for(loose, block_shingles).alias("loose_blocks"),
    )
    large_clusters = materialise(
        block_counts.filter("loose_blocks > 1").select("crowd", "blocks"),
        "large-crowds",
    )
    if large_clusters.isEmpty():
        return members
    with_blocks = join_lookup(members, large_clusters, ["crowd"])
    bounds = materialise(
        _add_max_match_size(with_blocks.filter(isnotnull("blocks")), texts, similarity),
        "reaches",
    )

    is_anchor = col("reach") >= col("n_shingles")
    min_anchor_sizes = (
        bounds.filter(is_anchor)
        .groupBy("crowd")
        .agg(F.min("n_shingles").alias("smallest_anchor"))
    )
    eligible = join_lookup(bounds, min_anchor_sizes, ["crowd"], "inner").filter(
        "reach >= smallest_anchor"
    )
    counts = eligible.groupBy("crowd").agg(
        count_if(is_anchor).alias("n_anchors"), count_if(loose).alias("n_loose")
    )
    pruned = join_lookup(eligible, counts.filter("n_loose > 0"), ["crowd"], "inner")
    pruned = pruned.withColumn(
        "loose", when(col("n_anchors") < col("n_loose"), is_anchor).otherwise(loose)
    )
    unchanged = with_blocks.filter(isnull("blocks"))
    return materialise(
        unchanged.select(*members.columns).union(pruned.select(*members.columns)),
        "thinned-crowds",
    )


def _add_max_match_size(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Add `reach`. Counts are pre-aggregated, so a shingle common to all members is shuffled only once per block."""

    def count_shingles(block: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"].combine_chunks(), similarity.shingle_words)
        shingles, first_indices, doc_counts = np.unique(
            np.concatenate(sets), return_index=True, return_counts=True
        )
        rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[first_indices]
        key_columns = {name: block[name].take(rows) for name in ("crowd", "id")}
        return pa.table(
            key_columns | {"shingle": shingles.view(np.int64), "holders": doc_counts}
        )

    bucketed = members.join(texts, "id").select(
        "crowd", "id", "text", pmod(xxhash64("id"), "blocks").alias("block")
    )
    partials = bucketed.groupBy("crowd", "block").applyInArrow(
        count_shingles, _SHINGLE_COUNT_SCHEMA
    )
    doc_freqs = partials.groupBy("crowd", "shingle").agg(
        F.sum("holders").alias("holders"), F.min("id").alias("id")
    )
    n_unique = (
        doc_freqs.filter("holders = 1")
        .groupBy("crowd", "id")
        .agg(count("*").alias("private"))
    )
    shared = col("n_shingles") - zeroifnull("private")
    return members.join(n_unique, ["crowd", "id"], "left").withColumn(
        "reach", _max_match_size(shared, similarity.percent)
    )


def _max_match_size(shared: Column, percent: int) -> Column:
    """Return the largest `size` for which 100 * shared >= percent * (n_shingles + size - shared)."""
    return floor(shared * (100 + percent) / percent) - col("n_shingles")
