"""Connected components of a graph stored as an edge list of (`id`, `other`) rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from tillcast.llm.frames import materialise
from tillcast.operators.joins import join_lookup

EDGE_SCHEMA = "id long, other long"
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, max_links_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `id` in the edge list with its `component`, the minimum reachable id.

    The graph is contracted until its edge count fits in one task, with each round merging every vertex into the
    neighbour of lowest random rank. This takes a logarithmic number of rounds regardless of topology.
    """
    contractions: list[DataFrame] = []
    while links.count() > max_links_per_task:
        contractions.append(
            materialise(_find_merge_targets(links, len(contractions)), "contraction")
        )
        for endpoint in ("id", "other"):
            with_targets = join_lookup(
                links,
                contractions[-1].withColumnRenamed("id", endpoint),
                [endpoint],
                "inner",
            )
            links = with_targets.withColumn(endpoint, col("target")).select(
                "id", "other"
            )
        links = materialise(links.filter("id != other").distinct(), "contracted-links")

    labels = links.groupBy().applyInArrow(_label_components, "id long, component long")
    for targets in reversed(contractions):
        propagated = join_lookup(
            targets,
            materialise(labels, "labels").withColumnRenamed("id", "target"),
            ["target"],
        )
        labels = propagated.select(
            "id", coalesce("component", "target").alias("component")
        )
        labels = _relabel_by_min_id(materialise(labels, "labels"))
    return materialise(labels, "components")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Label each vertex of an in-memory graph with the minimum vertex reachable from it."""
    labels = np.arange(n_vertices)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _find_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    def rank(vertex_col: str) -> Column:
        return struct(
            xxhash64(vertex_col, lit(seed)).alias("draw"),
            col(vertex_col).alias("vertex"),
        )

    symmetric_edges = links.select("id", "other").union(links.select("other", "id"))
    return symmetric_edges.groupBy("id").agg(
        F.min(least(rank("id"), rank("other")))["vertex"].alias("target")
    )


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    min_ids = labels.groupBy("component").agg(F.min("id").alias("smallest"))
    return join_lookup(labels, min_ids, ["component"], "inner").select(
        "id", col("smallest").alias("component")
    )


def _label_components(links: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        [links["id"].to_numpy(), links["other"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {
            "id": ids,
            "component": ids[
                local_connected_components(*endpoints.reshape(2, -1), len(ids))
            ],
        }
    )
