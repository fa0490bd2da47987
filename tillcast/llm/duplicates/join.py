"""Near-duplicate clustering: generate candidates with chosen-path trees, then verify edges on the full shingle sets.

Documents with identical sets are deduplicated first. Each candidate is then compared with the most central document of
its groups, which connects a cluster of near-duplicates in linear time. Only if a group is still disconnected are its
unresolved (`loose`) members compared with all the others, in bounded-size tiles that emit a spanning forest rather than
all pairs. Large groups are first pruned using an exact bound on their members' overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.duplicates.chosen_path import ChosenPathForest
from tillcast.llm.duplicates.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from tillcast.llm.duplicates.crowds import blocks_for, prune_candidate_clusters
from tillcast.llm.duplicates.shingles import (
    SKETCH_TYPE,
    JaccardSimilarity,
    shingle_sets,
    sketch,
)
from tillcast.llm.frames import materialise, text_or_empty
from tillcast.llm.texts import map_texts
from tillcast.operators.joins import broadcast_if_small, join_lookup


@dataclass(frozen=True)
class NearDuplicateJoin:
    """A similarity self-join that finds pairs at the threshold with probability `recall`, higher for more similar ones.

    Nodes of up to `leaf_size` sets are compared exhaustively, and a tile holds two blocks of about `block_shingles`.
    Rows sharing a `doc_id` count as one document, represented by the text with the highest hash. Null texts and texts
    without words never match. Even very long texts are held fully in memory, with a few 8-byte hashes per byte.
    """

    similarity: JaccardSimilarity = JaccardSimilarity()
    recall: float = 0.9999
    leaf_size: int = 256
    block_shingles: int = 400_000

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return `n_shingles`, `component_id` (the minimum id in the component) and a `kept` flag for each `doc_id`.

        Rows with a null id and any extra columns are ignored. Empty input returns no rows.
        """
        return self._classify(documents).select(
            "doc_id", "n_shingles", "component_id", "kept"
        )

    def drop_from(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to one unchanged row per component (the minimum id), keeping all rows with a null id."""
        classified = self._classify(documents)
        duplicates = materialise(
            classified.filter(~col("kept") | (col("rows") > 1)), "duplicates"
        )
        deduplicated = documents.join(
            broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        repeated_ids = duplicates.filter("kept").select("doc_id", "variant")
        if not repeated_ids.isEmpty():
            deduplicated = deduplicated.unionByName(
                _select_representative_rows(documents, repeated_ids)
            )
        return deduplicated.select(
            *(deduplicated[f"`{name}`"] for name in documents.columns)
        )

    def _classify(self, documents: DataFrame) -> DataFrame:
        sketches = self._sketches(documents)
        by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
            "fingerprint", "signature"
        )
        sets = materialise(
            by_fingerprint.agg(F.min("doc_id").alias("id"), count("*").alias("copies")),
            "distinct-sets",
        )

        forest = ChosenPathForest(
            self.similarity.percent / 100, self.recall, self.leaf_size
        )
        groups = forest.candidate_groups(sets.select("id", "signature"))
        labels = self._confirm(groups, documents, sketches)

        matched = sets.join(labels, "id", "left").filter(
            isnotnull("component") | (col("copies") > 1)
        )
        lookup = materialise(
            matched.select(
                "fingerprint", coalesce("component", "id").alias("component")
            ),
            "classes",
        )
        component = coalesce("component", "doc_id")
        rows = join_lookup(sketches.drop("signature"), lookup, ["fingerprint"])
        return rows.withColumns(
            {"component_id": component, "kept": component == col("doc_id")}
        )

    def _sketches(self, documents: DataFrame) -> DataFrame:
        sketch_col = map_texts(
            "text", partial(sketch, width=self.similarity.shingle_words), SKETCH_TYPE
        )
        version = struct(
            xxhash64("text").alias("variant"), sketch_col.alias("sketch")
        ).alias("version")
        rows = documents.filter(isnotnull("doc_id")).select(
            col("doc_id").cast("long"), version
        )
        deduplicated = rows.groupBy("doc_id").agg(
            F.max("version").alias("version"), count("*").alias("rows")
        )
        return materialise(
            deduplicated.select(
                "doc_id", "rows", "version.variant", "version.sketch.*"
            ),
            "sketches",
        )

    def _confirm(
        self, groups: DataFrame, documents: DataFrame, sketches: DataFrame
    ) -> DataFrame:
        """Return the `component` of every `id` that has a verified edge within a candidate group."""
        ranked = groups.join(
            groups.groupBy("id").agg(F.sum("finds").alias("centrality")), "id"
        )
        pivots = materialise(
            ranked.groupBy("group").agg(
                F.max(struct("centrality", "id")).alias("pivot")
            ),
            "pivots",
        )
        assigned = (
            join_lookup(groups, pivots, ["group"], "inner")
            .groupBy("id")
            .agg(F.max("pivot")["id"].alias("crowd"))
        )
        metadata = sketches.select(col("doc_id").alias("id"), "variant", "n_shingles")
        candidates = materialise(assigned.join(metadata, "id"), "candidates")
        texts = _select_representative_rows(
            documents.select("doc_id", "text"),
            candidates.selectExpr("id AS doc_id", "variant"),
        )
        texts = materialise(
            texts.select(
                col("doc_id").alias("id"), text_or_empty("text").alias("text")
            ),
            "texts",
        )

        spokes = candidates.filter("id != crowd").withColumn("loose", lit(False))
        hubs = candidates.join(
            spokes.select(col("crowd").alias("id")).distinct(), "id", "left_semi"
        )
        star_clusters = spokes.unionByName(
            hubs.withColumns({"crowd": col("id"), "loose": lit(True)})
        )
        edges = self._compare(star_clusters, texts)
        labels = connected_components(edges)

        unresolved = materialise(
            _find_unresolved_clusters(groups, pivots, candidates, labels), "crowds"
        )
        unresolved = prune_candidate_clusters(
            unresolved, texts, self.similarity, self.block_shingles
        )
        return (
            labels
            if unresolved.isEmpty()
            else connected_components(edges.union(self._compare(unresolved, texts)))
        )

    def _compare(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare each `loose` member with the rest of its cluster (`crowd`) and return edges spanning the matches."""
        loose = col("loose")
        count_blocks = partial(blocks_for, block_shingles=self.block_shingles)
        layout = members.groupBy("crowd").agg(
            count_blocks(loose).alias("loose_blocks"),
            count_blocks(~loose).alias("firm_blocks"),
        )
        loose_blocks = col("loose_blocks")
        firm_blocks = col("firm_blocks")
        id_hash = xxhash64("id")
        block = when(loose, pmod(id_hash, loose_blocks)).otherwise(
            loose_blocks + pmod(id_hash, firm_blocks)
        )
        partners = sequence(
            lit(0), loose_blocks + when(loose, firm_blocks).otherwise(0) - 1
        )
        enriched = join_lookup(
            members, materialise(layout, "tile-layout"), ["crowd"], "inner"
        ).join(texts, "id")
        replicated = enriched.select(
            "crowd",
            "id",
            "text",
            block.alias("block"),
            explode(partners).alias("partner"),
        )
        tiles = replicated.withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        edges = tiles.groupBy("crowd", "low", "high").applyInArrow(
            lambda tile: self._link_tile(tile), EDGE_SCHEMA
        )
        return materialise(edges, "links")

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        roots = np.arange(len(ids))
        if len(ids) > 1:
            sets = shingle_sets(
                tile["text"].combine_chunks(), self.similarity.shingle_words
            )
            left, right = (
                np.flatnonzero(tile["block"].to_numpy() == tile[key].to_numpy())
                for key in ("low", "high")
            )
            if len(left) and len(right):
                rows, columns = np.nonzero(
                    self.similarity.holds(
                        [sets[i] for i in left], [sets[i] for i in right]
                    )
                )
                roots = local_connected_components(left[rows], right[columns], len(ids))
        return pa.table({"id": ids, "other": ids[roots]}).filter(ids != ids[roots])


def _select_representative_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """For each `doc_id` in `keys`, return one row whose text hash equals `variant`."""
    rows = documents.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("variant")
    )
    matched = rows.join(broadcast_if_small(keys), ["doc_id", "variant"], "left_semi")
    return matched.dropDuplicates(["doc_id"]).select("row.*")


def _find_unresolved_clusters(
    groups: DataFrame, pivots: DataFrame, candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the members of groups that span multiple components, merging overlapping groups into a cluster (`crowd`).

    Many trees produce nearly the same group, so merging avoids repeated comparisons. Members already connected to the
    cluster's hub are not flagged as `loose`.
    """
    labelled = candidates.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    labelled = materialise(labelled, "placed")
    members = groups.join(labelled.select("id", "component", "n_shingles"), "id")
    unresolved = (
        members.groupBy("group")
        .agg((F.min("component") < F.max("component")).alias("split"))
        .filter("split")
    )
    clusters = (
        unresolved.join(pivots.select("group", "pivot.id"), "group")
        .join(labelled.select("id", "crowd"), "id")
        .join(
            labelled.select(col("id").alias("crowd"), col("component").alias("hub")),
            "crowd",
        )
    )
    clusters = materialise(clusters.select("group", "crowd", "hub"), "open-groups")
    merged = join_lookup(members, clusters, ["group"], "inner")
    return merged.select(
        "crowd", "id", "n_shingles", (col("component") != col("hub")).alias("loose")
    ).distinct()
