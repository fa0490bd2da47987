"""Tests for near-duplicate detection."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    edge_case_texts,
    sort_rows,
)
from tillcast.llm.duplicates.chosen_path import ChosenPathForest
from tillcast.llm.duplicates.components import EDGE_SCHEMA, connected_components
from tillcast.llm.duplicates.crowds import prune_candidate_clusters
from tillcast.llm.duplicates.join import NearDuplicateJoin
from tillcast.llm.duplicates.shingles import (
    JaccardSimilarity,
    shingle_sets,
    signature_matrix,
    sketch,
)
from tillcast.runtime import create_small_dataframe


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=5), st.integers(1, 4))
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    texts += [text.upper() for text in texts] + [" ".join(texts)]
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), width)]
    exact = [brute_force.shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_signature_agreement_matches_recall_model():
    texts = [
        make_numbered_words(f"p{pair}w", count)
        for pair in range(400)
        for count in (80, 100)
    ]
    signatures = signature_matrix(sketch(pa.array(texts), 1).field("signature"))
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert agreement.mean() == pytest.approx(128 * 0.8, abs=1)
    assert agreement.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.25)
    assert agreement.min() >= ChosenPathForest(0.8, 0.9999, 8).min_agreement
    tree_counts = [
        ChosenPathForest(*target, 8).trees
        for target in ((1, 0.9), (0.8, 0.9), (0.8, 0.99))
    ]
    assert 1 == tree_counts[0] < tree_counts[1] < tree_counts[2]


def test_clusters_match_brute_force_with_deep_trees_and_many_tiles(spark):
    base = generate_text("base", 120)
    passage = generate_text("passage", 60)
    edit_chain = [generate_text("drift", 100)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    texts = [
        None,
        None,
        "",
        " \n",
        "One  two",
        "one\tTWO",
        "two one",
        "É",
        "é",
        generate_text(1, 70_000),
        generate_text(1, 69_000),
    ]
    texts += [
        make_numbered_words(f"p{pair}w", count)
        for pair in range(40)
        for count in (102, 87 - pair % 2)
    ]
    texts += [
        apply_random_edits(base, seed, seed % 7) for seed in range(150)
    ] + edit_chain
    texts += [f"{passage} {generate_text(seed, 10 + seed)}" for seed in range(80)]
    random.Random(0).shuffle(texts)
    texts_by_id = dict(enumerate(texts, -5))

    join = NearDuplicateJoin(
        JaccardSimilarity(3, 85), leaf_size=6, block_shingles=16_000
    )
    actual = join.classes(create_documents_df(spark, texts_by_id.items())).collect()

    clusters = brute_force.cluster_duplicates(texts_by_id, 3, 85)
    expected = [
        (n, len(brute_force.shingles(text, 3)), clusters[n], clusters[n] == n)
        for n, text in texts_by_id.items()
    ]
    assert sorted(map(tuple, actual)) == expected


def test_pruning_keeps_only_possible_matches_in_large_clusters(spark):
    def fill_template(doc_id, num_unique_words):
        return f"{make_numbered_words('template', 80)} {make_numbered_words(f'own{doc_id}w', num_unique_words)}"

    # Two texts meet the similarity threshold if they have at most 20 non-template words combined.
    rows = [(1, n, fill_template(n, 11), True) for n in range(30)]
    rows += [(2, n, fill_template(n, 11 + n % 2), True) for n in range(100, 130)] + [
        (2, 130, fill_template(130, 9), False)
    ]
    rows += [
        (3, n, fill_template(n, 10 if n < 210 else 30), n >= 208)
        for n in range(200, 230)
    ]
    rows += [(4, n, fill_template(n, 30), True) for n in range(300, 303)]
    df = create_small_dataframe(
        spark, rows, "crowd long, id long, text string, loose boolean"
    ).coalesce(2)
    members_df = df.selectExpr(
        "crowd", "id", "bigint(size(split(text, ' '))) AS n_shingles", "loose"
    )

    pruned_df = prune_candidate_clusters(
        members_df,
        df.select("id", "text"),
        JaccardSimilarity(1, 80),
        block_shingles=2000,
    )

    expected = dict.fromkeys([*range(100, 130, 2), *range(200, 208)], False)
    expected |= dict.fromkeys([130, 208, 209, 300, 301, 302], True)
    assert sorted(pruned_df.select("id", "loose").collect()) == sorted(expected.items())


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 1, 2)),
        (5, text),
        (6, "a"),
        (6, "b"),
    ]
    rows += [(7, None), (8, ""), (None, text)]
    df = create_documents_df(spark, rows).select(
        "kept", "text", "variant", "doc_id", "row"
    )

    deduplicated_df = NearDuplicateJoin().drop_from(df)

    assert deduplicated_df.dtypes == df.dtypes
    actual = sort_rows((row.doc_id, row.text) for row in deduplicated_df.collect())
    assert actual in [
        sort_rows([(3, text), (6, retained_text), *rows[-3:]]) for retained_text in "ab"
    ]


def test_graph_contraction_finds_components_when_edges_exceed_task_limit(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(150, n) for n in range(100, 130)]
        + [(300, 301), (301, 300)]
    )
    components_df = connected_components(
        create_small_dataframe(spark, edges, EDGE_SCHEMA).coalesce(2),
        max_links_per_task=25,
    )
    assert dict(components_df.collect()) == brute_force.components(
        {n for edge in edges for n in edge}, edges
    )


def test_rejects_unsupported_similarity_threshold():
    with pytest.raises(ValueError, match="from 50 to 100"):
        JaccardSimilarity(percent=20)
