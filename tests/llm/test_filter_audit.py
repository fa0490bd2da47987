"""Tests for the byte transducer and the audit of all filter permutations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpora import generate_text, edge_case_texts, add_conflicting_columns
from tillcast.llm.audit.interactions import (
    QualityFilters,
    audit_filters,
    profile_documents,
)
from tillcast.llm.audit.transducer import Transducer, WordSpans
from tillcast.runtime import create_small_dataframe


def compute_text_metrics(texts):
    return [
        tuple(row.values())
        for row in Transducer.counting()
        .measure(pa.array(texts, pa.string()))
        .to_pylist()
    ]


def run_audit(spark, rows, labels):
    docs_df = add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "doc_id long, text string, source string"
        ).coalesce(2)
    )
    labels_df = add_conflicting_columns(
        create_small_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ).coalesce(1)
    )
    losses = {"good_lost": "good", "toxic_lost": "toxic"}
    report_df = audit_filters(
        profile_documents(docs_df, labels_df),
        QualityFilters().failures(),
        "source",
        losses,
        "repeats",
    )
    return sorted(map(tuple, report_df.drop("filter").collect()))


@settings(deadline=None)
@given(
    st.lists(edge_case_texts | st.text("ab#| \0", max_size=40), min_size=1, max_size=5)
)
def test_single_pass_metrics_match_brute_force(texts):
    assert compute_text_metrics(texts) == list(map(brute_force.text_measures, texts))


def test_distinguishes_long_words_with_same_prefix_and_suffix():
    texts = [
        " ".join(f"{'x' * 40}{n % 5000:05}{'x' * 40}" for n in range(12_000)),
        "y" * 500_000 + " " + "y" * 500_000,
    ]
    assert [row[:2] for row in compute_text_metrics(texts)] == [(12_000, 5000), (2, 1)]


def test_distinct_words_are_exact_even_if_all_hashes_collide():
    words = [
        b"a",
        b"a\0",
        b"\0a",
        b"abcdefgh",
        b"abcdefghi",
        b"abcdefghj",
        b"a",
        b"abcdefghi",
        b"a",
        b"a",
    ]
    offsets = np.cumsum([0, *map(len, words)])
    doc_indices = np.repeat([0, 1], [8, 2])
    spans = WordSpans(
        np.frombuffer(b"".join(words), np.uint8), offsets[:-1], offsets[1:], doc_indices
    )
    distinct_indices = spans.distinct(
        scramble=lambda values: np.zeros(len(values), np.uint64)
    )
    assert sorted((doc_indices[i], words[i]) for i in distinct_indices) == sorted(
        set(zip(doc_indices, words, strict=True))
    )


def test_audit_matches_brute_force_for_all_permutations_on_edge_cases(spark):
    rng = random.Random(5)
    long_text = generate_text("long", 50_000)
    # Boundary cases on both sides of each threshold: 200 words, 50% distinct words, 2% uppercase.
    half_distinct = " ".join(f"w{n % 100}" for n in range(200))
    texts = [
        None,
        "",
        long_text,
        generate_text(1, 199),
        generate_text(1, 200),
        half_distinct,
        half_distinct + " w0",
        "A" + "é" * 49,
    ]
    texts += [
        "A" + "é" * 48,
        generate_text(2, 300) + " 5%",
        generate_text(3, 300).upper(),
        "# " * 300,
    ]
    texts += [generate_text(seed, 250) for seed in range(30)]
    rows = [
        (
            rng.randrange(150),
            rng.choice(texts),
            rng.choice(["web", "web", "book", "", None]),
        )
        for _ in range(120)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, long_text, "web"),
        (None, "only here", "news"),
        (-1, long_text, "book"),
        (-1, long_text, "web"),
    ]
    labels = [
        (rng.randrange(150), rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(150)
    ]

    def evaluate_document(doc_id, text, source):
        n_words, n_distinct, n_upper, n_chars, n_symbols = brute_force.text_measures(
            text
        )
        lower_id_texts = [
            other or ""
            for other_id, other, _ in rows
            if None not in (doc_id, other_id) and other_id < doc_id
        ]
        failures = (
            n_words < 200,
            2 * n_distinct < n_words,
            50 * n_upper > n_chars,
            n_symbols > 0,
            (text or "") in lower_id_texts,
        )
        doc_labels = [label for label in labels if label[0] == doc_id]
        failed_filters = "".join(
            letter for letter, failed in zip("ABCDE", failures, strict=True) if failed
        )
        return (
            source or "",
            failed_filters,
            any(label[1] == 1 for label in doc_labels),
            any(label[2] == 1 for label in doc_labels),
        )

    expected = brute_force.filter_audit(
        [evaluate_document(*row) for row in rows], "ABCDE"
    )
    assert (
        run_audit(spark, rows, [*labels, (None, 1, 1)]) == expected
        and len(expected) == 4 * 120 * 5
    )


def test_audit_supports_custom_predicates(spark):
    numbers_df = spark.range(1, 13)
    report_df = audit_filters(
        numbers_df, {"2": col("id") % 2 == 0, "3": col("id") % 3 == 0}, lit("all")
    )
    assert sorted(map(tuple, report_df.drop("part", "filter").collect())) == [
        ("23", 1, 6, 6, 0, 4, 10),
        ("23", 2, 4, 2, 2, 2, 6),
        ("32", 1, 8, 4, 0, 2, 6),
        ("32", 2, 4, 4, 2, 4, 10),
    ]
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(numbers_df, {"even": lit(True)}, "id")


def test_empty_input_returns_empty_report(spark):
    assert run_audit(spark, [], []) == []
