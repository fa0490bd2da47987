"""Tests for benchmark decontamination."""

import re

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    sort_rows,
    add_conflicting_columns,
)
from tillcast.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_hit_spans,
)
from tillcast.runtime import create_small_dataframe

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (2, PASSAGE),
    (10, f"zero {PASSAGE}"),
    (3, "Été chaud"),
    (4, "quux"),
    (5, None),
    (6, "?!"),
]
BENCHMARK_ITEMS += [(None, "nameless item")]
ROWS = [
    (1, f"« Before: {PASSAGE.upper().replace(' ', ',\n')}. After_quux"),
    (2, "one two three four five six seven eight nine"),
    (3, "ÉTÉ CHAUD, été chaud; Été CHAUD!"),
    (4, None),
    (5, ""),
    (6, generate_text(1, 60_000) + " " + PASSAGE),
    (7, "  quux quux and quux"),
    (7, "  quux quux and quux"),
    (7, "another text of the same id"),
    (None, "a nameless item"),
    (None, "clean"),
]


@pytest.fixture(scope="module")
def items(spark):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, BENCHMARK_ITEMS, "item_id long, text string"
        ).coalesce(1)
    )


@pytest.mark.parametrize(
    "limit", [{}, {"max_broadcast_bytes": 400}], ids=["whole", "in parts"]
)
def test_contamination_matches_brute_force_and_spans_are_removed(spark, items, limit):
    marked_df = mark_contamination(create_documents_df(spark, ROWS), items, **limit)
    actual = (
        remove_hit_spans(marked_df)
        .select("doc_id", "n_words", "n_hit", "item_ids", "text", "start")
        .collect()
    )

    expected = brute_force.compute_contamination(
        [text for _, text in ROWS], BENCHMARK_ITEMS
    )
    assert sort_rows(row[:4] for row in actual) == sort_rows(
        (row[0], *stats) for row, stats in zip(ROWS, expected)
    )
    expected_texts = {
        "« Before: After_",
        "ÉTÉ CHAUD, été chaud; ",
        generate_text(1, 60_000) + " ",
        "  and ",
        "a ",
    }
    assert {row.text for row in actual if row.n_hit} == expected_texts
    assert all(
        (row.doc_id, row.text) in ROWS and row.start == "extra"
        for row in actual
        if not row.n_hit
    )


def test_drop_contaminated_preserves_clean_rows_and_schema(spark, items):
    docs_df = create_documents_df(spark, ROWS)
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.dtypes == docs_df.dtypes
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        ROWS[i] for i in (1, 3, 4, 8, 10)
    )


def test_handles_empty_inputs_and_plan_has_no_python_udfs(spark, items, capsys):
    result_df = mark_contamination(create_documents_df(spark, ROWS[:2]), items.limit(0))
    assert [row.n_hit for row in result_df.collect()] == [0, 0]
    assert drop_contaminated(create_documents_df(spark, []), items).collect() == []
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
