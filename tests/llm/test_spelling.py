"""Tests for the FM-index and spelling variant grouping. All misspellings are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode

from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, sort_rows, add_conflicting_columns
from tillcast.llm.spelling.fm_index import VocabularyIndex
from tillcast.llm.spelling.variants import SpellingVariants, word_occurrences
from tillcast.runtime import create_small_dataframe

similar_words = st.text("ab", min_size=1, max_size=6) | st.text(
    "a\0é😀#", min_size=1, max_size=3
)


def create_words_df(spark, counts):
    counts_df = create_small_dataframe(
        spark, counts.items(), "spelling string, uses int"
    ).coalesce(2)
    return add_conflicting_columns(counts_df).withColumn(
        "word", explode(array_repeat("spelling", col("uses")))
    )


def collect_groups(operator, words_df):
    return sorted(map(tuple, operator.group(words_df).collect()))


@settings(deadline=None)
@given(st.lists(similar_words, min_size=1, unique=True))
def test_combined_search_schemes_find_each_pair_once(words):
    word_ids = np.arange(len(words))
    lengths = np.array(list(map(len, words)))
    midpoints = (lengths + 1) // 2
    starts = np.concatenate([0 * midpoints, midpoints])
    stops = np.concatenate([midpoints, lengths + 1])

    actual = VocabularyIndex(pa.array(words)).one_edit_from(
        np.tile(word_ids, 2), starts, stops
    )

    pairs = ((a, b) for a, b in product(word_ids, word_ids) if lengths[a] <= lengths[b])
    expected = [
        (a, b) for a, b in pairs if brute_force.one_edit_apart(words[a], words[b])
    ]
    assert sorted(zip(*actual, strict=True)) == expected


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [(1, "ÉcOle x×y, İt's"), (1, "ÉcOle"), (None, "A1b"), (2, None), (3, "")]
    expected = [
        (1, "École"),
        (1, "x×y"),
        (1, "t"),
        (1, "s"),
        (1, "École"),
        (None, "a"),
        (None, "b"),
    ]
    assert sort_rows(
        word_occurrences(create_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)


def test_canonical_forms_tie_breaks_and_roots_match_known_values(spark):
    counts = {
        "colour": 625,
        "colours": 125,
        "coloursx": 25,
        "xcoloursx": 5,
        "colourz": 126,
        "color": 900,
    }
    counts |= {
        "tieone": 5,
        "tieoné": 25,
        "tieonz": 25,
        "lonely": 5,
        "lonelx": 4,
        None: 9,
    }
    assert collect_groups(SpellingVariants(), create_words_df(spark, counts)) == [
        ("colour", None, "colour", 625, 2, None),
        ("colours", "colour", "colour", 125, 3, 625),
        ("coloursx", "colours", "colour", 25, 2, 125),
        ("colourz", None, "colourz", 126, 2, None),
        ("lonely", None, "lonely", 5, 0, None),
        ("tieone", "tieonz", "tieonz", 5, 2, 25),
        ("tieonz", None, "tieonz", 25, 2, None),
        ("tieoné", None, "tieoné", 25, 2, None),
        ("xcoloursx", "coloursx", "colour", 5, 1, 25),
    ]


def test_skewed_prefix_group_is_split_without_missing_pairs(spark):
    rng, long_word = random.Random(2), "ab" * 400
    suffixes = {"".join(rng.choices("abc", k=rng.randint(4, 6))) for _ in range(500)}
    counts = {
        f"commonstem{suffix}": 5 ** rng.randint(1, 3) for suffix in sorted(suffixes)
    }
    counts |= {long_word: 25, long_word[:-1]: 5, f"c{long_word[1:]}": 5}
    operator = SpellingVariants(shard_symbols=600)

    assert collect_groups(
        operator, create_words_df(spark, counts)
    ) == brute_force.group_spelling_variants(counts)
    members_df = operator._members(
        create_small_dataframe(spark, counts.items(), "word string, n long")
    )
    assert (
        members_df.groupBy("family").count().agg(F.max("count")).first()[0]
        <= 600 / 15 + 1
        < len(counts) / 8
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_groups(
            SpellingVariants(), word_occurrences(create_documents_df(spark, []))
        )
        == []
    )


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="more common"):
        SpellingVariants(min_ratio=1)
