"""Tests for language identification."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tillcast.llm import language
from tillcast.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tillcast.runtime import create_small_dataframe

# Ten synthetic languages, more than fit in a single bitmask. Two use non-Latin scripts.
SYLLABLES = {
    f"l{n}": [
        c + v for c in "bdfgklmnprst"[n : n + 3] for v in "aeiouaeioua"[n : n + 2]
    ]
    for n in range(8)
}
SYLLABLES |= {"cyrillic": "да не ли ко му".split(), "han": list("山川日月人口")}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(seed, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    rows += [(None, "kato"), ("l0", None), ("l0", "")] + [
        ("l0", generate_text(0, 60, SYLLABLES["l7"]))
    ] * 200
    training_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "lang string, text string").coalesce(2)
    )
    return fit_language_filters(training_df, texts_per_language=20)


def test_bloom_filter_coverage_matches_exact_ngram_sets(spark):
    def extract_ngrams(text):
        padded = f" {text} "
        sizes = range(1, language.MAX_NGRAM_LENGTH + 1)
        return [
            ngram
            for n in sizes
            for i in range(len(padded) - n + 1)
            if (ngram := padded[i : i + n]) != " "
        ]

    training_texts = {
        lang: generate_text(1, 200, syllables) for lang, syllables in SYLLABLES.items()
    }
    model = fit_language_filters(
        create_small_dataframe(
            spark, training_texts.items(), "lang string, text string"
        )
    )
    counts = {
        lang: Counter(extract_ngrams(text)) for lang, text in training_texts.items()
    }
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}

    def has_ngram(lang, ngram):
        frequencies = {
            other: ngram_counts[ngram] / totals[other]
            for other, ngram_counts in counts.items()
        }
        return frequencies[lang] >= max(
            language.MIN_FREQUENCY,
            language.MIN_RELATIVE_FREQUENCY * max(frequencies.values()),
        )

    texts = [generate_text(2, 12, syllables) for syllables in SYLLABLES.values()]
    expected = [
        [
            np.mean([has_ngram(lang, ngram) for ngram in extract_ngrams(text)])
            for lang in model.languages
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.coverage(pa.array(texts)), expected, atol=1e-4)


def test_identifies_languages_for_unseen_texts_and_edge_cases(spark, filters):
    cases = [
        (generate_text(seed, 25, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 105)
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 + 3!", "und"),
        (generate_text(1, 25, SYLLABLES["cyrillic"]).upper(), "cyrillic"),
    ]
    cases += [
        (
            generate_text(1, 3000, SYLLABLES["l1"])
            + " "
            + generate_text(2, 90_000, SYLLABLES["l6"]),
            "l6",
        )
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]

    predictions = (
        identify_languages(
            create_documents_df(spark, [*rows, rows[0], (None, None)]), filters
        )
        .drop("text")
        .collect()
    )

    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases] + [
        "l0",
        "und",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )


def test_false_positives_do_not_favour_saturated_bloom_filter(filters):
    noise = np.random.default_rng(0).random(filters.masks.shape[1]) < 0.95
    masks = (filters.masks[:1] & 1) << 1 | noise
    false_positive_rates = np.array(
        [noise.mean() ** language.NUM_HASHES, filters.false_positive_rates[0]]
    )
    text = (
        generate_text(7, 200, SYLLABLES[filters.languages[0]])
        + " "
        + generate_text(7, 100, ["xy", "zq", "wj"])
    )

    saturated_coverage, trained_coverage = LanguageFilters(
        ("full", "real"), masks, false_positive_rates
    ).coverage(pa.array([text]))[0]

    assert saturated_coverage < trained_coverage < false_positive_rates[0]


def test_coverage_is_independent_of_batching_and_slice_size(filters, monkeypatch):
    texts = pa.array([generate_text(3, 40, SYLLABLES["l2"]), "a", "山"])
    batch_coverage = filters.coverage(texts)
    monkeypatch.setattr(language, "SLICE_BYTES", 7)
    np.testing.assert_array_equal(
        batch_coverage,
        np.vstack([filters.coverage(texts[i : i + 1]) for i in range(3)]),
    )


def test_ties_resolve_to_more_frequent_language(filters):
    identical_filters = LanguageFilters(
        ("common", "rare"), (filters.masks[:1] & 1) * 3, np.zeros(2)
    )
    assert identical_filters.predict(pa.array(["baba"]))[0]["lang"].as_py() == "common"


def test_handles_empty_training_data_and_empty_input(spark, filters):
    empty_model = fit_language_filters(
        create_small_dataframe(spark, [], "lang string, text string")
    )
    assert (
        identify_languages(create_documents_df(spark, [(1, "some text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(create_documents_df(spark, []), filters).collect() == []
