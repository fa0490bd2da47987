"""Tests for toxicity scoring. The insults are nonsense words made up for these tests."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tillcast.llm import toxicity
from tillcast.llm.frames import sample_texts
from tillcast.llm.toxicity import (
    ToxicityTraining,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tillcast.runtime import create_small_dataframe

INSULTS = ["grobnak", "snurfled", "snurfler", "snurfles", "snurfling"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {INSULTS[n % 5] * (n % 4 == 0)} {generate_text(-n, n % 30)}",
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (0, 0),
        (999, 1),
        (400, 0),
        (401, 1),
    ]
    # Many near-duplicates of one toxic text must not cause its benign words to score as toxic.
    rows += [
        (400, None),
        (401, ""),
        *(
            (500 + n, f"{generate_text('copy', 80)} meadow grobnak v{n}")
            for n in range(60)
        ),
    ]
    labels += [(500 + n, 1) for n in range(60)]
    labels_df = add_conflicting_columns(
        create_small_dataframe(spark, labels, LABEL_SCHEMA).coalesce(1)
    )
    return fit_toxicity_model(
        create_documents_df(spark, rows), labels_df, ToxicityTraining(steps=150)
    )


def test_detects_single_insult_at_any_position(model):
    words = generate_text("unseen", 100).split()
    texts = [" ".join([*words[:i], "GROBNAK!", *words[i:]]) for i in range(101)]
    assert min(model.score(pa.array(texts)).to_pylist()) > 0.5
    assert (
        max(
            model.score(
                pa.array([f"{generate_text(1000 + n, 80)} meadow" for n in range(100)])
            ).to_pylist()
        )
        < 0.5
    )


def test_character_features_generalize_to_unseen_word_form(model):
    assert (
        model.score(
            pa.array([f"{generate_text(1, 9)} snurflen {generate_text(2, 9)}"])
        )[0].as_py()
        > 0.5
    )


def test_detects_toxic_stem_anywhere_in_unsegmented_text(model):
    unsegmented = generate_text("run", 300).replace(" ", "")
    prefix = generate_text(1, 9)
    suffix = generate_text(2, 9)
    words = [
        "yougrobnakface",
        "今天天气grobnak很好",
        *(
            f"{unsegmented[:i]}grobnak{unsegmented[i:]}"
            for i in range(0, len(unsegmented), 97)
        ),
    ]
    assert (
        min(
            model.score(
                pa.array([*words, *(f"{prefix} {word} {suffix}" for word in words)])
            ).to_pylist()
        )
        > 0.5
    )
    assert (
        max(
            model.score(
                pa.array(
                    [
                        unsegmented,
                        "今天天气很好",
                        f"{prefix} {unsegmented} yourface {suffix}",
                    ]
                )
            ).to_pylist()
        )
        < 0.5
    )


def test_scores_match_loop_based_reference(model):
    weights = model.weights

    def lookup_features(hashes):
        return weights["embedding"][
            hashes % len(weights["embedding"])
        ], model.evidence_of(hashes)

    def build_word_features(word):
        (word_embedding, *stem_embeddings), view_evidence = lookup_features(
            toxicity.hash_words(pa.array([word]))[0].views[0]
        )
        suffixes = [
            word[i:] for i in range(max(len(word) - min(toxicity.GRAM_LENGTHS) + 1, 1))
        ]
        ngram_features = (
            lookup_features(toxicity.hash_words(pa.array([suffix]))[0].grams[0])
            for suffix in suffixes
        )
        pooled = np.max(
            [
                [*embeddings.sum(axis=0), *evidence]
                for embeddings, evidence in ngram_features
            ],
            axis=0,
        )
        return [
            *word_embedding,
            *np.mean(stem_embeddings, axis=0),
            *view_evidence,
            *pooled,
        ]

    def score_window(words):
        states = brute_force.run_bidirectional(
            brute_force.gru_step,
            weights,
            np.array(list(map(build_word_features, words))),
        )
        pooled = np.average(
            states, axis=0, weights=np.exp(states @ weights["attention"])
        )
        return brute_force.sigmoid(pooled @ weights["output"] + weights["bias"][0])

    texts = [generate_text(size, size).split() for size in (1, 32, 33, 56, 57, 100)] + [
        ["ba", "xsnurflx", "é"]
    ]
    expected = [
        max(
            score_window(text[start : start + 32])
            for start in range(0, max(len(text) - 8, 1), 24)
        )
        for text in texts
    ]
    np.testing.assert_allclose(
        model.score(pa.array(list(map(" ".join, texts)))), expected, rtol=1e-3
    )


def test_scores_edge_cases_and_preserves_non_toxic_rows(spark, model):
    long_text = generate_text("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "…"),
        (4, long_text),
        (None, "ba do"),
        (None, "ba do"),
        (5, f"{long_text} grobnak"),
    ]
    documents_df = create_documents_df(spark, rows)

    scores = [
        row.score
        for row in score_toxicity(documents_df, model).select("score").collect()
    ]

    assert scores[:3] == [0, 0, 0] and 0 < max(scores[3:6]) < 0.5 < scores[6] <= 1
    assert drop_toxic(documents_df, model).collect() == documents_df.collect()[:6]
    assert drop_toxic(create_documents_df(spark, []), model).collect() == []


def test_model_fitted_without_labels_scores_zero(spark):
    untrained_model = fit_toxicity_model(
        create_documents_df(spark, [(1, "grobnak")]),
        create_small_dataframe(spark, [], LABEL_SCHEMA),
    )
    assert untrained_model.score(pa.array(["grobnak"])).to_pylist() == [0]


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    documents_df = create_documents_df(
        spark, [(n, f"text {n % 50:05}") for n in range(150)]
    )
    sample = sample_texts(documents_df, "text", max_texts=20, max_bytes=1000)
    assert len(set(sample)) == 20
    assert (
        sample_texts(documents_df.repartition(3), "text", max_texts=20, max_bytes=75)
        == sample[:7]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    tensors = {
        name: weights.astype(float)
        for name, weights in toxicity.initial_weights(rng).items()
    }
    tensors["inputs"] = rng.normal(size=(6, tensors["input"].shape[2], 3))
    mask = np.arange(6)[:, None] < [6, 1, 4]
    d_logits = rng.normal(size=3)

    def compute_loss(perturbed):
        return (
            toxicity.window_logits(perturbed, perturbed["inputs"], mask)[0] @ d_logits
        )

    d_inputs, gradients = toxicity.window_logits(
        tensors, tensors["inputs"], mask, learning=True
    )[1](d_logits)
    assert tensors.keys() - gradients.keys() == {"inputs", "embedding"}
    for name, gradient in (gradients | {"inputs": d_inputs}).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            tensors | {name: tensors[name] + step}
        ) - compute_loss(tensors | {name: tensors[name] - step})
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-5), name
