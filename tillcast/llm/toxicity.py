"""Toxicity scoring using a bidirectional GRU with attention pooling over overlapping word windows.

Each word has two groups of features. Its word-level features (views) are the word itself, its stems and its suffix.
Its character features are n-grams max-pooled over all positions, so a stem is detected anywhere in a compound or in a
script without spaces. Each view and n-gram contributes a learned embedding and an evidence value: the log odds ratio
of toxicity among the training texts that contain it. A text's score is its maximum window score, so a single insult in
a long text is not diluted.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.random import Generator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from tillcast.llm import recurrent
from tillcast.llm.frames import sample_texts, materialise, broadcast_model
from tillcast.llm.recurrent import GRU, Weights, sigmoid
from tillcast.llm.texts import (
    SLICE_BYTES,
    bounded_slices,
    code_points,
    find_words,
    in_categories,
    map_texts,
    mix,
    offsets_of,
    segment_ids,
    positions_in_segments,
    prefix_hashes,
)

logger = logging.getLogger(__name__)

THRESHOLD = 0.5
WINDOW_WORDS = 32
WINDOW_STRIDE = 24
# A word's views are `word[:length]` for each of these lengths, plus its suffix. Views of the same kind share hash
# buckets, so a stem maps to the same view regardless of which suffix was stripped.
_PREFIX_LENGTHS = (None, -1, -2, -3, -4, 6)
_SUFFIX_LENGTH = 5
_VIEW_KINDS = (0, 1, 1, 1, 1, 2, 3)
_NUM_VIEWS = len(_VIEW_KINDS)
GRAM_LENGTHS = (4, 5, 7)
# Sentinel hash for an n-gram that would extend past the end of its word.
_NO_GRAM = 0
_GRAM_BASE = np.uint64(0x9E3779B97F4A7C15)
_NUM_BUCKETS = 1 << 22
_TAG_SHIFT = 24
_EMBEDDING_ROWS = 1 << 16
_EMBEDDING_SIZE = 4
_EMBEDDING_RATE = 0.05
_VIEW_INPUT_SIZE = 2 * _EMBEDDING_SIZE + _NUM_VIEWS
_INPUT_SIZE = _VIEW_INPUT_SIZE + _EMBEDDING_SIZE + len(GRAM_LENGTHS)
_HIDDEN_SIZE = 8
_WINDOW_BATCH_SIZE = 1024
# Evidence prior: one view in a thousand is a marker that multiplies the odds of toxicity by one of these factors.
_MARKER_SHARE = 1e-3
_MARKER_ODDS = (10, 50, 1000)
# Number of clean and toxic texts per training step. Each contributes its top-scoring windows and one random window.
_TEXTS_PER_STEP = (48, 16)
_TOP_SCORING_WINDOWS = 2
_RANDOM_WINDOWS = 2
_SHORTENED_TEXTS = 3
# Feature dropout: in training this fraction of words keeps only its n-gram features, simulating text without spaces.
# Words whose n-grams have much less evidence than their views are exempt, as the text might no longer match its label.
_RUN_TOGETHER_SHARE = 0.5
_EVIDENCE_SLACK = 0.5
_SKETCH_SIZE = 16


@dataclass(frozen=True)
class ToxicityTraining:
    """Training settings: per-class limits on the labelled sample (in texts and bytes), step count and seed."""

    max_clean_texts: int = 6000
    max_toxic_texts: int = 2500
    max_bytes_per_class: int = 16 << 20
    steps: int = 300
    seed: int = 42


class HashedWords(NamedTuple):
    """Hashed word features. Word i has one row in `views` and `positions[i]` rows in `grams`."""

    views: np.ndarray
    grams: np.ndarray
    positions: np.ndarray

    def rows_of(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the `grams` row indices for the selected words, given the row offset of every word."""
        return np.repeat(offsets[words], self.positions[words]) + positions_in_segments(
            offsets_of(self.positions[words])
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, per-bucket evidence, and per-bucket `tags` (extra hash bits used to detect collisions)."""

    evidence: np.ndarray
    tags: np.ndarray
    weights: Weights

    def evidence_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up view or n-gram evidence. A tag mismatch gives 0, so bucket collisions do not flag harmless words."""
        return np.where(
            _matches_tag(hashes, self.tags),
            self.evidence.take(hashes & _NUM_BUCKETS - 1),
            0,
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 for a text without words."""
        hashed, offsets = hash_words(texts)
        inputs = word_inputs(
            self.weights,
            hashed,
            self.evidence_of(hashed.views),
            self.evidence_of(hashed.grams),
        )
        starts, lengths, text_ids = _windows(offsets)
        logits = np.full(len(texts), -np.inf)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            words, mask = _window_indices_and_mask(starts[batch], lengths[batch])
            np.maximum.at(
                logits,
                text_ids[batch],
                window_logits(self.weights, inputs.take(words, axis=0).mT, mask)[0],
            )
        return pa.array(sigmoid(logits))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTraining = ToxicityTraining(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Null ids and labels are ignored, conflicting labels resolve to toxic, and exact or near duplicates count once. If
    either class has no text containing words, training is skipped and the model scores every text 0.
    """
    by_doc = (
        labels.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    limits = dict(enumerate((config.max_clean_texts, config.max_toxic_texts)))
    samples = (
        by_doc.filter(f"toxic = {label}").orderBy(xxhash64("doc_id")).limit(n)
        for label, n in limits.items()
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(DataFrame.union(*samples)), "doc_id"
    )
    labelled = materialise(labelled, "labelled")
    clean, toxic = (
        sample_texts(
            labelled.filter(col("toxic") == label),
            "text",
            max_texts,
            config.max_bytes_per_class,
        )
        for label, max_texts in limits.items()
    )
    return train(clean, toxic, config)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the `score` column with each row's toxicity probability. Duplicate rows are preserved.

    Null and empty texts score 0, and empty input produces empty output. A task needs about 100 bytes of memory per byte
    of its longest text.
    """
    return documents.withColumn("score", _score_column(documents.sparkSession, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows with a toxicity score below `threshold`, preserving the schema. Empty input produces empty output."""
    return documents.filter(_score_column(documents.sparkSession, model) < threshold)


def train(
    clean: Sequence[str],
    toxic: Sequence[str],
    config: ToxicityTraining = ToxicityTraining(),
) -> ToxicityModel:
    """Fit a model on in-memory texts. Labels are per text, so the loss uses each text's highest-scoring window."""
    rng = np.random.default_rng(config.seed)
    weights = initial_weights(rng)
    texts_by_label = dict(enumerate((clean, toxic)))
    counts = np.zeros((2, _NUM_BUCKETS), np.int32)
    tags = np.zeros(_NUM_BUCKETS, np.int8)
    for label, texts in texts_by_label.items():
        for hashed in _deduplicate_examples(texts):
            # Toxic texts are processed last, so their tags take precedence on a bucket collision.
            hashes = np.append(hashed.views, hashed.grams)
            counts[label, hashes & _NUM_BUCKETS - 1] += 1
            tags[hashes & _NUM_BUCKETS - 1] = hashes >> _TAG_SHIFT
    if not counts.any(axis=1).all():
        logger.warning(
            "toxicity needs both clean and toxic examples; every text will score 0"
        )
        return ToxicityModel(
            np.zeros(_NUM_BUCKETS, np.float16),
            tags,
            weights | {"bias": np.float32([-np.inf])},
        )

    base_odds = counts[1].sum() / counts[0].sum()

    def leave_one_out_evidence(label: int, hashes: np.ndarray) -> np.ndarray:
        """Compute evidence without the text's own label, as for an unseen text, to avoid target leakage."""
        other_counts = counts[:, hashes & _NUM_BUCKETS - 1]
        other_counts[label] -= 1
        return np.where(
            _matches_tag(hashes, tags), _evidence(*other_counts, base_odds), 0
        )

    sampler = _CandidateWindows(texts_by_label, leave_one_out_evidence, rng)
    labels = np.repeat([0, 1], _TEXTS_PER_STEP)

    def compute_gradients() -> Weights:
        hashed, evidence, mask = sampler.draw(rng)
        dropout_mask = np.ones((len(hashed.views), _INPUT_SIZE), np.float32)
        can_drop_views = (
            _pool_by_word(evidence[1].max(axis=1), hashed)
            >= evidence[0].max(axis=1) - _EVIDENCE_SLACK
        )
        dropout_mask[
            can_drop_views & (rng.random(len(dropout_mask)) < _RUN_TOGETHER_SHARE),
            :_VIEW_INPUT_SIZE,
        ] = 0
        inputs = (word_inputs(weights, hashed, *evidence) * dropout_mask).reshape(
            *mask.shape, -1
        )
        logits, backward = window_logits(weights, inputs.mT, mask, learning=True)
        logits_by_text = logits.reshape(len(labels), -1)
        is_max = np.arange(logits_by_text.shape[1]) == logits_by_text.argmax(
            axis=1, keepdims=True
        )
        d_logits = is_max * (sigmoid(logits_by_text) - labels[:, None]) / len(labels)
        d_inputs, grads = backward(d_logits.ravel().astype(np.float32))
        _update_embeddings(
            weights["embedding"],
            hashed,
            d_inputs.mT.reshape(dropout_mask.shape) * dropout_mask,
        )
        return grads

    recurrent.minimise_with_adam(weights, compute_gradients, config.steps, rate=0.02)
    # Mini-batches use a fixed class ratio, so correct the bias to match the sample's class prior.
    weights["bias"] += np.log(
        sampler.sizes[1] / sampler.sizes[0] * _TEXTS_PER_STEP[0] / _TEXTS_PER_STEP[1]
    )
    evidence_table = np.empty(_NUM_BUCKETS, np.float16)
    for chunk, chunk_counts in zip(
        np.split(evidence_table, 256), np.split(counts, 256, axis=1), strict=True
    ):
        chunk[:] = _evidence(*chunk_counts, base_odds)
    return ToxicityModel(evidence_table, tags, weights)


def initial_weights(rng: Generator) -> Weights:
    """Initialize the network weights."""
    return recurrent.init_recurrent_weights(GRU, _INPUT_SIZE, _HIDDEN_SIZE, rng) | {
        "embedding": np.zeros((_EMBEDDING_ROWS, _EMBEDDING_SIZE), np.float32),
        "attention": recurrent.random_weights(rng, 2 * _HIDDEN_SIZE),
        "output": recurrent.random_weights(rng, 2 * _HIDDEN_SIZE),
        "bias": np.zeros(1, np.float32),
    }


def window_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[np.ndarray, Weights]]]:
    """Return each window's logit, computed from its attention-pooled GRU states, and the backward pass function."""
    states, gru_backward = recurrent.run_bidirectional(
        GRU, weights, inputs, mask, learning
    )
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, states)

    def backward(d_logits: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_values = attention * d_logits
        d_scores = d_values * (weights["output"] @ (states - pooled))
        d_states = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_inputs, grads = gru_backward(d_states)
        return d_inputs, grads | {
            "attention": np.einsum("tb,thb->h", d_scores, states),
            "output": pooled @ d_logits,
            "bias": d_logits.sum(keepdims=True),
        }

    return weights["output"] @ pooled + weights["bias"], backward


def hash_words(texts: pa.Array) -> tuple[HashedWords, np.ndarray]:
    """Return hashed features for the lowercased words of all texts, and the word offsets of the texts."""
    points, offsets = code_points(pc.utf8_lower(texts))
    symbols, bounds, offsets = find_words(points, in_categories(points, "LMN"), offsets)
    (suffixes,) = prefix_hashes(
        symbols[::-1], bounds[-1] - bounds[::-1], (_SUFFIX_LENGTH,)
    )
    hashes = [*prefix_hashes(symbols, bounds, _PREFIX_LENGTHS), suffixes[::-1]]
    views = np.column_stack([values.astype(np.int32) for values in hashes]) + np.int32(
        _VIEW_KINDS
    )

    positions = np.maximum(np.diff(bounds) - min(GRAM_LENGTHS) + 1, 1).astype(np.int32)
    starts = np.repeat(bounds[:-1], positions) + positions_in_segments(
        offsets_of(positions)
    )
    remaining = np.repeat(bounds[1:], positions) - starts
    rolling_hash = np.zeros(len(starts), np.uint64)
    grams = []
    for length in range(1, max(GRAM_LENGTHS) + 1):
        rolling_hash = (
            rolling_hash + symbols.take(starts + length - 1, mode="clip")
        ) * _GRAM_BASE
        if length in GRAM_LENGTHS:
            grams.append(
                np.where(
                    remaining >= length, rolling_hash >> np.uint64(32), _NO_GRAM
                ).astype(np.int32)
            )
    return HashedWords(views, np.column_stack(grams), positions), offsets


def word_inputs(
    weights: Weights,
    hashed: HashedWords,
    view_evidence: np.ndarray,
    gram_evidence: np.ndarray,
) -> np.ndarray:
    """Build one feature vector per word, given the evidence of its views and n-grams.

    The vector concatenates the word's embedding, the mean embedding of its other views, the evidence of all views, and
    the n-gram embeddings and evidence max-pooled over the word's positions.
    """
    word, *stems = _lookup_embeddings(weights["embedding"], hashed.views)
    grams = np.hstack(
        [sum(_lookup_embeddings(weights["embedding"], hashed.grams)), gram_evidence],
        dtype=np.float32,
    )
    return np.hstack(
        [word, sum(stems) / len(stems), view_evidence, _pool_by_word(grams, hashed)],
        dtype=np.float32,
    )


class _CandidateWindows:
    """Mini-batch sampler over each text's candidate windows: those with the highest evidence, then some random ones."""

    def __init__(
        self,
        classes: Mapping[int, Sequence[str]],
        evidence_fn: Callable,
        rng: Generator,
    ) -> None:
        def build_bag(label: int, hashed: HashedWords) -> list[np.ndarray]:
            view_evidence = evidence_fn(label, hashed.views)
            gram_evidence = evidence_fn(label, hashed.grams)
            scores = np.hstack(
                [view_evidence, _pool_by_word(gram_evidence, hashed)], dtype=np.float32
            ).sum(axis=1)
            words, mask = (
                array.T
                for array in _window_indices_and_mask(
                    *_windows(np.array([0, len(scores)]))[:2]
                )
            )
            ranked = np.argsort(-scores[words].max(axis=1))
            selected = np.append(
                np.resize(ranked, _TOP_SCORING_WINDOWS),
                rng.choice(ranked, _RANDOM_WINDOWS),
            )
            word_indices, windows = np.unique(words[selected], return_inverse=True)
            rows = hashed.rows_of(word_indices, offsets_of(hashed.positions))
            views, grams = (
                hashes.astype(np.uint16)
                for hashes in (hashed.views[word_indices], hashed.grams[rows])
            )
            layout = (
                [label],
                [len(word_indices)],
                windows[None].astype(np.uint8),
                mask[selected][None],
            )
            return [
                views,
                grams,
                hashed.positions[word_indices],
                view_evidence[word_indices],
                gram_evidence[rows],
                *layout,
            ]

        bags = (
            build_bag(label, hashed)
            for label, texts in classes.items()
            for hashed in _deduplicate_examples(texts)
        )
        (
            *words,
            view_evidence,
            gram_evidence,
            labels,
            lengths,
            self._windows,
            self._present,
        ) = _concatenate_fields(bags)
        self._words = HashedWords(*words)
        self._evidence = (view_evidence, gram_evidence)
        self.sizes = np.bincount(labels)
        self._first_words, self._first_rows = offsets_of(lengths), offsets_of(
            self._words.positions
        )

    def draw(
        self, rng: Generator
    ) -> tuple[HashedWords, tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Sample texts from each class, taking each text's top-scoring windows and one random window.

        Return the hashed words in time-major order, their evidence, and the mask of non-padding positions.
        """
        starts = np.repeat(offsets_of(self.sizes)[:-1], _TEXTS_PER_STEP)
        texts = (starts + rng.integers(np.repeat(self.sizes, _TEXTS_PER_STEP)))[:, None]
        windows = [
            *range(_TOP_SCORING_WINDOWS),
            _TOP_SCORING_WINDOWS + rng.integers(_RANDOM_WINDOWS),
        ]
        words = (
            (self._first_words[texts, None] + self._windows[texts, windows])
            .reshape(-1, WINDOW_WORDS)
            .T.ravel()
        )
        rows, (view_evidence, gram_evidence) = (
            self._words.rows_of(words, self._first_rows),
            self._evidence,
        )
        hashed = HashedWords(
            self._words.views[words],
            self._words.grams[rows],
            self._words.positions[words],
        )
        # Truncate a few clean texts (they stay clean) so the model does not associate short inputs with toxicity.
        mask = self._present[texts, windows]
        mask[:_SHORTENED_TEXTS] &= np.arange(WINDOW_WORDS) < rng.geometric(
            0.3, (_SHORTENED_TEXTS, 1, 1)
        )
        return (
            hashed,
            (view_evidence[words], gram_evidence[rows]),
            mask.reshape(-1, WINDOW_WORDS).T,
        )


def _concatenate_fields(records: Iterator[list]) -> list[np.ndarray]:
    """Concatenate each field across records. Buffers grow in place to avoid holding the data in memory twice."""
    buffers = defaultdict(bytearray)
    for record in records:
        fields = list(map(np.asarray, record))
        for i, values in enumerate(fields):
            buffers[i] += values.tobytes()
    return [
        np.frombuffer(buffers[i], field.dtype).reshape(-1, *field.shape[1:])
        for i, field in enumerate(fields)
    ]


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(spark, model)
    return map_texts("text", lambda texts: model_broadcast.value.score(texts), "double")


def _matches_tag(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    return tags.take(hashes & _NUM_BUCKETS - 1) == hashes >> _TAG_SHIFT


def _lookup_embeddings(
    embedding: np.ndarray, hashes: np.ndarray
) -> Iterator[np.ndarray]:
    return (embedding.take(column & _EMBEDDING_ROWS - 1, axis=0) for column in hashes.T)


def _pool_by_word(
    position_values: np.ndarray, hashed: HashedWords, pool: np.ufunc = np.maximum
) -> np.ndarray:
    return pool.reduceat(position_values, offsets_of(hashed.positions)[:-1])


def _update_embeddings(
    embedding: np.ndarray, hashed: HashedWords, d_inputs: np.ndarray
) -> None:
    """Apply a plain SGD step in place. Adam would update rare words as much as common ones and overfit."""
    d_word, d_stems = np.split(d_inputs[:, : 2 * _EMBEDDING_SIZE], 2, axis=1)
    # Split the max-pooling gradient equally among the positions tied for the maximum.
    gram_embeddings = sum(_lookup_embeddings(embedding, hashed.grams))
    is_max = np.float32(
        gram_embeddings
        == _pool_by_word(gram_embeddings, hashed).repeat(hashed.positions, axis=0)
    )
    d_max = d_inputs[
        :, _VIEW_INPUT_SIZE : _VIEW_INPUT_SIZE + _EMBEDDING_SIZE
    ] / _pool_by_word(is_max, hashed, np.add)
    d_grams = is_max * d_max.repeat(hashed.positions, axis=0)
    grads = (
        [d_word]
        + [d_stems / (_NUM_VIEWS - 1)] * (_NUM_VIEWS - 1)
        + [d_grams] * len(GRAM_LENGTHS)
    )
    for rows, grad in zip([*hashed.views.T, *hashed.grams.T], grads, strict=True):
        flat_indices = rows[:, None].astype(np.intp) * _EMBEDDING_SIZE + np.arange(
            _EMBEDDING_SIZE
        )
        np.subtract.at(
            embedding.ravel(), flat_indices.ravel(), _EMBEDDING_RATE * grad.ravel()
        )


def _evidence(clean: np.ndarray, toxic: np.ndarray, base_odds: float) -> np.ndarray:
    """Estimate a view's log odds ratio from its clean and toxic text counts. It is near 0 for non-markers."""
    odds = base_odds * np.array([1, *_MARKER_ODDS])
    rates = odds / (1 + odds)
    priors = [1 - _MARKER_SHARE] + [_MARKER_SHARE / len(_MARKER_ODDS)] * len(
        _MARKER_ODDS
    )
    logp = np.array(
        [
            np.log(p) + toxic * np.log(q) + clean * np.log1p(-q)
            for p, q in zip(priors, rates, strict=True)
        ]
    )
    posterior = np.exp(logp - logp.max(axis=0))
    rate = np.tensordot(rates, posterior, axes=1) / posterior.sum(axis=0)
    return np.log(rate / (1 - rate) / base_odds).astype(np.float16)


def _deduplicate_examples(texts: Sequence[str]) -> Iterator[HashedWords]:
    """Yield each text's hashed words, skipping texts without words and near duplicates that would inflate counts."""
    seen = set()
    for chunk in bounded_slices(list(map(len, texts)), SLICE_BYTES // 4):
        (views, grams, positions), offsets = hash_words(pa.array(texts[chunk]))
        row_offsets = offsets_of(positions)
        for start, end in pairwise(offsets):
            words = views[start:end, 0].astype(np.uint64)
            sketch = set(
                np.sort(mix(mix(mix(words) + np.roll(words, 1)) + np.roll(words, 2)))[
                    :_SKETCH_SIZE
                ].tolist()
            )
            if len(sketch - seen) > len(sketch) / 2:
                yield HashedWords(
                    views[start:end],
                    grams[row_offsets[start] : row_offsets[end]],
                    positions[start:end],
                )
            seen |= sketch


def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, length and text index of the sliding windows that cover all words."""
    word_counts = np.diff(offsets)
    window_offsets = offsets_of(
        (word_counts > 0)
        + -(-np.maximum(word_counts - WINDOW_WORDS, 0) // WINDOW_STRIDE)
    )
    text_ids = segment_ids(window_offsets)
    starts = offsets[text_ids] + positions_in_segments(window_offsets) * WINDOW_STRIDE
    return starts, np.minimum(offsets[text_ids + 1] - starts, WINDOW_WORDS), text_ids


def _window_indices_and_mask(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index at each time step of each window, and the mask of non-padding positions."""
    steps = np.arange(WINDOW_WORDS)[:, None]
    return starts + np.minimum(steps, lengths - 1), steps < lengths
