"""A bidirectional LSTM that labels each text block of a page as article or boilerplate, based on Leonhardt et al.

Each block is represented by its tag path, hashed words and a few structural metrics. The LSTM runs over all blocks of
the page, so the same short line can be kept inside an article and dropped in a comment section.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.llm import recurrent
from tillcast.llm.extraction.blocks import Element, Page, joined_lines
from tillcast.llm.extraction.examples import (
    Example,
    SyntheticPageGenerator,
    infer_labels_from_markup,
)
from tillcast.llm.extraction.names import BOILERPLATE_NAMES, LAYOUT_WORDS
from tillcast.llm.frames import sample_texts, broadcast_model
from tillcast.llm.recurrent import LSTM, Weights, sigmoid
from tillcast.llm.texts import (
    bounded_slices,
    find_words,
    map_texts,
    offsets_of,
    segment_ids,
    prefix_hashes,
    utf8_bytes,
)

_PATH_VECTOR_DIM = 256
# Common boilerplate names share one path bit, so what the model learns from one name generalises to the others.
# A second bit replaces a boilerplate name where its meaning is ambiguous.
_FURNITURE_BIT, _DOUBTFUL_BIT = 1, 2
_WORD_BUCKETS = 32
_NUM_BLOCK_METRICS = 17
_PROJECTION_DIM = 32
_HIDDEN_DIM = 24
_PAGES_PER_STEP = 32
_BLOCKS_PER_BATCH = 4096
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LabellerTrainingConfig:
    """Page sample limits, number of synthetic layouts, number of training steps and random seed."""

    max_pages: int = 400
    max_bytes: int = 16 << 20
    layouts: int = 3000
    steps: int = 600
    seed: int = 42


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier: the path bitmask for each known tag or class name, and the network weights."""

    names: dict[str, int]
    weights: Weights

    def label(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """Return a boolean mask of article blocks for each page. Pages of similar length are batched together."""
        block_counts = np.array([len(page.blocks) for page in pages])
        labels = [np.zeros(0, bool)] * len(pages)
        length_buckets = np.ceil(np.log2(block_counts + 1))
        for bucket in np.unique(length_buckets[block_counts > 0]):
            page_indices = np.flatnonzero(length_buckets == bucket)
            for batch_slice in bounded_slices(
                block_counts[page_indices], _BLOCKS_PER_BATCH
            ):
                batch_indices = page_indices[batch_slice]
                features = build_block_features(
                    [pages[i] for i in batch_indices], self.names
                )
                logits, _ = block_logits(
                    self.weights, features, block_counts[batch_indices]
                )
                for i, (start, end) in zip(
                    batch_indices,
                    pairwise(offsets_of(block_counts[batch_indices])),
                    strict=True,
                ):
                    labels[i] = logits[start:end] > 0
        return labels

    def extract(self, htmls: pa.Array) -> pa.Array:
        """Extract the article text of each page, one block per line."""
        pages = list(map(Page, htmls.to_pylist()))
        articles = map(compress, (page.blocks for page in pages), self.label(pages))
        return pa.array(list(map(joined_lines, articles)), pa.string())


def fit_block_labeller(
    pages_df: DataFrame, config: LabellerTrainingConfig = LabellerTrainingConfig()
) -> BlockLabeller:
    """Fit a labeller on a bounded sample of the `html` column, using only synthetic layouts if it has no text."""
    sampled_pages = list(
        map(Page, sample_texts(pages_df, "html", config.max_pages, config.max_bytes))
    )
    return train(build_weakly_labelled_examples(sampled_pages, config), config)


def extract_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add or replace the `text` column with the article extracted from the full `html`, without a shuffle.

    All rows are preserved, including duplicates, and empty input gives empty output. The text is empty if the HTML is
    null, empty or contains no article. Each task uses about 3 KB of memory per block of its longest page.
    """
    broadcast_labeller = broadcast_model(pages_df.sparkSession, labeller)
    article_text = map_texts(
        "html",
        lambda htmls: broadcast_labeller.value.extract(htmls),
        "string",
        _SLICE_BYTES,
    )
    return pages_df.withColumn("text", article_text)


def build_weakly_labelled_examples(
    pages: Sequence[Page], config: LabellerTrainingConfig
) -> list[Example]:
    """Combine pages labelled from their article markup with synthetic layouts generated from the pages' texts."""
    markup_examples = [
        (page, labels)
        for page in pages
        if any(labels := infer_labels_from_markup(page))
    ]
    texts = [
        block.text for page in pages for block in page.blocks if block.link_share < 0.5
    ]
    generator = SyntheticPageGenerator(
        texts or ["word " * count for count in range(1, 100)], config.seed
    )
    return markup_examples + [generator.example() for _ in range(config.layouts)]


def train(
    examples: Sequence[Example],
    config: LabellerTrainingConfig = LabellerTrainingConfig(),
) -> BlockLabeller:
    """Train a labeller on pages with per-block labels, either weak or manually annotated."""
    rng = np.random.default_rng(config.seed)
    pages, labels = zip(
        *sorted((ex for ex in examples if ex[1]), key=lambda ex: len(ex[1])),
        strict=True,
    )
    name_counts = Counter(
        name
        for page in pages
        for name in sorted({n for element in page.elements for n in element.names})
    )
    common_names = [
        name
        for name, count in name_counts.most_common(_PATH_VECTOR_DIM - 2)
        if count >= 3
    ]
    name_masks = {
        name: 1 << bit | _FURNITURE_BIT * (name in BOILERPLATE_NAMES)
        for bit, name in enumerate(common_names, 2)
    }
    features = [
        build_block_features([page], name_masks).astype(np.float16) for page in pages
    ]
    weights = init_weights(rng)

    def compute_gradients() -> Weights:
        # Pages are sorted by length, so sampling each minibatch from one index window keeps padding low.
        radius = len(pages) // 8 + 1
        batch_indices = np.abs(
            rng.integers(len(pages)) + rng.integers(-radius, radius, _PAGES_PER_STEP)
        )
        batch_indices = np.minimum(batch_indices, 2 * len(pages) - 1 - batch_indices)
        block_counts = np.array([len(labels[i]) for i in batch_indices])
        batch = np.vstack([features[i] for i in batch_indices], dtype=np.float32)
        logits, backward = block_logits(weights, batch, block_counts, learning=True)
        return backward(
            (sigmoid(logits) - np.concatenate([labels[i] for i in batch_indices]))
            / len(logits)
        )

    recurrent.minimise_with_adam(weights, compute_gradients, config.steps, rate=0.015)
    return BlockLabeller(name_masks, weights)


def init_weights(rng: np.random.Generator) -> Weights:
    """Randomly initialise the network weights."""
    return recurrent.init_recurrent_weights(LSTM, _PROJECTION_DIM, _HIDDEN_DIM, rng) | {
        "projection": recurrent.random_weights(
            rng, _PROJECTION_DIM, _PATH_VECTOR_DIM + _WORD_BUCKETS + _NUM_BLOCK_METRICS
        ),
        "output": recurrent.random_weights(rng, 2 * _HIDDEN_DIM),
    }


def block_logits(
    weights: Weights,
    features: np.ndarray,
    block_counts: np.ndarray,
    learning: bool = False,
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return per-block logits for concatenated pages and a backward function that computes the weight gradients."""
    projected = np.tanh(features @ weights["projection"].T)
    valid_mask = np.arange(block_counts.max()) < block_counts[:, None]

    def pad_sequences(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((*valid_mask.shape, rows.shape[1]), rows.dtype)
        padded[valid_mask] = rows
        return padded.transpose(1, 2, 0)

    states, lstm_backward = recurrent.run_bidirectional(
        LSTM, weights, pad_sequences(projected), valid_mask.T, learning
    )
    context = states.transpose(2, 0, 1)[valid_mask]

    def backward(d_logits: np.ndarray) -> Weights:
        d_inputs, gradients = lstm_backward(
            pad_sequences(np.outer(d_logits, weights["output"]))
        )
        d_projected = d_inputs.transpose(2, 0, 1)[valid_mask] * (1 - projected**2)
        return gradients | {
            "projection": d_projected.T @ features,
            "output": d_logits @ context,
        }

    return context @ weights["output"], backward


def build_block_features(
    pages: Sequence[Page], name_masks: dict[str, int]
) -> np.ndarray:
    """Build one feature row per block from its multi-hot tag path, hashed word frequencies and structural metrics."""
    paths = b"".join(
        path.to_bytes(_PATH_VECTOR_DIM // 8)
        for page in pages
        for path in _encode_paths(page, name_masks)
    )
    data, offsets = utf8_bytes(
        pc.utf8_lower(pa.array([block.text for page in pages for block in page.blocks]))
    )
    words = find_words(data, data != ord(" "), offsets)
    (hashes,) = prefix_hashes(words.symbols, words.bounds, (None,))
    flat_indices = (
        segment_ids(words.offsets) * _WORD_BUCKETS
        + hashes.view(np.int64) % _WORD_BUCKETS
    )
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    feature_groups = [
        np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, _PATH_VECTOR_DIM),
        counts / (np.diff(words.offsets)[:, None] + 4),
        np.log1p([row for page in pages for row in _compute_block_metrics(page)]),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _encode_paths(page: Page, name_masks: dict[str, int]) -> list[int]:
    """Encode the names on each block's path as a bitmask, skipping whole-page wrappers as they carry no signal."""
    paths = [0]
    for element in page.elements[1:]:
        path = paths[element.parent]
        if element.end - element.start < max(len(page.blocks), 2):
            for name in element.names:
                path |= (
                    _DOUBTFUL_BIT
                    if _is_ambiguous_boilerplate_name(name, element, page)
                    else name_masks.get(name, 0)
                )
        paths.append(path)
    return [paths[block.element] for block in page.blocks]


def _is_ambiguous_boilerplate_name(name: str, element: Element, page: Page) -> bool:
    """Return whether `name` is a boilerplate name on an element that may actually wrap the article."""
    if name == "<form>":
        return page.holds_headline(element) or page.prose_share(element) > 0.5
    return name in LAYOUT_WORDS and page.holds_headline(element)


def _compute_block_metrics(page: Page) -> list[tuple[float, ...]]:
    """Compute each block's length, link density, position, prose and headline context, and container repetition."""
    sibling_counts = Counter(
        (element.parent, element.names) for element in page.elements
    )
    rows, prev_depth = [], 0
    for block_index, (text, element_index, link_share, *_) in enumerate(page.blocks):
        box = page.elements[page.elements[element_index].box]
        container = (
            box
            if box.end - box.start > 1
            else page.elements[page.elements[box.parent].box]
        )
        outer_container = page.elements[page.elements[container.parent].box]
        rows.append(
            (
                len(text) / 50,
                link_share,
                page.elements[element_index].inset > 0,
                text[-1:] in ".!?。",
                len(text) / len(page.title) if text and text in page.title else 0,
                block_index / len(page.blocks),
                page.prose_share(container),
                page.prose_share(outer_container),
                (container.end - container.start) / len(page.blocks),
                page.holds_headline(container),
                page.holds_headline(outer_container),
                page.holds_headline(page.elements[0]),
                min(sibling_counts[container.parent, container.names] - 1, 4),
                container.start == block_index,
                container.end == block_index + 1,
                min(max(box.depth - prev_depth, 0), 3),
                min(max(prev_depth - box.depth, 0), 3),
            )
        )
        prev_depth = box.depth
    return rows
