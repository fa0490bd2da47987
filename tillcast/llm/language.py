"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
transposed, one bit per language in every slot, so a single probe returns all the languages that contain an n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    isnotnull,
    pmod,
    xxhash64,
)

from tillcast.llm.frames import materialise, broadcast_model, text_or_empty
from tillcast.llm.texts import (
    SLICE_BYTES,
    code_points,
    in_categories,
    map_texts,
    mix,
    segment_ids,
    text_slices,
)
from tillcast.runtime import create_small_dataframe

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
SLOT_BITS = 21
NUM_HASHES = 2
MAX_LANGUAGES = 512
# An n-gram must meet both thresholds to be added to a language's filter. MIN_FREQUENCY applies to its share of the
# language's n-grams, which caps a filter at 200,000 entries. MIN_RELATIVE_FREQUENCY is relative to the n-gram's highest
# frequency in any language, which excludes quotations from other languages.
MIN_FREQUENCY = 5e-6
MIN_RELATIVE_FREQUENCY = 0.3
_COUNT_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, most common language first. Bit b of `masks[g, slot]` belongs to language 8g + b."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams found in each language's filter, corrected for false positives."""
        histograms = np.zeros((len(self.masks), len(texts) * 256), np.int64)
        for ngram_hashes, text_indices in _iter_ngram_hashes(texts, SLICE_BYTES):
            slots = _get_bloom_slots(ngram_hashes)
            for histogram, masks in zip(histograms, self.masks, strict=True):
                match_masks = np.bitwise_and.reduce(
                    [masks.take(slot) for slot in slots]
                )
                histogram += np.bincount(
                    text_indices << 8 | match_masks, minlength=len(histogram)
                )
        histograms = histograms.reshape(len(self.masks), len(texts), 256)
        bits = np.arange(256)[:, None] >> np.arange(8) & 1
        hits = np.hstack(histograms @ bits)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(histograms[0].sum(axis=1, keepdims=True), 1)
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the language with the highest coverage for each text, with that coverage as its score."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            coverage = self.coverage(texts.filter(has_letters))
            predictions[has_letters] = np.array(self.languages, object)[
                coverage.argmax(axis=1)
            ]
            scores[has_letters] = coverage.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def fit_language_filters(
    examples_df: DataFrame, texts_per_language: int = 5000
) -> LanguageFilters:
    """Fit the Bloom filters on the `text` and `lang` columns, ignoring rows where either is null.

    Texts are deduplicated, and languages with more than `texts_per_language` are downsampled by hash to about that
    many. Counting is distributed, and only the finished filters, 256 kB each, are collected to the driver.
    """
    labelled_df = examples_df.filter(isnotnull("lang")).select(
        "lang", text_or_empty("text").alias("text")
    )
    labelled_df = labelled_df.filter(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("text")
    )
    counts_df = labelled_df.groupBy("lang").agg(count_distinct("draw").alias("texts"))
    lang_counts = (
        counts_df.orderBy(desc("texts"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    sample_df = labelled_df.join(
        broadcast(
            create_small_dataframe(
                examples_df.sparkSession, lang_counts, counts_df.schema
            )
        ),
        "lang",
    )
    sample_df = (
        sample_df.filter(pmod("draw", "texts") < texts_per_language)
        .select("lang", "text")
        .distinct()
    )
    filters_df = (
        _select_profile_ngrams(sample_df)
        .groupBy("lang")
        .applyInArrow(_build_bloom_filter, "lang string, bits binary")
    )

    languages = tuple(row.lang for row in lang_counts)
    masks = np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for lang, packed_bits in filters_df.collect():
        lang_index = languages.index(lang)
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        masks[lang_index // 8] |= bits << lang_index % 8
        false_positive_rates[lang_index] = bits.mean() ** NUM_HASHES
    return LanguageFilters(languages, masks, false_positive_rates)


def identify_languages(documents_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace `lang_pred` and `score`, that language's n-gram coverage of the full text, without a shuffle.

    All rows are preserved, including duplicates, and empty input gives empty output. Texts that are null or contain no
    letters get `und` and 0, as do all texts if the model has no languages. Ties go to the more common language. Each
    task uses about 30 bytes of memory per character of its longest text.
    """
    broadcast_filters = broadcast_model(documents_df.sparkSession, filters)
    prediction = map_texts(
        "text",
        lambda texts: broadcast_filters.value.predict(texts),
        "lang string, score double",
    )
    return documents_df.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _select_profile_ngrams(sample: DataFrame) -> DataFrame:
    counts_df = sample.mapInArrow(_count_ngrams, "lang string, gram long, uses long")
    counts_df = materialise(
        counts_df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")),
        "ngram-counts",
    )
    totals_df = broadcast(counts_df.groupBy("lang").agg(F.sum("uses").alias("total")))
    frequency = col("uses") / col("total")
    frequent_df = counts_df.join(totals_df, "lang").filter(frequency >= MIN_FREQUENCY)
    frequent_df = frequent_df.withColumn(
        "highest", F.max(frequency).over(Window.partitionBy("gram"))
    )
    return frequent_df.filter(
        frequency >= MIN_RELATIVE_FREQUENCY * col("highest")
    ).select("lang", "gram")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for batch_slice in text_slices(texts, _COUNT_BATCH_BYTES):
                for ngram_hashes, _ in _iter_ngram_hashes(
                    texts[batch_slice], _COUNT_BATCH_BYTES
                ):
                    unique_hashes, counts = np.unique(
                        ngram_hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": unique_hashes,
                            "uses": counts,
                        }
                    )


def _build_bloom_filter(profile: pa.Table) -> pa.Table:
    bits = np.zeros(1 << SLOT_BITS, bool)
    bits[np.concatenate(_get_bloom_slots(profile["gram"].to_numpy()))] = True
    return pa.table(
        {"lang": profile["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def _get_bloom_slots(ngram_hashes: np.ndarray) -> list[np.ndarray]:
    return [
        ngram_hashes.view(np.int64) >> probe * SLOT_BITS & (1 << SLOT_BITS) - 1
        for probe in range(NUM_HASHES)
    ]


def _iter_ngram_hashes(
    texts: pa.Array, step: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of all n-grams and the indices of their source texts, `step` positions at a time.

    Texts are lowercased and padded with spaces, and each run of non-letters is collapsed into a single separator.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    char_codes, offsets = code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    is_letter = in_categories(char_codes, "LM")
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    symbols = (char_codes * is_letter)[keep_mask]
    text_indices = segment_ids(offsets)[keep_mask]
    for start in range(0, len(symbols), step):
        ngram_hashes = np.zeros(step, np.uint64)
        start_text_indices = text_indices[start : start + step]
        for shift in range(MAX_NGRAM_LENGTH):
            end_positions = slice(start + shift, start + shift + step)
            size = len(symbols[end_positions])
            ngram_hashes = mix(ngram_hashes[:size] + symbols[end_positions])
            valid_mask = (
                text_indices[end_positions] == start_text_indices[:size]
                if shift
                else symbols[end_positions] > 0
            )
            yield ngram_hashes[valid_mask], start_text_indices[:size][valid_mask]
