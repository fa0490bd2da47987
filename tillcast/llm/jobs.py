"""Jobs that run each corpus operator on a full corpus table with production settings.

The jobs return one compact row per input row, with digests in place of large outputs, so that runs can be compared.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from tillcast.batches import flat_values, list_sizes
from tillcast.llm import byte_pairs
from tillcast.llm.audit.interactions import (
    QualityFilters,
    audit_filters,
    profile_documents,
)
from tillcast.llm.decontamination import mark_contamination
from tillcast.llm.duplicates.join import NearDuplicateJoin
from tillcast.llm.duplicates.shingles import JaccardSimilarity
from tillcast.llm.extraction.labeller import extract_main_text, fit_block_labeller
from tillcast.llm.frames import read_table
from tillcast.llm.language import fit_language_filters, identify_languages
from tillcast.llm.repeats.removal import SubstringDeduplicator
from tillcast.llm.sanitisation import ENTITY_KINDS, sanitise
from tillcast.llm.search import quantise, top_k_search
from tillcast.llm.spelling.variants import SpellingVariants, word_occurrences
from tillcast.llm.texts import offsets_of
from tillcast.llm.token_store import read_token_store, write_token_store
from tillcast.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from tillcast.llm.warc.archive import archive_pages, read_archived_pages
from tillcast.runtime import new_temp_folder

STORE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
NEAR_DUPLICATE_SIMILARITY = JaccardSimilarity(shingle_words=3, percent=85)
END_OF_DOCUMENT_ID = 0
QUANTISATION_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def language_identification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are excluded from training and marked `held_out`."""
    documents_df = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    filters = fit_language_filters(documents_df.filter(~col("held_out")))
    return identify_languages(documents_df, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the article text of each web page, removing menus, adverts, comments and other boilerplate."""
    pages_df = read_table(spark, input_dir, "pages")
    extracted_df = extract_main_text(pages_df, fit_block_labeller(pages_df))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep in each cluster."""
    return NearDuplicateJoin(NEAR_DUPLICATE_SIMILARITY).classes(
        read_table(spark, input_dir, "documents")
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII entities, plus all `spans` changed by sanitisation."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitise(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth are marked `held_out` and their labels are excluded from training."""
    documents_df = read_table(spark, input_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = fit_toxicity_model(
        documents_df, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def web_archive_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read the records back. Response sizes and digests come from the stored payload."""
    archive_dir = output_dir or new_temp_folder(spark, "archives")
    archive_pages(read_table(spark, input_dir, "pages"), archive_dir)
    is_revisit = col("warc_type") == "revisit"
    declared_digest = substring_index("warc_payload_digest", ":", -1)
    return read_archived_pages(spark, archive_dir).select(
        "page_id",
        when(is_revisit, col("payload_length"))
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        col("warc_type").alias("record_type"),
        col("refers_to_page_id").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching benchmark items."""
    marked_df = mark_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_store_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each one's offset, length and checksum."""
    store_dir = output_dir or new_temp_folder(spark, "token-store")
    tokenizer_path = resolve_vocabulary_path(STORE_TOKENIZER, tokenizer_dir)
    write_token_store(
        read_table(spark, input_dir, "documents"),
        store_dir,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32(_pack_uint32_le("token_ids")).alias("ids_crc32")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def byte_pair_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, and return digests of its token ids and decoded bytes."""
    ranks = byte_pairs.load_ranks(
        resolve_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return byte_pairs.decode(
        byte_pairs.encode(read_table(spark, input_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(_pack_uint32_le("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, excluding itself, by inner product after quantisation."""
    vector = quantise("embedding", QUANTISATION_SCALE).alias("vector")
    vectors_df = read_table(spark, input_dir, "embeddings").select("vec_id", vector)
    return top_k_search(
        vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors_df,
        NUM_NEIGHBOURS,
    )


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per source what each ordering of the five quality filters removes, including labelled document counts."""
    profiles_df = profile_documents(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )
    loss_columns = {"good_lost": "good", "toxic_lost": "toxic"}
    return audit_filters(
        profiles_df,
        QualityFilters().failures(),
        "source",
        loss_columns,
        frequency="repeats",
    )


def spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each frequent word in the documents to the more common spelling it may be a variant of."""
    return SpellingVariants().group(
        word_occurrences(read_table(spark, input_dir, "documents"))
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages repeated anywhere in the corpus; return per-document removal counts and a digest of the rest."""
    deduplicated_df = SubstringDeduplicator().apply(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    span_lengths = transform("removed_spans", lambda span: span["end"] - span["start"])
    n_removed = aggregate(
        span_lengths, lit(0).cast("long"), lambda acc, length: acc + length
    )
    return deduplicated_df.withColumn("n_removed", n_removed).select(
        "doc_id",
        (octet_length("kept_bytes") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _pack_uint32_le(column: str) -> Column:
    """Pack an array of ids into binary as unsigned 32-bit little-endian integers."""

    @arrow_udf("binary")
    def pack_ids(ids: pa.Array) -> pa.Array:
        offsets = (offsets_of(list_sizes(ids)) * 4).astype(np.int32)
        values = flat_values(ids).astype("<u4")
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        )

    return pack_ids(column)
