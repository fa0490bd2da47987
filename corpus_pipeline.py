"""Convert raw documents to training tokens: toxicity filtering, deduplication, decontamination, PII redaction, encoding.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_DIR OUTPUT_DIR [--work-dir FOLDER]

The input directory contains the `documents`, `labels` and `benchmark` tables. Each stage consumes the previous stage's
output, and all but the last preserve the input columns. Null and empty texts pass every stage and produce no tokens,
duplicate rows are reduced to one, and empty input produces empty output. Texts are never truncated, so a task needs
memory of roughly 100 times the size of a single text. Extra columns pass through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillcast.llm import byte_pairs
from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.duplicates.join import NearDuplicateJoin
from tillcast.llm.frames import materialise, read_table
from tillcast.llm.jobs import MULTILINGUAL_RANKS, resolve_vocabulary_path
from tillcast.llm.sanitisation import sanitise
from tillcast.llm.toxicity import drop_toxic, fit_toxicity_model
from tillcast.runtime import session_builder
from tillcast.sources import files


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in `sf_dir` and drop the documents it classifies as toxic.

    Null and empty texts are kept. One toxic window is enough to drop a long text. Duplicate rows get the same result.
    """
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share at least 80% of their five-word shingles and keep the smallest id per cluster.

    If several rows tie on id, one is kept. Null texts, empty texts and rows with a null id never match other rows.
    """
    return NearDuplicateJoin().drop_from(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table anywhere in their text.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that disclose it, and recompute `n_chars` for the modified texts.

    No rows are dropped. Rows with nothing to redact, including null and empty texts, are unchanged.
    """
    spans_column = f"findings_{uuid.uuid4().hex}"
    redacted_df = sanitise(docs, spans_column=spans_column)
    if "n_chars" in docs.columns:
        n_chars = when(size(spans_column) > 0, length("text")).otherwise(col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", n_chars)
    return redacted_df.drop(spans_column)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and return its `doc_id`, `n_tokens`, `token_ids` and decoded `text`.

    Each input row produces one output row. Null and empty texts have no tokens. Other columns are dropped.
    """
    ranks = byte_pairs.load_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS))
    return byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", hide_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run all stages like `run`, checkpointing each output in `work_dir` so that reruns skip completed stages.

    Each checkpoint is keyed by its input path, so it is never reused for a different input directory or after an
    upstream stage is recomputed. Each attempt writes to its own directory, and nothing is deleted. The input tables
    must not change between calls.
    """
    docs = read_table(spark, sf_dir, "documents")
    source_path = files.qualify_path(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = (
            f"{work_dir}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source_path).hex}"
        )
        source_path = next(
            (
                attempt
                for attempt in files.list_children(spark, stage_dir)
                if files.is_complete(spark, attempt)
            ),
            None,
        )
        if source_path is None:
            source_path = files.qualify_path(spark, f"{stage_dir}/{uuid.uuid4().hex}")
            stage(spark, docs, sf_dir).write.parquet(source_path, compression="zstd")
        docs = spark.read.parquet(source_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    parser.add_argument(
        "--work-dir",
        help="shared folder that keeps finished stages, so that a rerun skips them",
    )
    arguments = parser.parse_args()
    session = session_builder().appName("corpus pipeline").getOrCreate()
    if arguments.work_dir:
        encoded = run_with_checkpoints(session, arguments.input_dir, arguments.work_dir)
    else:
        encoded = run(session, arguments.input_dir)
    encoded.write.parquet(arguments.output_dir)
