"""Exact top-k inner-product search by term-at-a-time accumulation.

Each task holds one block of queries and streams the stored candidates block by block. For each candidate block it
builds an inverted index with a posting list per dimension, accumulates the weighted postings of each query's non-zero
terms into a dense score array, selects the top k with a partial sort, and merges them into the running top k. Every
vector is shuffled a fixed number of times, and scores are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, isnotnull, transform, when

from tillcast.batches import flat_values, list_sizes
from tillcast.llm.frames import materialise
from tillcast.llm.texts import offsets_of, segment_ids, positions_in_segments
from tillcast.runtime import new_temp_folder
from tillcast.sources import files

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
# Number of score cells accumulated at once, sized to fit in the CPU cache.
_ACCUMULATOR_CELLS = 1 << 17
# Posting lists covering at least this fraction of a block are stored densely, as a vector add beats a scatter-add.
_FULL_POSTING_SHARE = 1 / 16


class _Posting(NamedTuple):
    rows: np.ndarray | slice
    weights: np.ndarray


def quantise(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ties go to the smaller `vec_id`,
    and a query never matches its own id. Rows with a null id, vector or component are dropped. Rows are deduplicated
    by id, keeping the greatest vector. Short vectors are treated as zero-padded, and scores saturate at 64 bits.
    If either input is empty, so is the result. A task holds one block of each input in memory.
    """
    spark = queries.sparkSession
    valid_queries = materialise(_deduplicate_valid_vectors(queries), "queries")
    _deduplicate_valid_vectors(candidates).write.parquet(
        folder := new_temp_folder(spark, "candidates")
    )
    location = files.arrow_location(spark, folder)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if query_batches := list(batches):
            query_table = pa.Table.from_batches(query_batches)
            top_k = np.empty((3, 0), np.int64)
            for candidate_batch in _read_parquet_batches(*location, candidate_block):
                top_k, _ = _top_k_per_query(
                    np.hstack([top_k, _search_tile(query_table, candidate_batch, k)]), k
                )
            (query_ids, candidate_ids, scores), ranks = _top_k_per_query(top_k, k)
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "rank": ranks,
                    "vec_id": candidate_ids,
                    "score": scores,
                }
            )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-valid_queries.count() // query_block)
    )
    return valid_queries.repartition(num_partitions, "vec_id").mapInArrow(
        search_partition, _RESULT_SCHEMA
    )


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.filter(
        isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _read_parquet_batches(
    filesystem: fs.FileSystem, folder: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    for entry in filesystem.get_file_info(fs.FileSelector(folder)):
        if entry.extension == "parquet":
            with filesystem.open_input_file(entry.path) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    batch_size, use_threads=False
                )


def _search_tile(queries: pa.Table, candidates: pa.RecordBatch, k: int) -> np.ndarray:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vectors = queries["vector"].combine_chunks()
    candidate_vectors = candidates["vector"]
    results = []
    dtype = _accumulator_type(query_vectors, candidate_vectors)
    postings = _build_inverted_index(candidate_vectors, dtype)
    batch_size = max(1, _ACCUMULATOR_CELLS // len(candidate_ids))
    for start in range(0, len(query_vectors), batch_size):
        scores = _accumulate_scores(
            query_vectors[start : start + batch_size],
            postings,
            len(candidate_ids),
            dtype,
        )
        results.append(
            _select_top_k(
                scores, query_ids[start : start + batch_size], candidate_ids, k
            )
        )
    return np.hstack(results)


def _top_k_per_query(results: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` results and their ranks. Each array column is a (query id, candidate id, score)."""
    query_ids, candidate_ids, scores = results
    ranks = (
        positions_in_segments(
            offsets_of(np.unique(query_ids, return_counts=True)[1])
        ).astype(np.int32)
        + 1
    )
    return (
        results[:, np.lexsort((candidate_ids, ~scores, query_ids))[ranks <= k]],
        ranks[ranks <= k],
    )


def _nonzero_components(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, dimension and weight of every non-zero component."""
    offsets = offsets_of(list_sizes(vectors))
    weights = flat_values(vectors)
    is_nonzero = weights != 0
    return (
        segment_ids(offsets)[is_nonzero],
        positions_in_segments(offsets)[is_nonzero],
        weights[is_nonzero],
    )


def _accumulator_type(queries: pa.Array, candidates: pa.Array) -> type:
    """Return the narrowest integer type that fits every partial score, bounded by the product of the largest norms."""
    bound = 1.0
    for rows, _, weights in map(_nonzero_components, (queries, candidates)):
        bound *= np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=1))
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if bound < 0.99 * np.iinfo(dtype).max
        ),
        object,
    )


def _build_inverted_index(
    vectors: pa.Array, dtype: type, full_share: float = _FULL_POSTING_SHARE
) -> dict[int, _Posting]:
    rows, terms, weights = _nonzero_components(vectors)
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, entries in zip(
        unique_terms.tolist(), np.split(order, starts)[1:], strict=True
    ):
        if len(entries) < full_share * len(vectors):
            postings[term] = _Posting(rows[entries], weights[entries].astype(dtype))
        else:
            postings[term] = _Posting(slice(None), np.zeros(len(vectors), dtype))
            postings[term].weights[rows[entries]] = weights[entries].astype(dtype)
    return postings


def _accumulate_scores(
    queries: pa.Array, postings: dict[int, _Posting], width: int, dtype: type
) -> np.ndarray:
    scores = np.zeros((len(queries), width), dtype)
    for term, query_posting in _build_inverted_index(
        queries, dtype, full_share=0.5
    ).items():
        if posting := postings.get(term):
            both_sparse = isinstance(query_posting.rows, np.ndarray) and isinstance(
                posting.rows, np.ndarray
            )
            rows = query_posting.rows[:, None] if both_sparse else query_posting.rows
            scores[rows, posting.rows] += (
                query_posting.weights[:, None] * posting.weights
            )
    return (
        scores.clip(-(2**63), 2**63 - 1).astype(np.int64) if dtype is object else scores
    )


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, candidate_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the query id, candidate id and score of each row's top `k`, excluding self-matches.

    `candidate_ids` must be sorted in ascending order.
    """
    kth = max(0, len(candidate_ids) - k - 1)
    rows, columns = np.nonzero(
        scores >= np.partition(scores, kth, axis=1)[:, kth, None]
    )
    is_not_self = query_ids[rows] != candidate_ids[columns]
    rows = rows[is_not_self]
    columns = columns[is_not_self]
    order = np.lexsort((columns, ~scores[rows, columns], rows))
    top_k = order[positions_in_segments(offsets_of(np.bincount(rows))) < k]
    return np.stack(
        [
            query_ids[rows[top_k]],
            candidate_ids[columns[top_k]],
            scores[rows[top_k], columns[top_k]],
        ]
    )
