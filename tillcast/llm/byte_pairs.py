"""Byte-level BPE encoding via a global shuffle of distinct words, and decoding via a token-to-bytes lookup table.

1. Split texts into pre-tokens ("words") and dictionary-encode them within each block of documents. A block stores each
   distinct word once, along with the dictionary index of the word at each position.
2. Hash-partition the words, so all occurrences of a word across blocks reach the same task and are encoded once.
3. Join the token IDs back to their blocks and reassemble the documents by position.

Even a frequent word such as "the" is therefore shuffled only once per block. A block's words for one hash bucket are
packed into a single compressed row (a "packet").
"""

from __future__ import annotations

import base64
import heapq
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillcast.batches import flat_values, list_sizes
from tillcast.llm.frames import text_or_empty
from tillcast.llm.texts import mix, offsets_of, prefix_hashes, text_slices, utf8_bytes
from tillcast.llm.word_cache import IDS_TYPE, WordCache, concatenate_runs
from tillcast.runtime import store_bucketed

# Pre-tokenization regex used by common byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 6 << 20
_BLOCK_ROW_BYTES = 64
_PACKET_BATCH_BYTES = 1 << 20
_POSITIONS_BUCKET = -1
_OVERFLOW_MARKER = 255
_COUNT_BYTES = 4


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a `.tiktoken` vocabulary as a mapping from token bytes to rank, which is also the token ID."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no merges remain.

    A word that is already in the vocabulary is returned as a single token.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode(
    documents_df: DataFrame,
    ranks: Mapping[bytes, int],
    keep: Sequence[str] = ("doc_id",),
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row's full `text` and return the `keep` columns with `token_ids`. No special tokens are used.

    Null or empty text gives an empty array. Rows are tracked by position rather than by key, so document IDs may be
    null or duplicated. Other columns are ignored, and empty input gives empty output. Even a very long text is held
    entirely in memory, at about 100 bytes per word.
    """
    spark = documents_df.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    input_df = documents_df.select(
        struct(*keep).alias("kept"), text_or_empty("text").alias("text")
    )
    passthrough_type = input_df.schema["kept"].dataType.toNullable()
    schema = StructType.fromDDL(
        "block string, bucket int, lengths binary, content binary"
    )
    schema.add("kept", ArrayType(passthrough_type))

    # Words and positions must come from the same task attempt, so materialize them before the plan branches.
    # Bucket by block so the cogroup shuffles only the token IDs and not the positions, which are most of the data.
    pretokenize = partial(
        _pretokenize_batches, pattern, block_bytes, buckets, to_arrow_schema(schema)
    )
    pretokens_df = store_bucketed(
        input_df.mapInArrow(pretokenize, schema), ["block"], "pre-tokens"
    )
    words_df = pretokens_df.where(col("bucket") != _POSITIONS_BUCKET).drop("kept")
    words_df = words_df.repartition("bucket").sortWithinPartitions("bucket")
    ids_df = words_df.mapInArrow(
        partial(_encode_packets, spark.sparkContext.broadcast(dict(ranks))),
        words_df.schema,
    )
    blocks = (
        pretokens_df.where(col("bucket") == _POSITIONS_BUCKET)
        .groupBy("block")
        .cogroup(ids_df.groupBy("block"))
    )
    output_schema = (
        StructType()
        .add("kept", passthrough_type)
        .add("token_ids", ArrayType(IntegerType()))
    )
    return blocks.applyInArrow(_reassemble_documents, output_schema).select(
        "kept.*", "token_ids"
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    The lookup table is only as large as the vocabulary, so it is broadcast and joined within each task, which preserves
    token order. The result is null if the array is null or contains a null or unknown ID.
    """
    vocab_table = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks.keys(), pa.binary()),
        }
    )
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(vocab_table)

    @arrow_udf("binary")
    def decode_tokens(ids: pa.Array) -> pa.Array:
        _release_memory()
        indices = pc.index_in(ids.flatten(), vocab_bc.value["id"].chunk(0))
        offsets = offsets_of(list_sizes(ids)).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets, vocab_bc.value["bytes"].chunk(0).take(indices), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    return encoded_df.withColumn(
        "decoded", decode_tokens(col("token_ids").cast("array<int>"))
    )


def _pretokenize_batches(
    pattern: str,
    block_bytes: int,
    buckets: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    split_words = regex.compile(pattern).findall
    pending = []
    pending_bytes = 0
    for batch in batches:
        for row_slice in text_slices(batch["text"], min(block_bytes, 1 << 18)):
            texts = batch["text"][row_slice]
            words = pa.array(
                [split_words(text) for text in texts.to_pylist()], pa.list_(pa.binary())
            )
            pending.append(
                pa.record_batch({"kept": batch["kept"][row_slice], "words": words})
            )
            pending_bytes += texts.nbytes + _BLOCK_ROW_BYTES * len(texts)
            if pending_bytes >= block_bytes:
                yield _build_block_rows(pending, buckets, schema)
                pending, pending_bytes = [], 0
    if pending:
        yield _build_block_rows(pending, buckets, schema)
    _release_memory()


def _build_block_rows(
    batches: list[pa.RecordBatch], buckets: int, schema: pa.Schema
) -> pa.RecordBatch:
    """Build one row with the block's passthrough columns and word positions, plus one row of words per hash bucket."""
    encoded = (
        pa.chunked_array([batch["words"].flatten() for batch in batches])
        .dictionary_encode()
        .combine_chunks()
    )
    dictionary = encoded.dictionary
    word_indices = encoded.indices.to_numpy()
    hashes = [
        mix(prefix_hashes(*utf8_bytes(dictionary[chunk]), (None,))[0])
        for chunk in text_slices(dictionary)
    ]
    bucket_ids = (np.concatenate([np.empty(0, np.uint64), *hashes]) % buckets).astype(
        np.int64
    )
    # Assign codes from 1 by descending frequency, so most positions hold small integers that compress well. Words that
    # occur once sort last, in order of appearance, so they can all share code 0, meaning "the next singleton".
    counts = np.bincount(word_indices, minlength=len(dictionary))
    frequency_order = np.argsort(-counts, kind="stable")
    code_by_word = np.where(counts > 1, np.argsort(frequency_order) + 1, 0).astype(
        np.uint32
    )
    bucket_ids = bucket_ids[frequency_order]
    codes = code_by_word[word_indices]

    block_id = uuid.uuid4().hex
    rows = [
        {
            "block": block_id,
            "bucket": _POSITIONS_BUCKET,
            "lengths": _pack_integers(
                np.concatenate([list_sizes(batch["words"]) for batch in batches])
            ),
            "content": _pack_integers(
                np.concatenate([codes, bucket_ids.astype(np.uint32)])
            ),
            "kept": pa.concat_arrays([batch["kept"] for batch in batches]).to_pylist(),
        }
    ]
    words_by_bucket = dictionary.take(
        frequency_order[np.argsort(bucket_ids, kind="stable")]
    )
    nonempty_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    for bucket, (start, end) in zip(
        nonempty_buckets.tolist(), pairwise(offsets_of(bucket_sizes)), strict=True
    ):
        data, offsets = utf8_bytes(words_by_bucket[start:end])
        content = zstandard.compress(data.tobytes())
        rows.append(
            {
                "block": block_id,
                "bucket": bucket,
                "lengths": _pack_integers(np.diff(offsets)),
                "content": content,
            }
        )
    return pa.RecordBatch.from_pylist(rows, schema)


def _encode_packets(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each row of words into a row of token IDs, preserving order."""

    def encode_words(words: pa.Array) -> pa.ListArray:
        return pa.array(
            map(partial(encode_word, ranks=ranks.value), words.to_pylist()), IDS_TYPE
        )

    cache = WordCache(encode_words)
    for batch in batches:
        for row_slice in text_slices(batch["content"], _PACKET_BATCH_BYTES):
            packets = batch[row_slice].to_pylist()
            lengths = [_unpack_integers(packet["lengths"]) for packet in packets]
            offsets = offsets_of(np.concatenate(lengths))
            data = b"".join(
                zstandard.decompress(packet["content"]) for packet in packets
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            ids = cache.ids_of(
                pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
            )
            for packet, (start, end) in zip(
                packets, pairwise(offsets_of(list(map(len, lengths)))), strict=True
            ):
                packet.update(
                    lengths=_pack_integers(list_sizes(ids[start:end])),
                    content=_pack_integers(flat_values(ids[start:end])),
                )
            yield pa.RecordBatch.from_pylist(packets, batch.schema)
        _release_memory()


def _reassemble_documents(positions: pa.Table, packets: pa.Table) -> pa.Table:
    _release_memory()
    packets = packets.sort_by("bucket")
    lengths, ids = (
        np.concatenate(
            [np.empty(0, np.int32), *map(_unpack_integers, packets[name].to_pylist())]
        )
        for name in ("lengths", "content")
    )
    ids_by_bucket = pa.ListArray.from_arrays(offsets_of(lengths).astype(np.int32), ids)
    offsets = offsets_of(_unpack_integers(positions["lengths"][0].as_py()))
    codes, bucket_ids = np.split(
        _unpack_integers(positions["content"][0].as_py()), [offsets[-1]]
    )
    ids_by_code = ids_by_bucket.take(np.argsort(np.argsort(bucket_ids, kind="stable")))
    codes[codes == 0] = np.arange(codes.max(initial=0), len(ids_by_code)) + 1
    token_ids = concatenate_runs(ids_by_code.take(codes - 1), offsets)
    return pa.table(
        {"kept": positions["kept"].combine_chunks().flatten(), "token_ids": token_ids}
    )


def _release_memory() -> None:
    """Release unused memory from the Arrow pool.

    Arrow retains its peak allocation, which adds up when a task runs several workers and workers are reused.
    """
    pa.default_memory_pool().release_unused()


def _pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers as one byte each, followed by the overflow values split into byte planes."""
    clipped = np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8)
    planes = (
        values[clipped == _OVERFLOW_MARKER]
        .astype("<i4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    compressor = zstandard.ZstdCompressor(1).compressobj(
        _COUNT_BYTES + clipped.size + planes.size
    )
    # Flush each part as a separate zstd block so it gets its own entropy coding.
    parts = (
        len(clipped).to_bytes(_COUNT_BYTES),
        clipped.tobytes(),
        *(plane.tobytes() for plane in planes),
    )
    blocks = [
        compressor.compress(part) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(blocks) + compressor.flush()


def _unpack_integers(packed: bytes) -> np.ndarray:
    decompressed = zstandard.decompress(packed)
    count = int.from_bytes(decompressed[:_COUNT_BYTES])
    clipped, planes = np.split(
        np.frombuffer(decompressed, np.uint8, offset=_COUNT_BYTES), [count]
    )
    values = clipped.astype(np.int32)
    values[clipped == _OVERFLOW_MARKER] = np.frombuffer(
        planes.reshape(4, -1).T.tobytes(), "<i4"
    )
    return values
