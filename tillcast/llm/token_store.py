"""Store a corpus's token ids as Parquet list columns, laid out for selective reads.

A store is a folder with two tables. `tokens` has one row per document. Each file (a shard) holds one `doc_id` range
and uses small row groups and pages with page indexes. `shards` records each shard's start offset in the token stream.
It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from tillcast.llm.frames import broadcast_model, text_or_empty
from tillcast.llm.texts import offsets_of, text_slices, utf8_bytes
from tillcast.llm.word_cache import IDS_TYPE, WordCache, concatenate_runs
from tillcast.operators.joins import join_lookup

_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_IDS_LEAF = "token_ids.list.element"
_SLICE_BYTES = 8 << 20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet settings for token ids: `dictionary` or `delta` encoding, and target row group and page sizes."""

    encoding: str = "dictionary"
    row_group_bytes: int = 4 << 20
    page_bytes: int = 256 << 10

    def writer_options(self) -> dict[str, object]:
        """Return Spark Parquet writer options. Format version 2 delta-encodes columns that have no dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            f"parquet.enable.dictionary#{_IDS_LEAF}": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 64,
        }


class DocumentEncoder:
    """Encodes texts with a `tokenizers` tokenizer. Special token strings in the input are treated as plain text.

    A byte-level tokenizer never merges across the boundaries of its split pattern, so texts are split there and each
    distinct piece is encoded once. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pretok = tokenizer.pre_tokenizer
        splits_words = (
            isinstance(pretok, pre_tokenizers.ByteLevel)
            and pretok.use_regex
            and not pretok.add_prefix_space
        )
        plain = tokenizer.normalizer is None and all(
            t.special for t in tokenizer.get_added_tokens_decoder().values()
        )
        self._cache = WordCache(self._encode_words) if splits_words and plain else None
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        self._tokenizer.encode_special_tokens = True
        if self._cache is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], IDS_TYPE)
        data, offsets = utf8_bytes(texts)
        word_offsets = _safe_split_offsets(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return concatenate_runs(
            self._cache.ids_of(words), np.searchsorted(word_offsets, offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        flat_ids = np.concatenate(id_chunks)
        offsets = np.searchsorted(
            offsets_of(self._token_bytes[flat_ids]), utf8_bytes(words)[1]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), flat_ids)


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids to a new `folder` in ascending `doc_id` order.

    A null or empty text produces only `end_id`. No rows are dropped: null ids sort first, and duplicate ids are ordered
    by a hash of their text. Other columns are ignored, and empty input produces an empty store. Texts are shuffled
    once; the token ids, which are larger, are written without a shuffle. Even a very long text is held fully in memory,
    along with its words and token ids.
    """
    spark = documents.sparkSession
    options = layout.writer_options()
    encoder = broadcast_model(spark, DocumentEncoder(tokenizer_path))
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tokens = sorted_texts.mapInArrow(
        partial(_encode_shard, encoder, end_id), _TOKENS_SCHEMA
    )
    tokens.write.options(**options).parquet(f"{folder}/tokens")

    shard_sizes = (
        _read_tokens(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    # An unpartitioned window is safe here because there is only one row per file.
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(f"{folder}/shards")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids` for every stored document.

    Filters on `doc_id` prune row groups and pages, and token ids are read only when selected.
    """
    return _with_global_offsets(
        _read_tokens(spark, folder), spark.read.parquet(f"{folder}/shards")
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Like `read_token_store`, but clip to token offsets [`start`, `end`). Shards outside the range are pruned."""
    shards = spark.read.parquet(f"{folder}/shards")
    overlapping = shards.filter(
        (col("shard_start") < end) & (col("shard_start") + col("shard_tokens") > start)
    )
    min_shard, max_shard = overlapping.select(F.min("shard"), F.max("shard")).first()
    df = _with_global_offsets(
        _read_tokens(spark, folder).filter(col("shard").between(min_shard, max_shard)),
        overlapping,
    )

    lower = greatest("start", lit(start))
    size = least(col("start") + col("n_tokens"), lit(end)) - lower
    ids = F.slice("token_ids", (lower - col("start") + 1).cast("int"), size.cast("int"))
    return df.filter(size > 0).select(
        "doc_id", lower.alias("start"), size.alias("n_tokens"), ids.alias("token_ids")
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    start = (col("shard_start") + col("offset")).alias("start")
    return join_lookup(tokens, shards, ["shard"], "inner").select(
        "doc_id", start, "n_tokens", "token_ids"
    )


def _encode_shard(
    encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for chunk in text_slices(batch["text"], _SLICE_BYTES):
            ids = encoder.value.encode(batch["text"][chunk])
            bounds = ids.offsets.to_numpy()
            terminated_ids = np.insert(ids.values.to_numpy(), bounds[1:], end_id)
            offsets = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "shard": np.full(len(ids), shard, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), terminated_ids
                    ),
                }
            )
            tokens_written += len(terminated_ids)


def _safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level split pattern starts a match regardless of surrounding context.

    These are text boundaries, ASCII punctuation after an ASCII letter, and the last space or line feed before a
    visible character. Such a line feed is a separate match.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_printable = data - ord("!") < 94
    # Among multi-byte UTF-8 lead bytes, only C2 and E1 to E3 can start a whitespace character.
    is_visible = is_printable | ((data > 0xC2) & (data - 0xE1 > 2))
    is_visible[offsets[offsets < len(data)]] = False
    is_line_end = (data[:-1] == ord("\n")) & is_visible[1:]

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = ((data[:-1] == ord(" ")) & is_visible[1:]) | is_line_end
    split_mask[1:-1] |= (
        is_letter[:-1] & is_printable[1:] & ~is_letter[1:]
    ) | is_line_end
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)
