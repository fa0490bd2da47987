"""Remove all long repeated substrings from a corpus (Lee et al. 2022) using a distributed suffix array.

1. Store the documents in blocks of bounded size. They are never shuffled again: only matches are shuffled to them.
2. Count the anchors. An anchor that occurs once cannot belong to a repeated window, which rules out most of a corpus.
3. Shuffle the segments around the remaining anchors into buckets by anchor, and sort each bucket's suffixes.
4. Salt skewed anchors across multiple buckets. Split each such bucket's distinct segments at longer anchors and sort
   again, until every window has been compared with all its candidate duplicates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillcast.batches import flat_values, list_sizes
from tillcast.llm.frames import materialise
from tillcast.llm.repeats.anchors import (
    MAX_WINDOW_BYTES,
    MinimizerScheme,
    repeated_ranges,
)
from tillcast.llm.texts import bounded_slices, offsets_of, segment_ids, utf8_bytes
from tillcast.operators.joins import join_lookup
from tillcast.runtime import store_bucketed

# `lead` is the anchor's byte offset within the segment; `offsets` lists the start of each occurrence in `block`.
_SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "lead": pa.int32(),
        "content": pa.binary(),
        "block": pa.int64(),
        "offsets": pa.list_(pa.int64()),
    }
)
# Each row is either a repeated span from `offset` to `end`, or an unresolved segment with `content` still to compare.
_MATCH_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "offset": pa.int64(),
        "end": pa.int64(),
        "content": pa.binary(),
    }
)
_PIECES_TYPE = from_arrow_schema(_SEGMENT_SCHEMA)
_FINDINGS_TYPE = from_arrow_schema(_MATCH_SCHEMA)
_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
)
_ROW_BYTES = 64
_SORT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes repeated substrings, given a minimum repeat length, maximum segments per bucket and block size."""

    min_bytes: int = 200
    bucket_pieces: int = 1024
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 < self.min_bytes <= MAX_WINDOW_BYTES or self.bucket_pieces < 2:
            raise ValueError(
                f"a repeat has 1 to {MAX_WINDOW_BYTES} bytes, and a bucket at least 2 pieces"
            )

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Remove from `text` every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

        All occurrences are removed, so there is no tie-breaking, even between duplicate rows. Occurrences may overlap
        but never cross documents. Every row is returned, with `kept_bytes` and the merged `removed_spans` (original
        byte offsets, end exclusive) replacing any columns of those names. In `text`, a partially removed character
        becomes U+FFFD. Null and empty texts are unchanged, with no bytes or spans, and empty input gives empty output.
        Each task holds a few copies of one block in memory; a very long text may fill a block on its own.
        """
        replaced_cols = ("text", *StructType.fromDDL(_RESULT_SCHEMA).names)
        aliases = {
            name: f"column_{i}"
            for i, name in enumerate(docs_df.columns)
            if name.lower() not in replaced_cols
        }
        df = docs_df.toDF(*(aliases.get(name, name) for name in docs_df.columns))
        content = coalesce(col("text").cast("binary"), lit(b"")).alias("content")
        df = df.select(content, isnotnull("text").alias("has_text"), *aliases.values())
        block_schema = StructType(
            [*df.schema, *StructType.fromDDL("block long, offset long")]
        )
        blocks_df = store_bucketed(
            df.mapInArrow(
                partial(_assign_blocks_and_offsets, self.block_bytes), block_schema
            ),
            ["block"],
            "text-blocks",
        )

        result_schema = StructType(
            [*df.drop("content").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
        )
        spans_df = self._repeated_spans(blocks_df.select("block", "offset", "content"))
        deduped_df = (
            blocks_df.groupBy("block")
            .cogroup(spans_df.groupBy("block"))
            .applyInArrow(_remove_spans, result_schema)
        )
        text = when(col("has_text"), make_valid_utf8(col("kept_bytes").cast("string")))
        columns = {name: col(alias) for name, alias in aliases.items()} | {"text": text}
        ordered_cols = (
            columns[name].alias(name) for name in docs_df.columns if name in columns
        )
        return deduped_df.select(*ordered_cols, "kept_bytes", "removed_spans")

    def _repeated_spans(self, texts_df: DataFrame) -> DataFrame:
        """Return (`block`, `offset`, `end`) spans that together cover exactly the repeated windows."""
        anchoring = MinimizerScheme(self.min_bytes)
        is_skewed = col("uses") > self.bucket_pieces
        counts_df = _count_anchors(texts_df, anchoring).where(
            (col("uses") == 1) | is_skewed
        )
        counts_df = materialise(
            counts_df.withColumn("anchor", when(is_skewed, col("anchor"))), "anchors"
        )
        singletons_by_block = (
            counts_df.where("uses = 1").select("block", "place").groupBy("block")
        )
        segments = texts_df.groupBy("block").cogroup(singletons_by_block)
        segments = segments.applyInArrow(
            lambda rows, singletons: _extract_shared_segments(
                anchoring, rows, singletons
            ),
            _PIECES_TYPE,
        )

        matches_df, num_skewed = self._sort(segments, counts_df.where(is_skewed))
        spans_df, finer_anchoring = matches_df, anchoring
        while num_skewed:
            unresolved_df = matches_df.where(isnotnull("content")).drop("end")
            finer_anchoring = finer_anchoring.finer()
            segments = unresolved_df.mapInArrow(
                partial(_extract_all_segments, finer_anchoring), _PIECES_TYPE
            )
            skewed_df = materialise(
                _count_anchors(unresolved_df, finer_anchoring).where(is_skewed),
                "anchors",
            )
            matches_df, num_skewed = self._sort(segments, skewed_df)
            spans_df = spans_df.union(matches_df)
        return spans_df.where(isnotnull("end")).drop("content")

    def _sort(
        self, segments_df: DataFrame, skewed_df: DataFrame
    ) -> tuple[DataFrame, int]:
        """Bucket and suffix-sort the segments. Return the matches and the number of skewed anchors that were salted."""
        salt_counts_df = skewed_df.select(
            "anchor", ceil(col("uses") / self.bucket_pieces).alias("spread")
        )
        num_skewed = salt_counts_df.count()
        salt = pmod(xxhash64("block", col("offsets")[0]), col("spread"))
        salted_df = join_lookup(
            segments_df, salt_counts_df, ["anchor"], lookup_rows=num_skewed
        )
        salted_df = salted_df.withColumns(
            {"bucket": xxhash64("anchor", salt), "spread": isnotnull("spread")}
        )
        sorted_df = (
            salted_df.drop("anchor")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        matches_df = sorted_df.mapInArrow(
            partial(_sort_buckets, self.min_bytes), _FINDINGS_TYPE
        )
        return materialise(matches_df, "repeats"), num_skewed


def _assign_blocks_and_offsets(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each row's `block` ID and the byte `offset` of its text within the partition."""
    first_block = TaskContext.get().partitionId() << 32
    next_offset = 0
    total_size = 0
    for batch in batches:
        sizes = pc.binary_length(batch["content"]).to_numpy()
        row_overhead = _ROW_BYTES + (batch.nbytes - batch["content"].nbytes) // max(
            len(batch), 1
        )
        offsets = next_offset + offsets_of(sizes)
        running_sizes = total_size + offsets_of(sizes + np.int64(row_overhead))
        next_offset = offsets[-1]
        total_size = running_sizes[-1]
        blocks = first_block + running_sizes[:-1] // block_bytes
        yield batch.append_column("block", pa.array(blocks)).append_column(
            "offset", pa.array(offsets[:-1])
        )


def _count_anchors(texts_df: DataFrame, anchoring: MinimizerScheme) -> DataFrame:
    """Count the occurrences (`uses`) of each `anchor`. `block` and `place` are only meaningful when the count is 1."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_bytes(batch["content"])
            blocks = batch["block"].to_numpy()
            shifts = batch["offset"].to_numpy() - bounds[:-1]
            chunks = [
                (segments.anchor, segments.place)
                for segments in anchoring.pieces(data, bounds)
            ]
            anchors, positions = np.hstack([np.empty((2, 0), np.int64), *chunks])
            row_ids = np.searchsorted(bounds, positions, "right") - 1
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "block": blocks[row_ids],
                    "place": positions + shifts[row_ids],
                }
            )

    by_anchor = texts_df.mapInArrow(
        extract_anchors, "anchor long, block long, place long"
    ).groupBy("anchor")
    return by_anchor.agg(
        count("*").alias("uses"),
        F.min("block").alias("block"),
        F.min("place").alias("place"),
    )


def _extract_shared_segments(
    anchoring: MinimizerScheme, texts: pa.Table, singletons: pa.Table
) -> pa.Table:
    return _extract_segments(anchoring, texts, np.sort(singletons["place"].to_numpy()))


def _extract_all_segments(
    anchoring: MinimizerScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _extract_segments(
            anchoring, pa.table(batch), np.empty(0, np.int64)
        ).to_batches()


def _extract_segments(
    anchoring: MinimizerScheme, texts: pa.Table, skip_positions: np.ndarray
) -> pa.Table:
    """Extract segments not anchored at the sorted `skip_positions`. Identical segments in a block share one row."""
    data, bounds = utf8_bytes(texts["content"].combine_chunks())
    blocks = texts["block"].to_numpy()
    shifts = texts["offset"].to_numpy() - bounds[:-1]
    content = data.tobytes()
    offsets = defaultdict(list)
    for segments in anchoring.pieces(data, bounds):
        row_ids = np.searchsorted(bounds, segments.start, "right") - 1
        positions = segments.place + shifts[row_ids]
        is_shared = np.searchsorted(
            skip_positions, positions, "right"
        ) == np.searchsorted(skip_positions, positions)
        fields = np.column_stack([*segments, blocks[row_ids], shifts[row_ids]])
        for start, end, position, anchor, block, shift in fields[is_shared].tolist():
            offsets[anchor, position - start, content[start:end], block].append(
                start + shift
            )
    if not offsets:
        return _SEGMENT_SCHEMA.empty_table()
    return pa.table(
        [*zip(*offsets, strict=True), list(offsets.values())], schema=_SEGMENT_SCHEMA
    )


def _sort_buckets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_bucket(batches):
        bucket_offsets = _run_offsets(segments["bucket"].to_numpy())
        bucket_sizes = np.diff(
            offsets_of(pc.binary_length(segments["content"]).to_numpy())[bucket_offsets]
        )
        for bucket_slice in bounded_slices(bucket_sizes, _SORT_BATCH_BYTES):
            chunk = segments[
                bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
            ]
            yield _find_repeated_spans(chunk, width)
            yield _get_unresolved_segments(chunk)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `bucket` so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = np.searchsorted(
            rows["bucket"].to_numpy(), rows["bucket"][-1].as_py()
        )
        yield rows[:last_bucket_start]
        pending = [rows[last_bucket_start:]]
    yield from pending


def _find_repeated_spans(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, bounds = utf8_bytes(segments["content"])
    leads = segments["lead"].to_numpy().astype(np.int64)
    bucket_offsets = _run_offsets(segments["bucket"].to_numpy())
    starts, ends = repeated_ranges(data, bounds, leads, bucket_offsets, width)
    num_copies = list_sizes(segments["offsets"])
    starts = np.where(num_copies > 1, 0, starts)
    ends = np.where(num_copies > 1, np.diff(bounds), ends)

    row_ids = segment_ids(offsets_of(num_copies))
    offsets = flat_values(segments["offsets"])
    spans = (
        segments["block"].take(row_ids),
        offsets + starts[row_ids],
        offsets + ends[row_ids],
    )
    return pa.record_batch(
        [*spans, pa.nulls(len(row_ids), pa.binary())], schema=_MATCH_SCHEMA
    ).filter((starts < ends)[row_ids])


def _get_unresolved_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct segments of each salted bucket. Duplicates within a bucket are already known repeats."""
    salted = segments.filter(segments["spread"])
    keys = np.column_stack(
        [salted["bucket"], salted["content"].dictionary_encode().indices]
    )
    distinct = salted.take(np.unique(keys, axis=0, return_index=True)[1])
    offsets = pc.list_element(distinct["offsets"], 0)
    ends = pa.nulls(len(distinct), pa.int64())
    return pa.record_batch(
        [distinct["block"], offsets, ends, distinct["content"]], schema=_MATCH_SCHEMA
    )


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each text of a block, then remove them."""
    rows, spans = rows.sort_by("offset"), spans.sort_by("offset")
    data, bounds = utf8_bytes(rows["content"].combine_chunks())
    starts, ends = (
        spans[name].to_numpy() - rows["offset"][0].as_py() for name in ("offset", "end")
    )
    row_ids = np.searchsorted(bounds, starts, "right") - 1
    max_ends = np.maximum.accumulate(ends)
    is_new_span = (starts > np.roll(max_ends, 1)) | (np.diff(row_ids, prepend=-1) > 0)
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]
    row_ids = row_ids[is_new_span]

    split_points = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    output_data = data[
        np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
    ]
    span_offsets = np.searchsorted(row_ids, np.arange(len(bounds)))
    output_bounds = (bounds - offsets_of(ends - starts)[span_offsets]).astype(np.int32)
    kept_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(rows),
        [None, pa.py_buffer(output_bounds), pa.py_buffer(output_data)],
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - bounds[row_ids], ends - bounds[row_ids]], ["start", "end"]
    )
    result = rows.drop_columns(["content", "block", "offset"]).append_column(
        "kept_bytes", kept_bytes
    )
    return result.append_column(
        "removed_spans",
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), removed_spans),
    )


def _run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(np.unique(sorted_values, return_index=True)[1], len(sorted_values))
