"""Vectorized NumPy helpers for Arrow string arrays, so tasks process whole batches without a per-word Python loop."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillcast.llm.frames import text_or_empty

SLICE_BYTES = 1 << 18


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to size-bounded slices of whole texts in an Arrow UDF. Nulls are passed as empty strings."""

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in text_slices(texts, slice_bytes)]
        )

    return apply_kernel(text_or_empty(text))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of `texts` totalling at most `max_bytes`. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def bounded_slices(sizes: np.ndarray | list[int], max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = offsets_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def offsets_of(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the text offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the text offsets into them."""
    utf32 = str(utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), offsets_of(pc.utf8_length(texts).to_numpy())


def in_categories(points: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the code points in the given major Unicode categories, e.g. "LN" for letters and numbers."""
    lookup = np.zeros(int(points.max(initial=0)) + 1, bool)
    lookup[points] = True
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        unicodedata.category(chr(point))[0] in categories for point in distinct_points
    ]
    return lookup.take(points)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit integers with pseudorandom output bits."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class Words(NamedTuple):
    """Tokenized texts. Word i is `symbols[bounds[i]:bounds[i + 1]]`; text j spans words `offsets[j]:offsets[j + 1]`."""

    symbols: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def find_words(
    symbols: np.ndarray, word_mask: np.ndarray, offsets: np.ndarray
) -> Words:
    """Split symbols into words, the maximal runs where `word_mask` is true. Words never cross text boundaries."""
    is_word_start = word_mask.copy()
    is_word_start[1:] &= ~word_mask[:-1]
    text_starts = offsets[offsets < len(symbols)]
    is_word_start[text_starts] = word_mask[text_starts]
    bounds = np.append(
        np.flatnonzero(is_word_start[word_mask]), np.count_nonzero(word_mask)
    )
    return Words(
        symbols[word_mask],
        bounds,
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )


def prefix_hashes(
    symbols: np.ndarray, bounds: np.ndarray, lengths: tuple[int | None, ...]
) -> list[np.ndarray]:
    """Return a 64-bit hash of `word[:length]` for every word, as one array per entry in `lengths`."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(mix(positions_in_segments(bounds) << 21 | symbols), out=prefix_sums[1:])
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    start_sums = prefix_sums[bounds[:-1]]
    prefix_sizes = (
        sizes if n is None else np.clip(n if n > 0 else sizes + n, 0, sizes)
        for n in lengths
    )
    return [prefix_sums[starts + size] - start_sums for size in prefix_sizes]
