"""Minimizer sampling: select a small subset of suffixes to sort without missing any repeat.

Every window of a text is anchored at its minimizer: the leftmost n-gram with the lowest hash (Schleimer et al. 2003).
The minimizer depends only on the window's bytes, so identical windows have the same anchor at the same relative offset.
Adjacent windows usually share an anchor, and those that do form one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillcast.llm.repeats.suffix_sort import sort_suffixes

# Hash windows in batches so the working set fits in the CPU cache regardless of text length.
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_BITS = 20
MAX_WINDOW_BYTES = (1 << _POSITION_BITS) - _WINDOWS_PER_BATCH


class AnchoredSegments(NamedTuple):
    """Byte ranges [`start`, `end`) covering the windows whose minimizer has position `place` and hash `anchor`."""

    start: np.ndarray
    end: np.ndarray
    place: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class MinimizerScheme:
    """Anchor selection for `width`-byte windows. N-grams grow from a quarter of the window at level 0 to all of it."""

    width: int
    level: int = 0

    def finer(self) -> MinimizerScheme:
        """Return the next level, which uses longer n-grams and a new hash seed to split windows sharing an anchor."""
        return MinimizerScheme(self.width, self.level + 1)

    def pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[AnchoredSegments]:
        """Split concatenated texts into segments, so that each window within a text belongs to exactly one segment."""
        sizes = np.diff(offsets)
        n_windows = np.maximum(sizes - self.width + 1, 0)
        valid = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([n_windows, sizes - n_windows]).ravel(),
        )
        num_grams = (3 * self.width // 4 >> 2 * self.level) + 1
        for base in range(0, len(data) - self.width + 1, _WINDOWS_PER_BATCH):
            hashes = self._hashes(
                data[base : base + _WINDOWS_PER_BATCH + self.width - 1],
                self.width - num_grams + 1,
            )
            positions = _sliding_window_argmin(hashes, num_grams)
            positions[~valid[base : base + len(positions)]] = -1
            run_bounds = np.flatnonzero(np.diff(positions, prepend=-1, append=-1))
            has_anchor = positions[run_bounds[:-1]] >= 0
            start = run_bounds[:-1][has_anchor]
            stop = run_bounds[1:][has_anchor]
            anchors = hashes[positions[start]].view(np.int64)
            yield AnchoredSegments(
                base + start,
                base + stop + self.width - 1,
                base + positions[start],
                anchors,
            )

    def _hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        """Hash every n-gram of `length` bytes by combining the hashes of two n-grams of about half that length."""
        hashed_length = 8 if length >= 8 else 1
        hashes = np.ndarray(
            len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=1
        ) + np.uint64(self.level + 1)
        while hashed_length < length:
            step = min(hashed_length, length - hashed_length)
            hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
            hashed_length = hashed_length + step
        return _mix_hashes(hashes)


def repeated_ranges(
    data: np.ndarray,
    bounds: np.ndarray,
    leads: np.ndarray,
    buckets: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range that repeated windows cover within each segment; start equals end if there are none.

    Segments are concatenated in `data`, delimited by `bounds`, anchored at offsets `leads` and compared within
    `buckets`. One suffix array sorts the bytes from each anchor onwards, and another, over the reversed text, the bytes
    before it. Two windows match iff, for the same lead, they share a run of long enough common prefixes in both arrays.
    """
    anchor_positions = bounds[:-1] + leads
    forward = sort_suffixes(data, anchor_positions, bounds[1:], buckets)
    reverse = sort_suffixes(
        data[::-1], len(data) - anchor_positions, len(data) - bounds[:-1], buckets
    )
    reverse_ranks = np.argsort(reverse.order)[forward.order]

    starts, ends = leads.copy(), leads.copy()
    for lead in range(
        max(width - forward.common.max(initial=0), 0),
        reverse.common.max(initial=-1) + 1,
    ):
        run_ids = np.cumsum(forward.common < width - lead) << 32 | np.cumsum(
            reverse.common < lead
        ).take(reverse_ranks)
        run_order = np.argsort(run_ids, kind="stable")
        duplicates = np.flatnonzero(np.diff(run_ids.take(run_order)) == 0)
        repeated = forward.order.take(
            run_order.take(np.concatenate([duplicates, duplicates + 1]))
        )
        # Every window of a segment contains its anchor, so the repeated windows form one contiguous range.
        starts[repeated] = leads.take(repeated) - lead
        ends[repeated] = np.maximum(ends.take(repeated), starts.take(repeated) + width)
    return starts, ends


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes ^ hashes >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed


def _sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window, comparing only the high bits."""
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return (minima & position_mask).view(np.int64)
