"""Suffix sorting by merge sort, comparing suffixes with polynomial prefix hashes.

Prefix hashes give the hash of any substring in constant time (Karp and Rabin 1987), so a binary search finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. A hash collision could misplace a
suffix, so the result is verified against the raw bytes and the sort is retried with a new base if it is wrong.
"""

from __future__ import annotations

import random
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.texts import positions_in_segments

# The product of two residues modulo this prime fits in 64 bits.
MODULUS = 2**31 - 1


class SuffixArray(NamedTuple):
    """Sorted suffix IDs (`order`) and their LCP lengths with the previous suffix (`common`; -1 at a bucket's start)."""

    order: np.ndarray
    common: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    modulus: int = MODULUS,
) -> SuffixArray:
    """Sort the suffixes `data[start:end]` within consecutive buckets delimited by the offsets in `buckets`."""
    rng = random.Random(0)
    non_first = np.flatnonzero(positions_in_segments(buckets))
    while True:
        suffixes = HashedSuffixes(
            data, starts, ends, rng.randrange(2, modulus), modulus
        )
        order = _merge_sort(suffixes, buckets)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.verified_extension(
            order[non_first - 1], order[non_first]
        )
        if not suffixes.precedes(
            order[non_first], order[non_first - 1], lcp[non_first]
        ).any():
            return SuffixArray(order, lcp)


class HashedSuffixes:
    """Indexed suffixes of a text, with prefix sums of `data[i] * base**i` for hashing substrings."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        modulus: int,
    ) -> None:
        self._starts = starts
        self._lengths = ends - starts
        self._modulus = modulus
        self._longest = int(self._lengths.max(initial=0))
        self._data = np.concatenate([data, np.zeros(self._longest + 1, np.uint8)])
        self._powers = _powers(base, len(data) + 1, modulus)
        self._sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(
            np.multiply(data, self._powers[:-1], out=self._sums[1:]), out=self._sums[1:]
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, using a logarithmic number of hash comparisons."""
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        starts = self._starts[np.stack([left, right])]
        # Multiplying each sum by the other suffix's power aligns both substrings to the same power of the base.
        sums = self._sums.take(starts)
        factors = self._powers.take(starts[::-1])
        mismatched = np.flatnonzero(~self._agree(starts + lcp, sums, factors))
        starts = starts[:, mismatched]
        sums = sums[:, mismatched]
        factors = factors[:, mismatched]
        low = np.zeros_like(mismatched)
        high = lcp[mismatched]
        for _ in range(int(high.max(initial=1) - 1).bit_length()):
            middle = low + high >> 1
            is_match = self._agree(starts + middle, sums, factors)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp[mismatched] = low
        return lcp

    def verified_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each suffix pair by comparing bytes."""
        windows = sliding_window_view(self._data, self._longest + 1)
        is_mismatch = windows[self._starts[left]] != windows[self._starts[right]]
        is_mismatch[
            np.arange(len(left)), np.minimum(self._lengths[left], self._lengths[right])
        ] = True
        return is_mismatch.argmax(axis=1)

    def precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the right one, given their LCP length."""
        return self._byte_after(left, lcp) < self._byte_after(right, lcp)

    def _agree(
        self, ends: np.ndarray, sums: np.ndarray, factors: np.ndarray
    ) -> np.ndarray:
        hashes = _fast_mod(self._sums.take(ends) - sums, self._modulus) * factors
        return _fast_mod(hashes[0] - hashes[1], self._modulus) == 0

    def _byte_after(self, suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return 1 plus the byte after the common prefix, or 0 if the suffix ends there."""
        return (self._data[self._starts[suffixes] + lcp] + np.int16(1)) * (
            lcp < self._lengths[suffixes]
        )


def _merge_sort(suffixes: HashedSuffixes, buckets: np.ndarray) -> np.ndarray:
    """Run a stable bottom-up merge sort, vectorised per level: binary-search the left run for each right-run suffix."""
    order = np.arange(buckets[-1])
    positions = positions_in_segments(buckets)
    for level in range(int(positions.max(initial=0)).bit_length()):
        width = 1 << level
        is_right = positions & width > 0
        right_suffixes = order[is_right]
        run_positions = positions[is_right] % width
        high = np.flatnonzero(is_right) - run_positions
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = low[active] + high[active] >> 1
            pairs = right_suffixes[active], order[middle]
            is_less = suffixes.precedes(*pairs, suffixes.common_extension(*pairs))
            high[active[is_less]], low[active[~is_less]] = (
                middle[is_less],
                middle[~is_less] + 1,
            )
        # Force non-decreasing insertion points so the result is still a permutation after a hash collision.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(low) + run_positions] = True
        order[~from_right], order[from_right] = order[~is_right], right_suffixes
    return order


def _powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers, num_computed = np.ones(count, np.int64), 1
    while num_computed < count:
        step = min(num_computed, count - num_computed, 1 << 15)
        powers[num_computed : num_computed + step] = _fast_mod(
            powers[:step] * pow(base, num_computed, modulus), modulus
        )
        num_computed += step
    return powers


def _fast_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute `values % modulus`. NumPy divides by a constant several times faster than it takes a remainder."""
    return values - values // modulus * modulus
