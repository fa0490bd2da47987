"""Convert texts to sets of word shingles, hashed to 64 bits, and compute their MinHash signatures."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillcast.llm.texts import (
    find_words,
    mix,
    offsets_of,
    segment_ids,
    prefix_hashes,
    text_slices,
    utf8_bytes,
)

SIGNATURE_SIZE = 128
SKETCH_TYPE = "n_shingles long, fingerprint binary, signature binary"
_MAX_INCIDENCE_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the similarity must be from 50 to 100 percent"
            )

    def holds(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the (left, right) pairs that meet the threshold. All sets must be non-empty."""
        intersection = _intersection_sizes(left, right)
        union = np.add.outer(list(map(len, left)), list(map(len, right))) - intersection
        return 100 * intersection >= self.percent * union


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than `width` words yields one shingle, or none if it has no words. Words are split on ASCII
    whitespace, and ASCII letters are lower-cased.
    """
    sets = []
    for chunk in text_slices(texts):
        data, offsets = utf8_bytes(texts[chunk])
        lowercased = data | (data - ord("A") < 26).view(np.uint8) << 5
        words = find_words(
            lowercased, (data != ord(" ")) & (data - ord("\t") > 4), offsets
        )
        (hashes,) = prefix_hashes(words.symbols, words.bounds, (None,))
        remaining = words.offsets[1:][segment_ids(words.offsets)] - np.arange(
            len(hashes)
        )
        shingles = np.zeros_like(hashes)
        for shift in range(width):
            shingles = mix(shingles + np.roll(hashes, -shift) * (remaining > shift))
        for start, end in pairwise(words.offsets.tolist()):
            ordered = np.sort(
                shingles[start : min(end, max(start + 1, end - width + 1))]
            )
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
    return sets


def sketch(texts: pa.Array, width: int) -> pa.StructArray:
    """Return each text's shingle count, 128-bit shingle set fingerprint and MinHash signature of 16-bit values."""
    sets = shingle_sets(texts, width)
    sizes = np.array(list(map(len, sets)))
    values = np.concatenate(sets).astype(np.uint32)
    starts = offsets_of(sizes[sizes > 0])[:-1]
    seeds = mix(np.arange(2 * SIGNATURE_SIZE)).astype(np.uint32).reshape(-1, 2)
    minhashes = np.array(
        [
            np.minimum.reduceat((values ^ mask) * (factor | 1), starts)
            for mask, factor in seeds
        ]
    )
    signatures = np.zeros((len(sets), SIGNATURE_SIZE), "<u2")
    signatures[sizes > 0] = minhashes.T
    fingerprints = [
        hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
    ]
    columns = [
        pa.array(sizes),
        pa.array(fingerprints),
        pa.array(map(bytes, signatures)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", "fingerprint", "signature"]
    )


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode binary signatures into a matrix with one row per signature."""
    return utf8_bytes(signatures)[0].view("<u2").reshape(-1, SIGNATURE_SIZE)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, one chunk of common shingles at a time."""
    sides = []
    for sets in (left, right):
        values = np.concatenate(sets)
        order = np.argsort(values)
        sides.append(
            (
                len(sets),
                values[order],
                segment_ids(offsets_of(list(map(len, sets))))[order],
            )
        )

    def build_incidence_matrix(
        chunk: np.ndarray, n_sets: int, values: np.ndarray, set_ids: np.ndarray
    ) -> np.ndarray:
        in_range = slice(
            np.searchsorted(values, chunk[0]),
            np.searchsorted(values, chunk[-1], "right"),
        )
        columns = np.searchsorted(chunk, values[in_range])
        in_chunk = chunk[columns] == values[in_range]
        matrix = np.zeros((n_sets, len(chunk)), np.float32)
        matrix[set_ids[in_range][in_chunk], columns[in_chunk]] = 1
        return matrix

    common = np.intersect1d(sides[0][1], sides[1][1])
    chunk_size = _MAX_INCIDENCE_CELLS // max(len(left), len(right))
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), chunk_size):
        left_matrix, right_matrix = (
            build_incidence_matrix(common[start : start + chunk_size], *side)
            for side in sides
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes
