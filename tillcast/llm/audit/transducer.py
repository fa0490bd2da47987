"""Text metrics for quality filters, computed by a finite-state transducer in one pass over the UTF-8 bytes.

Two lookup tables, indexed by state and byte, give the next state and the output flags: code point, uppercase letter,
symbol, word start and word end. Word spans are deduplicated in an open-addressing hash table that compares bytes on
every hit, so the distinct word count is exact even when hashes collide.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillcast.llm.texts import (
    map_texts,
    mix,
    offsets_of,
    segment_ids,
    positions_in_segments,
    utf8_bytes,
)

WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#$%&*|"
TEXT_METRICS = ("words", "distinct_words", "capitals", "code_points", "symbols")

_BETWEEN_WORDS, _IN_WORD = 0, 1
_CAPITAL = 1
_CODE_POINT = 2
_SYMBOL = 4
_WORD_START = 8
_WORD_END = 16
# This byte never occurs in valid UTF-8, so it is safe to use as an end-of-text sentinel.
_END_OF_TEXT = 0xFF
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CELL_BYTES = 8


def text_metrics(text: Column | str, symbols: str = SYMBOLS) -> Column:
    """Compute a struct of `TEXT_METRICS` over the full text. All metrics are 0 for null or empty text.

    Words are case-sensitive and delimited by `WHITESPACE`. Capitals are A to Z, and `symbols` must be ASCII. A task
    uses about 30 bytes of memory per byte of its longest text.
    """
    fields = ", ".join(f"{name}: long" for name in TEXT_METRICS)
    return map_texts(text, Transducer.counting(symbols).measure, f"struct<{fields}>")


@dataclass(frozen=True)
class Transducer:
    """A Mealy machine over bytes, with transitions in `next_state[state, byte]` and flags in `output[state, byte]`."""

    next_state: np.ndarray
    output: np.ndarray

    @staticmethod
    def counting(symbols: str = SYMBOLS) -> Transducer:
        """Build the transducer whose output flags are aggregated into `TEXT_METRICS`."""
        next_state = np.full((2, 256), _IN_WORD, np.uint16)
        next_state[:, [*WHITESPACE.encode(), _END_OF_TEXT]] = _BETWEEN_WORDS
        output = np.full((2, 256), _CODE_POINT, np.uint8)
        output[:, [*_CONTINUATION_BYTES, _END_OF_TEXT]] = 0
        output[:, list(string.ascii_uppercase.encode())] |= _CAPITAL
        output[:, list(symbols.encode("ascii"))] |= _SYMBOL
        output[_BETWEEN_WORDS, next_state[_BETWEEN_WORDS] == _IN_WORD] |= _WORD_START
        output[_IN_WORD, next_state[_IN_WORD] == _BETWEEN_WORDS] |= _WORD_END
        return Transducer(next_state, output)

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the output flags for each byte. The next state depends only on the byte, so the pass is vectorized."""
        table_indices = data.astype(np.uint16)
        table_indices[1:] |= self.next_state[_BETWEEN_WORDS].take(data[:-1]) << 8
        return self.output.ravel().take(table_indices)

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute `TEXT_METRICS` for each text."""
        data, offsets = utf8_bytes(texts)
        data, offsets = np.insert(data, offsets[1:], _END_OF_TEXT), offsets + np.arange(
            len(offsets)
        )
        flags = self.run(data)
        starts, ends = np.flatnonzero(flags >= _WORD_START).reshape(-1, 2).T
        word_offsets = np.searchsorted(starts, offsets)
        text_ids = segment_ids(word_offsets)
        num_distinct = np.bincount(
            text_ids[WordSpans(data, starts, ends, text_ids).distinct()],
            minlength=len(texts),
        )
        flag_counts = (
            np.add.reduceat(flags & flag > 0, offsets[:-1])
            for flag in (_CAPITAL, _CODE_POINT, _SYMBOL)
        )
        return pa.StructArray.from_arrays(
            [np.diff(word_offsets), num_distinct, *flag_counts], TEXT_METRICS
        )


class WordSpans:
    """Word spans in `data`, each tagged with the index of its source text and stored as a sequence of 8-byte cells."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        text_ids: np.ndarray,
    ) -> None:
        self._owners = text_ids
        self._lengths = ends - starts
        self._sizes = -(-self._lengths // _CELL_BYTES)
        self._bounds = offsets_of(self._sizes)
        self._places = positions_in_segments(self._bounds)
        padded = np.concatenate([data, np.zeros(_CELL_BYTES, np.uint8)])
        unaligned = np.ndarray(len(data), "<u8", padded, strides=1)
        self._cells = unaligned[
            np.repeat(starts, self._sizes) + _CELL_BYTES * self._places
        ]
        self._cells[self._bounds[1:] - 1] <<= (
            8 * (-self._lengths % _CELL_BYTES)
        ).astype(np.uint64)

    def distinct(
        self, scramble: Callable[[np.ndarray], np.ndarray] = mix
    ) -> np.ndarray:
        """Return one span index for each distinct word in each text.

        Uses vectorized linear probing. In each round, a span is inserted if its slot is empty, dropped as a duplicate
        if the occupant has the same bytes and source text, or otherwise advanced to the next slot.
        """
        table = np.full(1 << (2 * len(self._owners)).bit_length(), -1)
        word_hashes = np.add.reduceat(
            scramble(self._cells + scramble(self._places)), self._bounds[:-1]
        )
        pending = np.arange(len(self._owners))
        slots = (
            scramble(word_hashes + self._owners.astype(np.uint64)).view(np.int64)
            & len(table) - 1
        )
        while len(pending):
            is_empty = table[slots] < 0
            table[slots[is_empty]] = pending[is_empty]
            is_collision = ~self._same(pending, table[slots])
            pending = pending[is_collision]
            slots = slots[is_collision] + 1 & len(table) - 1
        return table[table >= 0]

    def _same(self, spans: np.ndarray, occupants: np.ndarray) -> np.ndarray:
        is_equal = (self._owners[spans] == self._owners[occupants]) & (
            self._lengths[spans] == self._lengths[occupants]
        )
        candidates = np.flatnonzero(is_equal & (spans != occupants))
        cell_offsets = offsets_of(self._sizes[spans[candidates]])
        pair_idx = candidates[segment_ids(cell_offsets)]
        cell_idx = positions_in_segments(cell_offsets)
        left_cells, right_cells = (
            self._cells[self._bounds[side[pair_idx]] + cell_idx]
            for side in (spans, occupants)
        )
        is_equal[pair_idx[left_cells != right_cells]] = False
        return is_equal
