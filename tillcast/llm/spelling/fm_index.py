"""A bidirectional FM-index over one vocabulary shard, with search schemes for edit distance 1 (Lam et al. 2009).

The indexed text is the cyclic concatenation of the shard's words, each preceded by a delimiter. A match pairs a suffix
array interval in that text with the corresponding interval in the reversed text, so it can be extended on either side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillcast.llm.texts import code_points, offsets_of

LEFT, RIGHT = -1, 1
_DELIMITER = 0


class Matches(NamedTuple):
    """A batch of partial matches, each with its query, the text position of the next symbol and suffix array intervals.

    `rank` and `mirror_rank` are the interval starts in the forward and reversed text. Both have the same `size`.
    """

    query: np.ndarray
    cursor: np.ndarray
    rank: np.ndarray
    mirror_rank: np.ndarray
    size: np.ndarray

    def take(self, indexer: np.ndarray) -> Matches:
        """Select matches by boolean mask or index array."""
        return Matches(*(field[indexer] for field in self))

    @staticmethod
    def joined(batches: list[Matches]) -> Matches:
        """Concatenate batches of matches."""
        return Matches(*map(np.concatenate, zip(*batches, strict=True)))


class _BackwardSearchStep(NamedTuple):
    """The interval after a backward-search step. `smaller` counts the previous interval's symbols below the step's."""

    rank: np.ndarray
    size: np.ndarray
    smaller: np.ndarray


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a cyclic text, stored as a wavelet matrix with one rank table per symbol bit."""

    def __init__(self, text: np.ndarray) -> None:
        self.suffixes = _build_cyclic_suffix_array(text)
        symbols = text[self.suffixes - 1]
        self._levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_set = symbols >> bit & 1 == 1
            self._levels.append((bit, offsets_of(~is_set)))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        # Equal symbols are contiguous after the last level. Compute the shift from each run to its sorted position.
        _, run_starts, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self._shifts = offsets_of(counts)[:-1] - run_starts

    def step(
        self, rank: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> _BackwardSearchStep:
        """Run one backward-search step, prepending the given symbol to the suffixes of each interval."""
        smaller = np.zeros_like(rank)
        for bit, zero_counts in self._levels:
            is_set = symbols >> bit & 1 == 1
            zeros_before = zero_counts.take(rank)
            zeros_inside = zero_counts.take(rank + size) - zeros_before
            smaller += zeros_inside * is_set
            rank = np.where(is_set, rank - zeros_before + zero_counts[-1], zeros_before)
            size = np.where(is_set, size - zeros_inside, zeros_inside)
        return _BackwardSearchStep(rank + self._shifts.take(symbols), size, smaller)

    def every_step(
        self, rank: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, _BackwardSearchStep]:
        """Return the interval index, symbol and search step for every symbol that precedes a suffix in an interval."""
        interval_ids = np.arange(len(rank))
        symbols = np.zeros_like(rank)
        smaller = np.zeros_like(rank)
        for bit, zero_counts in self._levels:
            zeros_before = zero_counts.take(rank)
            zeros_inside = zero_counts.take(rank + size) - zeros_before
            zero_branch = np.stack(
                [interval_ids, symbols, zeros_before, zeros_inside, smaller]
            )
            one_rank = rank - zeros_before + zero_counts[-1]
            one_branch = np.stack(
                [
                    interval_ids,
                    symbols | 1 << bit,
                    one_rank,
                    size - zeros_inside,
                    smaller + zeros_inside,
                ]
            )
            interval_ids, symbols, rank, size, smaller = np.hstack(
                [zero_branch[:, zeros_inside > 0], one_branch[:, zeros_inside < size]]
            )
        return (
            interval_ids,
            symbols,
            _BackwardSearchStep(rank + self._shifts.take(symbols), size, smaller),
        )


class VocabularyIndex:
    """An FM-index over distinct, non-empty words. A word's id is its position in the input."""

    def __init__(self, words: pa.Array) -> None:
        points, offsets = code_points(words)
        self._text = np.insert(
            np.unique(points, return_inverse=True)[1] + 1, offsets, _DELIMITER
        )
        self._starts = offsets[:-1] + np.arange(1, len(offsets))
        self._lengths = np.diff(offsets)
        self._transforms = {
            LEFT: _BurrowsWheelerTransform(self._text[:-1]),
            RIGHT: _BurrowsWheelerTransform(self._text[-2::-1]),
        }

    def one_edit_from(
        self, words: np.ndarray, edit_start: np.ndarray, edit_stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct id pairs of a query word and a word formed from it by one substitution or insertion.

        An edit's position is the length of the words' common prefix, and must be in [`edit_start`, `edit_stop`). That
        range must lie within one half of the word's positions (0 to its length); the other is matched exactly first.
        """
        starts = self._starts[words]
        midpoints = (self._lengths[words] + 1) // 2
        results = []
        for side, queries in (
            (RIGHT, np.flatnonzero(edit_start >= midpoints)),
            (LEFT, np.flatnonzero(edit_start < midpoints)),
        ):
            edit_cursors = starts + midpoints - (side == LEFT)
            zeros = np.zeros_like(queries)
            initial_matches = Matches(
                queries,
                edit_cursors[queries] - side,
                zeros,
                zeros,
                zeros + len(self._text) - 1,
            )
            half_matches = self._match_to_end(initial_matches, -side)
            edited_matches = self._edits(
                half_matches._replace(cursor=edit_cursors[half_matches.query]),
                side,
                starts + edit_start,
                starts + edit_stop,
            )
            results.append(self._match_to_end(edited_matches, side))
        full_matches = Matches.joined(results)
        return words[full_matches.query], np.searchsorted(
            self._starts, self._transforms[LEFT].suffixes[full_matches.rank]
        )

    def _match_to_end(self, matches: Matches, side: int) -> Matches:
        """Return the matches that extend exactly along their query, up to and including its delimiter on `side`."""
        completed = [matches.take(slice(0))]
        while len(matches.query):
            at_delimiter = self._text.take(matches.cursor) == _DELIMITER
            matches = self._advance(matches, side)
            completed.append(
                matches.take(np.flatnonzero(at_delimiter & (matches.size > 0)))
            )
            matches = matches.take(np.flatnonzero(~at_delimiter & (matches.size > 0)))
        return Matches.joined(completed)

    def _edits(
        self, exact: Matches, side: int, edit_start: np.ndarray, edit_stop: np.ndarray
    ) -> Matches:
        """Extend each query to its end on `side`, branching on each substitution or insertion found in the index."""
        branches = [exact.take(slice(0))]
        while len(exact.query):
            interval_ids, symbols, step = self._transforms[side].every_step(
                _ranks_for_side(exact, side), exact.size
            )
            candidates = _apply_search_step(exact.take(interval_ids), side, step)

            def is_valid_edit(position: np.ndarray) -> np.ndarray:
                in_range = (edit_start[candidates.query] <= position) & (
                    position < edit_stop[candidates.query]
                )
                return (
                    in_range
                    & (symbols != _DELIMITER)
                    & (symbols != self._text[position])
                )

            substitutions = candidates.take(
                is_valid_edit(candidates.cursor)
                & (self._text[candidates.cursor] != _DELIMITER)
            )
            insertions = candidates.take(
                is_valid_edit(candidates.cursor + (side == LEFT))
            )
            branches += [
                substitutions._replace(cursor=substitutions.cursor + side),
                insertions,
            ]
            exact = self._advance(
                exact.take(self._text[exact.cursor] != _DELIMITER), side
            )
            # Prune intervals of size 1, which contain only the query itself.
            exact = exact.take(exact.size > 1)
        return Matches.joined(branches)

    def _advance(self, matches: Matches, side: int) -> Matches:
        step = self._transforms[side].step(
            _ranks_for_side(matches, side),
            matches.size,
            self._text.take(matches.cursor),
        )
        return _apply_search_step(matches, side, step)._replace(
            cursor=matches.cursor + side
        )


def _ranks_for_side(matches: Matches, side: int) -> np.ndarray:
    """Return the ranks in the text (forward or reversed) where extending on `side` prepends a symbol."""
    return matches.rank if side == LEFT else matches.mirror_rank


def _apply_search_step(
    matches: Matches, side: int, step: _BackwardSearchStep
) -> Matches:
    """Update both intervals. The symbol is appended in the opposite text, so that interval skips smaller symbols."""
    if side == LEFT:
        return matches._replace(
            rank=step.rank,
            mirror_rank=matches.mirror_rank + step.smaller,
            size=step.size,
        )
    return matches._replace(
        rank=matches.rank + step.smaller, mirror_rank=step.rank, size=step.size
    )


def _build_cyclic_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a cyclic text by prefix doubling. All rotations must be distinct."""
    ranks, prefix_length = text.astype(np.int64), 1
    while ranks.max() < len(text) - 1:
        ranks = np.unique(
            ranks * len(text) + np.roll(ranks, -prefix_length), return_inverse=True
        )[1]
        prefix_length = 2 * prefix_length
    return np.argsort(ranks)
