"""A per-task cache that maps words to their token ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IDS_TYPE = pa.list_(pa.int32())


class WordCache:
    """Calls `encode` only on cache misses. Above `max_bytes`, evicts all words except those of the latest call."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 64 << 20
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._known: list[tuple[pa.Array, pa.ListArray]] = []

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary
        cached_words = pa.chunked_array(
            [word_chunk for word_chunk, _ in self._known], distinct_words.type
        )
        matches = pc.index_in(cached_words, distinct_words).fill_null(-1).to_numpy()
        positions, ids, start = [], [], 0
        for _, id_chunk in self._known:
            chunk_matches = matches[start : start + len(id_chunk)]
            positions.append(chunk_matches[chunk_matches >= 0])
            ids.append(id_chunk.take(np.flatnonzero(chunk_matches >= 0)))
            start += len(id_chunk)

        miss_mask = np.ones(len(distinct_words), bool)
        miss_mask[matches[matches >= 0]] = False
        new_words = distinct_words.filter(miss_mask)
        positions.append(np.flatnonzero(miss_mask))
        ids.append(self._encode(new_words))
        self._known.append((new_words, ids[-1]))

        lookup_table = pa.concat_arrays(ids).take(np.argsort(np.concatenate(positions)))
        if (
            sum(
                word_chunk.nbytes + id_chunk.nbytes
                for word_chunk, id_chunk in self._known
            )
            > self._max_bytes
        ):
            self._known = [(distinct_words, lookup_table)]
        return lookup_table.take(dict_array.indices)


def concatenate_runs(ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `offsets` into a single list."""
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
