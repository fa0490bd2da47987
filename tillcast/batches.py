"""Conversions between the Arrow list columns that tasks receive and NumPy arrays. Null values become NaN."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

ROWS_PER_CHUNK = 65_536


def flat_values(lists: pa.Array) -> np.ndarray:
    """The elements of all lists, end to end."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def to_doubles(column: pa.Array) -> np.ndarray:
    """A column of numbers or flags as doubles."""
    return column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for a null one."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_vectors(lists: pa.Array) -> list[np.ndarray]:
    """One vector per list."""
    return np.split(flat_values(lists), np.cumsum(list_sizes(lists)))[:-1]


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return flat_values(lists).reshape(-1, width)


def from_flat(values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> pa.Array:
    """Cut `values` into lists of doubles of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.asarray(values, dtype=np.float64))


def from_vectors(vectors: Sequence[np.ndarray] | np.ndarray) -> pa.Array:
    """One list of doubles per vector, or per row of a matrix."""
    return from_flat(
        np.concatenate([np.empty(0), *vectors]), [len(vector) for vector in vectors]
    )


def iter_series_chunks(
    parts: Iterable[pa.RecordBatch], lists: str, rows: int = ROWS_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Runs of whole series with about `rows` elements in the column `lists`, and never with none."""
    for part in parts:
        sizes = list_sizes(part[lists])
        _, starts = np.unique((np.cumsum(sizes) - sizes) // rows, return_index=True)
        for start, end in pairwise([*starts, len(part)]):
            if sizes[start:end].any():
                yield part.slice(start, end - start)


def explode_series(series: pa.RecordBatch) -> dict[str, pa.Array]:
    """The columns of packed series with one element for each date. Nulls stay null."""
    owners = np.repeat(np.arange(len(series)), list_sizes(series["ds"]))
    columns = zip(series.schema.names, series.columns, strict=True)
    return {
        name: each.flatten() if pa.types.is_list(each.type) else each.take(owners)
        for name, each in columns
    }
