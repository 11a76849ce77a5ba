"""Helpers for ragged arrays within a task, stored as a flat NumPy array plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or `len(value_set)` if it is missing."""
    return (
        pc.index_in(pa.array(values), pa.array(value_set))
        .fill_null(len(value_set))
        .to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into a byte string, which Spark transfers without per-element processing."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets. Null rows are treated as empty."""
    column = combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.empty(0, dtype), lengths_to_offsets([])
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to an Arrow list."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix."""
    return combine_chunks(lists).flatten().to_numpy().reshape(-1, width)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts totaling about `SLICE_BYTES`; a longer text gets its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)) - 1
        )
        yield slice(start, end)
        start = end


def sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `iter_slices` to its `text` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch[row_slice]


def map_slices(func: Callable[[pa.Array], np.ndarray], texts: pa.Array) -> np.ndarray:
    """Apply `func`, which returns one value per text, slice by slice and concatenate the results."""
    return np.concatenate(
        [func(texts[row_slice]) for row_slice in iter_slices(texts)] or [func(texts)]
    )
