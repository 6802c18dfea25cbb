"""Conversions between Arrow columns and NumPy matrices, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list, 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def not_null(column: pa.Array) -> np.ndarray:
    return column.is_valid().to_numpy(zero_copy_only=False)


def count_per_list(lists: pa.Array, marked: np.ndarray) -> np.ndarray:
    """How many elements of each list are ``marked``, given a mask over the flattened lists."""
    return np.bincount(
        np.repeat(np.arange(len(lists)), list_lengths(lists))[marked],
        minlength=len(lists),
    )


def to_lists(
    values: pa.Array | np.ndarray, lengths: np.ndarray, present: np.ndarray
) -> pa.ListArray:
    """Cut ``values`` into lists of the given lengths, null where ``present`` is false."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~present))


def to_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors with exactly ``width`` finite components as a matrix, and a mask of which they are."""
    usable = list_lengths(vectors) == width
    complete = vectors if usable.all() else vectors.filter(pa.array(usable))
    matrix = complete.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(matrix).all(axis=1)
    usable[usable] = finite
    return (matrix if finite.all() else matrix[finite]), usable


def to_vectors(matrix: np.ndarray, present: np.ndarray) -> pa.ListArray:
    """The inverse of ``to_matrix``: the rows of ``matrix`` where ``present`` is true, null elsewhere."""
    return to_lists(matrix.reshape(-1), present * matrix.shape[1], present)


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Each row as one binary value, which the JVM copies without looking at its components."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def from_bytes(column: pa.ChunkedArray, dtype: type = np.float32) -> np.ndarray:
    """The inverse of ``to_bytes``, for at least one row. A column in one chunk is not copied."""
    row_bytes, parts = column[0].as_buffer().size, []
    for chunk in filter(len, column.chunks):
        _, offsets, content = chunk.buffers()
        offset_type = np.int64 if pa.types.is_large_binary(chunk.type) else np.int32
        start = np.frombuffer(offsets, offset_type, chunk.offset + 1)[-1]
        parts.append(np.frombuffer(content.slice(start, len(chunk) * row_bytes), dtype))
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).reshape(
        len(column), -1
    )


def squared_lengths(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", matrix, matrix)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1 in double precision. Zero rows stay zero."""
    rows = matrix.astype(np.float64)
    lengths = np.sqrt(squared_lengths(rows))
    rows /= np.where(lengths > 0, lengths, 1.0)[:, None]
    return rows


def slices(n_rows: int, step: int) -> Iterator[slice]:
    """Consecutive slices of at most ``step`` rows, which keep intermediate matrices small."""
    step = max(step, 1)
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))
