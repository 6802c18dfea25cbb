"""Size-bounded slicing of Arrow batches and list array operations, for use in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 10 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size for Python workers from Spark's default, unless the session already sets it.

    Each batch is held off-heap by the JVM, and the worker holds several copies of it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. A reused worker would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()


def weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of whole rows. A slice may exceed ``limit`` by less than its last row's weight."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    boundaries = [
        *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return weighted_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concatenate_segments(lists: pa.ListArray, lengths: np.ndarray) -> pa.ListArray:
    """Concatenate each consecutive segment of ``lists`` into a single list."""
    return build_list_array(
        lists.flatten(), np.diff(lists.offsets.to_numpy()[lengths_to_offsets(lengths)])
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. ``texts`` must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
