"""Helpers for Arrow batches and ragged NumPy arrays in executor-side code.

A ragged array is a flat array and its ``bounds``: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Sized so that the per-byte and per-word arrays of a text slice fit in the CPU cache.
SLICE_BYTES = 2**19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

PACKED_SCHEMA = "group int, records binary"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit.

    Both the JVM and Python hold off-heap copies of each batch. The setting is not restored because
    DataFrames are evaluated lazily; it does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


class CachedBroadcast:
    """A broadcast variable that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """This process's copy of the object, deserialized on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    def release(self) -> None:
        """Unpersist the executors' copies. The value is rebroadcast if a task still needs it."""
        self._broadcast.unpersist()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous chunks that exceed ``limit`` by at most their last item."""
    bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into slices of about ``limit`` bytes, keeping each text intact."""
    return (texts[chunk] for chunk in chunk_by_size(_byte_sizes(texts), limit))


def batch_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``limit`` bytes in their ``text`` column."""
    for batch in batches:
        for chunk in chunk_by_size(_byte_sizes(batch["text"]), limit):
            yield batch[chunk]
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary column with the raw bytes of each item."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def pack_by_group(groups: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_SCHEMA`` row per group.

    Spark shuffles these much faster than one row per record.
    """
    order = np.argsort(groups, kind="stable")
    bounds = run_bounds(groups[order])
    return pa.record_batch(
        {
            "group": groups[order[bounds[:-1]]].astype(np.int32),
            "records": binary_array(records.take(order), bounds),
        }
    )


def unpack_records(packed: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_SCHEMA`` rows into an array of ``dtype`` records."""
    return raw_bytes(packed["records"])[0].view(dtype)


def raw_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary column without nulls to a ragged array of bytes."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1
