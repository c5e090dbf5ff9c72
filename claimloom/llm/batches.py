"""Vectorised helpers for processing Arrow batches in blocks of bounded size."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With long texts, both the JVM and the Python worker hold
    several copies of a large batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def release_memory() -> None:
    """Release freed memory to the OS; a reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast strings to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of ``values`` and the zero-based offsets that delimit them."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_block_slices(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices that split the items delimited by ``offsets`` into blocks of about ``size``.

    A block exceeds ``size`` by at most its last item. Unused memory is released once the iterator
    is exhausted.
    """
    block_starts = np.flatnonzero(run_start_mask(offsets[:-1] // size))
    yield from (
        slice(*bounds)
        for bounds in pairwise([*block_starts.tolist(), len(offsets) - 1])
    )
    release_memory()


def iter_text_blocks(
    batches: Iterable[pa.Array], size: int = BLOCK_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Yield the texts of all ``batches`` as bytes, in order, in blocks of about ``size`` bytes."""
    for texts in map(as_bytes, batches):
        yield from (
            texts[rows] for rows in iter_block_slices(flatten_bytes(texts)[1], size)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item ``lengths`` to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and zero-based position in its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start
