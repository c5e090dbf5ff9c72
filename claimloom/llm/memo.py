"""Caching utilities to compute a value once per distinct word instead of once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CACHE_BYTES = 24 << 20


class WordCache:
    """LRU cache for ``compute``, a function that maps a list of words to an array of values.

    When the cache exceeds ``max_bytes``, the least recently used half is evicted. Eviction affects
    only performance, not results.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = (
            pa.array([], pa.large_binary()),
            compute([]),
            np.empty(0, np.int32),
        )

    def __call__(self, words: pa.LargeBinaryArray) -> pa.Array:
        """Return the value for each of ``words``, computing only the cache misses."""
        keys, values, ages = self._known
        encoded = words.dictionary_encode()
        # Build the hash table on the requested words, which are fewer than the cached keys.
        matches = pc.index_in(keys, encoded.dictionary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        slots = np.full(len(encoded.dictionary), -1)
        slots[matches[hits]] = hits
        misses = encoded.dictionary.filter(slots < 0)
        slots[slots < 0] = len(keys) + np.arange(len(misses))

        computed = self._compute(misses.to_numpy(zero_copy_only=False).tolist())
        keys = pa.concat_arrays([keys, misses])
        values = pa.concat_arrays([values, computed])
        ages = np.pad(np.where(matches >= 0, 0, ages + 1), (0, len(misses)))
        self._known = keys, values, ages
        if sum(array.nbytes for array in self._known) > self._max_bytes:
            most_recent = np.sort(np.argsort(ages, kind="stable")[: len(ages) // 2])
            self._known = tuple(array.take(most_recent) for array in self._known)
        return values.take(slots).take(encoded.indices)


def cache_per_worker[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory`` once per Python worker.

    A worker keeps its own copy of a broadcast value for as long as its tasks use it. An instance
    cached there is shared by all of a job's tasks on that worker and is released with the job.
    """
    broadcast_cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> T:
        if not broadcast_cache.value:
            broadcast_cache.value.append(factory())
        return broadcast_cache.value[0]

    return get_or_create
