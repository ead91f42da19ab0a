"""Caches reused across tasks in a Python worker. They affect performance only, never results."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from stumpline.llm.arrays import slice_by_size

Tool = TypeVar("Tool")

_MEMO_BYTES = 40 << 20
_NEW_WORD_BYTES = 256 << 10


def cache_per_worker(
    spark: SparkSession, definition: bytes, build: Callable[[bytes], Tool]
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that evaluates ``build(definition)`` once per worker.

    ``definition`` holds a vocabulary file, whose size is independent of the corpus. It is
    broadcast, so executors do not need access to the file.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> Tool:
        cache = broadcast_state.value
        if "tool" not in cache:
            cache["tool"] = build(cache["definition"])
        return cache["tool"]

    return get_or_create


class WordCache:
    """Memory-bounded cache of the row computed for each word."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.RecordBatch], schema: pa.Schema
    ):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._rows = pa.RecordBatch.from_pylist([], schema)

    def rows_for(self, words: pa.Array) -> pa.RecordBatch:
        """Return one row per word, computing only the distinct words that are not cached."""
        if self._words.nbytes + self._rows.nbytes > _MEMO_BYTES:
            # Frequent words tend to appear early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._rows = self._words[:half], self._rows[:half]

        encoded = words.dictionary_encode()
        # Each lookup builds a hash table, so build it on the smaller set of requested words.
        dict_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        slices = slice_by_size(pc.binary_length(misses), _NEW_WORD_BYTES)
        self._rows = pa.concat_batches(
            [self._rows, *(self._compute(misses[s]) for s in slices)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._rows.take(cache_indices[encoded.indices.to_numpy()])
