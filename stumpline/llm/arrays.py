"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of their text, so a task takes it in slices of this size.
SLICE_BYTES = 4 << 20

# The two odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in ascending order."""
    ordered = np.sort(values)
    return ordered[run_bounds(ordered)[:-1]]


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows whose sizes add up to about ``limit``. No row is cut."""
    starts = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    return (
        slice(first, stop)
        for first, stop in pairwise(run_bounds(starts // limit).tolist())
    )


def release_memory() -> None:
    """Give back what Arrow has freed. Its pool would keep that, even in a worker that lies idle."""
    pa.default_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of ``text``."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]), limit):
            yield batch[rows]
            release_memory()


def get_contiguous_column(table: pa.Table, name: str) -> pa.Array:
    """A table's column in one piece."""
    return table[name].combine_chunks()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of an array as binaries, cut at these element offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of lists end to end, and their offsets."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Values as lists, cut at these offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts, and the offsets of each text's words."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    real = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if real.all()
        else (words.filter(real), sizes_to_offsets(real)[offsets])
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Shifts that widen a window from 1 to ``width`` by joining it with a shifted copy."""
    reached = 1
    while reached < width:
        yield min(reached, width - reached)
        reached *= 2


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive integers."""
    hashes = values.astype(np.uint64)
    for step in _doubling_steps(width):
        hashes = (hashes[:-step] + np.uint64(step)) * _HASH_MULTIPLIERS[0] + hashes[
            step:
        ]
        hashes ^= hashes >> np.uint64(31)
        hashes *= _HASH_MULTIPLIERS[1]
    return hashes


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
