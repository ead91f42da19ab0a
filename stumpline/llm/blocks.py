"""Partition texts into blocks of a few megabytes for corpus-wide feature counting.

A corpus has about as many shingles or anchors as words. As Spark rows they would be several times
larger than the text, so they are shuffled as packed arrays, at four bytes per distinct feature.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, octet_length, shiftright, substring

from stumpline.llm import arrays

BLOCK_BYTES = 4 << 20

# Maps the hashes that were counted for a block to their magnitudes: ceil(log2(corpus frequency)).
MagnitudeLookup = Callable[[np.ndarray], np.ndarray]

_ROW_OVERHEAD_BYTES = 64
_HALF_WORD_BITS = np.uint64(32)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch["key"].dictionary_encode().indices, return_index=True
        )
        yield from arrays.rebatch_by_text_size([batch.take(first_indices)])


def _load_sorted_block(block: pa.Table) -> pa.Table:
    """Release memory left over from the previous block, then sort this block by key."""
    arrays.release_memory()
    return block.sort_by("key")


def _to_counter_ids(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to counter IDs: the bucket in the high 32 bits, 32 hash bits in the low."""
    return (hashes >> _HALF_WORD_BITS) % np.uint64(
        num_buckets
    ) << _HALF_WORD_BITS | hashes.astype(np.uint32)


def _count_by_bucket(block_id: int, counter_ids: np.ndarray) -> pa.Table:
    """Return a block's distinct counter IDs per bucket, with extra counts for those that repeat."""
    counter_ids = np.sort(counter_ids)
    run_offsets = arrays.run_bounds(counter_ids)
    counter_ids = counter_ids[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    bucket_offsets = arrays.run_bounds(counter_ids >> _HALF_WORD_BITS)
    repeated = np.flatnonzero(counts > 1)
    extra_counts = np.column_stack(
        (counter_ids[repeated].astype(np.uint32), counts[repeated] - 1)
    )
    return pa.table(
        {
            "block": np.full(len(bucket_offsets) - 1, block_id, np.int32),
            "bucket": (counter_ids[bucket_offsets[:-1]] >> _HALF_WORD_BITS).astype(
                np.int32
            ),
            "cells": arrays.to_binary_array(
                counter_ids.astype(np.uint32), bucket_offsets
            ),
            "surplus": arrays.to_binary_array(
                extra_counts.astype(np.uint32).ravel(),
                2 * np.searchsorted(repeated, bucket_offsets),
            ),
        }
    )


def _merge_counts(tallies: pa.Table) -> pa.Table:
    """Merge a bucket's partial counts and return, per block, one magnitude byte per counter."""
    packed, offsets = arrays.flatten_bytes(
        arrays.get_contiguous_column(tallies, "cells")
    )
    counter_ids, inverse, totals = np.unique(
        packed.view(np.uint32), return_inverse=True, return_counts=True
    )
    extra_counts = arrays.flatten_bytes(
        arrays.get_contiguous_column(tallies, "surplus")
    )[0].view(np.uint32)
    np.add.at(
        totals,
        np.searchsorted(counter_ids, extra_counts[::2]),
        extra_counts[1::2].astype(np.int64),
    )
    magnitudes = np.ceil(np.log2(totals)).astype(np.uint8)[inverse]
    packed_magnitudes = arrays.to_binary_array(magnitudes, offsets // 4)
    return tallies.select(["block", "bucket"]).append_column(
        "magnitudes", packed_magnitudes
    )


class TextBlocks:
    """Rows (key, text, ...) deduplicated by ``key``, in blocks of about ``block_bytes``.

    Each block is a key range. Keys are uniform hashes, so blocks are balanced and deterministic
    across task retries. Rows are partially deduplicated before the shuffle and fully deduplicated
    after it, before a block is loaded into memory. All steps within one Spark action reuse the
    same shuffle of the text.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        total_bytes = (
            rows.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        self.count = max(
            total_bytes // block_bytes + 1,
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        leading_bits = conv(F.hex(substring("key", 1, 4)), 16, 10).cast("long")
        block_id = shiftright(leading_bits * self.count, 32).cast("int")
        pre_deduped_df = rows.mapInArrow(_deduplicate_batches, rows.schema).withColumn(
            "block", block_id
        )
        self._rows = pre_deduped_df.repartition("block").dropDuplicates(
            ["block", "key"]
        )

    def with_notes(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each key-sorted block, cogrouped with ``side_df`` on ``block``."""
        cogrouped = self._rows.groupBy("block").cogroup(side_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, side_rows: func(_load_sorted_block(block), side_rows), schema
        )

    def with_counts(
        self,
        extract_hashes: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, MagnitudeLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit hashes from ``extract_hashes`` corpus-wide, then apply ``func`` per block.

        Equal hashes get the same magnitude in every block, and 0 guarantees that a hash is unique.
        At any corpus size, about one hash in 5,000 has a counter collision and is overestimated.
        """
        num_buckets = self.count

        def count_hashes(block: pa.Table) -> pa.Table:
            counter_ids = _to_counter_ids(
                extract_hashes(_load_sorted_block(block)), num_buckets
            )
            return _count_by_bucket(block["block"][0].as_py(), counter_ids)

        def apply_with_magnitudes(block: pa.Table, magnitudes: pa.Table) -> pa.Table:
            by_bucket = arrays.get_contiguous_column(
                magnitudes.sort_by("bucket"), "magnitudes"
            )
            by_counter, _ = arrays.flatten_bytes(by_bucket)

            def lookup_magnitudes(hashes: np.ndarray) -> np.ndarray:
                return by_counter[
                    np.unique(
                        _to_counter_ids(hashes, num_buckets), return_inverse=True
                    )[1]
                ]

            return func(block, lookup_magnitudes)

        magnitudes_df = (
            self._rows.groupBy("block")
            .applyInArrow(
                count_hashes, "block int, bucket int, cells binary, surplus binary"
            )
            .groupBy("bucket")
            .applyInArrow(_merge_counts, "block int, bucket int, magnitudes binary")
        )
        return self.with_notes(magnitudes_df, apply_with_magnitudes, schema)
