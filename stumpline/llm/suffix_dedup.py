"""Exact substring deduplication using a distributed merge sort of suffixes.

A *window* is a byte string of the minimum duplicate length. Sorting every suffix to that depth
would shuffle about 100 times the corpus size, so the suffix array is sparse but still exact:

1. Each window selects an *anchor*: the position of its *seed*, a minimizer one third of the window
   length. Identical windows select the same relative position, and adjacent windows usually share
   an anchor.
2. Seeds are counted across the corpus. A window whose seed occurs once cannot be a duplicate.
3. Each block of documents sorts the suffixes at its remaining anchors, truncated to the end of
   their windows, and sends them as front-coded runs to merge partitions keyed by seed. Each entry
   includes its left context: the bytes of its windows that precede the anchor.
4. Each partition merges its runs with a loser tree. The resulting longest common prefix (LCP)
   lengths show which windows match from the anchor on, and the left context confirms the match.

To limit skew, no partition receives all entries of a hot seed. Identical entries in a run are
deduplicated before the shuffle, and the windows of a hot seed are sorted individually, partitioned
by a hash of the whole window. Hashes are used only for selection and partitioning; every removal
is verified by byte comparison.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stumpline.llm import arrays, columns
from stumpline.llm.blocks import MagnitudeLookup, TextBlocks
from stumpline.llm.suffix_runs import (
    SuffixEntry,
    common_prefix_lengths,
    front_code,
    merge_runs,
    read_run,
)

_WINDOWS_PER_CHUNK = 1 << 15
_ENTRIES_AT_ONCE = 100_000

# A row holds either a sorted run or duplicate spans already found within a block.
_RUN_SCHEMA = "merger int, numbers binary, letters binary, spans binary"
_RUN_TYPE = pa.struct(
    {
        "merger": pa.int32(),
        "numbers": pa.binary(),
        "letters": pa.binary(),
        "spans": pa.binary(),
    }
)


class _DocumentBlock:
    """The documents of one block, concatenated in (doc_id, key) order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("key", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = arrays.get_contiguous_column(rows, "doc_id")
        self.data, self.offsets = arrays.flatten_bytes(
            arrays.get_contiguous_column(rows, "text")
        )

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the seed hash and the (position, first window, last window) of each anchor."""
        seed_length = max(2, length // 3)
        is_valid_start = np.ones(len(self.data), bool)
        for end in self.offsets[1:].tolist():
            is_valid_start[max(0, end - length + 1) : end] = False
        # Pack the position into the low bits of the hash, so ties resolve to the leftmost seed.
        positions = np.arange(_WINDOWS_PER_CHUNK + length, dtype=np.uint64)
        position_mask = np.uint64(2 ** len(positions).bit_length() - 1)

        seed_hashes = [np.empty(0, np.uint64)]
        anchor_ranges = [np.empty((0, 3), np.uint32)]
        for start in range(0, len(self.data) - length + 1, _WINDOWS_PER_CHUNK):
            hashes = arrays.rolling_hashes(
                self.data[start : start + len(positions) - 1], seed_length
            )
            packed_hashes = hashes & ~position_mask | positions[: len(hashes)]
            windows = np.flatnonzero(is_valid_start[start : start + _WINDOWS_PER_CHUNK])
            minimizers = arrays.rolling_minima(packed_hashes, length - seed_length + 1)[
                windows
            ]
            bounds = arrays.run_bounds(minimizers)
            anchors = (minimizers[bounds[:-1]] & position_mask).astype(np.int64)
            chunk_ranges = np.column_stack(
                (anchors, windows[bounds[:-1]], windows[bounds[1:] - 1])
            )
            seed_hashes.append(hashes[anchors])
            anchor_ranges.append((chunk_ranges + start).astype(np.uint32))
        return np.concatenate(seed_hashes), np.concatenate(anchor_ranges)

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each byte position, with ``MAX_DOC_ID`` for null ids."""
        ids = self.doc_ids.fill_null(columns.MAX_DOC_ID).to_numpy()
        return ids[np.searchsorted(self.offsets, positions, "right") - 1]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort (block, start, end) spans and merge overlapping or adjacent ones within each block."""
    if not len(spans):
        return spans
    starts, ends = (
        np.sort(spans[:, 0] << 32 | spans[:, endpoint]) for endpoint in (1, 2)
    )
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    return np.column_stack((starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF))


def _unpack_spans(spans: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(spans), np.int64).reshape(-1, 3)


def _sort_and_deduplicate(entries: Iterable[tuple], spans: list[tuple]) -> list[tuple]:
    """Sort and deduplicate entries, appending the full span of each duplicate to ``spans``."""
    unique_entries = [(None, None)]
    for entry in sorted(entries):
        suffix, context, _, block, offset, _ = entry
        if suffix == unique_entries[-1][0] and context == unique_entries[-1][1]:
            spans.append((block, offset - len(context), offset + len(suffix)))
        else:
            unique_entries.append(entry)
    return unique_entries[1:]


def _expand_to_windows(
    entries: Iterable[tuple], length: int, n_partitions: int
) -> Iterator[tuple]:
    """Yield one entry per window, partitioned by the hash of the window's bytes."""
    for suffix, context, doc_id, block, offset, _ in entries:
        segment = context + suffix
        start = offset - len(context)
        for shift in range(len(segment) - length + 1):
            window = segment[shift : shift + length]
            yield window, b"", doc_id, block, start + shift, zlib.crc32(
                window
            ) % n_partitions


def _build_sorted_runs(
    entries: Iterator[tuple], length: int, n_partitions: int
) -> Iterator[tuple]:
    """Yield ``_RUN_SCHEMA`` rows from (suffix, context, doc_id, block, offset, partition) entries.

    Entries of hot seeds are marked with partition -1.
    """
    while batch := list(islice(entries, _ENTRIES_AT_ONCE)):
        spans, runs = [], defaultdict(list)
        for entry in _sort_and_deduplicate(batch, spans):
            runs[entry[-1]].append(entry)
        hot_entries = runs.pop(-1, [])
        for partition in list(runs):
            yield partition, *front_code(
                [entry[:-1] for entry in runs.pop(partition)]
            ), None
        if spans:
            yield spans[0][0] % n_partitions, None, None, _merge_spans(
                np.array(spans)
            ).tobytes()
        batch.clear()
        yield from _build_sorted_runs(
            _expand_to_windows(hot_entries, length, n_partitions), length, n_partitions
        )


def _iter_suffix_entries(
    block: _DocumentBlock,
    anchor_ranges: np.ndarray,
    partitions: np.ndarray,
    length: int,
) -> Iterator[tuple]:
    data = block.data.tobytes()
    for start in range(0, len(anchor_ranges), _WINDOWS_PER_CHUNK):
        chunk = slice(start, start + _WINDOWS_PER_CHUNK)
        doc_ids = block.ids_at(anchor_ranges[chunk, 0]).tolist()
        chunk_partitions = partitions[chunk].tolist()
        for (offset, first, last), doc_id, partition in zip(
            anchor_ranges[chunk].tolist(), doc_ids, chunk_partitions
        ):
            suffix = data[offset : last + length]
            context = data[first:offset]
            yield suffix, context, doc_id, block.number, offset, partition


def _extract_repeated_windows(
    run: list[SuffixEntry], length: int
) -> tuple[np.ndarray, list[SuffixEntry]]:
    """Return the (block, start, end) spans of a merged run's duplicate windows, and the run
    without the entries whose windows are all duplicates.
    """
    lcps, suffixes, contexts, *locations = zip(*run)
    lcps, (doc_ids, blocks, offsets) = np.array(lcps), np.array(locations)
    reversed_contexts = [context[::-1] for context in contexts]
    context_order = sorted(range(len(run)), key=reversed_contexts.__getitem__)
    context_lcps = np.array(
        common_prefix_lengths([reversed_contexts[i] for i in context_order])
    )
    context_ranks = np.argsort(context_order)
    corpus_order = np.lexsort((offsets, blocks, doc_ids))

    # An entry has one window for each valid context length (number of bytes before the anchor).
    min_context_len = length - np.array([*map(len, suffixes)])[corpus_order]
    max_context_len = np.array([*map(len, contexts)])[corpus_order]
    starts = offsets.copy()
    ends = offsets.copy()
    keep_mask = np.zeros(len(run), bool)
    for context_len in range(max_context_len.max() + 1):
        indices = corpus_order[
            (min_context_len <= context_len) & (context_len <= max_context_len)
        ]
        suffix_groups = np.cumsum(lcps < length - context_len)[indices]
        context_groups = np.cumsum(context_lcps < context_len)[context_ranks[indices]]
        is_duplicate = pd.Index(
            suffix_groups * (len(run) + 1) + context_groups
        ).duplicated()
        keep_mask[indices[~is_duplicate]] = True
        duplicates = indices[is_duplicate]
        starts[duplicates] = offsets[duplicates] - context_len
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + length)

    spans = np.column_stack((blocks, starts, ends))[starts < ends]
    keep_indices = np.flatnonzero(keep_mask)
    updated_lcps = np.minimum.reduceat(
        lcps[: keep_indices[-1] + 1], np.append(0, keep_indices[:-1] + 1)
    ).tolist()
    return spans, [
        (lcp, *entry[1:]) for lcp, entry in zip(updated_lcps, compress(run, keep_mask))
    ]


def _find_repeated_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    """Merge a partition's runs and yield duplicate spans, compacting whenever the buffer fills."""
    runs, n_buffered, limit = [], 0, _ENTRIES_AT_ONCE
    for batch in batches:
        for metadata, payload, spans in zip(
            batch["numbers"], batch["letters"], batch["spans"]
        ):
            if spans.is_valid:
                yield _unpack_spans([spans.as_py()])
                continue
            if n_buffered > limit:
                duplicate_spans, compacted_run = _extract_repeated_windows(
                    list(merge_runs(runs)), length
                )
                runs = [compacted_run]
                n_buffered = 0
                limit = max(limit, len(compacted_run))
                yield duplicate_spans
            runs.append(read_run(metadata.as_py(), payload.as_py()))
            n_buffered += len(runs[-1])
    if runs:
        yield _extract_repeated_windows(list(merge_runs(runs)), length)[0]


def _group_spans_by_block(spans: np.ndarray) -> pa.RecordBatch:
    spans = _merge_spans(spans)
    bounds = arrays.run_bounds(spans[:, 0])
    blocks = spans[bounds[:-1], 0].astype(np.int32)
    return pa.record_batch(
        {"block": blocks, "spans": arrays.to_binary_array(spans.ravel(), 3 * bounds)}
    )


def _remove_spans(rows: pa.Table, notes: pa.Table) -> pa.Table:
    block = _DocumentBlock(rows)
    removal_mask = np.zeros(len(block.data), bool)
    for _, start, end in _merge_spans(
        _unpack_spans(notes["spans"].to_pylist())
    ).tolist():
        removal_mask[start:end] = True

    # Each segment between adjacent bounds lies in one document and is removed or kept as a whole.
    bounds = np.union1d(arrays.run_bounds(removal_mask), block.offsets)
    is_removed = removal_mask[bounds[:-1]]
    first_segments = np.searchsorted(bounds, block.offsets)
    span_offsets = arrays.sizes_to_offsets(is_removed)[first_segments]
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [bounds[:-1][is_removed] - doc_starts, bounds[1:][is_removed] - doc_starts],
        ["start", "end"],
    )
    kept_offsets = arrays.sizes_to_offsets(np.diff(bounds) * ~is_removed)[
        first_segments
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": arrays.to_binary_array(block.data[~removal_mask], kept_offsets),
        }
    )


def remove_repeated_strings(
    documents: DataFrame, length: int = 100, crowd: int = 4096
) -> DataFrame:
    """Remove duplicate substrings, returning (doc_id, n_bytes, spans, kept) for each document.

    A UTF-8 byte is removed if it lies in a ``length``-byte substring that also starts earlier,
    either in the same document or in a preceding one in corpus order. Substrings may overlap, never
    cross documents, and are matched against the original input. ``spans`` lists the maximal removed
    ranges as (start, end), with an exclusive end. They can split a multi-byte character, so
    ``kept`` holds the remaining bytes as binary.

    Null text is treated as empty. Duplicate rows count once, different texts with the same id stay
    separate, and other columns are dropped. ``crowd`` is the skew threshold: a seed with more
    occurrences is spread across all merge partitions, which does not affect the result.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    key = columns.document_key().alias("key")
    blocks = TextBlocks(
        documents.select(key, columns.document_id(), columns.text_or_empty())
    )
    n_partitions = blocks.count

    def sort_block(rows: pa.Table, lookup_magnitudes: MagnitudeLookup) -> pa.Table:
        block = _DocumentBlock(rows)
        seed_hashes, anchor_ranges = block.anchors(length)
        magnitudes = lookup_magnitudes(seed_hashes)
        partitions = ((seed_hashes >> np.uint64(24)) % np.uint64(n_partitions)).astype(
            np.int32
        )
        partitions[magnitudes > np.log2(crowd)] = -1
        entries = _iter_suffix_entries(
            block, anchor_ranges[magnitudes > 0], partitions[magnitudes > 0], length
        )
        runs = list(_build_sorted_runs(entries, length, n_partitions))
        return pa.Table.from_struct_array(pa.array(runs, _RUN_TYPE))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_group_spans_by_block, _find_repeated_spans(batches, length))

    runs_df = blocks.with_counts(
        lambda rows: _DocumentBlock(rows).anchors(length)[0], sort_block, _RUN_SCHEMA
    )
    spans_df = runs_df.groupBy("merger").applyInArrow(
        merge_partition, "block int, spans binary"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return blocks.with_notes(spans_df, _remove_spans, schema)
