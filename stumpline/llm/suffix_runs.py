"""Front coding of sorted suffix runs, and k-way merging with an LCP-aware loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting". A *run* is a
sorted list of (lcp, suffix, context, doc_id, block, offset) entries. ``lcp`` is the length of the
longest common prefix (LCP) with the previous entry's suffix, and ``context`` holds the bytes that
precede the suffix in the document.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

from stumpline.llm.arrays import sizes_to_offsets

SuffixEntry = tuple[int, bytes, bytes, int, int, int]

# Sentinel for an exhausted run. Its negative LCP makes it lose every comparison.
_EXHAUSTED = (-1, b"")


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length, skipping the first ``known`` bytes, which are assumed to match."""
    stop = min(len(one), len(other))
    diff_bits = int.from_bytes(one[known:stop], "big") ^ int.from_bytes(
        other[known:stop], "big"
    )
    return stop - (diff_bits.bit_length() + 7) // 8


def common_prefix_lengths(sorted_strings: Sequence[bytes]) -> list[int]:
    """Return the LCP length of each string with its predecessor."""
    return list(map(common_prefix, [b"", *sorted_strings], sorted_strings))


def front_code(sorted_entries: Sequence[tuple]) -> tuple[bytes, bytes]:
    """Encode sorted (suffix, context, doc_id, block, offset) as compressed metadata and payload.

    Each suffix is stored without the prefix it shares with its predecessor.
    """
    suffixes, contexts, *locations = zip(*sorted_entries)
    lcps = common_prefix_lengths(suffixes)
    tails = [suffix[lcp:] for suffix, lcp in zip(suffixes, lcps)]
    metadata = np.array(
        [[*map(len, tails)], [*map(len, contexts)], lcps, *locations], "<i8"
    )
    payload = b"".join([*tails, *contexts])
    return zstandard.compress(metadata.tobytes()), zstandard.compress(payload)


def read_run(numbers: bytes, letters: bytes) -> list[SuffixEntry]:
    """Decode a run from the metadata (``numbers``) and payload (``letters``) of ``front_code``."""
    fields = np.frombuffer(zstandard.decompress(numbers), "<i8").reshape(6, -1)
    letters = zstandard.decompress(letters)
    segments = [
        letters[start:stop]
        for start, stop in pairwise(sizes_to_offsets(fields[:2].ravel()).tolist())
    ]
    lcps, *locations = fields[2:].tolist()
    suffixes, suffix = [], b""
    for lcp, tail in zip(lcps, segments):
        suffix = suffix[:lcp] + tail
        suffixes.append(suffix)
    return list(zip(lcps, suffixes, segments[len(lcps) :], *locations))


def merge_runs(runs: Sequence[Sequence[SuffixEntry]]) -> Iterator[SuffixEntry]:
    """Merge sorted runs into one, with each ``lcp`` relative to the previous output entry.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner.
    Along the path to the root, both candidates' LCPs are relative to the last output, so the longer
    one wins without a string comparison. Strings are compared only on ties, starting after the LCP.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    n_leaves = len(heads)
    losers: list[int | None] = [None] * n_leaves
    lcps = [0] * n_leaves

    def sift_up(candidate: int) -> tuple[int, int]:
        """Propagate a run's new head towards the root, stopping at the first empty node."""
        lcp = heads[candidate][0]
        node = (candidate + n_leaves) >> 1
        while node:
            stored, stored_lcp = losers[node], lcps[node]
            if stored is None:
                losers[node], lcps[node] = candidate, lcp
                break
            if stored_lcp > lcp:
                losers[node], lcps[node], candidate, lcp = (
                    candidate,
                    lcp,
                    stored,
                    stored_lcp,
                )
            elif stored_lcp == lcp >= 0:
                suffix = heads[candidate][1]
                stored_suffix = heads[stored][1]
                lcps[node] = mismatch = common_prefix(suffix, stored_suffix, lcp)
                if (
                    stored_suffix[mismatch : mismatch + 1]
                    < suffix[mismatch : mismatch + 1]
                ):
                    losers[node], candidate = candidate, stored
            node >>= 1
        return candidate, lcp

    winner, lcp = 0, -1
    for run_index in range(n_leaves):
        winner, lcp = sift_up(run_index)
    while lcp >= 0:
        yield (lcp, *heads[winner][1:])
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)
