"""Lattice of all possible word segmentations under a SentencePiece vocabulary.

A forward Viterbi pass computes the minimum cost of reaching each node, vectorised over a batch of
words. An A* search then runs backwards from the end of a word. The forward cost is an exact
heuristic for a partial path's remaining cost, so complete paths are dequeued in cost order and no
dead ends are explored. See Nagata, "A Stochastic Japanese Morphological Analyzer Using a Forward-DP
Backward-A* N-Best Search Algorithm".
"""

import heapq
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from stumpline.llm import arrays

SPACE_MARKER = "▁"
# Fixed-point units per nat for costs (negative log-probabilities), so that sums and ties are exact.
COST_SCALE = 1 << 20
INFINITE_COST = 1 << 60

# SentencePiece's penalty for an unknown character, added to the highest piece cost.
_UNKNOWN_PENALTY = 10
_CODE_BITS = 21
_NO_CHARACTER = (1 << _CODE_BITS) - 1


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert the scores of a model's non-special pieces to log-probabilities.

    Unigram scores are already log-probabilities. BPE scores are integers that only rank merges by
    frequency and cannot be meaningfully summed, so the ranks are converted using Zipf's law.
    """
    if (scores != np.round(scores)).any():
        return scores
    zipf_weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(zipf_weights / zipf_weights.sum())


class Vocabulary:
    """A model's pieces and their costs, stored in a trie that supports vectorised traversal."""

    def __init__(self, model: SentencePieceProcessor):
        self.pieces = model.id_to_piece(list(range(len(model))))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.ordinary = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        self.byte_ids = np.array(
            [i for i in range(len(model)) if model.is_byte(i)], np.int32
        )
        self.unknown = model.unk_id()

        scores = log_probabilities(np.array(model.get_score(self.ordinary)))
        # The extra entry is the cost of the sentinel id -1 (no piece).
        self.costs = np.full(len(model) + 1, INFINITE_COST)
        self.costs[self.ordinary] = np.round(-scores * COST_SCALE)
        self.costs[self.unknown] = round((_UNKNOWN_PENALTY - scores.min()) * COST_SCALE)

        edges, piece_by_node = {}, {}
        for piece in self.ordinary:
            node = 0
            for character in self.pieces[piece]:
                node = edges.setdefault(
                    node << _CODE_BITS | ord(character), len(edges) + 1
                )
            piece_by_node[node] = piece
        self.edges = pd.Index(list(edges))
        self.piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )
        self.longest = max(len(self.pieces[piece]) for piece in self.ordinary)

        multichar_pieces = [
            self.pieces[piece] for piece in self.ordinary if len(self.pieces[piece]) > 1
        ]
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}|\n", piece)
            for piece in multichar_pieces
        ):
            raise ValueError(
                "Pieces that reach across words or lines are not supported"
            )


class Lattice:
    """Concatenated lattices for a batch of words, with a node at each character boundary."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        self._vocabulary = vocabulary
        word_lengths = np.array([len(word) for word in words], np.int64)
        offsets = arrays.sizes_to_offsets(word_lengths + 1)
        self._starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        text = " ".join(["", *words, ""]).encode("utf-32-le")
        self._codes = np.frombuffer(text, "<u4").astype(np.int64)
        self._codes[offsets] = _NO_CHARACTER
        self._arriving = self._match_pieces()
        self.forward, self.regret, self._steps = self._viterbi(word_lengths)

    def _match_pieces(self) -> np.ndarray:
        """Return a matrix where [node, n] is the piece of length n + 1 ending at node, or -1."""
        vocabulary = self._vocabulary
        incoming = np.full((len(self._codes), vocabulary.longest), -1, np.int32)
        incoming[:, 0] = vocabulary.unknown
        nodes = np.arange(len(self._codes))
        states = np.zeros(len(nodes), np.int64)
        for n in range(vocabulary.longest):
            states = (
                vocabulary.edges.get_indexer(states << _CODE_BITS | self._codes[nodes])
                + 1
            )
            nodes = nodes[states > 0]
            states = states[states > 0]
            pieces = vocabulary.piece_at[states]
            incoming[nodes[pieces >= 0], n] = pieces[pieces >= 0]
            nodes += 1
        return incoming

    def _viterbi(
        self, word_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's minimum cost, margin to the second-best path and last piece length."""
        forward, steps = np.zeros((2, len(self._codes)), np.int64)
        regret = np.full(len(self._codes), INFINITE_COST)
        nodes = self._starts
        piece_lengths = np.arange(1, self._vocabulary.longest + 1)
        for position in range(word_lengths.max(initial=0)):
            nodes = nodes[word_lengths > position] + 1
            word_lengths = word_lengths[word_lengths > position]
            path_costs = forward[nodes[:, None] - piece_lengths[: position + 1]]
            path_costs += self._vocabulary.costs[self._arriving[nodes, : position + 1]]
            best = np.arange(len(nodes)), path_costs.argmin(axis=1)
            forward[nodes], steps[nodes] = path_costs[best], piece_lengths[best[1]]
            path_costs[best] += regret[nodes - steps[nodes]]
            regret[nodes] = path_costs.min(axis=1) - forward[nodes]
        return forward, regret, steps

    def _spelled(self, node: int) -> list[int]:
        """Return byte-fallback ids for an unknown character, or the unknown id if unsupported."""
        byte_ids = self._vocabulary.byte_ids
        if not len(byte_ids):
            return [self._vocabulary.unknown]
        return byte_ids[list(chr(self._codes[node]).encode())].tolist()

    def best_paths(self) -> pa.Array:
        """Return the piece ids on each word's minimum-cost path."""
        on_path = np.zeros(len(self._codes), bool)
        nodes = self.ends
        while len(nodes := nodes[self._steps[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self._steps[nodes]
        nodes = np.flatnonzero(on_path)
        ids = self._arriving[nodes, self._steps[nodes] - 1]

        is_unknown = ids == self._vocabulary.unknown
        fallbacks = [self._spelled(node) for node in nodes[is_unknown]]
        counts = np.ones(len(ids), np.int64)
        counts[is_unknown] = [len(fallback) for fallback in fallbacks]
        ids = np.repeat(ids, counts)
        ids[np.repeat(is_unknown, counts)] = [
            piece for fallback in fallbacks for piece in fallback
        ]
        word_offsets = np.searchsorted(nodes, np.append(0, self.ends), "right")
        return arrays.to_list_array(ids, arrays.sizes_to_offsets(counts)[word_offsets])

    def paths(self, word_idx: int) -> Iterator[tuple[int, list[int]]]:
        """Yield (cost above the best path, piece ids) for all of a word's paths, best first."""
        start = int(self._starts[word_idx])
        end = int(self.ends[word_idx])
        forward = self.forward
        costs = self._vocabulary.costs
        # Break ties in favour of the path nearest the start, so equal-cost paths cannot fan out.
        queue, counter = [(0, end, 0, ())], count(1)
        while queue:
            extra_cost, node, _, suffix = heapq.heappop(queue)
            if node == start:
                ids = []
                while suffix:
                    piece, node, suffix = suffix
                    ids += (
                        self._spelled(node)
                        if piece == self._vocabulary.unknown
                        else [piece]
                    )
                yield extra_cost, ids
                continue
            for length, piece in enumerate(self._arriving[node].tolist(), 1):
                if piece >= 0:
                    cost_delta = int(
                        forward[node - length] + costs[piece] - forward[node]
                    )
                    new_suffix = piece, node, suffix
                    heapq.heappush(
                        queue,
                        (
                            extra_cost + cost_delta,
                            node - length,
                            next(counter),
                            new_suffix,
                        ),
                    )
