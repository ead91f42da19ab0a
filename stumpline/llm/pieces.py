"""SentencePiece N-best encoding of whole texts, and decoding.

Pieces never cross word boundaries, so a text's lattice is a chain of word lattices. Its best path
concatenates the best path of each word, and the next N - 1 paths can differ from it only in the
N - 1 words with the lowest regret (the extra cost of the second-best path). A* search runs only on
those words. Alternatives are stored as patches to the best ids, so they take a few bytes regardless
of text length.
"""

import heapq
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    make_valid_utf8,
    reverse,
    size,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from stumpline.llm import arrays, columns
from stumpline.llm.piece_lattice import (
    COST_SCALE,
    INFINITE_COST,
    SPACE_MARKER,
    Lattice,
    Vocabulary,
)
from stumpline.llm.workers import WordCache, cache_per_worker

_IDS_TYPE = pa.list_(pa.int32())
_PATCHES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "patches": _PATCHES_TYPE})
)
_WORD_SCHEMA = pa.schema({"ids": _IDS_TYPE, "cost": pa.int64(), "regret": pa.int64()})
_RESULT_SCHEMA = (
    "ids array<int>, score double, alternatives array<struct<score:double,"
    "patches:array<struct<start:int,length:int,ids:array<int>>>>>, decoded string"
)


class _Codec:
    """Encodes and decodes batches of texts with one SentencePiece model."""

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        self._vocabulary = vocabulary = Vocabulary(model)
        self._memo = WordCache(self._best_paths, _WORD_SCHEMA)
        self._added_prefix = (
            b" " if model.normalize("a").startswith(SPACE_MARKER) else b""
        )

        surfaces = [b""] * len(model)
        for piece_id in vocabulary.ordinary:
            surfaces[piece_id] = (
                vocabulary.pieces[piece_id].replace(SPACE_MARKER, " ").encode()
            )
        for byte_value, piece_id in enumerate(vocabulary.byte_ids):
            surfaces[piece_id] = bytes([byte_value])
        surfaces[vocabulary.unknown] = model.decode([vocabulary.unknown]).encode()
        self._surfaces = pa.array(surfaces, pa.binary())

    def _best_paths(self, words: pa.Array) -> pa.RecordBatch:
        lattice = Lattice(self._vocabulary, words.to_pylist())
        costs_and_regrets = lattice.forward[lattice.ends], lattice.regret[lattice.ends]
        return pa.record_batch([lattice.best_paths(), *costs_and_regrets], _WORD_SCHEMA)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise the texts and split before each run of spaces and around each newline."""
        normalised = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string()
        )
        data, offsets = arrays.flatten_bytes(normalised)
        first, second, third = SPACE_MARKER.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        newlines = np.flatnonzero(data == ord("\n"))
        run_starts = spaces[np.diff(spaces, prepend=-4) != 3]
        splits = arrays.distinct(
            np.concatenate((offsets, run_starts, newlines, newlines + 1))
        )
        return arrays.to_binary_array(data, splits).view(pa.string()), np.searchsorted(
            splits, offsets
        )

    def _detours(
        self, words: pa.Array, best_ids: pa.Array, count: int
    ) -> list[list[tuple]]:
        """Return (extra cost, ids) for each word's ``count`` cheapest paths, excluding the best."""
        words = words.to_pylist()
        best_ids_by_word = dict(zip(words, best_ids.to_pylist()))
        lattice = Lattice(self._vocabulary, list(best_ids_by_word))
        alternatives_by_word = {
            word: list(
                islice((path for path in lattice.paths(index) if path[1] != ids), count)
            )
            for index, (word, ids) in enumerate(best_ids_by_word.items())
        }
        return [alternatives_by_word[word] for word in words]

    def encode(self, texts: pa.Array, n_best: int) -> list[pa.Array]:
        """Return the token ids, score and alternative segmentations of each text."""
        words, bounds = self._words(texts)
        best = self._memo.rows_for(words)
        ids, offsets = arrays.flatten_lists(best["ids"])
        costs = np.diff(arrays.sizes_to_offsets(best["cost"].to_numpy())[bounds])

        regrets = best["regret"].to_numpy()
        candidates_per_text = [
            start + _smallest_regret_indices(regrets[start:stop], n_best - 1)
            for start, stop in pairwise(bounds)
        ]
        candidates = np.concatenate(candidates_per_text)
        word_alternatives = iter(
            self._detours(
                words.take(candidates), best["ids"].take(candidates), n_best - 1
            )
        )
        alternatives = []
        for indices, text_start, cost in zip(
            candidates_per_text, offsets[bounds].tolist(), costs.tolist()
        ):
            paths = [(cost, [])]
            for start, stop in zip(
                offsets[indices].tolist(), offsets[indices + 1].tolist()
            ):
                paths += [
                    (
                        total + extra_cost,
                        [*patches, (start - text_start, stop - start, patch_ids)],
                    )
                    for extra_cost, patch_ids in next(word_alternatives)
                    for total, patches in paths
                ]
                paths = heapq.nsmallest(n_best, paths)
            alternatives.append(
                [(-total / COST_SCALE, patches) for total, patches in paths[1:]]
            )
        return [
            arrays.to_list_array(ids, offsets[bounds]),
            pa.array(-costs / COST_SCALE),
            pa.array(alternatives, _ALTERNATIVES_TYPE),
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = arrays.flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(in_vocabulary, ids, self._vocabulary.unknown)
        )
        data, byte_offsets = arrays.flatten_bytes(surfaces)
        texts = [
            data[start:stop]
            .tobytes()
            .removeprefix(self._added_prefix)
            .decode(errors="replace")
            for start, stop in pairwise(byte_offsets[offsets])
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _smallest_regret_indices(regrets: np.ndarray, count: int) -> np.ndarray:
    """Return sorted indices of the ``count`` smallest regrets, skipping single-path words."""
    indices = np.flatnonzero(regrets < INFINITE_COST // 2)
    if len(indices) > count:
        indices = indices[
            regrets[indices] <= np.partition(regrets[indices], count)[count]
        ]
    return np.sort(indices[np.argsort(regrets[indices], kind="stable")[:count]])


def encode_pieces(documents: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Add ``ids``, ``score``, ``alternatives`` and ``decoded`` columns without a shuffle.

    ``ids`` is the most likely segmentation and ``score`` is its log-probability. ``alternatives``
    holds up to ``n_best`` - 1 other segmentations, best first; expand them with
    ``alternative_ids``. Ties are broken consistently for identical texts. ``decoded`` is the text
    decoded from ``ids``: the input after model normalisation, with U+2581 as a space. For a BPE
    model, the most likely segmentation decodes to the same text as the merge-based one, but its
    ids may differ.

    Null or empty text yields no ids, a score of 0 and no alternatives. Invalid UTF-8 is replaced
    with U+FFFD. Duplicate rows are preserved, and other columns are passed through.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    get_codec = cache_per_worker(
        documents.sparkSession, Path(model_file).read_bytes(), _Codec
    )
    packed_df = columns.pack_input_columns(
        documents, make_valid_utf8(columns.text_or_empty()).alias("text")
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    column_names = ["row", *result_schema.names]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, arrays.SLICE_BYTES // 2):
            ids, *ranking = get_codec().encode(batch["text"], n_best)
            yield pa.record_batch(
                [batch["row"], ids, *ranking, get_codec().decode(ids)], column_names
            )

    encoded_df = packed_df.mapInArrow(
        encode_batches, StructType([packed_df.schema["row"], *result_schema])
    )
    return columns.unpack_input_columns(encoded_df, *result_schema.names)


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """Apply one alternative's patches to ``ids`` and return its full list of token ids."""

    def apply_patch(acc: Column, patch: Column) -> Column:
        tail = F.slice(acc, patch.start + patch.length + 1, size(acc))
        return concat(F.slice(acc, 1, patch.start), patch.ids, tail)

    return aggregate(reverse(alternative.patches), ids, apply_patch)


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column without a shuffle.

    A null ``ids`` array yields null text. Control pieces are omitted, a null or out-of-range id
    decodes to the model's unknown token, and invalid byte sequences decode to U+FFFD. Duplicate
    rows are preserved, and other columns are passed through.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, Path(model_file).read_bytes(), _Codec
    )

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_size(
            pc.list_value_length(ids), arrays.SLICE_BYTES // 4
        )
        return pa.concat_arrays([get_codec().decode(ids[chunk]) for chunk in chunks])

    return columns.unpack_input_columns(
        columns.pack_input_columns(encoded_df, decode_ids("ids").alias("text")), "text"
    )
