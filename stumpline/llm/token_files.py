"""Store token ids as a Parquet list column, laid out for selective reads during training.

A token dataset directory contains two tables:

``tokens``  One file per shard and one row per document, in document order: shard, doc_id, first,
            stop and ids. ``first`` and ``stop`` are the row's token offsets within its shard.
``shards``  One row per shard: shard, shard_start and shard_tokens.

All scalar columns are in ascending order, so row group statistics and the page index prune a filter
on document ids or offsets to a few pages. Metadata can be read without scanning any tokens.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, make_valid_utf8, struct
from tokenizers import Tokenizer

from stumpline.llm import arrays, columns
from stumpline.llm.workers import WordCache, cache_per_worker
from stumpline.session import rebind_to_session, with_settings
from stumpline.sources.storage import store

_TOKENS_SCHEMA = "shard int, doc_id long, first long, stop long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"
_IDS_TYPE = pa.list_(pa.int32())
_WORD_SCHEMA = pa.schema({"ids": _IDS_TYPE})
_WORDS_PER_TEXT = 64
_SEPARATOR = "~"
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-z]*[{_PUNCTUATION}]?$"

# The default batch size is thousands of rows, far too large when each row is a whole document.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(arrays.SLICE_BYTES),
}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids. Delta encoding suits ids that are sorted or rarely repeat."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def write_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        # The v2 writer delta-encodes every integer column that is not dictionary-encoded.
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


class _Encoder:
    """Encodes texts with the tokenizers library, either whole or per distinct word."""

    def __init__(self, definition: bytes):
        # Spark allocates one core per task, but the library uses all cores by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._ids([_SEPARATOR])[0]
        self._memo = WordCache(self._encode_words, _WORD_SCHEMA)

        self._pieces_of = self._tokenizer.model.tokenize
        self._mark_ids = {punct: self._ids([punct])[0] for punct in ("", *_PUNCTUATION)}
        self._has_plain_words = self._only_lowers_and_parts()

    def _only_lowers_and_parts(self) -> bool:
        """Check whether preprocessing only lowercases a plain word and splits off punctuation."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(re.match(_PLAIN_WORD_PATTERN, token.content) for token in added_tokens):
            return False
        samples = [
            word + punct
            for word in (ascii_letters, "The", "a")
            for punct in self._mark_ids
        ]
        return [*map(self._plain_ids, samples)] == self._ids(samples)

    def _plain_ids(self, word: str) -> list[int]:
        """Encode a plain word directly, skipping costly normalisation and pre-tokenization."""
        letters = word.rstrip(_PUNCTUATION)
        ids = [token.id for token in self._pieces_of(letters.lower())]
        return ids + self._mark_ids[word[len(letters) :]]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _delimited_ids(self, words: list[str]) -> np.ndarray:
        """Return the token ids of all words, with a -1 delimiter after each word.

        The library's per-text overhead costs as much as several words, so the words are joined into
        one text. Falls back to encoding them individually if a word contains the separator id.
        """
        ids = np.array(self._ids([f" {_SEPARATOR} ".join([*words, ""])])[0])
        is_separator = ids == (
            self._separator_ids[0] if len(self._separator_ids) == 1 else -1
        )
        if np.count_nonzero(is_separator) == len(words):
            return np.where(is_separator, -1, ids)
        return np.concatenate([[*word_ids, -1] for word_ids in self._ids(words)])

    def _id_lists(self, words: pa.Array) -> pa.Array:
        words = words.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            words[i : i + _WORDS_PER_TEXT]
            for i in range(0, len(words), _WORDS_PER_TEXT)
        )
        ids = np.concatenate([[], *map(self._delimited_ids, chunks)]).astype(np.int32)
        offsets = np.append(0, np.flatnonzero(ids < 0) - np.arange(len(words)))
        return arrays.to_list_array(ids[ids >= 0], offsets)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & self._has_plain_words
        plain_words = words.filter(is_plain).to_numpy(zero_copy_only=False)
        plain_ids = pa.array(map(self._plain_ids, plain_words), _IDS_TYPE)
        id_lists = pa.concat_arrays(
            [self._id_lists(words.filter(~is_plain)), plain_ids]
        )
        inverse_indices = np.argsort(np.argsort(is_plain, kind="stable"))
        return pa.record_batch([id_lists.take(inverse_indices)], _WORD_SCHEMA)

    def encode(self, texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if not by_word:
            return arrays.flatten_lists(
                pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))
            )
        words, word_offsets = arrays.split_words(texts)
        ids, offsets = arrays.flatten_lists(self._memo.rows_for(words)["ids"])
        return ids, offsets[word_offsets]


class TokenDataset:
    """Reader for a token dataset. Supports column pruning and predicate pushdown on doc_id."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")
        self._shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # The shard table has one small row per file; Spark picks the join strategy by size on disk.
        start = col("shard_start") + col("first")
        n_tokens = col("stop") - col("first")
        passthrough_cols = tokens.drop("shard", "doc_id", "first", "stop").columns
        return tokens.join(self._shards, "shard").select(
            "doc_id",
            start.alias("start"),
            n_tokens.alias("n_tokens"),
            *passthrough_cols,
        )

    def documents(self) -> DataFrame:
        """Return one row per document: doc_id, global ``start`` offset, n_tokens and ``ids``."""
        return self._placed(self._tokens)

    def digests(self, *exprs: Column) -> DataFrame:
        """Materialise ``documents`` with ``ids`` replaced by the given expressions over it.

        The expressions are evaluated in small batches during the scan, so no tokens are shuffled.
        """
        projected = self._placed(
            self._tokens.select("shard", "doc_id", "first", "stop", *exprs)
        )
        stored = store(with_settings(projected, _SMALL_BATCH_CONF), "token-digests")
        return rebind_to_session(stored, projected.sparkSession)

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the rows of ``documents`` that overlap ``[start, stop)``, sliced to that range."""
        shard_start = col("shard_start")
        overlapping_shards = self._shards.filter(
            (shard_start < stop) & (shard_start + col("shard_tokens") > start)
        )
        shard_key = struct("shard", "shard_start")
        low, high = overlapping_shards.agg(F.min(shard_key), F.max(shard_key)).first()
        if low is None or start >= stop:
            return self.documents().limit(0)
        shard = col("shard")
        rows = self._tokens.filter(
            shard.between(low.shard, high.shard)
            & ((shard > low.shard) | (col("stop") > start - low.shard_start))
            & ((shard < high.shard) | (col("first") < stop - high.shard_start))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return self._placed(rows).withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    layout: StorageLayout = StorageLayout(),
    by_word: bool = False,
) -> TokenDataset:
    """Tokenize each row without special tokens, append ``eos_id``, and write a new token dataset.

    ``by_word`` encodes each distinct word only once, which is several times faster. Enable it only
    for tokenizers that split on whitespace and discard it, where it produces identical ids.

    Null or empty text yields only ``eos_id``, and invalid UTF-8 is replaced with U+FFFD. Rows are
    written in document order and duplicates are preserved. Other columns are dropped.
    """
    spark = documents.sparkSession
    get_encoder = cache_per_worker(spark, Path(tokenizer_file).read_bytes(), _Encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"], by_word)
            ids = np.insert(ids.to_numpy(), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "doc_id": batch["doc_id"],
                    "first": tokens_written + offsets[:-1],
                    "stop": tokens_written + offsets[1:],
                    "ids": arrays.to_list_array(ids, offsets),
                }
            )
            tokens_written += offsets[-1]

    sort_key = columns.document_sort_key()
    (
        with_settings(
            documents.select(columns.document_id(), columns.text_or_empty()),
            _SMALL_BATCH_CONF,
        )
        .orderBy(sort_key.id, sort_key.key)
        .select("doc_id", make_valid_utf8("text").alias("text"))
        .mapInArrow(encode_shard, _TOKENS_SCHEMA)
        .write.options(**layout.write_options())
        .parquet(f"{folder}/tokens")
    )
    shard_size = col("shard_tokens")
    (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{folder}/tokens")
        .groupBy("shard")
        .agg(F.max("stop").alias("shard_tokens"))
        .withColumn(
            "shard_start", F.sum(shard_size).over(Window.orderBy("shard")) - shard_size
        )
        .write.parquet(f"{folder}/shards")
    )
    return TokenDataset(spark, folder)
