import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import arrow_udf, lit
from tokenizers import Tokenizer

from stumpline.llm import queries, workers
from stumpline.llm.token_files import StorageLayout, write_tokens
from tests.llm.support import make_df, physical_plan, random_text, write_corpus

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary_file(queries.WORD_VOCABULARY)


def encode_texts(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [EOS_TOKEN_ID]
        for text in texts
    ]


def test_query_matches_reference_tokenizer_on_full_texts(
    spark, tmp_path, vocabulary, monkeypatch
):
    monkeypatch.setattr(workers, "_MEMO_BYTES", 1000)
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0　́̈\0Σσİß漢😀'.7~",
        "'s",
        "'LL",
        "e",
        "<|endoftext|>",
    ]
    texts = [None, "", " \n", random_text(rng, 100_000, "de")]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    texts += ["".join(rng.choices("abeSTZ.,;:!?'  ", k=30)) for _ in range(200)]
    rows = [(7 * i - 100, text, "en") for i, text in enumerate(texts)]
    id_lists = encode_texts(vocabulary, texts)
    expected = [
        (row[0], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for row, ids, start in zip(
            rows, id_lists, accumulate(map(len, id_lists), initial=0)
        )
    ]
    rng.shuffle(rows)
    result = queries.token_files(spark, write_corpus(tmp_path, rows))
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize(
    "encoding, stored",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_column_pruning_and_range_reads(
    spark, settings, tmp_path, vocabulary, encoding, stored
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    texts = [random_text(rng, 60) for _ in range(800)]
    layout = StorageLayout(
        encoding, row_group_bytes=8_000, page_bytes=1_000, page_rows=4
    )
    documents = make_df(spark, list(enumerate(texts))[::-1])
    token_dataset = write_tokens(
        documents, str(tmp_path), vocabulary, EOS_TOKEN_ID, layout, by_word=True
    )

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert len(files) > 1 and all(file.num_row_groups > 1 for file in files)
    assert [i for file in files for i in file.read()["doc_id"].to_pylist()] == list(
        range(800)
    )
    doc_id_chunk, ids_chunk = (files[0].metadata.row_group(0).column(n) for n in (1, 4))
    assert (
        stored in ids_chunk.encodings
        and ids_chunk.has_offset_index
        and doc_id_chunk.has_column_index
    )

    assert "ids:" not in physical_plan(token_dataset.documents().drop("ids"))
    token_stream = [token for ids in encode_texts(vocabulary, texts) for token in ids]
    for start, stop in [
        (0, 1),
        (5_000, 40_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (9, 9),
    ]:
        slices = token_dataset.token_range(start, stop).orderBy("start").collect()
        assert [token for row in slices for token in row.ids] == token_stream[
            start:stop
        ]


def test_handles_edge_case_rows_with_whitespace_preserving_tokenizer(spark, tmp_path):
    vocabulary = queries.vocabulary_file("byte_bpe_50k.json")
    rows = [(None, "last"), (1, " two\n\nlines "), (1, " two\n\nlines "), (0, None)]
    documents = make_df(spark, rows).withColumns(
        {name: lit(0) for name in ("ids", "shard", "first")}
    )
    invalid_utf8_df = spark.sql("SELECT 2L AS doc_id, cast(X'61FF' AS string) AS text")
    documents = documents.unionByName(invalid_utf8_df, allowMissingColumns=True)
    token_dataset = write_tokens(documents, str(tmp_path), vocabulary, EOS_TOKEN_ID)
    actual = token_dataset.documents().orderBy("start").collect()
    assert [row.doc_id for row in actual] == [0, 1, 1, 2, None]
    assert [row.ids for row in actual] == encode_texts(
        vocabulary, ["", rows[1][1], rows[1][1], "a�", "last"]
    )


def test_digests_limit_batch_size_for_long_documents(spark, tmp_path, vocabulary):
    @arrow_udf("long")
    def get_batch_bytes(id_lists: pa.Array) -> pa.Array:
        return pa.array([id_lists.nbytes] * len(id_lists), pa.int64())

    documents = spark.range(50).selectExpr(
        "id AS doc_id", "repeat('a ', 100000) AS text"
    )
    original_conf = spark.conf.getAll
    token_dataset = write_tokens(
        documents, str(tmp_path), vocabulary, EOS_TOKEN_ID, by_word=True
    )
    digests = token_dataset.digests(get_batch_bytes("ids").alias("batch_bytes"))
    actual = digests.orderBy("doc_id").collect()
    assert [row[:3] for row in actual] == [(i, i * 100_001, 100_001) for i in range(50)]
    assert max(row.batch_bytes for row in actual) < 5 << 20
    assert digests.sparkSession is spark and spark.conf.getAll == original_conf


def test_empty_input(spark, tmp_path):
    assert queries.token_files(spark, write_corpus(tmp_path)).collect() == []
