import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform
from sentencepiece import SentencePieceProcessor

from stumpline.llm import queries
from stumpline.llm.piece_lattice import COST_SCALE, Vocabulary, log_probabilities
from stumpline.llm.pieces import alternative_ids, decode_pieces, encode_pieces
from tests.llm.support import (
    sorted_tuples,
    collect_by_id,
    make_df,
    physical_plan,
    random_text,
    read_column,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.vocabulary_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceProcessor(model_file=model_file)


def all_segmentations(model, vocabulary, text):
    """Return every segmentation of the text as a mapping from token IDs to score."""
    piece_to_id = {vocabulary.pieces[i]: i for i in vocabulary.ordinary}

    @cache
    def segment(suffix):
        if not suffix:
            return {(): 0.0}
        prefix_ids = {n: piece_to_id.get(suffix[:n]) for n in range(1, len(suffix) + 1)}
        candidates = [
            (n, (piece_id,), piece_id) for n, piece_id in prefix_ids.items() if piece_id
        ]
        if suffix[0] not in piece_to_id:
            byte_ids = tuple(
                model.piece_to_id(f"<0x{byte:02X}>") for byte in suffix[0].encode()
            )
            candidates.append((1, byte_ids, model.unk_id()))
        return {
            ids + tail_ids: score - vocabulary.costs[cost_id] / COST_SCALE
            for n, ids, cost_id in candidates
            for tail_ids, score in segment(suffix[n:]).items()
        }

    return segment(model.normalize(text))


@pytest.mark.parametrize("n_best", [1, 4, 25])
def test_n_best_matches_exhaustive_search(spark, model, model_file, n_best):
    texts = ["a", "7", "the then", "at at at at", "  in\n  on ", "Ünder é🜁x"]
    texts += ["aaaaaaaaaaaa", "it is a to do"]
    encoded = encode_pieces(make_df(spark, list(enumerate(texts))), model_file, n_best)
    alt_ids = transform("alternatives", lambda alt: alternative_ids(col("ids"), alt))
    vocabulary = Vocabulary(model)
    for row in encoded.withColumn("others", alt_ids).collect():
        expected_scores = all_segmentations(model, vocabulary, row.text)
        segmentations = [tuple(ids) for ids in (row.ids, *row.others)]
        scores = [row.score, *(alt.score for alt in row.alternatives)]
        assert scores == sorted(expected_scores.values(), reverse=True)[:n_best]
        assert scores == [expected_scores[ids] for ids in segmentations]
        assert len(set(segmentations)) == len(segmentations)


def test_unigram_n_best_matches_sentencepiece(spark, model_file, tmp_path):
    """Use a unigram model built from the public vocabulary's pieces with synthetic scores."""
    model_pb2 = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2", exc_type=ImportError
    )
    unigram = model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    rng = random.Random(2)
    unigram.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in unigram.pieces:
        piece.score = -rng.uniform(5, 12)
    (tmp_path / "unigram.model").write_bytes(unigram.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))

    texts = [
        random_text(rng, 8, lang) + "\n🜁  x"
        for lang in ("en", "de", "fr")
        for _ in range(5)
    ]
    encoded = encode_pieces(
        make_df(spark, [*enumerate(texts)]), str(tmp_path / "unigram.model"), 6
    )
    alt_ids = transform("alternatives", lambda alt: alternative_ids(col("ids"), alt))
    for row in encoded.withColumn("others", alt_ids).collect():
        assert [row.ids, *row.others] == processor.nbest_encode(row.text, nbest_size=6)


def test_log_probabilities_preserves_unigram_scores_and_converts_merge_ranks():
    assert log_probabilities(np.array([-1.5, -2.0])).tolist() == [-1.5, -2.0]
    assert np.exp(log_probabilities(np.array([-7.0, -1.0]))) == pytest.approx(
        [1 / 3, 2 / 3]
    )


def test_edge_case_rows_round_trip(spark, model, model_file):
    texts = [
        "",
        " ",
        " lead",
        "trail  ",
        "a\r\n\tb\0",
        "<s></s><unk><0x41>",
        "漢字😀\U0010ffff",
    ]
    texts += [" " * 500, "z" * 20_000, random_text(random.Random(1), 100_000, "fr")]
    rows = [*enumerate(texts), (0, ""), (1, "tie"), (None, "no id"), (50, None)]
    documents = make_df(spark, rows).withColumns({"IDS": lit(0), "row": lit("mine")})
    encoded = encode_pieces(documents, model_file).withColumnRenamed("text", "original")
    actual = decode_pieces(encoded, model_file).collect()
    assert sorted_tuples((row.doc_id, row.original) for row in actual) == sorted_tuples(
        rows
    )
    for row in actual:
        assert row.text == row.decoded == model.decode(row.ids) == (row.original or "")
        assert row.row == "mine"
        assert row.original or (row.ids, row.score, row.alternatives) == ([], 0, [])


def test_decoding_matches_sentencepiece_and_maps_invalid_ids_to_unk(
    spark, model, model_file
):
    id_lists = [
        [1, *model.encode("Hello  wörld\n🜁"), 2],
        [model.piece_to_id("<0xE2>")],
        [],
    ]
    valid_id = model.piece_to_id("a")
    rows = [*enumerate(id_lists), (3, None), (4, [valid_id, None, -1, 10**6])]
    actual = collect_by_id(
        decode_pieces(make_df(spark, rows, "doc_id long, ids array<int>"), model_file),
        "text",
    )
    assert actual == {
        **dict(enumerate(map(model.decode, id_lists))),
        3: None,
        4: model.decode([valid_id, 0, 0, 0]),
    }


def test_empty_input(spark, model_file):
    assert (
        decode_pieces(
            encode_pieces(make_df(spark, []), model_file), model_file
        ).collect()
        == []
    )


def test_query_round_trips_without_shuffle(spark, sample_dir, model):
    texts = read_column(sample_dir, "documents", "doc_id", "text")
    result = queries.piece_segmentations(spark, sample_dir)
    actual = collect_by_id(result, "ids", "round_trip")
    assert {i: model.decode(ids) for i, (ids, _) in actual.items()} == texts
    assert all(round_trip for _, round_trip in actual.values())
    bpe_token_count = sum(map(len, model.encode(list(texts.values()))))
    assert sum(len(ids) for ids, _ in actual.values()) < 1.02 * bpe_token_count
    assert "Exchange" not in physical_plan(result)
