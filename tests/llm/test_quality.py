import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.quality import fit_quality_model, filter_by_quality, score_quality
from stumpline.llm.rule_ensemble import fit_rules
from tests.llm.support import (
    sorted_tuples,
    collect_by_id,
    make_df,
    physical_plan,
    random_text,
    read_column,
    write_corpus,
)

LABEL_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labelled_corpus(size=150):
    """Return (doc_id, text, quality) rows, with every third text corrupted in one of two ways."""
    rng = random.Random(1)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
    ]
    texts = [random_text(rng, rng.randint(20, 200)) for _ in range(size)]
    return [
        (i, text, 1) if i % 3 else (i, rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = make_df(
        spark, make_labelled_corpus(), "doc_id long, text string, quality int"
    )
    edge_case_labels = make_df(
        spark, [(None, 1), (1, None), (2, 7), (4, 1), (4, 0), (999, 0)], LABEL_SCHEMA
    )
    return fit_quality_model(
        labelled_df.union(labelled_df),
        labelled_df.select("doc_id", "quality").union(edge_case_labels),
    )


def test_sparse_rules_recover_conjunction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(3000) for name in "abcd"}
    true_labels = (features["a"] > 0.3) & (features["b"] <= 0.6)
    model = fit_rules(features, (true_labels ^ (rng.random(3000) < 0.03)).astype(float))
    assert 0 < len(model.weights) <= 25
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.statistic for condition in top_rule} == {"a", "b"}

    log_odds = model.intercept + sum(
        weight
        * np.all(
            [condition.test(features[condition.statistic]) for condition in rule],
            axis=0,
        )
        for rule, weight in model.weights.items()
    )
    assert np.mean((log_odds > 0) == true_labels) > 0.98
    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    spark_scores = [row[0] for row in features_df.select(model.probability()).collect()]
    assert spark_scores == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_query_is_accurate_on_held_out_labels(spark, large_sample_dir):
    result = queries.quality_rules(spark, large_sample_dir)
    actual = collect_by_id(result, "held_out", "score", "predicted")
    assert all(
        row == (is_held_out(i), row[1], row[1] >= 0.5) for i, row in actual.items()
    )
    labels = read_column(large_sample_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [actual[i][2] == label for i, label in labels.items() if is_held_out(i)]
        )
        > 0.95
    )
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Exchange")
    )


def test_held_out_labels_and_language_tags_do_not_affect_scores(
    spark, tmp_path_factory
):
    def compute_scores(lang, flip_held_out):
        documents = [(i, text, lang) for i, text, _ in make_labelled_corpus()]
        labels = [
            (i, label ^ (flip_held_out and is_held_out(i)))
            for i, _, label in make_labelled_corpus()
        ]
        data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), documents, labels)
        return collect_by_id(queries.quality_rules(spark, data_dir), "score")

    assert compute_scores("en", False) == compute_scores("de", True)


def test_handles_edge_case_rows(spark, model):
    clean_text = random_text(random.Random(2), 80)
    long_text = random_text(random.Random(3), 100_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    rows.append((4, clean_text * 50 + long_text.replace(" ", "### ")))
    conflicting_columns = {
        name: lit("mine") for name in ("words", "n_chars", "row", "Score")
    }
    documents = make_df(spark, rows).withColumns(conflicting_columns)
    scored = score_quality(documents, model).collect()
    assert [(row.doc_id, row.text) for row in scored] == rows
    assert all(
        0 <= row.score <= 1 and row.words == row.n_chars == row.row == "mine"
        for row in scored
    )
    assert scored[0].score == scored[1].score == scored[2].score
    assert scored[3].score == scored[4].score
    assert [scored[n].predicted for n in (0, 5, 6)] == [1, 1, 0]
    filtered_df = filter_by_quality(documents, model)
    assert filtered_df.columns == documents.columns
    assert sorted_tuples(row[:2] for row in filtered_df.collect()) == sorted_tuples(
        row[:2] for row in scored if row.predicted
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, labels, score):
    documents = make_df(spark, [(1, "a"), (2, None)])
    scored = score_quality(
        documents, fit_quality_model(documents, make_df(spark, labels, LABEL_SCHEMA))
    )
    assert collect_by_id(scored, "score") == {
        1: pytest.approx(score),
        2: pytest.approx(score),
    }


def test_training_sample_respects_max_rows_with_duplicate_ids(spark):
    documents = make_df(spark, [(1, f"text {n}") for n in range(50)])
    model = fit_quality_model(
        documents, make_df(spark, [(1, 1)], LABEL_SCHEMA), max_rows=3
    )
    assert model.intercept == pytest.approx(np.log(4))


def test_empty_input(spark, tmp_path):
    assert queries.quality_rules(spark, write_corpus(tmp_path)).collect() == []
