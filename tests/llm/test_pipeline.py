import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stumpline.llm import queries
from tests.llm.support import sorted_tuples, make_df, random_text, write_corpus


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus of 120 clean documents, 30 corrupted ones, and one duplicate of each kind."""
    rng = random.Random(1)
    langs = ["en"] * 90 + ["de"] * 15 + ["fr"] * 15
    texts = ["\n".join(random_text(rng, 40, lang) for _ in range(4)) for lang in langs]
    documents = [(i, text, lang) for i, (text, lang) in enumerate(zip(texts, langs))]
    documents += [
        (i, random_text(rng, 160).replace(" ", "### "), "en") for i in range(200, 230)
    ]
    labels = [(i, int(i < 200)) for i, _, _ in documents]
    partial_duplicate = "\n".join([random_text(rng, 40), *texts[1].split("\n")[:3]])
    documents += [(300, texts[0], "en"), (301, partial_duplicate, "en")]
    documents.append((302, texts[2].replace("\n", " .\n", 2), "en"))
    documents.append((303, texts[3].replace("\n", " .\n"), "en"))
    return write_corpus(tmp_path_factory.mktemp("planted"), documents, labels)


def test_each_stage_transforms_previous_stage_output(spark, planted, tmp_path):
    docs = queries.read_table(spark, planted)
    outputs, dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == dtypes
        stage(spark, docs, planted).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.collect()
    ids = {name: sorted(row.doc_id for row in rows) for name, rows in outputs.items()}

    assert ids["quality"] == [*range(120), 300, 301, 302, 303]
    assert ids["line_dedup"] == [*range(120), 301, 302, 303]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert [row.doc_id for row in outputs["line_dedup"] if "\n" not in row.text] == [
        301
    ]
    # Line dedup drops two unedited lines (80 words) from 302, so it is no longer a near-duplicate.
    n_lines = {row.doc_id: row.text.count("\n") + 1 for row in outputs["line_dedup"]}
    assert (n_lines[302], n_lines[303]) == (2, 4)
    assert ids["near_duplicates"] == [*range(120), 301, 302]
    assert set(ids["mixing"]) < set(ids["near_duplicates"])
    english_fraction = sum(row.lang == "en" for row in outputs["mixing"]) / len(
        outputs["mixing"]
    )
    assert english_fraction == pytest.approx(0.5, abs=0.08)
    assert sorted_tuples(
        (r.doc_id, r.decoded) for r in outputs["sentencepiece"]
    ) == sorted_tuples(r[:2] for r in outputs["mixing"])
    assert sorted_tuples(
        corpus_pipeline.run(spark, planted).collect()
    ) == sorted_tuples(outputs["sentencepiece"])


def test_encodes_only_first_occurrence_of_long_or_frequent_lines(spark, tmp_path):
    rng = random.Random(3)
    passage = random_text(rng, 60)
    boilerplate = random_text(rng, 6)
    unique_lines = [random_text(rng, 100) for _ in range(12)]
    texts = [
        f"{text}\n{passage if i < 2 else boilerplate}"
        for i, text in enumerate(unique_lines)
    ]
    data_dir = write_corpus(tmp_path, [(i, text, "en") for i, text in enumerate(texts)])
    encoded = corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded").collect()
    assert sorted_tuples(encoded) == sorted_tuples(
        (i, texts[i] if i in (0, 2) else unique_lines[i]) for i in range(12)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_without_labels(spark, tmp_path, name, stage):
    long_text = random_text(random.Random(2), 50_000)
    texts = [
        (1, "twice"),
        (1, "twice"),
        (1, "tie"),
        (None, "no id"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    conflicting_columns = (
        "row",
        "key",
        "score",
        "n_removed",
        "copies",
        "ids",
        "domain",
        "label",
    )
    docs = make_df(spark, [(*row, None, None, None) for row in texts], schema)
    docs = docs.withColumns({column: lit("mine") for column in conflicting_columns})
    result = stage(spark, docs, write_corpus(tmp_path))
    if name == "sentencepiece":
        assert sorted_tuples(
            result.select("doc_id", "decoded").collect()
        ) == sorted_tuples((i, t or "") for i, t in texts)
    else:
        assert result.dtypes == docs.dtypes
        assert sorted_tuples(result.collect()) == sorted_tuples(
            docs.collect()[name == "near_duplicates" :]
        )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
