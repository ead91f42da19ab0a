import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.domains import fit_domain_classifier
from stumpline.llm.mixing import sample_mixture, fit_mixture, assign_sampling_rates
from tests.llm.support import (
    sorted_tuples,
    make_df,
    random_text,
    read_column,
    write_corpus,
)

SCHEMA = "doc_id long, text string, domain string"


@pytest.fixture(scope="module")
def documents(spark):
    """A mostly English corpus in which every fourth text samples a language for each half."""
    rng, rows = random.Random(1), []
    for i in range(600):
        lang, second_lang = rng.choices(["en", "de", "fr"], [7, 2, 1], k=2)
        halves = [
            random_text(rng, rng.randint(20, 40), half_lang)
            for half_lang in (lang, lang if i % 4 else second_lang)
        ]
        rows.append((i, " ".join(halves), lang))
    return make_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def classifier(documents):
    return fit_domain_classifier(documents, documents.filter("doc_id < 300"))


def expected_tokens(rows):
    return sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)


def test_expected_tokens_meet_targets_with_soft_memberships(documents, classifier):
    mixture = fit_mixture(
        documents, classifier, {"en": 1, "de": 1, "fr": 2, "xx": 5}, epochs=0.5
    )
    rows = assign_sampling_rates(documents, mixture).collect()
    total_tokens = sum(len(row.text.split()) for row in rows)
    assert classifier.domains == ("de", "en", "fr")
    assert expected_tokens(rows) == pytest.approx(
        np.array([1, 1, 2]) * total_tokens / 8, rel=1e-3
    )
    assert mixture.expected == pytest.approx(expected_tokens(rows))
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(max(row.posterior) < 0.8 for row in rows) > 10

    sampled_df = sample_mixture(documents, mixture)
    assert sampled_df.columns == documents.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == +Counter(
        {r.doc_id: r.copies for r in rows}
    )


def test_infeasible_targets_converge_to_least_squares_optimum(documents, classifier):
    mixture = fit_mixture(
        documents, classifier, {"de": 1, "fr": 9}, max_rate=2, max_steps=25
    )
    rows = assign_sampling_rates(documents, mixture).collect()
    posteriors = np.array([r.posterior for r in rows])
    token_counts = np.array([r.n_tokens for r in rows])
    available_tokens = token_counts @ posteriors
    rates = np.ones(len(rows))
    for _ in range(5000):
        residuals = (
            rates * token_counts @ posteriors - mixture.targets
        ) / available_tokens
        rates = np.clip(rates - posteriors @ residuals, 0, 2)

    def loss(tokens):
        return ((tokens - mixture.targets) ** 2 / available_tokens).sum()

    assert (min(row.rate for row in rows), max(row.rate for row in rows)) == (0, 2)
    assert loss(expected_tokens(rows)) == pytest.approx(
        loss(rates * token_counts @ posteriors), rel=1e-3
    )


def test_warns_on_unmet_targets_and_missing_domains(documents, classifier):
    with pytest.warns(RuntimeWarning) as caught:
        mixture = fit_mixture(
            documents, classifier, {"fr": 1, "xx": 1}, max_rate=2, max_steps=2
        )
    warning_text = " ".join(str(warning.message) for warning in caught)
    assert "no tokens for ['xx']" in warning_text
    assert (
        f"fr gets {mixture.expected[2]:.0f} tokens for {mixture.targets[2]:.0f}"
        in warning_text
    )


@pytest.mark.filterwarnings("error:The mixture")
def test_rare_domain_is_upsampled_to_meet_target(spark, classifier):
    rng = random.Random(4)
    skewed_df = make_df(
        spark,
        [(i, random_text(rng, 60, "en" if i % 100 else "fr")) for i in range(300)],
    )
    mixture = fit_mixture(skewed_df, classifier, {"en": 4, "fr": 1}, tolerance=0.01)
    rows = assign_sampling_rates(skewed_df, mixture).collect()
    assert expected_tokens(rows) / (300 * 60) == pytest.approx([0, 0.8, 0.2], abs=0.01)
    assert max(row.rate for row in rows) > 15


def test_edge_case_rows(spark, classifier):
    text = random_text(random.Random(2), 50, "fr")
    long_text = random_text(random.Random(3), 100_000, "de")
    rows = [(1, text), (1, text), (None, text), (2, None), (2, ""), (3, long_text)]
    df = make_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("row", "col", "Rate")}
    )
    actual = assign_sampling_rates(
        df, fit_mixture(df, classifier, {"de": 1}, max_steps=2)
    ).collect()
    assert [row.n_tokens for row in actual] == [50, 50, 50, 0, 0, 100_000]
    assert actual[0] == actual[1] and actual[3].rate == actual[4].rate
    assert all(
        sum(row.posterior) == pytest.approx(1) and row.row == row.col == "mine"
        for row in actual
    )


def test_samples_every_row_once_without_labels(spark):
    rows = [(1, "a", None), (None, "b", "en")]
    unlabelled_df = make_df(spark, rows, SCHEMA)
    mixture = fit_mixture(
        unlabelled_df, fit_domain_classifier(unlabelled_df, unlabelled_df), {"en": 1}
    )
    assert sorted_tuples(
        sample_mixture(unlabelled_df, mixture).collect()
    ) == sorted_tuples(rows)


def test_empty_input(spark, tmp_path):
    assert queries.soft_mixing(spark, write_corpus(tmp_path)).collect() == []


def test_query_rebalances_true_languages_to_target_weights(spark, large_sample_dir):
    langs = read_column(large_sample_dir, "documents", "doc_id", "lang")
    labels = read_column(large_sample_dir, "labels", "doc_id", "quality")
    rows = queries.soft_mixing(spark, large_sample_dir).collect()
    tokens_by_lang = Counter()
    assert (
        np.mean([r.domain == langs[r.doc_id] for r in rows if r.doc_id not in labels])
        > 0.97
    )
    for row in rows:
        tokens_by_lang[langs[row.doc_id]] += row.copies * row.n_tokens
    shares = {
        lang: count / tokens_by_lang.total() for lang, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.015)
