import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stumpline.llm import jaccard_join, queries
from stumpline.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.support import (
    sorted_tuples,
    collect_by_id,
    make_df,
    random_text,
    read_column,
    words,
)

RESULT_COLUMNS = "n_shingles", "component_id", "n_links"


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force(texts, width, percent):
    shingle_sets = {i: shingles(text, width) for i, text in texts.items()}
    components = {i: {i} for i in shingle_sets}
    n_links = dict.fromkeys(shingle_sets, 0)
    for (i, left), (j, right) in combinations(shingle_sets.items(), 2):
        if (
            100 * min(len(left), len(right)) < percent * max(len(left), len(right))
            or not left
        ):
            continue
        if 100 * len(left & right) >= percent * len(left | right):
            n_links[i] += 1
            n_links[j] += 1
            merged = components[i] | components[j]
            components.update(dict.fromkeys(merged, merged))
    return {
        i: (len(shingle_sets[i]), min(components[i]), n_links[i]) for i in shingle_sets
    }


def make_near_duplicates(rng):
    """Generate clusters of texts by replacing, deleting or inserting a few words in earlier ones."""
    texts = []
    for size in (1, 2, 3, 6, 12, 30, 60, 200):
        cluster = [words(rng, size)]
        for _ in range(30):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 2)):
                position = rng.randint(0, len(variant))
                variant[position : position + rng.randint(0, 1)] = words(
                    rng, rng.randint(0, 1)
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    "width, percent, group_tokens", [(3, 90, 1 << 16), (5, 80, 700), (1, 50, 1500)]
)
def test_near_duplicates_match_brute_force(spark, width, percent, group_tokens):
    texts = make_near_duplicates(random.Random(width))
    result = jaccard_components(
        make_df(spark, list(texts.items())), width, percent, group_tokens
    )
    assert collect_by_id(result, *RESULT_COLUMNS) == brute_force(texts, width, percent)


def test_template_variants_are_searched_as_one_shingle_set(spark, monkeypatch):
    rng, searched_counts = random.Random(8), []
    long_template = random_text(rng, 100)
    short_template = random_text(rng, 12)
    texts = [f"{long_template} id{n}" for n in range(300)] + [
        f"{short_template} no{n} x{n}" for n in range(5)
    ]
    texts = dict(enumerate([*texts, long_template, short_template]))
    original_reports = jaccard_join._reports

    def reports_spy(groups, percent):
        searched_counts.append(groups.agg(F.sum("n_members")).first()[0])
        return original_reports(groups, percent)

    monkeypatch.setattr(jaccard_join, "_reports", reports_spy)
    actual = collect_by_id(
        jaccard_components(make_df(spark, list(texts.items()))), *RESULT_COLUMNS
    )
    assert actual == brute_force(texts, 5, 80)
    # Variants of the short template match the template but not each other, so they are not merged.
    assert searched_counts == [1 + 5 + 2] and actual[300][2] == 1


def test_threshold_is_inclusive_and_case_folding_and_splitting_are_ascii_only(spark):
    base = [f"w{n}" for n in range(12)]
    texts = [
        " ".join(base),
        " ".join(base[:11]),
        " ".join(base[2:]),
        "\tA\x0b\x0cB\r\n",
        "a b",
    ]
    texts += ["É b", "é b", "a\xa0b", "a\x1cb", "a a", "a"]
    actual = collect_by_id(
        jaccard_components(make_df(spark, list(enumerate(texts))), 3, 90),
        *RESULT_COLUMNS,
    )
    assert [actual[i] for i in range(5)] == [
        (10, 0, 1),
        (9, 0, 1),
        (8, 2, 0),
        (1, 3, 1),
        (1, 3, 1),
    ]
    assert [actual[i] for i in range(5, 11)] == [(1, i, 0) for i in range(5, 11)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    long_text = random_text(random.Random(7), 100_000)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "A  b"),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, " \n"),
    ]
    rows += [
        (6, "x"),
        (6, "y"),
        (7, "y"),
        (None, "z"),
        (8, long_text),
        (9, long_text + " end"),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("key", "row", "order", "component_id", "a.b")
    }
    return make_df(spark, rows).withColumns(conflicting_columns)


def test_edge_case_rows(odd_rows):
    assert sorted_tuples(
        jaccard_components(odd_rows).drop("n_shingles").collect()
    ) == sorted_tuples(
        [(1, 1, 1), (None, 1, 1), (2, 2, 0), (3, 3, 0), (4, 4, 0), (5, 5, 0)]
        + [(6, 6, 0), (6, 6, 1), (7, 6, 1), (None, None, 0), (8, 8, 1), (9, 8, 1)]
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(odd_rows):
    deduped_df = drop_near_duplicates(odd_rows)
    assert deduped_df.columns == odd_rows.columns
    assert sorted_tuples(deduped_df.select("doc_id", "key").collect()) == sorted_tuples(
        (i, "mine") for i in (1, 2, 3, 4, 5, 6, 6, None, 8)
    )


def test_empty_input(spark):
    result = jaccard_components(make_df(spark, []))
    assert (result.columns, result.count()) == (["doc_id", *RESULT_COLUMNS], 0)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_column(sample_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert (
        collect_by_id(queries.jaccard_join(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )
