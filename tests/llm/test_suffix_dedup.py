import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stumpline.llm import queries, suffix_dedup, suffix_runs
from stumpline.llm.suffix_dedup import remove_repeated_strings
from tests.llm.support import (
    sorted_tuples,
    collect_by_id,
    make_df,
    physical_plan,
    random_text,
    read_column,
)


def brute_force(texts, length):
    """Return the removed spans and remaining bytes of each text, deduplicating in input order."""
    seen, results = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen and spans and spans[-1][1] >= start:
                spans[-1] = spans[-1][0], start + length
            elif window in seen:
                spans.append((start, start + length))
            seen.add(window)
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        results.append(
            (spans, b"".join(data[a:b] for a, b in zip(offsets[::2], offsets[1::2])))
        )
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    actual = collect_by_id(
        remove_repeated_strings(make_df(spark, rows), length, **options),
        "spans",
        "kept",
    )
    assert [actual[i] for i in range(len(texts))] == brute_force(texts, length)


def make_suffix_run(strings, run_id):
    entries = [
        (string, b"", run_id, 0, position)
        for position, string in enumerate(sorted(strings))
    ]
    return suffix_runs.read_run(*suffix_runs.front_code(entries))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), min_size=1), max_size=9
    )
)
def test_merge_runs_returns_sorted_entries_with_common_prefix_lengths(runs):
    merged = list(
        suffix_runs.merge_runs([make_suffix_run(run, n) for n, run in enumerate(runs)])
    )
    sorted_strings = sorted(string for run in runs for string in run)
    assert [entry[1] for entry in merged] == sorted_strings
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert [entry[0] for entry in merged] == prefix_lengths


def test_loser_tree_scans_shared_prefix_only_during_construction(monkeypatch):
    rng = random.Random(1)
    runs = [
        make_suffix_run([b"x" * 90 + rng.randbytes(4) for _ in range(50)], n)
        for n in range(8)
    ]
    original_common_prefix = suffix_runs.common_prefix
    start_offsets = []

    def common_prefix_spy(left, right, known_length):
        start_offsets.append(known_length)
        return original_common_prefix(left, right, known_length)

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(suffix_runs.merge_runs(runs))) == 400
    assert sum(offset < 90 for offset in start_offsets) == len(runs) - 1


@pytest.mark.parametrize("length, crowd", [(2, 4096), (12, 4096), (12, 8), (17, 1)])
def test_binary_alphabet_texts_match_brute_force(spark, length, crowd):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(120)]
    assert_matches_brute_force(spark, texts, length, crowd=crowd)


def test_overlapping_duplicate_and_periodic_texts_match_brute_force_with_small_merge_buffer(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_ENTRIES_AT_ONCE", 40)
    rng = random.Random(2)
    passage = random_text(rng, 80, "fr")
    texts = [
        random_text(rng, 20)
        + passage[rng.randint(0, 200) : rng.randint(250, 450)]
        + random_text(rng, 20)
        for _ in range(60)
    ]
    texts += [
        texts[3],
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "na " * 300,
        passage[:50],
        passage[50:],
    ]
    assert_matches_brute_force(spark, texts, 100, crowd=32)


def test_finds_duplicates_at_end_of_long_text(spark):
    long_text = random_text(random.Random(3), 150_000)
    assert_matches_brute_force(
        spark,
        [long_text + "|" + long_text[1000:1100], long_text[-100:], long_text[-99:]],
        100,
    )


def test_handles_edge_case_rows(spark):
    text = random_text(random.Random(4), 40)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, "one"),
        (4, "other"),
    ]
    conflicting_columns_df = make_df(spark, rows).withColumns(
        {name: lit(0) for name in ("key", "block", "kept")}
    )
    assert sorted_tuples(
        remove_repeated_strings(conflicting_columns_df)
        .select("doc_id", "kept")
        .collect()
    ) == sorted_tuples(
        [
            (1, text.encode()),
            (None, b""),
            (2, b""),
            (3, b""),
            (4, b"one"),
            (4, b"other"),
        ]
    )


def test_empty_input(spark):
    result = remove_repeated_strings(make_df(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_bytes", "spans", "kept"],
        0,
    )


def test_query_matches_brute_force_and_shuffles_text_once(spark, sample_dir):
    texts = dict(sorted(read_column(sample_dir, "documents", "doc_id", "text").items()))
    expected = []
    for (i, text), (spans, deduplicated) in zip(
        texts.items(), brute_force(texts.values(), 100)
    ):
        n_bytes = len(text.encode())
        expected.append(
            (
                i,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    result = queries.suffix_dedup(spark, sample_dir)
    assert sorted(map(tuple, result.collect())) == expected
    assert physical_plan(result).count("ReusedExchange") == 2
