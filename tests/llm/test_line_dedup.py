import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    sorted_tuples,
    collect_by_id,
    make_df,
    random_text,
    read_column,
)


def brute_force(texts, window):
    occurrences_by_content = defaultdict(list)
    removed = defaultdict(set)
    results = {}
    for i, text in sorted(texts.items()):
        lines = [line.strip(" \t\r") for line in text.split("\n")]
        nonblank_indices = [n for n, line in enumerate(lines) if line]
        for width in range(1, window + 1):
            for start in range(len(nonblank_indices) - width + 1):
                run = nonblank_indices[start : start + width]
                occurrences_by_content[tuple(lines[n] for n in run)].append(
                    (i, run[0], run[-1])
                )
    for content, occurrences in occurrences_by_content.items():
        n_words = len(re.split("[ \t\r]+", " ".join(content)))
        if len(content) == window or n_words >= 50 or len(occurrences) >= 7:
            for i, first, last in occurrences[1:]:
                removed[i].update(range(first, last + 1))
    for i, text in texts.items():
        retained_lines = (
            line for n, line in enumerate(text.split("\n")) if n not in removed[i]
        )
        results[i] = "\n".join(retained_lines), len(removed[i])
    return results


@pytest.mark.parametrize("window", [1, 3, 5])
def test_texts_with_few_distinct_lines_match_brute_force(spark, window):
    rng = random.Random(window)
    lines = ["a", " a\r", "b", "c", "d", "e", "", "\t"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(0, 14))) for i in range(150)}
    result = remove_repeated_lines(make_df(spark, list(texts.items())[::-1]), window)
    assert collect_by_id(result, "text", "n_removed") == brute_force(texts, window)


def test_duplicate_run_extends_both_ways_regardless_of_where_its_lines_first_occur(
    spark,
):
    texts = [
        "a\n1\nb\n2\nc\n3\nd",
        "a\nb\nc\nd",
        "x\na\nb\n\nc\nd\ny\nb\nc\nd",
        "a\nb\nz",
    ]
    result = remove_repeated_lines(make_df(spark, list(enumerate(texts))))
    assert collect_by_id(result, "text", "n_lines", "removed_runs") == {
        0: (texts[0], 7, []),
        1: (texts[1], 4, []),
        2: ("x\ny", 10, [(1, 5), (7, 9)]),
        3: (texts[3], 3, []),
    }


def test_deduplicates_one_or_two_line_runs_with_at_least_fifty_words(spark):
    rng = random.Random(1)
    line_50, line_49, line_25a, line_25b, line_24 = (
        random_text(rng, n_words) for n_words in (50, 49, 25, 25, 24)
    )
    texts = [
        line_50,
        line_50,
        f"x\n {line_50}\r\ny",
        f"{line_25a}\n{line_25b}",
        f"z\n{line_25a}\n\n{line_25b}",
    ]
    below_threshold = [
        line_49,
        line_49,
        f"{line_25a}\n{line_24}",
        f"{line_25a}\n{line_24}",
    ]
    result = remove_repeated_lines(
        make_df(spark, list(enumerate(texts + below_threshold)))
    )
    assert collect_by_id(result, "text") == dict(
        enumerate([line_50, "", "x\ny", texts[3], "z", *below_threshold])
    )


def test_deduplicates_short_runs_at_seven_occurrences_counting_duplicate_rows_once(
    spark,
):
    rows = [(i, f"top\n\nmenu\n{i}\nfooter") for i in range(7)]
    rows += [(i, "yes") for i in range(10, 16)] * 2 + [(20, "\n".join(["echo"] * 7))]
    result = remove_repeated_lines(make_df(spark, rows))
    assert sorted_tuples(result.select("doc_id", "text").collect()) == sorted_tuples(
        [rows[0], *((i, str(i)) for i in range(1, 7)), *rows[7:-1], (20, "echo")]
    )


def test_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (1, run),
        (1, run),
        (None, run),
        (2, None),
        (3, ""),
        (4, "p"),
        (4, run + "\nq"),
    ]
    rows += [(5, long_text), (6, long_text + "\nend")]
    conflicting_columns = {
        name: lit("mine") for name in ("key", "lines", "removed", "N_Removed")
    }
    result = remove_repeated_lines(
        make_df(spark, rows).withColumns(conflicting_columns)
    )
    assert result.columns[2:] == [
        "key",
        "lines",
        "removed",
        "n_removed",
        "n_lines",
        "removed_runs",
    ]
    assert sorted_tuples(
        result.select("doc_id", "text", "n_removed").collect()
    ) == sorted_tuples(
        [(1, run, 0), (1, run, 0), (None, "", 3), (2, None, 0), (3, "", 0)]
        + [(4, "p", 0), (4, "q", 3), (5, long_text, 0), (6, "end", 50_000)]
    )


def test_empty_input(spark):
    assert remove_repeated_lines(make_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(read_column(sample_dir, "documents", "doc_id", "text"), 3)
    assert (
        collect_by_id(queries.line_dedup(spark, sample_dir), "text", "n_removed")
        == expected
    )
