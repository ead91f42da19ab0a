import random
import re

import pytest
from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.license_templates import NOTICES, Template
from stumpline.llm.licenses import scan_licenses
from tests.llm.support import (
    sorted_tuples,
    collect_by_id,
    make_df,
    random_text,
    read_column,
    write_corpus,
)

BASE_COLUMNS = "n_words", "n_base", "first_word", "last_word", "base_labels"
LICENSE_NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def brute_force(text):
    words = re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for label, name in LICENSE_NAMES.items()
        for start in range(len(words))
        if words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_finds_all_occurrences_of_common_license_names(spark, tmp_path):
    rng = random.Random(1)
    tokens = "MIT mit License license apache general public é licensé K İ 2".split()
    separators = [" ", " ", "\n", "_", "-(", "", "\xa0", "\0"]
    texts = [None, "", "...", "mit license " * 40, "license mit", "general public"]
    for _ in range(200):
        texts.append(
            "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(40))
        )
    corpus_dir = write_corpus(
        tmp_path, [(i, text, "en") for i, text in enumerate(texts)]
    )
    actual = collect_by_id(queries.license_scan(spark, corpus_dir), *BASE_COLUMNS)
    assert actual == dict(enumerate(map(brute_force, texts)))


def test_query_extends_base_labels(spark, sample_dir):
    texts = read_column(sample_dir, "documents", "doc_id", "text")
    for row in queries.license_scan(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        labels = row.labels.split(",")
        assert tuple(row[name] for name in BASE_COLUMNS) == brute_force(text)
        assert set(row.base_labels.split(",")) <= {"", *labels}
        assert ("cc-by-nc" in labels) == ("CC BY-NC" in text)
        assert row.score == bool(row.labels)
    assert not texts


def test_matches_edited_notice_across_alignment_gaps_but_not_scrambled_notice(spark):
    notice = NOTICES[0].text.replace("/", " ").split()
    filler = ["filler"] * 30
    edited = (
        notice[:10]
        + ["and", "forever"]
        + notice[10:25]
        + notice[28:40]
        + ["x"]
        + notice[41:]
    )
    chunks = [notice[start : start + 6] for start in range(0, len(notice), 6)]
    scrambled = [word for chunk in chunks for word in chunk[3:] + chunk[:3]]
    texts = [
        notice,
        filler + edited + filler,
        notice * 2,
        notice[:20] + filler,
        scrambled,
    ]
    matches = collect_by_id(
        scan_licenses(make_df(spark, list(enumerate(map(" ".join, texts))))), "matches"
    )
    spans = [
        [(m.first_word, m.last_word, m.label, m.score) for m in matches[i]]
        for i in range(5)
    ]
    n_words = len(notice)
    assert spans == [
        [(0, n_words - 1, "mit", 1.0)],
        [(30, 30 + len(edited) - 1, "mit", pytest.approx((n_words - 4) / n_words))],
        [(0, n_words - 1, "mit", 1.0), (n_words, 2 * n_words - 1, "mit", 1.0)],
        [],
        [],
    ]


def test_match_extends_beyond_first_and_last_exact_ngram(spark):
    # The edits to the notice are synthetic.
    notice = NOTICES[4].text.replace("/", " ").split()
    filler = ["filler"] * 30
    replaced = ["x" if n in (2, 5, 8) else word for n, word in enumerate(notice)]
    inserted = notice[:2] + ["x"] * 3 + notice[2:-2] + ["x"] * 2 + notice[-2:]
    repeated_prefix = notice[:8] + filler[:4] + notice
    texts = [
        replaced,
        filler + replaced + filler,
        filler + inserted + filler,
        repeated_prefix,
    ]
    texts.append(filler + notice[:2] + ["x"] + notice[2:])
    matches = collect_by_id(
        scan_licenses(make_df(spark, list(enumerate(map(" ".join, texts))))), "matches"
    )
    spans = [
        [(m.first_word, m.last_word, m.label, m.score) for m in matches[i]]
        for i in range(5)
    ]
    assert spans == [
        [(0, 33, "isc", 31 / 34)],
        [(30, 63, "isc", 31 / 34)],
        [(35, 68, "isc", 32 / 34)],
        [(12, 45, "isc", 1.0)],
        [(30, 64, "isc", 34 / 35)],
    ]


def test_custom_templates_support_single_and_repeated_words(spark):
    templates = [Template("one", "Zlib"), Template("loop", "no no no no")]
    result = scan_licenses(
        make_df(spark, [(1, "no no no no no ZLIB no no no")]), templates
    )
    actual = [
        (match.first_word, match.label) for match in collect_by_id(result, "matches")[1]
    ]
    assert actual == [(0, "loop"), (1, "loop"), (5, "one")]


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 200_000) + " Apache License"
    rows = [
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "no"),
        (None, "a BSD license"),
        (2, None),
    ]
    conflicting_columns = {
        name: lit(0) for name in ("key", "words", "position", "matches")
    }
    result = scan_licenses(
        make_df(spark, [*rows, (3, long_text)]).withColumns(conflicting_columns)
    )
    assert sorted_tuples(
        result.select("doc_id", "n_words", "matches.first_word").collect()
    ) == sorted_tuples(
        [
            (1, 2, [0]),
            (1, 2, [0]),
            (1, 1, []),
            (None, 3, [1]),
            (2, 0, []),
            (3, 200_002, [200_000]),
        ]
    )


def test_empty_input(spark):
    assert scan_licenses(make_df(spark, [])).collect() == []
