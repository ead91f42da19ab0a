import math
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stumpline.llm.fingerprints import fingerprint_similarity, weighted_fingerprints
from tests.llm.support import collect_by_id, make_df, physical_plan, random_text


def chained_hash(*packed_values: bytes) -> int:
    """Reproduce Spark's xxhash64, which hashes each value using the previous hash as the seed."""
    result = 42
    for value in packed_values:
        result = xxhash.xxh64_intdigest(value, result)
    return result


def reference_fingerprint(text, n_samples):
    """Compute Ioffe's weighted MinHash with explicit gamma variables and no term pruning."""
    hex_hashes = []
    for sample in range(n_samples):
        sample_bytes = struct.pack("<i", sample)
        candidates = []
        for word, weight in Counter(text.lower().split()).items():
            term_hash = struct.pack("<Q", chained_hash(word.encode()))
            bits = chained_hash(term_hash, sample_bytes)
            halves = (
                *divmod(bits, 2**32),
                *divmod(chained_hash(struct.pack("<Q", bits)), 2**32),
            )
            u1, u2, u3, u4 = ((half + 0.5) / 2**32 for half in halves)
            r, c = -math.log(u1 * u2), -math.log(u3 * u4)
            b = -math.log(u2) / r
            t = math.floor(math.log(weight) / r + b)
            candidates.append(
                (c / math.exp(r * (t - b + 1)), term_hash, struct.pack("<q", t))
            )
        hex_hashes.append(
            f"{chained_hash(*min(candidates)[1:], sample_bytes) % 16**4:04x}"
        )
    return "".join(hex_hashes)


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        "One",
        "la " * 500 + "di",
        random_text(rng, 30, "fr"),
        random_text(rng, 1500),
    ]
    actual = collect_by_id(
        weighted_fingerprints(make_df(spark, list(enumerate(texts)))), "fingerprint"
    )
    assert actual == {
        i: reference_fingerprint(text, 64) for i, text in enumerate(texts)
    }


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    rng = random.Random(2)
    base = random_text(rng, 200)
    pairs = [
        ("a a a b", "a b b b"),
        ("a " * 90, "a " * 10),
        ("a b", "c d"),
        ("a b", "B  A"),
    ]
    pairs += [(base, base[:600] + random_text(rng, 100)), (base, f"{base} {base}")]
    rows = [
        (i, side, text)
        for i, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    documents = make_df(spark, rows, "doc_id long, side int, text string")
    fingerprints = weighted_fingerprints(
        documents, samples=2000, keys=["doc_id", "side"]
    )
    similarities = fingerprints.groupBy("doc_id").agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")).alias("rate")
    )
    for i, rate in collect_by_id(similarities, "rate").items():
        left, right = (Counter(text.lower().split()) for text in pairs[i])
        assert rate == pytest.approx(
            (left & right).total() / (left | right).total(), abs=0.035
        )


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(3), 100_000)
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (2, None), (3, ""), (4, " \n")]
    rows += [(5, long_text), (6, long_text + " tail" * 100_000)]
    conflicting_columns = {
        name: lit(0) for name in ("term", "weight", "sample", "fingerprint")
    }
    actual = weighted_fingerprints(
        make_df(spark, rows).withColumns(conflicting_columns)
    ).collect()
    fingerprints = dict(actual)
    assert Counter(i for i, _ in actual) == Counter([1, 1, None, 2, 3, 4, 5, 6])
    assert {len(fingerprint) for _, fingerprint in actual} == {256}
    assert (
        fingerprints[2]
        == fingerprints[3]
        == fingerprints[4]
        != fingerprints[None]
        == reference_fingerprint("a", 64)
    )
    assert fingerprints[5] != fingerprints[6]


def test_empty_input(spark):
    assert weighted_fingerprints(make_df(spark, [])).collect() == []


def test_physical_plan_has_no_python_operators(spark, sample_dir):
    plan = physical_plan(
        weighted_fingerprints(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD"))
