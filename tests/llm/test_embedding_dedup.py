import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.embedding_dedup import HashTables, embedding_components
from tests.llm.support import sorted_tuples, make_df, read_column

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, threshold=0.95):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    labels = np.arange(len(unit_vectors))
    while (
        (min_labels := np.where(adjacency, labels, len(unit_vectors)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return [
        (i, adjacency[i].sum() - 1, labels[i], labels[i] == i)
        for i in range(len(unit_vectors))
    ]


def vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def collect_components(spark, vectors, **options):
    df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    return sorted(map(tuple, embedding_components(df, **options).collect()))


@pytest.mark.parametrize("tile_side", [512, 16])
def test_clusters_chains_and_duplicates_match_brute_force(spark, tile_side):
    rng = np.random.default_rng(1)
    chain = [rng.normal(size=(10, 32))]
    for _ in range(6):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.97))
    cluster = vectors_at_cosine(rng, np.ones((100, 32)), 0.99)
    isolated = rng.normal(size=(50, 32))
    vectors = np.vstack(
        [
            *chain,
            cluster,
            cluster[:5],
            7 * cluster[:5],
            isolated,
            vectors_at_cosine(rng, isolated, 0.9499),
        ]
    )
    vectors = rng.permutation(vectors)
    assert collect_components(spark, vectors, tile_side=tile_side) == brute_force(
        vectors
    )


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1000, 64))
    rows = collect_components(
        spark, np.vstack([vectors, vectors_at_cosine(rng, vectors, 0.9501)])
    )
    assert all(component in (i, i - 1000) for i, _, component, _ in rows)
    assert np.mean([n_links for _, n_links, _, _ in rows]) >= 0.99


@pytest.mark.parametrize("size", [10**5, 10**9])
def test_large_index_has_high_recall_and_few_false_collisions(size):
    rng = np.random.default_rng(3)
    index = HashTables.sized_for(size, 0.95, 0.999, seed=0)
    vectors = rng.normal(size=(2000, 64))
    buckets, neighbor_buckets = (
        np.array(index.buckets(pa.array(rows.tolist())).to_pylist())
        for rows in (vectors, vectors_at_cosine(rng, vectors, 0.95))
    )
    assert (buckets == neighbor_buckets).any(axis=1).mean() >= 0.99
    assert (buckets[1:] == buckets[:-1]).mean() * size < 1000 or (
        buckets[1:] == buckets[:-1]
    ).sum() <= 1


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = list(enumerate(invalid_embeddings * 2, 10))
    rows += [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows += [(3, [1.0, 2.0, 0.0]), (3, [-1.0, 0.0]), (None, [5.0]), (4, [1.0] * 5000)]
    conflicting_columns = {name: lit("mine") for name in ("key", "bucket", "kept")}
    result = embedding_components(
        make_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
    )
    singletons = [(i, 0, i, True) for i in (*range(10, 22), 3, 3, None, 4)]
    assert sorted_tuples(result.collect()) == sorted_tuples(
        [*singletons, (1, 2, 1, True), (2, 2, 1, False), (None, 2, 1, False)]
    )


def test_empty_input(spark):
    result = embedding_components(make_df(spark, [], SCHEMA))
    assert (result.columns, result.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )


def test_query_matches_brute_force(spark, sample_dir):
    vectors = read_column(sample_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force(np.array([vectors[i] for i in range(len(vectors))]))
    assert (
        sorted(map(tuple, queries.embedding_dedup(spark, sample_dir).collect()))
        == expected
    )
