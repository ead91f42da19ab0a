"""Test the distributed algorithms against brute-force results on skewed and edge-case inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number

from stumpline.algorithms import neighbours
from stumpline.algorithms.graphs import (
    connected_components,
    shortest_distances_via_groups,
)
from stumpline.algorithms.linear import solve_linear_system
from stumpline.algorithms.neighbours import nearest_neighbours
from stumpline.algorithms.sequences import running_totals, trailing_totals
from stumpline.sources.storage import store
from tests.support.rows import assert_same_rows, physical_plan


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_totals_match_window_functions_across_segment_and_block_boundaries(
    spark, many_partitions
):
    df = spark.range(40_000).selectExpr(
        "if(id % 3 > 0, -1, id % 500) AS owner",
        "id AS time",
        "hash(id) % 100 AS amount",
    )
    running_df = running_totals(df, "owner", ["time"], n=lit(1), total="amount")
    actual = trailing_totals(running_df, "owner", "n", 5, recent="amount")

    window = Window.partitionBy("owner").orderBy("time")
    expected_columns = {
        "n": row_number().over(window),
        "total": F.sum("amount").over(window),
        "recent": F.sum("amount").over(window.rowsBetween(-4, 0)),
    }
    assert_same_rows(actual, df.withColumns(expected_columns))


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(1).permutation(200).tolist()
    star_edges = [(999, leaf) for leaf in range(300, 400)]
    edges = [*zip(chain, chain[1:]), *star_edges, *star_edges, (500, 500)]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )
    assert sorted(actual.collect()) == sorted(expected.items())


def test_shortest_distances_via_shared_groups(spark):
    group_rows = enumerate(map(list, ["abc", "cd", "cd", "de", "bef", "fg", "xy"]))
    groups = spark.createDataFrame(
        list(group_rows), "group long, members array<string>"
    )
    actual = shortest_distances_via_groups(groups, spark.sql("SELECT 'a' AS member"))
    assert sorted(actual.collect()) == list(zip("abcdefg", [0, 1, 1, 2, 2, 2, 3]))


@pytest.mark.parametrize("links_per_shard", [10, 1000])
def test_solves_linear_system_with_high_degree_node(spark, links_per_shard):
    rng = np.random.default_rng(2)
    weights = rng.random((60, 60)) * (rng.random((60, 60)) < 0.05)
    weights[:, 0] = 1
    weights *= 0.99 / weights.sum(axis=1, keepdims=True)
    constants = rng.random(60)
    targets, sources = weights.nonzero()

    links = pd.DataFrame(
        {"source": sources, "target": targets, "weight": weights[weights > 0]}
    )
    unknowns = pd.DataFrame(
        {"node": range(60), "constant": constants, "start": 0.0, "gain": 100.0}
    )
    solution = solve_linear_system(
        *map(spark.createDataFrame, (unknowns, links)), 1e-4, links_per_shard
    )
    expected = np.linalg.solve(np.eye(60) - weights, constants)
    assert dict(solution.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=1e-4
    )


def test_unsolvable_system_raises_convergence_error(spark, monkeypatch):
    monkeypatch.setattr("stumpline.algorithms.linear._MAX_CYCLES", 1)
    unknowns = spark.sql("SELECT 1 AS node, 1d AS constant, 0d AS start, 1d AS gain")
    links = spark.sql("SELECT 1 AS source, 1 AS target, 1d AS weight")
    with pytest.raises(ArithmeticError, match="did not converge"):
        solve_linear_system(unknowns, links)


def scattered_points(count):
    """Generate duplicate points, a dense cluster, and outliers spanning the unit cube."""
    rng = np.random.default_rng(3)
    corners = [[0, 0, 0], [1, 1, 1]]
    point_groups = [corners, np.full((300, 3), 0.25), rng.normal(0.5, 1e-4, (500, 3))]
    return np.vstack([*point_groups, rng.random((100, 3))])[:count]


@pytest.mark.parametrize("count", [1, 3, 902])
def test_nearest_neighbours_match_brute_force(spark, many_partitions, count):
    points = scattered_points(count)
    points_df = spark.createDataFrame(
        pd.DataFrame(points, columns=list("xyz")).reset_index()
    )
    actual = (
        nearest_neighbours(points_df, "index", "xyz", 4)
        .orderBy("index", "place")
        .toPandas()
    )

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    nearest_distances = np.sort(distances, axis=1)[:, : min(4, count - 1)]
    np.testing.assert_allclose(actual.distance, nearest_distances.ravel())
    np.testing.assert_allclose(
        actual.distance, distances[actual["index"], actual.neighbour]
    )
    assert not actual.duplicated(["index", "neighbour"]).any()


def test_dense_cluster_does_not_skew_join_keys(spark):
    cluster = np.random.default_rng(4).normal(0.3, 0.01, (3000, 3))
    points = np.vstack([[[1, 1, 1], [0.9, 0.1, 0.3], [0.3, 0.3, 0.8]], cluster])
    points_df = spark.createDataFrame(
        pd.DataFrame(points, columns=list("xyz")).reset_index()
    )
    search_queries = store(
        neighbours._build_search_queries(points_df, "index", "xyz", 4), "searches"
    )
    assert search_queries.groupBy("leaf").count().agg(F.max("count")).first()[0] <= 32
    leaf_matches = neighbours._match_queries_to_leaves(
        search_queries, search_queries, "index", "xyz"
    ).toPandas()
    assert leaf_matches.leaf.value_counts().max() < len(points) / 10
    assert len(leaf_matches) < 5 * len(points)


def test_nearest_neighbours_does_not_broadcast_points(spark):
    points = pd.DataFrame(scattered_points(902), columns=list("xyz")).reset_index()
    actual = nearest_neighbours(spark.createDataFrame(points), "index", "xyz", 4)
    assert len(actual.collect()) == 4 * len(points)
    assert "Broadcast" not in physical_plan(actual)
