"""Connected components and shortest distances."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
)

from stumpline.algorithms.joins import join_grouped
from stumpline.sources.storage import Scratch, store


def _select_distinct_edges(
    df: DataFrame, node: Column | str, neighbour: Column | str
) -> DataFrame:
    return df.select(node, neighbour).toDF("node", "neighbour").distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    return join_grouped(edges, min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        col("neighbour") > col("node")
    )
    return _select_distinct_edges(
        larger_neighbours, "neighbour", least("node", "lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = coalesce(nullif("neighbour", "lowest"), "node")
    return _select_distinct_edges(_with_min_neighbour(edges), source_node, "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("neighbour", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, given undirected edges (node, neighbour).

    A component is identified by its minimum node, which has no output row. Uses the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond", which shortens paths geometrically with each iteration.
    """
    endpoints = ["node", "neighbour"]
    oriented_edges = _select_distinct_edges(
        edges.filter("node != neighbour"), greatest(*endpoints), least(*endpoints)
    )
    with Scratch(edges.sparkSession, "components") as scratch:
        edges = scratch.store(oriented_edges)
        while not _is_star_forest(edges):
            edges = scratch.store(_small_star(_large_star(edges)))
        return store(edges.toDF("node", "component"), "components")


def shortest_distances_via_groups(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``distance`` of each reachable ``member`` from the nearest member of ``sources``.

    Two members are adjacent if a row of ``groups`` (group, members) lists both. Breadth-first
    search runs on the bipartite member-group graph to avoid generating all pairs within a group.
    ``groups`` is scanned twice per iteration, so pass a materialized table.
    """
    exploded_member = explode("members").alias("member")
    memberships = groups.select("group", exploded_member)
    with Scratch(groups.sparkSession, "distances") as scratch:
        frontiers = [scratch.store(sources.select("member").distinct())]
        while not frontiers[-1].isEmpty():
            frontier_groups = (
                memberships.join(frontiers[-1], "member", "left_semi")
                .select("group")
                .distinct()
            )
            neighbours = (
                groups.join(frontier_groups, "group", "left_semi")
                .select(exploded_member)
                .distinct()
            )
            # An edge leads at most one BFS level back, so only check the last two frontiers.
            visited = reduce(DataFrame.union, frontiers[-2:])
            frontiers.append(
                scratch.store(neighbours.join(visited, "member", "left_anti"))
            )
        distances = (
            frontier.withColumn("distance", lit(depth))
            for depth, frontier in enumerate(frontiers)
        )
        return store(reduce(DataFrame.union, distances), "distances")
