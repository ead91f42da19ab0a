"""Compute link counts and connected components from per-tile links, without materialising pairs.

A *node* is a distinct text or vector, identified by its key. A *tile* compares two bounded sets of
nodes and reports one row per linked node, so its output is linear even if every pair is linked.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stumpline.algorithms.graphs import connected_components
from stumpline.algorithms.joins import join_grouped
from stumpline.sources.storage import store

LINK_REPORT_SCHEMA = "node binary, neighbour binary, links long"

LinkReport = tuple[bytes, bytes, int]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def build_tile_reports(
    keys: list[bytes], copy_counts: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> list[LinkReport]:
    """Return (key, smallest key in its component, total neighbour copies) for each linked node.

    ``src`` and ``dst`` hold the endpoints of each link, as indices into ``keys``.
    """
    n_nodes = len(keys)
    link_counts = np.bincount(src, copy_counts[dst], n_nodes) + np.bincount(
        dst, copy_counts[src], n_nodes
    )
    key_order = np.array(sorted(range(n_nodes), key=keys.__getitem__))
    ranks = np.argsort(key_order)
    roots = key_order[_find_component_roots(n_nodes, ranks[src], ranks[dst])[ranks]]
    return [
        (keys[node], keys[roots[node]], int(link_counts[node]))
        for node in np.flatnonzero(link_counts)
    ]


def reports_to_batch(reports: list[LinkReport]) -> pa.RecordBatch:
    """Convert reports to an Arrow record batch matching ``LINK_REPORT_SCHEMA``."""
    fields = [("node", pa.binary()), ("neighbour", pa.binary()), ("links", pa.int64())]
    return pa.RecordBatch.from_struct_array(pa.array(reports, pa.struct(fields)))


def resolve_components(nodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Store and return (key, n_links, component_id, root) for nodes with a link or a duplicate.

    ``nodes`` has (key, copies, least_id), and ``reports`` must count each link in one tile only.
    Both are read more than once. ``root`` is the smallest key in the component.
    """
    roots = connected_components(reports.select("node", "neighbour")).toDF(
        "key", "root"
    )
    neighbour_counts = reports.groupBy(col("node").alias("key")).agg(
        F.sum("links").alias("partners")
    )
    linked_nodes = (
        nodes.join(neighbour_counts, "key", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
        .filter(col("n_links") > 0)
        .join(roots, "key", "left")
        .select("key", "n_links", "least_id", coalesce("root", "key").alias("root"))
    )
    component_ids = linked_nodes.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return store(
        join_grouped(linked_nodes, component_ids, "root").drop("least_id"), "linked"
    )
