"""Exact k-nearest-neighbour search for points in a low-dimensional unit cube.

The first pass sorts the points along a Z-order curve, splits them into equal-sized leaves, and uses
nearby points on the curve to find a search radius containing at least k neighbours. The second pass
finds the leaves within that radius, using a grid whose cell size scales with the radius. Points are
then joined by leaf, which caps the candidates per join key at the leaf size even in dense cells.
An outlier is compared only with the nearest edge of a dense cluster.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    sqrt,
)
from pyspark.sql.types import StructType

from stumpline.algorithms.joins import join_grouped
from stumpline.sources.storage import Scratch, store

_BLOCK_SIZE = 512
_LEAF_BITS = 5
_FINEST_LEVEL = 40
_ROUNDING_TOLERANCE = 1e-9


def _z_order(axes: Sequence[str]) -> Column:
    """Compute the Z-order (Morton) code by interleaving the bits of the coordinates."""
    bits_per_axis = 60 // len(axes)
    scaled = [(col(axis) * (2**bits_per_axis - 1)).cast("long") for axis in axes]

    def append_bits(code: Column, bit: Column) -> Column:
        for coordinate in scaled:
            code = code * 2 + getbit(coordinate, bit)
        return code

    return aggregate(
        sequence(lit(bits_per_axis - 1), lit(0)), lit(0).cast("long"), append_bits
    )


def _with_search_radius(
    batches: Iterator[pd.DataFrame], axes: Sequence[str], k: int
) -> Iterator[pd.DataFrame]:
    """Add ``radius``, an upper bound on the k-th neighbour distance computed from nearby rows."""
    previous = np.empty((0, len(axes)))
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_SIZE):
            block = batch.iloc[start : start + _BLOCK_SIZE]
            points = block[list(axes)].to_numpy(dtype=float)
            candidates = np.vstack([previous, points])
            if len(candidates) > k:
                squared_distances = sum(
                    (points[:, [dim]] - candidates[:, dim]) ** 2
                    for dim in range(len(axes))
                )
                yield block.assign(
                    radius=np.sqrt(np.partition(squared_distances, k, axis=1)[:, k])
                )
            else:
                yield block.assign(radius=np.sqrt(len(axes)))
            previous = candidates[-_BLOCK_SIZE:]


def _build_search_queries(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Add each point's ``leaf``, grid ``level`` and ``reach``, a radius covering k neighbours."""
    radii = (
        points.withColumn("curve_position", _z_order(axes))
        .orderBy("curve_position", key)
        .drop("curve_position")
        .mapInPandas(
            partial(_with_search_radius, axes=axes, k=k),
            StructType([*points.schema]).add("radius", "double"),
        )
    )
    # Cells at a point's level are between one and two radii wide.
    level = greatest(least(floor(-log2("radius")), lit(_FINEST_LEVEL)), lit(0))
    return radii.withColumns(
        {
            "leaf": shiftright(monotonically_increasing_id(), _LEAF_BITS),
            "reach": col("radius") * (1 + _ROUNDING_TOLERANCE),
            "level": level,
        }
    )


def _cell(coordinate: Column) -> Column:
    clamped = least(greatest(coordinate, lit(0.0)), lit(1.0))
    return floor(clamped * F.pow(2.0, "level"))


def _euclidean_norm(deltas: Sequence[Column]) -> Column:
    return sqrt(sum(delta * delta for delta in deltas))


def _select_candidates(
    queries: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Select candidate neighbours: the first k + 1 points per location, as ties break by key."""
    rank_at_location = row_number().over(Window.partitionBy(*axes).orderBy(key))
    ranked = queries.select(key, "leaf", *axes, rank_at_location.alias("on_spot"))
    return ranked.where(col("on_spot") <= k + 1).drop("on_spot")


def _match_queries_to_leaves(
    queries: DataFrame, candidates: DataFrame, key: str, axes: Sequence[str]
) -> DataFrame:
    """Pair each query with every ``leaf`` that has a per-cell bounding box within its radius."""
    levels = queries.agg(collect_set("level")).first()[0]
    cells = {f"{axis}_cell": _cell(col(axis)) for axis in axes}
    bounding_boxes = (
        candidates.withColumn("level", explode(lit(levels).cast("array<bigint>")))
        .withColumns(cells)
        .groupBy("level", *cells, "leaf")
        .agg(*(array(F.min(axis), F.max(axis)).alias(f"{axis}_range") for axis in axes))
    )
    queries, deltas = queries.drop("leaf"), []
    for axis in axes:
        coordinate = col(axis)
        bounds = col(f"{axis}_range")
        cell_range = sequence(
            _cell(coordinate - col("reach")), _cell(coordinate + col("reach"))
        )
        queries = queries.withColumn(f"{axis}_cell", explode(cell_range))
        deltas.append(
            greatest(bounds[0] - coordinate, coordinate - bounds[1], lit(0.0))
        )
    # Force a sort-merge join: Spark uses pre-explode size estimates and would broadcast one side.
    queries = queries.hint("merge")
    matches = join_grouped(queries, bounding_boxes, ["level", *cells]).where(
        _euclidean_norm(deltas) <= col("reach")
    )
    return matches.select(key, *axes, "reach", "leaf").distinct()


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours: key, place (1-based), neighbour and distance."""
    with Scratch(points.sparkSession, "points") as scratch:
        points = scratch.store(points.select(key, *axes))
        queries = store(_build_search_queries(points, key, axes, k), "searches")
    candidates = _select_candidates(queries, key, axes, k)
    neighbours = candidates.toDF(
        "neighbour", "leaf", *(f"{axis}_other" for axis in axes)
    )
    rank = row_number().over(Window.partitionBy(key).orderBy("distance", "neighbour"))
    return (
        _match_queries_to_leaves(queries, candidates, key, axes)
        .join(neighbours.hint("merge"), "leaf")
        .withColumn(
            "distance",
            _euclidean_norm([col(axis) - col(f"{axis}_other") for axis in axes]),
        )
        .where((col("distance") <= col("reach")) & (col(key) != col("neighbour")))
        .select(key, rank.alias("place"), "neighbour", "distance")
        .where(col("place") <= k)
    )
