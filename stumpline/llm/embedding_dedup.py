"""Detect near-duplicate vectors with Euclidean p-stable LSH and exact cosine similarity.

Based on Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions". Unit vectors with cosine c are sqrt(2 - 2c) apart. Each hash table buckets them by a
few randomly offset, quantized Gaussian projections. Only vectors in the same bucket are compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from stumpline.llm import arrays
from stumpline.llm.columns import content_key
from stumpline.llm.links import (
    LINK_REPORT_SCHEMA,
    LinkReport,
    resolve_components,
    reports_to_batch,
    build_tile_reports,
)
from stumpline.sources.storage import Scratch

# Target false positives in a vector's bucket. Comparing them is cheaper than adding tables.
_TARGET_FALSE_CANDIDATES = 256
# Approximate total number of vector components passed to one Python UDF call.
_COMPONENTS_PER_BIN = 1 << 18


def _collision_probability(width: float, distance: float) -> float:
    """Return the probability that two points at this distance collide under one projection."""
    ratio = width / distance
    correction = (
        2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2))
    )
    return math.erf(ratio / math.sqrt(2)) - correction


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class HashTables:
    """``tables`` LSH functions, each combining ``projections`` values quantized to ``width``."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> "HashTables":
        """Choose parameters that keep buckets small and achieve ``recall`` at the threshold."""
        distance = math.sqrt(2 - 2 * threshold)
        width = 4 * distance
        false_positive_rate = _collision_probability(width, math.sqrt(2))
        projections = max(
            1,
            math.ceil(
                math.log(
                    _TARGET_FALSE_CANDIDATES / max(num_vectors, 1), false_positive_rate
                )
            ),
        )
        miss_rate = 1 - _collision_probability(width, distance) ** projections
        return cls(width, projections, math.ceil(math.log(1 - recall, miss_rate)), seed)

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket per table, using separate projections per vector length."""
        lengths = np.diff(arrays.flatten_lists(vectors)[1])
        buckets = np.empty((len(vectors), self.tables), np.int64)
        total_projections = self.tables * self.projections
        for length in np.unique(lengths):
            rng = np.random.default_rng([self.seed, length])
            directions = rng.normal(size=(length, total_projections))
            shifts = rng.random(total_projections)
            multipliers = rng.integers(2**63, size=total_projections) | 1
            matrix = _to_scaled_matrix(vectors.filter(lengths == length))
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            quantized = np.floor(matrix @ directions / self.width + shifts).astype(
                np.int64
            )
            hashes = (quantized + multipliers) * multipliers
            buckets[lengths == length] = hashes.reshape(
                -1, self.tables, self.projections
            ).sum(2)
        return arrays.to_list_array(
            buckets.ravel(), np.arange(len(vectors) + 1) * self.tables
        )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return all_finite & exists(vector, lambda x: x != 0)


def _assign_tiles(nodes: DataFrame, tile_side: int, scratch: Scratch) -> DataFrame:
    """Assign nodes to tiles per table. Skewed buckets are chunked, with one tile per chunk pair."""
    bucketed = nodes.select("*", posexplode("buckets").alias("table", "bucket"))
    num_chunks = ceil(count("*") / tile_side).cast("int").alias("chunks")
    skewed_buckets = scratch.store(
        bucketed.groupBy("table", "bucket").agg(num_chunks).filter("chunks > 1")
    )
    num_chunks = coalesce("chunks", lit(1))
    return (
        bucketed.join(skewed_buckets, ["table", "bucket"], "left")
        .withColumn("chunk", pmod(F.hash("key"), num_chunks))
        .withColumn("partner", explode(sequence(lit(0), num_chunks - 1)))
        .select(
            "table",
            "bucket",
            least("chunk", "partner").alias("low"),
            greatest("chunk", "partner").alias("high"),
            size("embedding").alias("length"),
            "chunk",
            "key",
            "copies",
            "embedding",
            F.slice("buckets", 1, col("table")).alias("earlier"),
        )
    )


_TILE_KEYS = ("table", "bucket", "low", "high", "length")


def _iter_tiles(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Iterate over a bin's tiles that have at least two vectors, each sorted by chunk."""
    rows = rows.sort_by([(name, "ascending") for name in (*_TILE_KEYS, "chunk")])
    (batch,) = rows.combine_chunks().to_batches()
    key_bounds = [arrays.run_bounds(batch[name].to_numpy()) for name in _TILE_KEYS]
    tile_bounds = arrays.distinct(np.concatenate(key_bounds)).tolist()
    return (
        batch[start:stop] for start, stop in pairwise(tile_bounds) if stop - start > 1
    )


def _find_tile_links(tile: pa.RecordBatch, threshold: float) -> list[LinkReport]:
    """Return a tile's link reports, skipping pairs already found in an earlier hash table."""
    matrix = _to_scaled_matrix(tile["embedding"])
    norms = np.linalg.norm(matrix, axis=1)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    stop = np.searchsorted(tile["chunk"].to_numpy(), low, "right")
    start = 0 if low == high else stop
    cosines = matrix[:stop] @ matrix[start:].T / np.outer(norms[:stop], norms[start:])
    left_idx, right_idx = np.nonzero(np.triu(cosines >= threshold, 1 - start))
    right_idx += start
    for buckets in tile["earlier"].flatten().to_numpy().reshape(len(tile), -1).T:
        is_new = buckets[left_idx] != buckets[right_idx]
        left_idx = left_idx[is_new]
        right_idx = right_idx[is_new]
    if not len(left_idx):
        return []
    return build_tile_reports(
        tile["key"].to_pylist(), tile["copies"].to_numpy(), left_idx, right_idx
    )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    tile_side: int = 512,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each distinct (vec_id, embedding).

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is found with probability ``recall`` at any input size. Closer pairs
    are more likely to be found, and identical vectors always are. ``component_id`` is the minimum
    vec_id in the connected component, and ``kept`` marks the vectors with that ID. The component
    ID is null only if all its vec_ids are null.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different lengths. Duplicate rows count once, and other columns are
    dropped. ``tile_side`` bounds task memory and does not affect the result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    spark = embeddings.sparkSession
    vectors = (
        embeddings.select(col("vec_id").cast("long"), "embedding")
        .distinct()
        .withColumn(
            "key", when(_is_valid_vector(col("embedding")), content_key("embedding"))
        )
    )

    def find_bin_links(rows: pa.Table) -> pa.Table:
        bin_reports = [
            report
            for tile in _iter_tiles(rows)
            for report in _find_tile_links(tile, threshold)
        ]
        return pa.Table.from_batches([reports_to_batch(bin_reports)])

    with Scratch(spark, "embeddings") as scratch:
        nodes = scratch.store(
            vectors.filter(col("key").isNotNull())
            .groupBy("key", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        )
        num_nodes, total_elements = nodes.agg(
            count("*"), F.sum(size("embedding"))
        ).first()
        index = HashTables.sized_for(num_nodes, threshold, recall, seed)

        @arrow_udf("array<long>")
        def compute_buckets(embedding: pa.Array) -> pa.Array:
            return index.buckets(embedding)

        hashed = scratch.store(
            nodes.withColumn("buckets", compute_buckets("embedding"))
        )
        num_bins = (total_elements or 0) * index.tables // _COMPONENTS_PER_BIN
        num_bins += spark.sparkContext.defaultParallelism
        reports = (
            _assign_tiles(hashed, tile_side, scratch)
            .withColumn("bin", pmod(xxhash64(*_TILE_KEYS), lit(num_bins)))
            .groupBy("bin")
            .applyInArrow(find_bin_links, LINK_REPORT_SCHEMA)
        )
        components = resolve_components(nodes, scratch.store(reports))

    component_id = coalesce("component_id", "vec_id")
    return vectors.join(components, "key", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
