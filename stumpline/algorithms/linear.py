"""Iterative solver for sparse linear systems of the form ``x = constant + weights * x``.

Each fixed-point iteration evaluates the right-hand side with a join and a grouped sum. Convergence
can take hundreds of iterations, so each cycle runs a few in one Spark query and then restarts from
the linear combination of iterates that minimizes the residual (reduced rank extrapolation). Only
the small Gram matrix of their residuals is collected to the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from stumpline.sources.storage import Scratch, cached, store

_STEPS_PER_CYCLE = 10
_MAX_CYCLES = 200
_MAX_EDGES_PER_SHARD = 100_000

# Values of smaller magnitude use the same absolute error tolerance as this value.
_MIN_SCALE = 1e-6

# Relative residuals below this threshold are rounding noise that further cycles cannot reduce.
_NOISE_FLOOR = 1e-11


def _shard_high_degree_nodes(
    nodes: DataFrame, edges: DataFrame, edges_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the edges of high-degree nodes with a ``shard`` column to reduce skew."""
    num_shards = ceil(count("*") / edges_per_shard).alias("shards")
    high_degree_nodes = edges.groupBy("node").agg(num_shards).filter(col("shards") > 1)
    if high_degree_nodes.isEmpty():
        return nodes, edges
    nodes, edges = (
        df.join(high_degree_nodes, "node", "left").fillna({"shards": 1})
        for df in (nodes, edges)
    )
    shard = pmod(xxhash64("target"), "shards")
    return nodes, edges.withColumn("shard", shard).drop("shards")


def _get_join_keys(edges: DataFrame) -> list[str]:
    return [name for name in ("node", "shard") if name in edges.columns]


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Group ``outgoing`` edges by node and shard, so each iteration joins far fewer rows."""
    outgoing = collect_list(struct("target", "weight", "own")).alias("outgoing")
    return (
        edges.repartition(*_get_join_keys(edges))
        .groupBy(*_get_join_keys(edges))
        .agg(outgoing)
    )


def _run_iteration(state: DataFrame, adjacency: DataFrame, step: int) -> DataFrame:
    """Compute the next iterate from column x<step> and add it as x<step + 1>."""
    passthrough_exprs = [
        f"max({name}) FILTER (WHERE own) AS {name}" for name in state.columns[1:]
    ]
    next_value_expr = f"sum(if(own, weight, weight * x{step})) AS x{step + 1}"
    if "shards" in state.columns:
        state = state.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
    return (
        adjacency.join(state.hint("shuffle_hash"), _get_join_keys(adjacency))
        .selectExpr("*", "inline(outgoing)")
        .groupBy(col("target").alias("node"))
        .agg(*map(expr, [*passthrough_exprs, next_value_expr]))
    )


def _fit_extrapolation_weights(state: DataFrame) -> np.ndarray:
    """Return weights for a cycle's iterates that sum to 1 and minimize the residual."""
    pairs = list(combinations_with_replacement(range(_STEPS_PER_CYCLE), 2))
    inner_product_exprs = [
        f"sum(gain * (x{i + 1} - x{i}) * (x{j + 1} - x{j}))" for i, j in pairs
    ]
    gram = np.zeros((_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    for (i, j), inner_product in zip(
        pairs, state.selectExpr(*inner_product_exprs).first()
    ):
        gram[i, j] = gram[j, i] = inner_product or 0.0

    last_step_only = np.eye(_STEPS_PER_CYCLE)[-1]
    if not gram.diagonal().all():
        return last_step_only
    scale = 1 / np.sqrt(gram.diagonal())
    conditioned = gram * np.outer(scale, scale) + 1e-13 * np.eye(_STEPS_PER_CYCLE)
    weights = scale * np.linalg.solve(conditioned, scale)
    weights /= weights.sum()
    # If extrapolation stalls, fall back to plain fixed-point iteration, which still converges.
    return weights if weights @ gram @ weights < 0.99 * gram[0, 0] else last_step_only


def _weighted_sum_sql(weights: np.ndarray, first_step: int) -> str:
    return " + ".join(
        f"{weight:.17e} * x{step}" for step, weight in enumerate(weights, first_step)
    )


def _iterate_until_converged(
    state: DataFrame, adjacency: DataFrame, tolerance: float, scratch: Scratch
) -> DataFrame:
    static_cols = state.drop("x0").columns
    for _ in range(_MAX_CYCLES):
        for step in range(_STEPS_PER_CYCLE):
            state = _run_iteration(state, adjacency, step)
        iterates = scratch.store(state)

        # x is the extrapolated solution. Shifting the weights by one iterate advances x by one
        # iteration, which gives both its residual and the initial value for the next cycle.
        weights = _fit_extrapolation_weights(iterates)
        extrapolated = iterates.selectExpr(
            *static_cols,
            f"{_weighted_sum_sql(weights, 0)} AS x",
            f"{_weighted_sum_sql(weights, 1)} AS x0",
        )
        error_bound = f"max(gain * (abs(x0 - x) - {_NOISE_FLOOR} * abs(x)))"
        error, min_magnitude = extrapolated.selectExpr(
            error_bound, "min(abs(x))"
        ).first()
        if error is None or error <= tolerance * max(min_magnitude, _MIN_SCALE):
            return extrapolated.selectExpr("node", "x0 AS value")
        state = extrapolated.drop("x")
    raise ArithmeticError(f"The system did not converge in {_MAX_CYCLES} cycles")


def solve_linear_system(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 0.002,
    edges_per_shard: int = _MAX_EDGES_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` and its ``value``, where value = constant + sum(weight * source value).

    ``edges`` has columns source, target and weight, for which fixed-point iteration must converge.
    ``nodes`` has node, constant, an initial value ``start`` and a ``gain`` such that every error is
    bounded by max(gain * residual). Each value's relative error is then within ``tolerance``.
    """
    # Each node gets a self-loop that adds the constant and propagates the node's earlier
    # iterates, so each iteration reads the previous state only once.
    self_loops = nodes.selectExpr(
        "node", "node AS target", "constant AS weight", "true AS own"
    )
    input_edges = edges.selectExpr("source", "target", "weight", "false")
    state = nodes.selectExpr("node", "gain", "start AS x0")

    with Scratch(edges.sparkSession, "linear-system") as scratch:
        state, edges = _shard_high_degree_nodes(
            state, scratch.store(self_loops.union(input_edges)), edges_per_shard
        )
        # Partition and cache the adjacency lists once, so iterations only shuffle the values.
        with cached(_build_adjacency_lists(edges)) as adjacency:
            return store(
                _iterate_until_converged(state, adjacency, tolerance, scratch),
                "solution",
            )
