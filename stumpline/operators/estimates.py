"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from stumpline.functions.dates import year_of
from stumpline.operators.passages import so_far
from stumpline.operators.repeats import aggregate_distinct_deliveries
from stumpline.schema import INNINGS_KEY

PAR_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
FREQUENT_SHARE = 0.002

# 2**14 HyperLogLog registers take 16 kB and give a standard error below 1%.
_HLL_LG_CONFIG_K = 14
_DISTINCT_COUNTS = ["players", "pairings"]
_SKETCH_MERGE_BUCKETS = 64
_MAX_ITEMS_TRACKED = 1_000_000


def _sketch_merge_key() -> Column:
    """Return a bucket key for a two-stage merge, so no task merges every partition's sketch."""
    return (spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("merger")


def _hash_if_all_non_null(*columns: str) -> Column:
    """Return a hash of the columns, or null if any of them is null."""
    return when(reduce(and_, map(isnotnull, columns)), xxhash64(*columns))


def yearly_player_sketches(balls: DataFrame) -> DataFrame:
    """Return one row per year with HLL sketches of ``players`` and batter-bowler ``pairings``."""
    roles = ["batter", "bowler", "non_striker"]
    player_hashes = balls.select(
        year_of("meta_date").alias("year"),
        _sketch_merge_key(),
        *(_hash_if_all_non_null(role).alias(role) for role in roles),
        _hash_if_all_non_null("batter", "bowler").alias("pairing"),
    )
    player_sketch = reduce(
        hll_union, (hll_sketch_agg(role, _HLL_LG_CONFIG_K) for role in roles)
    )
    pairing_sketch = hll_sketch_agg("pairing", _HLL_LG_CONFIG_K)
    return (
        player_hashes.groupBy("year", "merger")
        .agg(player_sketch.alias("players"), pairing_sketch.alias("pairings"))
        .groupBy("year")
        .agg(*_union_sketches())
    )


def _union_sketches() -> list[Column]:
    return [hll_union_agg(name).alias(name) for name in _DISTINCT_COUNTS]


def active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players and pairings from the yearly sketches, per year and overall."""
    overall = sketches.agg(*_union_sketches())
    scoped_sketches = sketches.withColumn("scope", lit("year")).unionByName(
        overall.withColumn("scope", lit("all")), allowMissingColumns=True
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in _DISTINCT_COUNTS)
    return scoped_sketches.select("scope", "year", *estimates)


def par_scores(balls: DataFrame) -> DataFrame:
    """Estimate quantiles of the cumulative score at the end of each over, across all innings.

    ``innings`` is the exact number of innings that include the over. Each quantile is an observed
    score with a relative rank error of at most 0.1%.
    """
    overs = aggregate_distinct_deliveries(
        balls,
        [*INNINGS_KEY, "over_no"],
        sums={"runs": "total"},
        partition_by=INNINGS_KEY,
    )
    quantiles = percentile_approx("score", list(PAR_QUANTILES.values()), accuracy=1_000)
    return (
        overs.withColumn("score", so_far("runs"))
        .groupBy("over_no")
        .agg(
            count("*").alias("innings"),
            *(quantiles[i].alias(name) for i, name in enumerate(PAR_QUANTILES)),
        )
    )


def frequent_batters(balls: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Estimate row counts for batters in at least ``share`` of the rows with a non-null batter.

    The estimation error is less than a quarter of ``share``, so there are no false negatives and
    no batter below half of the threshold is returned.
    """
    # The sketch's error is below 3.5 / items_tracked of the total row count.
    items_tracked = round(16 / share)
    if not 16 <= items_tracked <= _MAX_ITEMS_TRACKED:
        raise ValueError(f"share must be between {16 / _MAX_ITEMS_TRACKED} and 1")
    partial_sketches = (
        balls.dropna(subset="batter")
        .select("batter", _sketch_merge_key())
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(batter, {items_tracked})").alias("sketch"),
            count("*").alias("all_rows"),
        )
    )
    # Without a grouping key, an empty partition would yield a sketch that Spark cannot serialise.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {items_tracked})").alias("sketch"),
        F.sum("all_rows").alias("all_rows"),
    )
    top_batters = inline(expr(f"approx_top_k_estimate(sketch, {round(2 / share)})"))
    return (
        merged_sketch.select("all_rows", top_batters.alias("batter", "est_rows"))
        .filter(col("est_rows") >= 0.75 * share * col("all_rows"))
        .drop("all_rows")
    )
