"""Batting styles: the proportions of balls faced that yield no run, a single, a four or a six."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from stumpline.algorithms.neighbours import nearest_neighbours
from stumpline.functions import scoring
from stumpline.operators.repeats import aggregate_distinct_deliveries
from stumpline.sources.storage import store

MIN_BALLS = 60

# Maps each style feature to the batter_runs value it counts.
STYLE_FEATURES = {"dot_share": 0, "single_share": 1, "four_share": 4, "six_share": 6}


def batter_styles(balls: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Compute style features for batters who faced at least ``min_balls`` balls with known runs."""
    balls_faced = balls.filter(scoring.is_faced()).dropna(
        subset=["batter", "batter_runs"]
    )
    counts = {"balls": lit(True)} | {
        feature: col("batter_runs") == runs for feature, runs in STYLE_FEATURES.items()
    }
    return (
        aggregate_distinct_deliveries(balls_faced, ["batter"], counts=counts)
        .filter(col("balls") >= min_balls)
        .withColumns(
            {feature: scoring.ratio(feature, "balls") for feature in STYLE_FEATURES}
        )
    )


def similar_batters(balls: DataFrame, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each qualifying batter by style."""
    return nearest_neighbours(batter_styles(balls), "batter", list(STYLE_FEATURES), k)


def batter_style_clusters(balls: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return each qualifying batter's style features and zero-based k-means ``cluster``."""
    styles = store(batter_styles(balls), "styles")
    # Spark's k-means requires at least two distinct points.
    if styles.select(*STYLE_FEATURES).distinct().count() < 2:
        return styles.withColumn("cluster", lit(0))
    points = styles.withColumn("features", array_to_vector(array(*STYLE_FEATURES)))
    kmeans = KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster")
    return kmeans.fit(points).transform(points).drop("features")
