"""Ratings, playing styles and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.models import forecasts, ratings, styles
from stumpline.queries.dataset import balls, matches


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams on a common scale, adjusting for opponent strength."""
    return ratings.team_ratings(matches(spark, data_dir))


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank over their head-to-head outcomes."""
    return ratings.player_pagerank(balls(spark, data_dir))


def player_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batter's and bowler's runs per ball against an average opponent."""
    return ratings.player_impact(balls(spark, data_dir))


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each established batter's five nearest neighbours by scoring pattern."""
    return styles.similar_batters(balls(spark, data_dir))


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established batters into five playing styles."""
    return styles.batter_style_clusters(balls(spark, data_dir))


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing team's win probability after each over, training on pre-2023 matches."""
    return forecasts.chase_win_probability(
        balls(spark, data_dir), matches(spark, data_dir)
    )


def first_innings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the first-innings total from the halfway point, training on pre-2023 matches."""
    return forecasts.first_innings_forecast(
        balls(spark, data_dir), matches(spark, data_dir)
    )
