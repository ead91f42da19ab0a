"""Player, team, event and venue statistics across all stored matches."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.operators import (
    appearances,
    careers,
    competitions,
    estimates,
    passages,
    people,
)
from stumpline.queries.dataset import balls, matches, new_warehouse, new_warehouse


def career_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career batting statistics."""
    return careers.career_batting(balls(spark, data_dir))


def career_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career bowling statistics, including maidens and best figures."""
    return careers.career_bowling(balls(spark, data_dir))


def career_fielding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catches, stumpings and run outs per fielder."""
    return careers.career_fielding(balls(spark, data_dir))


def umpire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each umpire's match count and the lbw share of bowler wickets in those matches."""
    return careers.umpire_records(balls(spark, data_dir), matches(spark, data_dir))


def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's statistics against every bowler they have faced."""
    return careers.batter_vs_bowler(balls(spark, data_dir))


def batter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's recent form and cumulative career runs after every innings."""
    return careers.batter_form(balls(spark, data_dir))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting partnerships in each innings."""
    return passages.partnerships(balls(spark, data_dir))


def wicket_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hat-tricks and other streaks of wickets in consecutive deliveries by one bowler."""
    return passages.wicket_streaks(balls(spark, data_dir))


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the over-by-over progression of each innings."""
    return passages.over_progression(balls(spark, data_dir))


def event_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five run scorers and wicket takers per event and year."""
    return competitions.event_leaders(balls(spark, data_dir), matches(spark, data_dir))


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the points table for each event and year, including net run rate."""
    return competitions.event_standings(
        balls(spark, data_dir), matches(spark, data_dir)
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time record for each pair of teams that have played each other."""
    return competitions.head_to_head(matches(spark, data_dir))


def venue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each venue's typical first-innings scores and any chasing or toss advantage."""
    return competitions.venue_profile(balls(spark, data_dir), matches(spark, data_dir))


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring by gender, year and innings phase, with subtotals."""
    return competitions.scoring_rollup(balls(spark, data_dir), matches(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest and current winning streaks."""
    return competitions.win_streaks(matches(spark, data_dir))


def player_match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table of person id, batting, bowling, catches and result per squad member and match."""
    facts = appearances.player_match_facts(
        balls(spark, data_dir), matches(spark, data_dir)
    )
    return new_warehouse(spark, "facts").write("player_match_facts", facts)


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per registered person, with all name variants and their career span."""
    return people.player_directory(matches(spark, data_dir))


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of people linked by shared name variants."""
    return people.player_identity_groups(matches(spark, data_dir))


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degrees of separation from the most-capped player through shared squads."""
    return people.teammate_distance(matches(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly sketches and use them to estimate distinct player and pairing counts."""
    sketches = estimates.yearly_player_sketches(balls(spark, data_dir))
    stored_sketches = new_warehouse(spark, "sketches").write(
        "yearly_player_sketches", sketches
    )
    return estimates.active_players(stored_sketches)


def approx_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, middle and upper quantiles of the score at the end of each over."""
    return estimates.par_scores(balls(spark, data_dir))


def approx_frequent_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batters with a large share of all delivery rows, with approximate counts."""
    return estimates.frequent_batters(balls(spark, data_dir))
