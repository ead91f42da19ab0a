"""Queries for match-level tables and the menus that drill down from a year to a match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from stumpline.operators import headers, navigation
from stumpline.queries.dataset import matches


def staged_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header field as a column, serializing fields with dynamic keys to JSON."""
    json_columns = {name: to_json(name) for name in ("outcome", "players", "registry")}
    return matches(spark, data_dir).withColumns(json_columns)


def match_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match dimension: teams, location, dates and format."""
    return headers.match_info(matches(spark, data_dir))


def match_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event, stage, match number and group of each match."""
    return headers.match_event(matches(spark, data_dir))


def match_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's umpires and its first reserve umpire, TV umpire and referee."""
    return headers.match_officials(matches(spark, data_dir))


def match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner, margin, method and tie-breaks of each match."""
    return headers.match_outcome(matches(spark, data_dir))


def match_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both squads and the person registry of each match."""
    return headers.match_players(matches(spark, data_dir))


def match_toss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner and decision for each match."""
    return headers.match_toss(matches(spark, data_dir))


def toss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's toss with its scorecard display text."""
    return headers.toss_summary(matches(spark, data_dir))


def squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the squad members of each team in each match."""
    return headers.squad(matches(spark, data_dir))


def match_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result text for each match."""
    return headers.match_result(matches(spark, data_dir))


def outcomes_without_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that have no winning margin."""
    return headers.outcomes_without_margin(matches(spark, data_dir))


def event_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year each match is listed under."""
    return navigation.event_year(matches(spark, data_dir))


def list_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct match years in descending order."""
    return navigation.list_years(matches(spark, data_dir))


def list_events(spark: SparkSession, data_dir: str, **choices: str | int) -> DataFrame:
    """List the events in each year.

    Optionally filter by ``year``.
    """
    return navigation.list_events(matches(spark, data_dir), **choices)


def list_matches(spark: SparkSession, data_dir: str, **choices: str | int) -> DataFrame:
    """List the matches for each event and year.

    Optionally filter by ``year`` and ``event``.
    """
    return navigation.list_matches(matches(spark, data_dir), **choices)


def team_options(spark: SparkSession, data_dir: str, **choices: str | int) -> DataFrame:
    """List the options in both team menus for each event and year.

    Optionally filter by ``year`` and ``event``.
    """
    return navigation.team_options(matches(spark, data_dir), **choices)


def select_match(spark: SparkSession, data_dir: str, **choices: str | int) -> DataFrame:
    """Select the match to display for each year, event and team pair.

    Optionally filter by ``year``, ``event``, ``team1`` and ``team2``.
    """
    return navigation.select_match(matches(spark, data_dir), **choices)
