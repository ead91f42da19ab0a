"""Queries for the scorecard and its components across all stored innings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from stumpline.operators import (
    batting,
    bowling,
    deliveries,
    innings,
    navigation,
    scorecard,
)
from stumpline.operators.audits import reconcile_scorecards
from stumpline.plans import publish, refresh
from stumpline.queries.dataset import balls, documents, matches
from stumpline.schema import INNINGS_KEY
from stumpline.session import rebind_to_session, create_isolated_session
from stumpline.sources.tables import create_temp_namespace

TEAM_SCORES_IN_EVENT = """
    WITH fixtures AS (
        SELECT DISTINCT id, meta_date, team1, team2
        FROM match_info
        WHERE :team IN (team1, team2)
          AND id IN (SELECT DISTINCT id FROM match_event WHERE name = :event)
    ),
    scores AS (SELECT id, sum(total) AS runs FROM deliveries WHERE team = :team GROUP BY id)
    SELECT * FROM fixtures LEFT JOIN scores USING (id)
"""


def match_scorecard(
    spark: SparkSession, data_dir: str, match_id: str | None = None
) -> DataFrame:
    """Build full scorecards with one row per innings, optionally filtered by ``match_id``."""
    return scorecard.match_scorecard(
        balls(spark, data_dir), matches(spark, data_dir), match_id
    )


def batting_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs, balls faced, boundaries and strike rate per batter and innings."""
    return batting.batting_score(balls(spark, data_dir))


def dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard text for each dismissal."""
    return batting.dismissals(balls(spark, data_dir))


def batting_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting figures with each batter's dismissal status."""
    return batting.batting_card(balls(spark, data_dir))


def batting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each batter in each innings."""
    return batting.batting_order(balls(spark, data_dir))


def batting_card_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting card with each batter's position."""
    return batting.batting_card_ordered(balls(spark, data_dir))


def batting_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting card formatted for display."""
    return batting.batting_display(balls(spark, data_dir))


def did_not_bat(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's squad members who did not face a ball."""
    return batting.did_not_bat(balls(spark, data_dir), matches(spark, data_dir))


def bowling_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overs, runs, wides, no-balls and wickets per bowler and innings."""
    return bowling.bowling_score(balls(spark, data_dir))


def bowler_first_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's first over, sorted by team."""
    return bowling.bowler_first_over(balls(spark, data_dir))


def bowling_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bowlers in each innings by their first over."""
    return bowling.bowling_order(balls(spark, data_dir))


def bowling_card_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling card with each bowler's position."""
    return bowling.bowling_card_ordered(balls(spark, data_dir))


def bowling_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling card formatted for display."""
    return bowling.bowling_display(balls(spark, data_dir))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs, wickets and last over of each innings."""
    return innings.innings_totals(balls(spark, data_dir))


def overs_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs, wickets and number of overs started in each innings."""
    return innings.overs_started(balls(spark, data_dir))


def overs_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overs label for each innings."""
    return innings.overs_status(balls(spark, data_dir))


def innings_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline score for each innings."""
    return innings.innings_score(balls(spark, data_dir))


def innings_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team and score label for each innings heading."""
    return innings.innings_score(balls(spark, data_dir)).select(*INNINGS_KEY, "score")


def extras_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extras line for each innings."""
    return innings.extras_summary(balls(spark, data_dir))


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative score and wicket number after each delivery."""
    return innings.running_score(balls(spark, data_dir))


def fall_of_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fall-of-wickets line for each innings."""
    return innings.fall_of_wickets(balls(spark, data_dir))


def batting_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams that batted in each match."""
    return innings.batting_teams(balls(spark, data_dir))


def innings_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's batting teams, with the innings order derived from the toss."""
    return innings.innings_order(balls(spark, data_dir), matches(spark, data_dir))


def super_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of each super over in the landed documents."""
    return deliveries.super_overs(deliveries.raw_innings(documents(spark, data_dir)))


def deliveries_per_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries in each over."""
    return deliveries.deliveries_per_over(balls(spark, data_dir))


def wicket_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct dismissal types."""
    return deliveries.wicket_kinds(balls(spark, data_dir))


def match_lookup(
    spark: SparkSession,
    data_dir: str,
    match_id: str | None = None,
    team: str | None = None,
) -> DataFrame:
    """Filter deliveries by match, team or both, defaulting to the smallest (id, team) key."""
    deliveries_df = balls(spark, data_dir)
    if match_id is None and team is None:
        match_id, team = deliveries_df.agg(F.min(struct(*INNINGS_KEY))).first()[0] or (
            None,
            None,
        )
    return navigation.match_lookup(deliveries_df, match_id, team)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the twelve scorecard temp views and return their row counts."""
    views = publish.scorecard_views(balls(spark, data_dir), matches(spark, data_dir))
    registered_views = {
        name: spark.table(name) for name in publish.register_temp_views(views)
    }
    return publish.summarize_relations(registered_views, "view_name")


def warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tables, create views over them and reconcile the scorecards in a separate session."""
    warehouse = create_temp_namespace(spark)
    refresh.store_with_views(
        balls(spark, data_dir), matches(spark, data_dir), warehouse
    )
    reader_session = create_isolated_session(spark, {})
    return rebind_to_session(
        reconcile_scorecards(
            lambda name: reader_session.table(f"{warehouse.namespace}.{name}")
        ),
        spark,
    )


def sql_query(
    spark: SparkSession,
    data_dir: str,
    event: str = "Tidewarden's Cup",
    team: str = "Lamplighter's XI",
) -> DataFrame:
    """Query a team's scores in an event using parameterized SQL over temp views."""
    tables = refresh.match_tables(matches(spark, data_dir))
    publish.register_temp_views(tables | {"deliveries": balls(spark, data_dir)})
    return publish.run_sql(spark, TEAM_SCORES_IN_EVENT, event=event, team=team)
