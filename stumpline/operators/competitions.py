"""Team, event and venue statistics. Duplicate headers and deliveries count once.

Deliveries are pre-aggregated per match before they are joined to the headers. No step needs all
matches of a team, event or venue in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    equal_null,
    explode,
    greatest,
    grouping_id,
    least,
    lit,
    max_by,
    median,
    struct,
    when,
)

from stumpline.algorithms.sequences import running_totals
from stumpline.functions import scoring
from stumpline.functions.dates import valid_date_or_null, year_of
from stumpline.operators.navigation import filter_event_matches
from stumpline.operators.repeats import aggregate_distinct_deliveries
from stumpline.schema import INNINGS_KEY

POINTS_PER_WIN = 2
POINTS_PER_UNDECIDED = 1
LEADERBOARD_PLACES = 5

# The first over after the powerplay, and the first of the death overs.
MIDDLE_FROM_OVER = 6
DEATH_FROM_OVER = 15

_EDITION_KEYS = ["year", "event_name"]


def distinct_valid_matches(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated matches between two different, non-null teams.

    The result contains id, team1, team2, winner and ``columns``.
    """
    valid_matches = matches.filter(col("team1") != col("team2"))
    return valid_matches.select(
        "id", "team1", "team2", "outcome.winner", *columns
    ).distinct()


def team_appearances(matches: DataFrame, *columns: str) -> DataFrame:
    """Return one row per team per valid match: id, team, opponent, won, lost and ``columns``."""
    team_pairs = explode(create_map("team1", "team2", "team2", "team1")).alias(
        "team", "opponent"
    )
    result_flags = {
        "won": equal_null("winner", "team"),
        "lost": equal_null("winner", "opponent"),
    }
    appearances = distinct_valid_matches(matches, *columns).select(
        "id", team_pairs, "winner", *columns
    )
    return appearances.withColumns(result_flags).drop("winner")


def playing_record() -> list[Column]:
    """Return aggregates over :func:`team_appearances` that count matches played, won and lost."""
    result_counts = [count_if(name).alias(name) for name in ("won", "lost")]
    return [count("*").alias("played"), *result_counts]


def event_leaders(
    balls: DataFrame, matches: DataFrame, top_n: int = LEADERBOARD_PLACES
) -> DataFrame:
    """Return the top run scorers and wicket takers per event and year. Ties share a rank.

    ``category`` is 'runs' or 'wickets'. Only players with a positive ``amount`` are ranked. Ties
    at the cutoff are all included, so a leaderboard can have more than ``top_n`` rows.
    """
    runs = aggregate_distinct_deliveries(
        balls, ["id", "batter"], sums={"amount": "batter_runs"}
    )
    wicket_balls = balls.filter(col("wickets_kind").isin(scoring.BOWLER_WICKET_KINDS))
    wickets = aggregate_distinct_deliveries(
        wicket_balls, ["id", "bowler"], counts={"amount": lit(True)}
    )
    player_totals = (
        runs.withColumn("category", lit("runs"))
        .union(wickets.withColumn("category", lit("wickets")))
        .withColumnRenamed("batter", "player")
        .dropna(subset="player")
    )
    # Spark also applies the rank limit before the shuffle, so only top-N candidates are shuffled.
    rank = F.rank().over(
        Window.partitionBy(*_EDITION_KEYS, "category").orderBy(desc("amount"))
    )
    return (
        player_totals.join(
            filter_event_matches(matches).select("id", *_EDITION_KEYS).distinct(), "id"
        )
        .groupBy(*_EDITION_KEYS, "category", "player")
        .agg(*scoring.sum_columns("amount"))
        .filter(col("amount") > 0)
        .withColumn("place", rank)
        .filter(col("place") <= top_n)
        .withColumn("place", col("place").cast("long"))
    )


def _net_run_rates(balls: DataFrame, appearances: DataFrame) -> DataFrame:
    innings = aggregate_distinct_deliveries(
        balls, INNINGS_KEY, {"runs": "total"}, {"balls": scoring.is_legal()}
    )
    team_totals = (
        appearances.join(innings.withColumnRenamed("team", "batting"), "id")
        .groupBy(*_EDITION_KEYS, "team")
        .agg(
            *(
                F.sum(when(col("batting") == col(side), col(name))).alias(
                    f"{side}_{name}"
                )
                for side in ("team", "opponent")
                for name in ("runs", "balls")
            )
        )
    )
    run_rate_for = scoring.run_rate("team_runs", "team_balls")
    run_rate_against = scoring.run_rate("opponent_runs", "opponent_balls")
    return team_totals.select(
        *_EDITION_KEYS, "team", (run_rate_for - run_rate_against).alias("net_run_rate")
    )


def event_standings(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the points table per event and year, with net run rate. Ties share a rank.

    A match is undecided if neither team is recorded as the winner. ``net_run_rate`` is the team's
    runs per over minus its opponents', each computed from totals across its matches in that table;
    it is null unless both have faced a legal ball.
    """
    appearances = team_appearances(filter_event_matches(matches), *_EDITION_KEYS)
    undecided = col("played") - col("won") - col("lost")
    points = POINTS_PER_WIN * col("won") + POINTS_PER_UNDECIDED * undecided
    standings = (
        appearances.groupBy(*_EDITION_KEYS, "team")
        .agg(*playing_record())
        .withColumn("points", points)
    )

    # Derive ranks from team counts per points total, whose low cardinality keeps the window small.
    higher_points_window = (
        Window.partitionBy(*_EDITION_KEYS)
        .orderBy(desc("points"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum(count("*")).over(higher_points_window), lit(0)) + 1
    ranks = standings.groupBy(*_EDITION_KEYS, "points").agg(rank.alias("place"))
    return (
        standings.join(ranks, [*_EDITION_KEYS, "points"])
        .join(_net_run_rates(balls, appearances), [*_EDITION_KEYS, "team"], "left")
        .select(*standings.columns, "place", "net_run_rate")
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the all-time record and latest dated match for each pair of teams that have played.

    ``team_a`` is the name that sorts first. A tie is ``undecided`` even if a tie-break settled it.
    """
    pair_columns = {
        "team_a": least("team1", "team2"),
        "team_b": greatest("team1", "team2"),
    }
    pair_matches = distinct_valid_matches(
        matches, valid_date_or_null("meta_date").alias("date")
    ).withColumns(pair_columns)
    wins_a, wins_b = (count_if(col("winner") == col(team)) for team in pair_columns)
    latest_match = F.max(when(col("date").isNotNull(), struct("date", "id")))
    return pair_matches.groupBy(*pair_columns).agg(
        count("*").alias("matches"),
        wins_a.alias("wins_a"),
        wins_b.alias("wins_b"),
        (count("*") - wins_a - wins_b).alias("undecided"),
        latest_match["id"].alias("last_id"),
        latest_match["date"].alias("last_date"),
    )


def venue_profile(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarise first-innings scores and wins by the chasing team and the toss winner per venue.

    The team batting first is derived from the toss, so matches without a valid toss are excluded.
    ``decided`` counts matches won by either team. The mean and exact median cover only first
    innings that have stored deliveries.
    """
    team1 = col("team1")
    team2 = col("team2")
    winner = col("winner")
    first_batting_team = when(scoring.bats_first(team1, col("toss")), team1).otherwise(
        team2
    )
    matches_with_toss = (
        distinct_valid_matches(matches, "venue", "toss")
        .filter(
            col("toss.winner").isin(team1, team2) & col("toss.decision").isNotNull()
        )
        .withColumn("team", first_batting_team)
    )
    scores = aggregate_distinct_deliveries(balls, INNINGS_KEY, sums={"runs": "total"})
    is_decided = winner.isin(team1, team2)
    return (
        matches_with_toss.join(scores, INNINGS_KEY, "left")
        .groupBy("venue")
        .agg(
            count("*").alias("matches"),
            count_if(is_decided).alias("decided"),
            count_if(is_decided & (winner != col("team"))).alias("chase_wins"),
            count_if(winner == col("toss.winner")).alias("toss_wins"),
            avg("runs").alias("mean_first"),
            # Spark's exact median stores one counter per distinct score rather than every value.
            median("runs").alias("median_first"),
        )
    )


def scoring_rollup(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Roll up scoring by gender, year and phase. ``level`` is the number of grouped dimensions.

    Deliveries without a matching header get a null gender and year; ``level`` distinguishes these
    from subtotals. ``balls`` counts legal deliveries, and ``run_rate`` is runs per over.
    """
    phase = (
        when(col("over_no") < MIDDLE_FROM_OVER, "powerplay")
        .when(col("over_no") < DEATH_FROM_OVER, "middle")
        .otherwise("death")
    )
    counts = {
        "balls": scoring.is_legal(),
        "wickets": scoring.has_wicket(),
        "boundaries": scoring.is_boundary(),
    }
    balls_with_phase = balls.withColumn("phase", phase)
    phase_totals = aggregate_distinct_deliveries(
        balls_with_phase, ["id", "phase"], {"runs": "total"}, counts
    )
    match_attributes = matches.select(
        "id", "gender", year_of("meta_date").alias("year")
    ).distinct()

    dimensions = ["gender", "year", "phase"]
    measures = ["balls", "runs", "wickets", "boundaries"]
    level = len(dimensions) - bit_count(grouping_id())
    return (
        phase_totals.join(match_attributes, "id", "left")
        .rollup(*dimensions)
        .agg(level.alias("level"), *scoring.sum_columns(*measures))
        .select("level", *dimensions, *measures)
        .withColumn("run_rate", scoring.run_rate("runs", "balls"))
    )


def win_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest win streak (the earliest, if tied) and its current streak.

    Only matches with a valid date count, ordered by date and id. Anything but a win ends a streak.
    """
    appearances = team_appearances(
        matches.filter(valid_date_or_null("meta_date").isNotNull()), "meta_date"
    )
    # Gaps and islands: each non-win starts a new ``run`` group, which includes the wins after it.
    with_streak_ids = running_totals(
        appearances.drop("opponent", "lost"),
        "team",
        ["meta_date", "id"],
        run=(~col("won")).cast("long"),
    )
    won_match = when(col("won"), struct("meta_date", "id"))
    streaks = with_streak_ids.groupBy("team", "run").agg(
        count("*").alias("matches"),
        count_if("won").alias("wins"),
        F.min(won_match)["id"].alias("first_id"),
        F.max(won_match)["id"].alias("last_id"),
    )
    longest_streak = F.max(struct("wins", -col("run"), "first_id", "last_id"))
    return streaks.groupBy("team").agg(
        *scoring.sum_columns("matches"),
        longest_streak["wins"].alias("longest"),
        longest_streak["first_id"].alias("first_id"),
        longest_streak["last_id"].alias("last_id"),
        max_by("wins", "run").alias("current_run"),
    )
