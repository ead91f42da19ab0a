"""Full scorecards for all matches, built in a single query plan.

Deliveries are aggregated map-side in three column-pruned scans: per batter, per bowler (which also
provides the innings totals) and per wicket. The results are unioned and co-partitioned by match
instead of joined. Wickets are already partitioned by match when they are scored, and the union
preserves that partitioning, so they are not shuffled again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    flatten,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from stumpline.functions import scoring, wording
from stumpline.functions.scoring import sum_columns
from stumpline.operators import batting, bowling, innings
from stumpline.operators.navigation import match_lookup
from stumpline.operators.repeats import repeated
from stumpline.schema import INNINGS_KEY


def _with_sort_keys(fields: Sequence[Column]) -> Column:
    """Wrap a scorecard ``line`` in a struct that sorts by each field in turn, nulls last."""
    sort_keys = (key for field in fields for key in (field.isNull(), field))
    return struct(struct(*sort_keys).alias("order"), struct(*fields).alias("line"))


def _aggregate_bowling(balls: DataFrame) -> DataFrame:
    """Aggregate the score, extras and bowling card of each innings into a ``bowled`` struct."""
    last_delivery = struct(
        F.max("over_no").alias("over_no"), scoring.last_ball().alias("ball")
    )
    wickets = count_if(scoring.has_wicket()).alias("wickets")
    bowler_totals = bowling.aggregate_bowler_innings(
        balls,
        partials=[*sum_columns("legbyes"), wickets, last_delivery.alias("last")],
        finals=[*sum_columns("legbyes", "wickets"), F.max("last").alias("last")],
    )
    card = innings.with_card_position(bowler_totals, "bowler", "min_over_no")
    totals = card.groupBy(*INNINGS_KEY).agg(
        sort_array(collect_list(_with_sort_keys(bowling.shown_line())))["line"].alias(
            "bowling"
        ),
        expr(wording.extras_text(wides="wd", noballs="nb")).alias("extras"),
        *sum_columns("runs", "wickets"),
        F.max("last")["over_no"].alias("max_over"),
        F.max("last")["ball"].alias("last_ball"),
    )
    bowling_summary = struct("score", "extras", "bowling").alias("bowled")
    return innings.with_score_labels(totals).select(*INNINGS_KEY, bowling_summary)


def _aggregate_innings(balls: DataFrame) -> DataFrame:
    """Build the scorecard columns that are derived from deliveries, one row per innings."""

    def build_batting_lines(dismissal: Column) -> Column:
        return repeated(
            _with_sort_keys(batting.display_columns(dismissal.status)), dismissal.copies
        )

    is_dismissed = when(scoring.has_player_out(), scoring.has_wicket())
    status = when(is_dismissed, expr(wording.dismissal_text()))
    dismissal_columns = is_dismissed.alias("dismissed"), status.alias("status")
    wickets = innings.wicket_fall_rows(balls, *dismissal_columns, partition_by=["id"])
    has_figures = col("bowl").isNotNull()
    combined = (
        batting.figures_with_first_ball(balls)
        .unionByName(_aggregate_bowling(balls), True)
        .repartition("id")
        .unionByName(wickets.withColumnRenamed("wickets_player_out", "batter"), True)
        # A single sort is reused to collect dismissals by name and find each batter's first ball.
        .sortWithinPartitions("id", "batter", "team")
        .withColumn(
            "outs",
            when(has_figures, batting.collect_dismissals("batter", col("dismissed"))),
        )
    )
    batting_lines = flatten(transform("outs", build_batting_lines))
    return (
        innings.with_card_position(combined, "batter", "first_ball")
        .groupBy(*INNINGS_KEY)
        .agg(
            sort_array(flatten(collect_list(batting_lines)))["line"].alias("batting"),
            first("bowled", ignorenulls=True).alias("bowled"),
            innings.format_fall_of_wickets().alias("fall_of_wickets"),
        )
    )


def match_scorecard(
    balls: DataFrame,
    matches: DataFrame,
    match_id: str | None = None,
    unplayed: bool = False,
) -> DataFrame:
    """Return the result, toss, score, both cards, extras, unused batters and wickets per innings.

    Innings without a match header are included. With ``unplayed``, headers without an innings are
    included too, with only a result and a toss. The ``match_id`` filter is pushed down to every
    scan.
    """
    balls = match_lookup(balls, match_id)
    matches = match_lookup(matches, match_id)
    headers = (
        matches.groupBy("id")
        .agg(
            first(expr(wording.outcome_text())).alias("result_by"),
            first("toss").alias("toss"),
            first("players").alias("players"),
            count("*").alias("copies"),
        )
        .hint("merge")
    )
    scorecard = _aggregate_innings(balls).join(
        headers, "id", "full" if unplayed else "left"
    )
    return scorecard.withColumn("names", try_element_at("players", "team")).select(
        *INNINGS_KEY,
        innings.innings_number().alias("innings_no"),
        "result_by",
        expr(wording.toss_text()).alias("toss_text"),
        "bowled.score",
        "batting",
        "bowled.extras",
        "bowled.bowling",
        batting.unused_players(col("batting.batter")).alias("did_not_bat"),
        "fall_of_wickets",
    )
