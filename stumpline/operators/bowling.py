"""Bowling figures for the scorecard. ``team`` is the batting team, not the bowler's team."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    shiftright,
)

from stumpline.functions import scoring
from stumpline.operators.innings import dense_rank_in_innings, with_card_position
from stumpline.schema import INNINGS_KEY

_BOWLER_KEYS = ["id", "meta_date", "team", "bowler"]
_FIGURE_COLUMNS = ["overs", "runs", "wd", "nb", "w"]


def aggregate_bowler_innings(
    balls: DataFrame, partials: Sequence[Column] = (), finals: Sequence[Column] = ()
) -> DataFrame:
    """Compute each bowler's figures and first over per innings with a two-stage aggregation.

    Callers can add aggregates: ``partials`` run on the deliveries and ``finals`` on their results.
    """
    # Count distinct overs with one bitmap per 64 overs to avoid an intermediate row per over.
    overs = bit_count(bit_or(expr("shiftleft(1L, int(over_no & 63))")))
    partial_totals = balls.groupBy(*_BOWLER_KEYS, shiftright("over_no", 6)).agg(
        overs.alias("overs"),
        F.sum("total").alias("runs"),
        F.sum("wides").alias("wd"),
        F.sum("noballs").alias("nb"),
        count_if(scoring.is_bowler_wicket()).alias("w"),
        F.min("over_no").alias("min_over_no"),
        *partials,
    )
    # Repartition by innings so this aggregation and any downstream ranking share one shuffle.
    return (
        partial_totals.repartition(*INNINGS_KEY)
        .groupBy(*_BOWLER_KEYS)
        .agg(
            *scoring.sum_columns(*_FIGURE_COLUMNS),
            F.min("min_over_no").alias("min_over_no"),
            *finals,
        )
    )


def bowling_score(balls: DataFrame) -> DataFrame:
    """Return overs, runs, wides, no-balls and wickets per bowler and innings.

    A partial over counts as one, and the bowler is charged all runs, including byes and leg byes.
    """
    return aggregate_bowler_innings(balls).drop("min_over_no")


def _first_overs(balls: DataFrame) -> DataFrame:
    return balls.groupBy(*INNINGS_KEY, "bowler").agg(
        F.min("over_no").alias("min_over_no")
    )


def bowler_first_over(balls: DataFrame) -> DataFrame:
    """Return each bowler's first over per innings, sorted by team."""
    # Including the match id in the sort key lets a team with many matches span many partitions.
    return _first_overs(balls).orderBy("team", "id", "min_over_no", "bowler")


def bowling_order(balls: DataFrame) -> DataFrame:
    """Rank bowlers by their first over. Bowlers who start in the same over share a rank."""
    return _first_overs(balls).withColumn(
        "bowler_order", dense_rank_in_innings("min_over_no")
    )


def bowling_card_ordered(balls: DataFrame) -> DataFrame:
    """Return bowling figures with each bowler's position in the bowling order."""
    return with_card_position(aggregate_bowler_innings(balls), "bowler", "min_over_no")


def shown_line() -> list[Column]:
    """Return the display columns for a row of the bowling card."""
    return [
        *map(col, ("bowler_order", "bowler", "overs")),
        col("runs").cast("string").alias("runs"),
        *(
            coalesce(extra, lit(0)).cast("string").alias(extra)
            for extra in ("wd", "nb")
        ),
        col("w"),
    ]


def bowling_display(balls: DataFrame) -> DataFrame:
    """Format the bowling card for display, sorted by bowling order within each innings."""
    display_rows = bowling_card_ordered(balls).select(*INNINGS_KEY, *shown_line())
    # The ranking already partitioned the rows by innings, so no global sort is needed.
    return display_rows.sortWithinPartitions(
        *INNINGS_KEY, asc_nulls_last("bowler_order"), "bowler"
    )
