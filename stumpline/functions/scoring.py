"""Scoring rules, as expressions over the columns of the delivery table."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
)

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
WICKETS_PER_INNINGS = 10

# The kinds of dismissal that count towards a bowler's figures. 'hit wicket' does not.
BOWLER_WICKET_KINDS = ["bowled", "caught", "stumped", "caught and bowled", "lbw"]

# The kinds of dismissal after which a batter is still not out.
NOT_OUT_KINDS = ["retired hurt", "retired not out"]

# The extras that are itemised on the scorecard.
ITEMISED_EXTRAS = ["legbyes", "noballs", "wides"]

# Larger than any ball number, but small enough for over_no * stride to fit 38-digit precision.
_OVER_STRIDE = 10**19

# SQL for a numeric (over_no, ball) sort key, and an aggregate for the ball at the maximum key.
POSITION_NUMBER = f"cast(over_no AS decimal(19,0)) * {_OVER_STRIDE} + ball"
LAST_BALL = f"bigint(max({POSITION_NUMBER}) - cast(max(over_no) AS decimal(19,0)) * {_OVER_STRIDE})"


def is_faced() -> Column:
    """Return whether the delivery counts as a ball faced: anything but a wide."""
    return col("wides").isNull()


def is_legal() -> Column:
    """Return whether the delivery counts towards the over: neither a wide nor a no-ball."""
    return col("wides").isNull() & col("noballs").isNull()


def is_boundary() -> Column:
    """Return whether the batter scored exactly four or six."""
    return col("batter_runs").isin(4, 6)


def has_wicket() -> Column:
    """Return whether ``wickets`` is not null. Checks one field to allow nested column pruning."""
    return col("wickets.kind").isNotNull()


def has_player_out() -> Column:
    """Return whether the delivery records a dismissed or retired player."""
    return col("wickets_player_out").isNotNull()


def is_bowler_wicket() -> Column:
    """Return whether the bowler is credited with a wicket. Never null."""
    return coalesce(col("wickets_kind").isin(BOWLER_WICKET_KINDS), lit(False))


def position() -> Column:
    """Return a numeric sort key equivalent to (over_no, ball).

    Spark computes a numeric minimum with a hash aggregate; a struct would force a sort aggregate.
    """
    return expr(POSITION_NUMBER)


def last_ball() -> Column:
    """Return an aggregate expression for the ``ball`` at the maximum (over_no, ball) position."""
    return expr(LAST_BALL)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column name."""
    return [F.sum(name).alias(name) for name in columns]


def ratio(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return ``per * numerator / denominator`` unrounded, or null if the denominator is 0."""
    return try_divide(col(numerator) * float(per), col(denominator))


def run_rate(runs: str, legal_balls: str) -> Column:
    """Return runs per over, or null if there are no legal balls."""
    return ratio(runs, legal_balls, per=BALLS_PER_OVER)


def card_strike_rate(runs: Column, balls: Column) -> Column:
    """Return runs per 100 balls to two decimal places, or 0 if no balls were faced.

    Rounds half up using integer arithmetic, because doubles round 23 off 160 down to 14.37.
    """
    rounding_offset = when(runs < 0, -balls).otherwise(balls)
    hundredths = call_function("div", runs * 20_000 + rounding_offset, balls * 2)
    return (when(balls == 0, 0).otherwise(hundredths) * Decimal("0.01")).try_cast(
        "decimal(10,2)"
    )


def bats_first(team: Column, toss: Column) -> Column:
    """Return whether ``team`` bats first, or null if the toss winner or decision is missing."""
    return (team == toss["winner"]) == (toss["decision"] == "bat")
