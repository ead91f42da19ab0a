"""The batting section of a scorecard. A player counts as a batter once they have been on strike."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from stumpline.functions import scoring, wording
from stumpline.operators.headers import team_sheets
from stumpline.operators.innings import dense_rank_in_innings, with_card_position
from stumpline.operators.repeats import count_copies, repeated, restore_copies
from stumpline.schema import INNINGS_KEY

_BATTER_KEYS = ["id", "meta_date", "team", "batter"]
FIGURE_COLUMNS = ["runs", "bowl", "fours", "sixes", "sr"]


def batting_figures() -> list[Column]:
    """Return aggregates for runs, balls faced (``bowl``), fours, sixes and strike rate (``sr``)."""
    runs = F.sum("batter_runs")
    balls_faced = count_if(scoring.is_faced())
    return [
        runs.alias("runs"),
        balls_faced.alias("bowl"),
        count_if(col("batter_runs") == 4).alias("fours"),
        count_if(col("batter_runs") == 6).alias("sixes"),
        scoring.card_strike_rate(runs, balls_faced).alias("sr"),
    ]


def batting_score(balls: DataFrame) -> DataFrame:
    """Aggregate batting figures per batter and innings."""
    return balls.groupBy(*_BATTER_KEYS).agg(*batting_figures())


def dismissals(balls: DataFrame) -> DataFrame:
    """Return deliveries with non-null ``wickets``, adding the dismissal text as ``status``."""
    return balls.filter(col("wickets").isNotNull()).select(
        "id",
        "meta_date",
        "team",
        "wickets_kind",
        "wickets_player_out",
        "bowler",
        expr(wording.dismissal_text()).alias("status"),
    )


def _first_ball() -> Column:
    return F.min(scoring.position()).alias("first_ball")


def batting_order(balls: DataFrame) -> DataFrame:
    """Rank the batters in each innings by their first ball on strike."""
    first_balls = balls.groupBy(*INNINGS_KEY, "batter").agg(_first_ball())
    return first_balls.select(
        *INNINGS_KEY,
        "batter",
        dense_rank_in_innings("first_ball").alias("batter_order")
    )


def figures_with_first_ball(balls: DataFrame) -> DataFrame:
    """Return each batter's figures and the position of their ``first_ball``."""
    return balls.groupBy(*_BATTER_KEYS).agg(*batting_figures(), _first_ball())


def collect_dismissals(name_col: Column | str, is_dismissal: Column) -> Column:
    """Collect (status, copies) per match and player name, or one null-status entry if not out.

    No shuffle is needed if the input is already partitioned by match.
    """
    dismissal = when(is_dismissal, struct("status", "copies"))
    player_dismissals = collect_list(dismissal).over(Window.partitionBy("id", name_col))
    not_out = expr("array(struct(string(NULL) AS status, 1L AS copies))")
    return when(size(player_dismissals) > 0, player_dismissals).otherwise(not_out)


def _with_dismissal_status(figures: DataFrame, balls: DataFrame) -> DataFrame:
    """Add ``status`` and ``copies``, one row per distinct dismissal of that name in the match.

    Figures and dismissals are pre-aggregated, then combined in a single shuffle by match id.
    """
    with_player_out = dismissals(balls).filter(scoring.has_player_out())
    dismissal_counts = count_copies(
        with_player_out.select(
            "id", col("wickets_player_out").alias("batter"), "status"
        )
    )
    is_dismissal = col("copies").isNotNull()
    return (
        figures.unionByName(dismissal_counts, allowMissingColumns=True)
        .repartition("id")
        .withColumn("outs", collect_dismissals("batter", is_dismissal))
        .filter(~is_dismissal)
        .select(*figures.columns, inline("outs"))
    )


def batting_card(balls: DataFrame) -> DataFrame:
    """Return batting figures with each batter's dismissal status.

    Dismissals are matched by name within the match. A batter who retires and is later out has two
    rows, and players with the same name on opposing teams share their dismissals.
    """
    return restore_copies(_with_dismissal_status(batting_score(balls), balls))


def batting_card_ordered(balls: DataFrame) -> DataFrame:
    """Return the batting card with each batter's position."""
    card = _with_dismissal_status(figures_with_first_ball(balls), balls)
    return restore_copies(with_card_position(card, "batter", "first_ball"))


def display_columns(status: Column) -> list[Column]:
    """Return the display columns of the batting card."""
    return [
        col("batter_order"),
        col("batter"),
        coalesce(status, lit(wording.NOT_OUT)).alias("status"),
        col("runs").cast("string").alias("runs"),
        *map(col, FIGURE_COLUMNS[1:]),
    ]


def batting_display(balls: DataFrame) -> DataFrame:
    """Format the batting card for display, sorted by batting order within each innings."""
    card = batting_card_ordered(balls).select(
        *INNINGS_KEY, *display_columns(col("status"))
    )
    return card.sortWithinPartitions(
        *INNINGS_KEY, asc_nulls_last("batter_order"), "status"
    )


def unused_players(batters: Column) -> Column:
    """Return the comma-separated team sheet ``names`` not in ``batters``, or null if all batted.

    A null name counts as unused but is omitted from the text. Each name appears ``copies`` times,
    once per copy of the header.
    """
    unused_names = F.filter(
        "names", lambda name: ~array_contains(batters, name).eqNullSafe(True)
    )
    repeated_names = transform(unused_names, lambda name: repeated(name))
    return when(array_size(unused_names) > 0, array_join(flatten(repeated_names), ","))


def did_not_bat(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """List each team's squad members who never faced a ball, in team sheet order."""
    on_strike = balls.select(*INNINGS_KEY, "batter").distinct()
    batters = on_strike.groupBy(*INNINGS_KEY).agg(
        collect_list("batter").alias("batters")
    )
    sheet_counts = count_copies(team_sheets(matches).select(*INNINGS_KEY, "names"))
    sheets = sheet_counts.join(batters.hint("merge"), INNINGS_KEY, "left")
    player_list = unused_players(col("batters")).alias("player_list")
    return sheets.select(*INNINGS_KEY, player_list).dropna(subset="player_list")
