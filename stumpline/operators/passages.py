"""Over progression, partnerships and wicket streaks. Duplicate deliveries are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    greatest,
    least,
    min_by,
    struct,
    when,
)

from stumpline.functions import scoring
from stumpline.operators.repeats import (
    delivery_sets,
    members,
    aggregate_distinct_deliveries,
)
from stumpline.schema import INNINGS_KEY, POSITION_COLUMNS

HAT_TRICK = 3


def so_far(column: str) -> Column:
    """Return the cumulative sum of a column within each innings. Expects one row per over."""
    window = Window.partitionBy(*INNINGS_KEY).orderBy("over_no")
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def over_progression(balls: DataFrame) -> DataFrame:
    """Return per-over and cumulative totals for each innings, with its lead in ``ahead_by``.

    ``ahead_by`` is null unless exactly two teams batted and both reached the over.
    """
    overs = aggregate_distinct_deliveries(
        balls,
        [*INNINGS_KEY, "over_no"],
        sums={"runs": "total"},
        counts={"wickets": scoring.has_wicket(), "balls": scoring.is_legal()},
        partition_by=["id"],
    )
    running_totals = overs.withColumns(
        {f"{name}_so_far": so_far(name) for name in ("runs", "wickets", "balls")}
    ).withColumn("team_no", dense_rank().over(Window.partitionBy("id").orderBy("team")))

    over_window = Window.partitionBy("id", "over_no")
    has_two_teams = F.max("team_no").over(Window.partitionBy("id")) == 2
    opponent_runs = F.sum("runs_so_far").over(over_window) - col("runs_so_far")
    is_comparable = has_two_teams & (count("*").over(over_window) == 2)
    return running_totals.select(
        *INNINGS_KEY,
        "over_no",
        "runs",
        "wickets",
        "runs_so_far",
        "wickets_so_far",
        scoring.run_rate("runs_so_far", "balls_so_far").alias("run_rate"),
        when(is_comparable, col("runs_so_far") - opponent_runs).alias("ahead_by"),
    )


def partnerships(balls: DataFrame) -> DataFrame:
    """Return the partnerships of each innings. A wicket or retirement counts in the one it ends.

    ``player1`` and ``player2`` are the two batters in alphabetical order. ``runs`` includes extras,
    ``balls`` excludes wides, and ``broken`` indicates whether the partnership has ended.
    """
    batter_columns = ["batter", "non_striker"]
    derived_columns = {
        "player1": least(*batter_columns),
        "player2": greatest(*batter_columns),
        "faced": scoring.is_faced(),
        "out": scoring.has_player_out(),
    }
    preceding_window = (
        Window.partitionBy(*INNINGS_KEY)
        .orderBy(*POSITION_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bitmaps = delivery_sets(
        balls.withColumns(derived_columns).fillna({"total": 0}),
        "total",
        *derived_columns,
    )
    # Batter names can change within a partnership, so report the pair from its first delivery.
    pair_totals = (
        members(bitmaps.repartition(*INNINGS_KEY))
        .withColumn("stand", count_if("out").over(preceding_window) + 1)
        .groupBy(*INNINGS_KEY, "stand", "player1", "player2")
        .agg(
            F.min(scoring.position()).alias("first_ball"),
            F.sum("total").alias("runs"),
            count_if("faced").alias("balls"),
            bool_or("out").alias("broken"),
        )
    )
    return pair_totals.groupBy(*INNINGS_KEY, "stand").agg(
        *(
            min_by(player, "first_ball").alias(player)
            for player in ("player1", "player2")
        ),
        *scoring.sum_columns("runs", "balls"),
        bool_or("broken").alias("broken"),
    )


def wicket_streaks(balls: DataFrame) -> DataFrame:
    """Find two or more wickets in a bowler's consecutive deliveries, keyed by the first delivery.

    A streak may span the bowler's overs, but not innings. A wide or no-ball without a wicket ends
    it, as does a dismissal that is not credited to the bowler.
    """
    flagged_balls = balls.dropna(subset="bowler").withColumn(
        "struck", scoring.is_bowler_wicket()
    )
    bowler_window = Window.partitionBy(*INNINGS_KEY, "bowler")
    wicket_count = F.sum(when(col("struck"), col("size"))).over(bowler_window)
    bitmaps = delivery_sets(flagged_balls, "bowler", "struck").withColumn(
        "taken", wicket_count
    )
    # Gaps and islands: wickets in a streak share the same running count of non-wicket deliveries.
    streaks = (
        members(bitmaps.filter(col("taken") > 1))
        .withColumn(
            "misses",
            count_if(~col("struck")).over(bowler_window.orderBy(*POSITION_COLUMNS)),
        )
        .filter("struck")
        .groupBy(*INNINGS_KEY, "bowler", "misses")
        .agg(
            F.min(struct(*POSITION_COLUMNS)).alias("first"), count("*").alias("wickets")
        )
        .filter(col("wickets") > 1)
    )
    hat_trick = (col("wickets") >= HAT_TRICK).alias("hat_trick")
    return streaks.select(*INNINGS_KEY, "first.*", "bowler", "wickets", hat_trick)
