"""Innings-level statistics: totals, extras, the running score and the fall of wickets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    element_at,
    explode,
    expr,
    flatten,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from stumpline.functions import scoring, wording
from stumpline.functions.wording import render_template_sql
from stumpline.operators.repeats import repeated
from stumpline.schema import DELIVERY_KEY, INNINGS_KEY

_SCORED_COLUMNS = [*DELIVERY_KEY, "total", "wickets_player_out"]

# Block size for pre-aggregating the running score. Nearly every over fits in a single block.
_BALLS_PER_BLOCK = 8
_BLOCK_KEY = [*INNINGS_KEY, "over_no", "block"]


def with_score_labels(totals: DataFrame) -> DataFrame:
    """Add sc_wicket, over_status and score, derived from runs, wickets, max_over and last_ball."""
    labels = {
        "sc_wicket": expr(render_template_sql(wording.RUNS_AND_WICKETS)),
        "over_status": expr(wording.overs_text("max_over", "last_ball")),
    }
    return totals.withColumns(labels).withColumn(
        "score", expr(render_template_sql(wording.HEADLINE))
    )


def innings_summary(balls: DataFrame) -> DataFrame:
    """Return totals and score labels per innings. Spark prunes any that are not selected."""
    totals = balls.groupBy(*INNINGS_KEY).agg(
        count("*").alias("deliveries"),
        F.sum("total").alias("runs"),
        count_if(scoring.has_wicket()).alias("wickets"),
        F.max("over_no").alias("max_over"),
        scoring.last_ball().alias("last_ball"),
    )
    return with_score_labels(totals)


def innings_totals(balls: DataFrame) -> DataFrame:
    """Return runs, wickets and last over. Any delivery with a wicket list counts as one wicket."""
    return innings_summary(balls).select(*INNINGS_KEY, "runs", "wickets", "max_over")


def overs_started(balls: DataFrame) -> DataFrame:
    """Return runs, wickets and the number of overs started per innings."""
    return (
        innings_totals(balls).withColumn("overs", col("max_over") + 1).drop("max_over")
    )


def overs_status(balls: DataFrame) -> DataFrame:
    """Return the overs label of each innings, derived from its last delivery."""
    return innings_summary(balls).select(*INNINGS_KEY, "over_status")


def innings_score(balls: DataFrame) -> DataFrame:
    """Return the headline score, such as '19-4(1.4)', and its two components."""
    return innings_summary(balls).select(
        *INNINGS_KEY, "sc_wicket", "over_status", "score"
    )


def extras_summary(balls: DataFrame) -> DataFrame:
    """The extras line, such as '3 ( 1 LB,1 NB,1 WD)'."""
    return balls.groupBy(*INNINGS_KEY).agg(expr(wording.extras_text()).alias("extras"))


def batting_teams(balls: DataFrame) -> DataFrame:
    """Return the teams that batted in each match."""
    return balls.select(*INNINGS_KEY).distinct()


def innings_number() -> Column:
    """Derive the innings number (1 or 2) from ``team`` and ``toss``; null without a toss."""
    return 2 - scoring.bats_first(col("team"), col("toss")).cast("int")


def innings_order(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the teams that batted, with their innings number derived from the toss."""
    tosses = matches.select("id", "toss").distinct()
    teams = batting_teams(balls).join(tosses, "id", "left")
    return teams.select(*INNINGS_KEY, innings_number().alias("innings_no"))


def dense_rank_in_innings(order_column: str) -> Column:
    """Return the one-based dense rank within each innings by ``order_column``, nulls last."""
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy(
        asc_nulls_last(order_column)
    )
    return dense_rank().over(innings_window).cast("long")


def with_card_position(figures: DataFrame, role: str, order_column: str) -> DataFrame:
    """Replace ``order_column`` with '<role>_order', the player's position on the scorecard.

    All rows of a player share one position. A player with a null name occupies a rank but gets a
    null position. Input already partitioned by match or by innings is not shuffled.
    """
    # This key order avoids an extra sort when the input is already sorted by match and name.
    first_appearance = F.min(order_column).over(Window.partitionBy("id", role, "team"))
    return (
        figures.withColumn(order_column, first_appearance)
        .withColumn(
            f"{role}_order",
            when(col(role).isNotNull(), dense_rank_in_innings(order_column)),
        )
        .drop(order_column)
    )


def _with_block_columns(balls: DataFrame) -> DataFrame:
    slot = pmod("ball", lit(_BALLS_PER_BLOCK)).cast("int")
    return balls.withColumns({"slot": slot, "block": col("ball") - slot})


def _cumulative_block_runs() -> Column:
    """Return an aggregate that builds an array of a block's cumulative runs at each slot."""
    prefix_sums = (
        f"sum(if(slot <= {slot}, total, NULL))" for slot in range(_BALLS_PER_BLOCK)
    )
    return expr(f"array({', '.join(prefix_sums)})").alias("runs_up_to")


def _block_scores(balls: DataFrame) -> DataFrame:
    """Return each block's cumulative runs per slot, wicket bitmask and starting score."""
    wicket_bit = when(scoring.has_player_out(), expr("shiftleft(1, slot)")).otherwise(0)
    preceding_window = (
        Window.partitionBy(*INNINGS_KEY)
        .orderBy("over_no", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_block_columns(balls)
        .groupBy(*_BLOCK_KEY)
        .agg(_cumulative_block_runs(), bit_or(wicket_bit).alias("wicket_slots"))
        .select(
            "*",
            F.sum(element_at("runs_up_to", -1))
            .over(preceding_window)
            .alias("runs_before"),
            F.sum(bit_count("wicket_slots"))
            .over(preceding_window)
            .alias("wickets_before"),
        )
    )


def running_score(balls: DataFrame) -> DataFrame:
    """Return the score after each row's delivery, with the wicket number if a player is out.

    A window over the raw rows would put all duplicates of a delivery in one task. To avoid that
    skew, rows are pre-aggregated per block of an over and the window runs over the blocks. The
    results are then attached to the rows with a join that Spark can split across tasks.
    """
    block_runs = get("runs_up_to", col("slot"))
    block_wickets = expr("bit_count(wicket_slots & (shiftleft(2, slot) - 1))")
    wicket_no = coalesce("wickets_before", lit(0)) + block_wickets
    joined = _with_block_columns(balls).join(
        _block_scores(balls).hint("merge"), _BLOCK_KEY
    )
    return joined.select(
        *_SCORED_COLUMNS,
        when(
            scoring.has_player_out(), expr(render_template_sql(wording.OVER_AND_BALL))
        ).alias("w_ov"),
        when(scoring.has_player_out(), wicket_no).otherwise(0).alias("wicket_no"),
        coalesce(col("runs_before") + block_runs, "runs_before", block_runs).alias(
            "sum_ball"
        ),
    )


def wicket_fall_rows(
    balls: DataFrame, *detail_columns: Column, partition_by: Sequence[str] = INNINGS_KEY
) -> DataFrame:
    """Return one row per wicket with ``detail_columns``, a ``copies`` count and a ``fall`` struct.

    ``fall`` is the input to :func:`format_fall_of_wickets`. A single scan aggregates deliveries per
    block of an over, with a separate row for each wicket, so duplicates are combined before the
    shuffle. The result is partitioned by innings, or by match if ``partition_by`` is only the id.
    """
    # Every delivery contributes to its block's summary row, where ``wicket`` is null. That row also
    # counts dismissals, so blocks without one shuffle only their total, not the per-slot array.
    block_row = lit(None)
    wicket_row = struct("ball", "wickets_player_out", *detail_columns)
    dismissal_rows = when(scoring.has_player_out(), array(block_row, wicket_row))
    wicket, copies = col("wicket"), col("copies")
    block_and_wicket_rows = (
        _with_block_columns(balls)
        .withColumn("wicket", explode(dismissal_rows.otherwise(array(block_row))))
        .withColumn("total", when(wicket.isNull(), col("total")))
        .groupBy(*_BLOCK_KEY, "wicket")
        .agg(
            _cumulative_block_runs(), count_if(scoring.has_player_out()).alias("copies")
        )
        .select(
            *INNINGS_KEY,
            "over_no",
            coalesce("wicket.ball", col("block") + (_BALLS_PER_BLOCK - 1)).alias(
                "ball"
            ),
            wicket.withField("copies", copies).dropFields("ball").alias("wicket"),
            element_at("runs_up_to", -1).alias("runs"),
            when(wicket.isNull() & (copies > 0), col("runs_up_to")).alias("runs_up_to"),
        )
        .repartition(*partition_by)
    )
    # A summary row uses its block's last ball index, so it sorts right after the block's wickets.
    window_sql = (
        "OVER (PARTITION BY id, team ORDER BY over_no, ball, wicket NULLS LAST)"
    )
    running_scores = block_and_wicket_rows.selectExpr(
        *DELIVERY_KEY,
        "wicket",
        f"sum(runs) {window_sql} AS runs_before",
        f"(lead(runs_up_to) IGNORE NULLS {window_sql})[int(pmod(ball, {_BALLS_PER_BLOCK}))] AS runs",
    )
    entry_sql = render_template_sql(
        wording.FALL_OF_WICKET,
        sum_ball="coalesce(runs_before + runs, runs_before, runs)",
        wicket_no="dense_rank() OVER (PARTITION BY id, team ORDER BY over_no, ball)",
        w_ov=render_template_sql(wording.OVER_AND_BALL),
    )
    fall = struct("over_no", "ball", repeated(expr(entry_sql)).alias("entries"))
    wickets = (
        running_scores.filter(wicket.isNotNull())
        .select("*", "wicket.*")
        .withColumn("fall", fall)
    )
    return wickets.drop("over_no", "ball", "wicket", "runs", "runs_before")


def format_fall_of_wickets() -> Column:
    """Return an aggregate that concatenates ``fall`` entries in delivery order; null if none."""
    sorted_falls = sort_array(collect_list("fall"))
    return when(
        size(sorted_falls) > 0, array_join(flatten(sorted_falls["entries"]), ",")
    )


def fall_of_wickets(balls: DataFrame) -> DataFrame:
    """Return the fall-of-wickets text for every innings with at least one wicket.

    Entries are formatted as '13-1 (A Name,0.5)'. Retirements are included, and duplicate
    deliveries produce duplicate entries.
    """
    return (
        wicket_fall_rows(balls)
        .groupBy(*INNINGS_KEY)
        .agg(format_fall_of_wickets().alias("result"))
    )
