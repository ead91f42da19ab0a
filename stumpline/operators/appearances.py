"""The appearances fact table: per-match statistics for each squad member."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    get,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from stumpline.functions import scoring
from stumpline.operators.repeats import aggregate_distinct_deliveries
from stumpline.schema import DELIVERY_KEY, INNINGS_KEY

_PLAYER_KEYS = ["id", "player"]

# Maps each fact table measure to the field of the `deed` struct that it sums.
_BATTING_STATS = {"runs": "runs", "balls_faced": "balls"}
_FIELDING_STATS = {
    "balls_bowled": "balls",
    "conceded": "runs",
    "wickets": "wickets",
    "catches": "catches",
}


def _player_innings_stats(balls: DataFrame) -> DataFrame:
    """Aggregate batting or fielding statistics per ``player`` and innings into a ``deed`` struct.

    The result is partitioned by id and player.
    """
    batting = balls.select(
        *DELIVERY_KEY,
        col("batter").alias("player"),
        col("batter_runs").alias("scored"),
        scoring.is_faced().alias("counted"),
    )
    bowling = balls.select(
        *DELIVERY_KEY,
        col("bowler").alias("player"),
        col("total").alias("scored"),
        scoring.is_legal().alias("counted"),
        scoring.is_bowler_wicket().alias("credited"),
    )
    kind = col("wickets_kind")
    first_fielder = get(get("wickets", 0)["fielders"]["name"], 0)
    catcher = (
        when(kind == "caught", first_fielder).otherwise(col("bowler")).alias("player")
    )
    catches = balls.filter(kind.isin("caught", "caught and bowled")).select(
        *DELIVERY_KEY, catcher
    )
    fielding = bowling.unionByName(catches.withColumn("held", lit(True)), True)
    player_events = batting.withColumn("at_bat", lit(True)).unionByName(
        fielding.withColumn("at_bat", lit(False)), True
    )
    # Aggregate all roles together so the task collecting a player's stats holds only one aggregate.
    totals = aggregate_distinct_deliveries(
        player_events.dropna(subset=_PLAYER_KEYS),
        [*INNINGS_KEY, "player", "at_bat"],
        sums={"runs": "scored"},
        counts={
            "balls": col("counted"),
            "wickets": col("credited"),
            "catches": col("held"),
        },
        partition_by=_PLAYER_KEYS,
    )
    innings_stats = struct("team", "at_bat", "runs", "balls", "wickets", "catches")
    return totals.select(*_PLAYER_KEYS, innings_stats.alias("deed"))


def player_match_facts(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per match, team and player on the team sheet, whether or not they took part.

    Batting is summed over the team's own innings, and bowling and catches over all others. ``won``
    is null if there is no winner; ``awarded`` flags a player of the match. Duplicates count once.
    """

    def build_sum_expr(stat: str) -> str:
        if stat in _BATTING_STATS:
            addend = (
                f"if(deed.at_bat AND deed.team = team, deed.{_BATTING_STATS[stat]}, 0)"
            )
        else:
            addend = f"if(NOT deed.at_bat AND deed.team != team, deed.{_FIELDING_STATS[stat]}, 0)"
        return f"aggregate(deeds, 0L, (so_far, deed) -> so_far + {addend}) AS {stat}"

    squad_entry = struct(
        "team",
        try_element_at(col("registry")["people"], "player").alias("person_id"),
        (col("outcome.winner") == col("team")).alias("won"),
        array_contains("player_of_match", col("player"))
        .eqNullSafe(True)
        .alias("awarded"),
    )
    squads = (
        matches.select("*", explode("players").alias("team", "names"))
        .withColumn("player", explode(array_compact("names")))
        .select(*_PLAYER_KEYS, squad_entry.alias("place"))
        .groupBy(*_PLAYER_KEYS)
        .agg(collect_set("place").alias("places"))
    )
    # Both inputs are partitioned by these keys and the union preserves that, avoiding a shuffle.
    players = (
        squads.unionByName(_player_innings_stats(balls), True)
        .groupBy(*_PLAYER_KEYS)
        .agg(
            first("places", ignorenulls=True).alias("places"),
            collect_list("deed").alias("deeds"),
        )
    )
    return players.select(*_PLAYER_KEYS, "deeds", inline("places")).selectExpr(
        *INNINGS_KEY,
        "player",
        "person_id",
        *map(build_sum_expr, _BATTING_STATS | _FIELDING_STATS),
        "won",
        "awarded",
    )
