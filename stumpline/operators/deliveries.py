"""Flatten the nested innings data of a match to one row per delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
)

from stumpline.schema import INNINGS_KEY

# Any later innings is a tie-break and is excluded from the scorecard.
REGULAR_INNINGS = 2


def raw_innings(documents: DataFrame) -> DataFrame:
    """Select the id, match date and nested innings from each document."""
    return documents.select("id", col("meta.created").alias("match_date"), "innings")


def deliveries(nested_innings: DataFrame) -> DataFrame:
    """Flatten :func:`raw_innings` rows into the delivery table, in one scan and without a shuffle.

    ``ball`` is the zero-based index in the over. It counts wides and no-balls, so it can exceed 5.
    """
    innings = inline(F.slice("innings", 1, REGULAR_INNINGS))
    first_wicket = get("delivery.wickets", 0)
    return (
        nested_innings.select("id", col("match_date").alias("meta_date"), innings)
        .select(
            "id", "meta_date", "team", inline("overs").alias("over_no", "deliveries")
        )
        .select("*", posexplode("deliveries").alias("ball", "delivery"))
        .select(
            "id",
            "meta_date",
            "team",
            "over_no",
            col("ball").cast("long"),
            "delivery.batter",
            "delivery.bowler",
            "delivery.non_striker",
            col("delivery.runs.batter").alias("batter_runs"),
            "delivery.runs.extras",
            "delivery.runs.total",
            "delivery.wickets",
            first_wicket["kind"].alias("wickets_kind"),
            first_wicket["player_out"].alias("wickets_player_out"),
            "delivery.extras.legbyes",
            "delivery.extras.noballs",
            "delivery.extras.wides",
        )
    )


def filter_scorecard_deliveries(balls: DataFrame) -> DataFrame:
    """Drop deliveries with a null team or over number, which cannot appear on a scorecard."""
    return balls.dropna(subset=["team", "over_no"])


def all_deliveries(innings: Column) -> Column:
    """Flatten a document's innings into one array of deliveries, empty if there are none."""
    overs = flatten(array_compact(innings["overs"]))
    return coalesce(flatten(array_compact(overs["deliveries"])), array())


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers, treating null elements as 0."""
    return aggregate(
        array_compact(numbers), lit(0).cast("long"), lambda acc, x: acc + x
    )


def super_overs(nested_innings: DataFrame) -> DataFrame:
    """Return the score of each tie-break innings, which the delivery table excludes."""
    indexed_innings = nested_innings.select(
        "id", posexplode("innings").alias("index", "side")
    )
    balls = all_deliveries(array("side"))
    return indexed_innings.filter(col("index") >= REGULAR_INNINGS).select(
        "id",
        (col("index") + 1).alias("innings_no"),
        "side.team",
        size(balls).cast("long").alias("deliveries"),
        array_sum(balls["runs"]["total"]).alias("runs"),
        size(array_compact(balls["wickets"])).cast("long").alias("wickets"),
    )


def deliveries_per_over(balls: DataFrame) -> DataFrame:
    """Count the rows in each over, to help identify long and short overs."""
    return balls.groupBy(*INNINGS_KEY, "over_no").agg(count("*").alias("deliveries"))


def wicket_kinds(balls: DataFrame) -> DataFrame:
    """Return the distinct dismissal kinds, including null."""
    return balls.select("wickets_kind").distinct()
