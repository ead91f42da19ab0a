"""Career statistics for players and umpires, identified by name. Duplicate rows count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    struct,
    when,
)

from stumpline.algorithms.sequences import running_totals, trailing_totals
from stumpline.functions import scoring
from stumpline.functions.dates import valid_date_or_null
from stumpline.functions.scoring import ratio, sum_columns
from stumpline.operators.repeats import aggregate_distinct_deliveries
from stumpline.schema import DELIVERY_KEY, INNINGS_KEY

FORM_INNINGS = 5


def career_batting(balls: DataFrame) -> DataFrame:
    """Return career batting statistics for every player who has been on strike.

    ``balls`` excludes wides, and ``fifties`` includes hundreds. ``outs`` includes run outs at the
    non-striker's end, but not retiring not out. ``average`` is runs per out and ``strike_rate`` is
    runs per 100 balls; each is null if its denominator is zero.
    """
    innings = aggregate_distinct_deliveries(
        balls.dropna(subset="batter"),
        [*INNINGS_KEY, "batter"],
        sums={"runs": "batter_runs"},
        counts={
            "balls": scoring.is_faced(),
            "fours": col("batter_runs") == 4,
            "sixes": col("batter_runs") == 6,
        },
    )
    careers = innings.groupBy("batter").agg(
        count("*").alias("innings"),
        *sum_columns("runs", "balls", "fours", "sixes"),
        F.max("runs").alias("high_score"),
        count_if(col("runs") >= 50).alias("fifties"),
    )
    is_not_out = col("wickets_kind").isin(scoring.NOT_OUT_KINDS).eqNullSafe(True)
    outs = (
        balls.filter(scoring.has_player_out() & ~is_not_out)
        .groupBy(col("wickets_player_out").alias("batter"))
        .agg(count_distinct(*DELIVERY_KEY).alias("outs"))
    )
    rates = {
        "average": ratio("runs", "outs"),
        "strike_rate": ratio("runs", "balls", per=100),
    }
    return careers.join(outs, "batter", "left").fillna({"outs": 0}).withColumns(rates)


def career_bowling(balls: DataFrame) -> DataFrame:
    """Return career statistics for every bowler, including maidens and best innings figures.

    ``balls`` counts only legal deliveries, while ``runs`` includes all extras. A maiden is an over
    in which the bowler delivers six legal balls for no runs. The best innings has the most wickets,
    then the fewest runs. ``economy`` is runs per over and ``average`` is runs per wicket.
    """
    overs = aggregate_distinct_deliveries(
        balls.dropna(subset="bowler"),
        [*INNINGS_KEY, "bowler", "over_no"],
        sums={"runs": "total"},
        counts={"balls": scoring.is_legal(), "wickets": scoring.is_bowler_wicket()},
        partition_by=[*INNINGS_KEY, "bowler"],
    )
    is_maiden = (col("balls") >= scoring.BALLS_PER_OVER) & (col("runs") == 0)
    innings = overs.groupBy(*INNINGS_KEY, "bowler").agg(
        *sum_columns("balls", "runs", "wickets"), count_if(is_maiden).alias("maidens")
    )
    best_innings = F.max(struct("wickets", -col("runs"), "runs"))
    careers = innings.groupBy("bowler").agg(
        count("*").alias("innings"),
        *sum_columns("balls", "runs", "wickets", "maidens"),
        best_innings["wickets"].alias("best_wickets"),
        best_innings["runs"].alias("best_runs"),
    )
    return careers.withColumns(
        {
            "economy": scoring.run_rate("runs", "balls"),
            "average": ratio("runs", "wickets"),
        }
    )


def career_fielding(balls: DataFrame) -> DataFrame:
    """Count catches, stumpings and run outs per fielder. A run out credits everyone involved.

    A catch or stumping is credited to the first listed fielder, and 'caught and bowled' to the
    bowler. ``matches`` counts only matches in which the fielder was credited with a dismissal.
    """
    kind = col("wickets_kind")
    fielders = get("wickets", 0)["fielders"]["name"]
    credited_fielders = (
        when(kind == "caught and bowled", array("bowler"))
        .when(kind == "run out", array_distinct(fielders))
        .otherwise(F.slice(fielders, 1, 1))
    )
    fielding_credits = (
        balls.filter(kind.isin("caught", "caught and bowled", "stumped", "run out"))
        .select(*DELIVERY_KEY, kind, explode(credited_fielders).alias("fielder"))
        .dropna(subset="fielder")
    )
    counts = {
        "catches": kind.isin("caught", "caught and bowled"),
        "stumpings": kind == "stumped",
        "run_outs": kind == "run out",
    }
    per_match = aggregate_distinct_deliveries(
        fielding_credits, ["id", "fielder"], counts=counts
    )
    return per_match.groupBy("fielder").agg(
        *sum_columns(*counts), count("*").alias("matches")
    )


def umpire_records(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each on-field umpire's match count and the lbw share of bowler wickets in them."""
    counts = {"wickets": lit(True), "lbws": col("wickets_kind") == "lbw"}
    wicket_counts = aggregate_distinct_deliveries(
        balls.filter(scoring.is_bowler_wicket()), ["id"], counts=counts
    )
    match_umpires = matches.select("id", explode("officials.umpires").alias("umpire"))
    return (
        match_umpires.dropna()
        .distinct()
        .join(wicket_counts, "id", "left")
        .fillna(0)
        .groupBy("umpire")
        .agg(count("*").alias("matches"), *sum_columns(*counts))
        .withColumn("lbw_share", ratio("lbws", "wickets"))
    )


def batter_vs_bowler(balls: DataFrame) -> DataFrame:
    """Return each batter's statistics against every bowler they have faced.

    ``dots`` are balls faced without a run off the bat. ``outs`` counts only dismissals of this
    batter that are credited to the bowler.
    """
    counts = {
        "balls": scoring.is_faced(),
        "dots": scoring.is_faced() & (col("batter_runs") == 0),
        "boundaries": scoring.is_boundary(),
        "outs": scoring.is_bowler_wicket()
        & (col("wickets_player_out") == col("batter")),
    }
    pair_keys = ["batter", "bowler"]
    valid_balls = balls.dropna(subset=pair_keys)
    per_match = aggregate_distinct_deliveries(
        valid_balls, ["id", *pair_keys], {"runs": "batter_runs"}, counts
    )
    pair_totals = per_match.groupBy(*pair_keys).agg(
        count("*").alias("matches"),
        *sum_columns("balls", "dots", "runs", "boundaries", "outs"),
    )
    return pair_totals.withColumn("strike_rate", ratio("runs", "balls", per=100))


def batter_form(balls: DataFrame, form_innings: int = FORM_INNINGS) -> DataFrame:
    """Return each batter's cumulative runs and recent form after every innings with a valid date.

    Innings are ordered by date, id and team. ``form_runs`` and ``form_strike_rate`` cover a rolling
    window of the last ``form_innings`` innings, including the current one.
    """
    dated_totals = aggregate_distinct_deliveries(
        balls.dropna(subset="batter").filter(
            valid_date_or_null("meta_date").isNotNull()
        ),
        [*INNINGS_KEY, "batter", "meta_date"],
        sums={"runs": "batter_runs"},
        counts={"balls": scoring.is_faced()},
        partition_by=["batter", *INNINGS_KEY],
    )
    innings = dated_totals.groupBy("batter", *INNINGS_KEY).agg(
        F.min("meta_date").alias("meta_date"), *sum_columns("runs", "balls")
    )
    careers = running_totals(
        innings,
        "batter",
        ["meta_date", *INNINGS_KEY],
        career_innings=lit(1),
        career_runs="runs",
    )
    form = trailing_totals(
        careers,
        "batter",
        "career_innings",
        form_innings,
        form_runs="runs",
        form_balls="balls",
    )
    strike_rate = ratio("form_runs", "form_balls", per=100)
    return form.withColumn("form_strike_rate", strike_rate).drop("form_balls")
