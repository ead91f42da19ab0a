"""In-match forecasts. Each model is trained on earlier years and scores the later ones."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    greatest,
    lit,
    log1p,
    nullif,
    sqrt,
    when,
)

from stumpline.functions import scoring
from stumpline.functions.dates import year_of
from stumpline.operators.passages import so_far
from stumpline.operators.repeats import aggregate_distinct_deliveries
from stumpline.schema import INNINGS_KEY
from stumpline.sources.storage import store

FIRST_SCORED_YEAR = 2023
HALFWAY_OVER = scoring.OVERS_PER_INNINGS // 2

# Minimal regularisation to keep coefficients finite on small or uniform training sets.
_REG_PARAM = 1e-3


def _assemble_features(*features: Column) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def _decided_matches(matches: DataFrame) -> DataFrame:
    """Return distinct (id, year, toss, winner) for matches with a valid date, toss and winner."""
    results = matches.select(
        "id", year_of("meta_date").alias("year"), "toss", "outcome.winner"
    )
    return results.dropna(
        subset=["year", "winner", "toss.winner", "toss.decision"]
    ).distinct()


def chase_states(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the state of each chase after every over, with its year and outcome.

    Includes only matches in which two teams batted and no rain rule or other method applied.
    """
    overs = aggregate_distinct_deliveries(
        balls,
        [*INNINGS_KEY, "over_no"],
        sums={"runs": "total"},
        counts={"outs": scoring.has_player_out()},
        partition_by=["id"],
    )
    results = _decided_matches(matches.filter(col("outcome.method").isNull()))
    team = col("team")
    toss_winner = col("toss.winner")
    match_window = Window.partitionBy("id")
    bats_first = scoring.bats_first(team, col("toss"))
    toss_loser = nullif(team, toss_winner)
    has_both_teams = (
        bool_or(team == toss_winner).over(match_window)
        & bool_or(team == col("winner")).over(match_window)
        & (F.min(toss_loser).over(match_window) == F.max(toss_loser).over(match_window))
    )
    target = F.sum(when(bats_first, col("runs"))).over(match_window) + 1
    states = overs.join(results, "id").withColumns(
        {"two_sided": has_both_teams, "target": target}
    )
    return states.filter(col("two_sided") & ~bats_first).select(
        "id",
        "over_no",
        "team",
        (col("target") - so_far("runs")).alias("runs_needed"),
        so_far("outs").alias("wickets"),
        (team == col("winner")).alias("chaser_won"),
        "target",
        "year",
    )


def _chase_features() -> Column:
    """Build features from the required run rate, wickets in hand, target and overs remaining.

    The effect of a run rate shortfall grows roughly with the square root of the overs remaining.
    """
    overs_left = greatest(scoring.OVERS_PER_INNINGS - 1 - col("over_no"), lit(0.25))
    runs_needed = greatest("runs_needed", lit(0))
    wickets_left = greatest(scoring.WICKETS_PER_INNINGS - col("wickets"), lit(0))
    features = [log1p(runs_needed / overs_left), log1p(wickets_left), col("target")]
    sqrt_overs = sqrt(overs_left)
    return _assemble_features(
        sqrt_overs, *features, *(feature * sqrt_overs for feature in features)
    )


def chase_win_probability(
    balls: DataFrame, matches: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the chasing team's win probability after each over using logistic regression.

    Falls back to 0.5 when there is no training data.
    """
    states = store(chase_states(balls, matches), "chases").withColumn(
        "features", _chase_features()
    )
    training = states.filter(col("year") < first_scored_year)
    scored = states.filter(col("year") >= first_scored_year)
    probability = lit(0.5)
    if not training.isEmpty():
        labelled = training.withColumn("label", col("chaser_won").cast("double"))
        model = LogisticRegression(
            family="binomial", regParam=_REG_PARAM, tol=1e-4
        ).fit(labelled)
        scored = model.transform(scored)
        probability = vector_to_array(col("probability"))[1]
    output_cols = ["id", "over_no", "team", "runs_needed", "wickets", "chaser_won"]
    return scored.select(*output_cols, probability.alias("win_probability"))


def halfway_states(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the halfway score, final runs and year of each first innings that passed halfway."""
    is_first_half = col("over_no") < HALFWAY_OVER
    innings = aggregate_distinct_deliveries(
        balls,
        INNINGS_KEY,
        sums={"runs_10": when(is_first_half, col("total")), "final_runs": "total"},
        counts={
            "wickets_10": is_first_half & scoring.has_player_out(),
            "later_balls": ~is_first_half,
        },
    )
    return (
        innings.join(_decided_matches(matches), "id")
        .filter(scoring.bats_first(col("team"), col("toss")) & (col("later_balls") > 0))
        .select(*INNINGS_KEY, "runs_10", "wickets_10", "final_runs", "year")
    )


def first_innings_forecast(
    balls: DataFrame, matches: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the first-innings total using linear regression on runs and wickets at halfway.

    Falls back to twice the halfway score when there is no training data.
    """
    runs = col("runs_10")
    wickets = col("wickets_10")
    features = _assemble_features(runs, wickets, wickets * wickets)
    states = store(halfway_states(balls, matches), "halfway").withColumn(
        "features", features
    )
    training = states.filter(col("year") < first_scored_year)
    scored = states.filter(col("year") >= first_scored_year)
    if training.isEmpty():
        scored = scored.withColumn("predicted_runs", runs * 2.0)
    else:
        regression = LinearRegression(
            labelCol="final_runs", predictionCol="predicted_runs", regParam=_REG_PARAM
        )
        scored = regression.fit(training).transform(scored)
    return scored.drop("year", "features")
