"""Ratings adjusted for opponent strength. Each solves one sparse linear system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, explode, lit, split, stack

from stumpline.algorithms.joins import join_grouped
from stumpline.algorithms.linear import solve_linear_system
from stumpline.functions import scoring
from stumpline.operators.competitions import team_appearances, playing_record
from stumpline.operators.repeats import aggregate_distinct_deliveries
from stumpline.sources.storage import Scratch, store

DAMPING = 0.85
SHRINKAGE_BALLS = 100

_MATCHUP_KEYS = ["batter", "bowler"]


def team_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's Colley rating. Ratings average 0.5.

    rating = (1 + (won - lost) / 2 + the opponent's rating summed over all matches) / (2 + played)
    """
    head_to_head = store(
        team_appearances(matches).groupBy("team", "opponent").agg(*playing_record()),
        "rivalries",
    )
    teams = head_to_head.groupBy("team").agg(
        *scoring.sum_columns("played", "won", "lost")
    )
    divisor = col("played") + 2
    nodes = teams.select(
        col("team").alias("node"),
        ((1 + (col("won") - col("lost")) / 2) / divisor).alias("constant"),
        lit(0.5).alias("start"),
        (divisor / 2).alias("gain"),
    )
    match_counts = head_to_head.select(
        "team", "opponent", col("played").alias("meetings")
    )
    weight = col("meetings") / divisor
    edges = join_grouped(match_counts, teams, "team").select("opponent", "team", weight)
    ratings = solve_linear_system(nodes, edges.toDF("source", "target", "weight"))
    return teams.join(ratings.toDF("team", "rating"), "team")


def _build_vote_edges(balls: DataFrame) -> DataFrame:
    """Build directed edges counting the ``votes`` from player ``source`` to player ``target``."""
    conditions = {
        "wickets": scoring.is_bowler_wicket(),
        "sixes": col("batter_runs") == 6,
    }
    vote_balls = balls.filter("batter != bowler").filter(
        conditions["wickets"] | conditions["sixes"]
    )
    edge_pair = stack(
        lit(2), "batter", "bowler", "wickets", "bowler", "batter", "sixes"
    )
    return (
        aggregate_distinct_deliveries(vote_balls, _MATCHUP_KEYS, counts=conditions)
        .select(edge_pair.alias("source", "target", "votes"))
        .filter(col("votes") > 0)
    )


def player_pagerank(balls: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank on the batter-bowler matchup graph, scaled so that scores average 1.

    A wicket is a vote from the batter to the bowler; a six is a vote from the bowler to the batter.
    """
    weight = (damping * col("votes") / col("votes_cast")).alias("weight")
    terms = {
        "constant": lit(1 - damping),
        "start": lit(1.0),
        "gain": lit(1 / (1 - damping)),
    }
    with Scratch(balls.sparkSession, "votes") as scratch:
        votes = scratch.store(_build_vote_edges(balls))
        vote_totals = votes.groupBy("source").agg(F.sum("votes").alias("votes_cast"))
        edges = join_grouped(votes, vote_totals, "source").select(
            "source", "target", weight
        )
        players = votes.select(
            explode(array("source", "target")).alias("node")
        ).distinct()
        scores = solve_linear_system(players.withColumns(terms), edges)

    # Dangling nodes distribute their score uniformly, which only rescales the solution.
    mean = scores.agg(avg("value")).first()[0] or 1.0
    return scores.select(
        col("node").alias("player"), (col("value") / mean).alias("score")
    )


def _build_matchup_edges(matchups: DataFrame) -> DataFrame:
    """Build an edge in each direction per matchup. Node ids have the form '<role>:<name>'."""
    batter, bowler = (concat(lit(f"{role}:"), role) for role in _MATCHUP_KEYS)
    edge_pair = stack(lit(2), batter, bowler, bowler, batter).alias("source", "node")
    return matchups.select(edge_pair, "runs", "shared_balls")


def player_impact(balls: DataFrame, shrinkage: float = SHRINKAGE_BALLS) -> DataFrame:
    """Estimate each batter's and bowler's runs per ball against an average opponent.

    Fits a ridge regression of each ball's runs on a batter effect and a bowler effect. The
    penalty is equivalent to ``shrinkage`` balls at the overall mean. The normal equations are

    adjusted = mean + (runs - the opponent's adjusted summed over all balls) / (balls + shrinkage)
    """
    balls_faced = balls.filter(scoring.is_faced()).dropna(
        subset=[*_MATCHUP_KEYS, "batter_runs"]
    )
    matchups = aggregate_distinct_deliveries(
        balls_faced, _MATCHUP_KEYS, {"runs": "batter_runs"}, {"shared_balls": lit(True)}
    )
    totals = [F.sum("runs").alias("runs"), F.sum("shared_balls").alias("balls")]
    divisor = col("balls") + shrinkage
    with Scratch(balls.sparkSession, "duels") as scratch:
        matchup_edges = _build_matchup_edges(scratch.store(matchups))
        players = store(matchup_edges.groupBy("node").agg(*totals), "players")
        mean = players.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0
        nodes = players.select(
            "node",
            (mean + col("runs") / divisor).alias("constant"),
            lit(mean).alias("start"),
            (divisor / shrinkage).alias("gain"),
        )
        weight = -col("shared_balls") / divisor
        edges = matchup_edges.join(players, "node").select("source", "node", weight)
        solution = solve_linear_system(nodes, edges.toDF("source", "target", "weight"))

    role_and_name = split("node", ":", 2)
    return players.join(solution, "node").select(
        role_and_name[0].alias("role"),
        role_and_name[1].alias("player"),
        "balls",
        col("value").alias("adjusted_runs"),
    )
