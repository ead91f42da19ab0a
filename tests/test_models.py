"""Validate models and approximate aggregations against exact results from dense arrays."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from stumpline.models import forecasts
from stumpline.models.styles import batter_style_clusters
from stumpline.operators.estimates import frequent_batters
from stumpline.queries import cross_check_sql, dataset, modelling, statistics
from tests.support.rows import (
    assert_same_rows,
    ball,
    run_duckdb_query,
    make_df,
    make_matches_df,
)

DISTINCT_BALLS_SQL = f"({cross_check_sql('distinct_balls')})"
DISTINCT_HEADERS_SQL = f"({cross_check_sql('distinct_headers')})"

BATTER_STYLES_SQL = f"""
    SELECT
        batter, count(*) AS balls,
        avg((batter_runs = 0)::INT) AS dot_share, avg((batter_runs = 1)::INT) AS single_share,
        avg((batter_runs = 4)::INT) AS four_share, avg((batter_runs = 6)::INT) AS six_share
    FROM {DISTINCT_BALLS_SQL}
    WHERE faced AND batter IS NOT NULL AND batter_runs IS NOT NULL
    GROUP BY ALL
    HAVING balls >= 60
"""

HOLDOUT_CHASES_SQL = f"""
    WITH sides AS (
        SELECT id, team, sum(runs) AS made FROM {DISTINCT_BALLS_SQL} GROUP BY id, team
        QUALIFY count(*) OVER (PARTITION BY id) = 2
    )
    SELECT
        b.id, over_no, b.team, (other.made + 1 - sum(sum(runs)) OVER so_far)::BIGINT AS runs_needed,
        (sum(count(wickets_player_out)) OVER so_far)::BIGINT AS wickets,
        b.team = info.outcome.winner AS chaser_won
    FROM {DISTINCT_BALLS_SQL} b
    JOIN sides other ON other.id = b.id AND other.team <> b.team
    JOIN {DISTINCT_HEADERS_SQL} h ON h.id = b.id
    WHERE year >= 2023 AND info.outcome.method IS NULL AND info.toss.decision IS NOT NULL
        AND info.outcome.winner IN (b.team, other.team)
        AND info.toss.winner = if(info.toss.decision = 'bat', other.team, b.team)
    GROUP BY b.id, over_no, b.team, other.made, chaser_won
    WINDOW so_far AS (PARTITION BY b.id ORDER BY over_no)
"""

HOLDOUT_FIRST_INNINGS_SQL = f"""
    SELECT
        id, team, coalesce(sum(runs) FILTER (over_no < 10), 0)::BIGINT AS runs_10,
        count(wickets_player_out) FILTER (over_no < 10) AS wickets_10,
        sum(runs)::BIGINT AS final_runs
    FROM {DISTINCT_BALLS_SQL}
    JOIN {DISTINCT_HEADERS_SQL} USING (id)
    WHERE year >= 2023 AND info.outcome.winner IS NOT NULL
        AND (team = info.toss.winner) = (info.toss.decision = 'bat')
    GROUP BY ALL
    HAVING max(over_no) >= 10
"""


def table(data_dir, sql):
    return run_duckdb_query(data_dir, sql).to_pandas()


def test_team_ratings_match_exact_solution(spark, data_dir):
    sides = table(data_dir, cross_check_sql("match_sides"))
    matchup_counts = pd.crosstab(sides.team, sides.opponent)
    played = matchup_counts.sum(axis=1)
    won = (sides.winner == sides.team).groupby(sides.team).sum()
    lost = (sides.winner == sides.opponent).groupby(sides.team).sum()
    expected = np.linalg.solve(
        np.diag(2 + played) - matchup_counts, 1 + (won - lost) / 2
    )

    ratings = (
        modelling.team_ratings(spark, data_dir)
        .toPandas()
        .set_index("team")
        .sort_index()
    )
    assert list(ratings.index) == list(played.index)
    np.testing.assert_array_equal(
        ratings[["played", "won", "lost"]].T, [played, won, lost]
    )
    np.testing.assert_allclose(ratings.rating, expected, rtol=0.005)


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    edges = table(
        data_dir,
        f"""
        WITH duels AS (FROM {DISTINCT_BALLS_SQL} WHERE batter <> bowler)
        SELECT batter AS voter, bowler AS choice FROM duels WHERE credited
        UNION ALL
        SELECT bowler, batter FROM duels WHERE batter_runs = 6
        """,
    )
    players = sorted({*edges.voter, *edges.choice})
    weights = pd.crosstab(edges.choice, edges.voter).reindex(
        index=players, columns=players
    )
    weights = weights.fillna(0).to_numpy()
    weights[:, weights.sum(axis=0) == 0] = 1
    system = np.eye(len(players)) - 0.85 * weights / weights.sum(axis=0)
    expected = dict(zip(players, np.linalg.solve(system, np.full(len(players), 0.15))))

    scores = dict(modelling.player_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(expected, rel=0.005)


def test_player_impact_matches_ridge_solution(spark, data_dir):
    faced = table(
        data_dir,
        f"SELECT batter, bowler, batter_runs FROM {DISTINCT_BALLS_SQL} WHERE faced",
    )
    faced = faced.dropna()
    mean_runs = faced.batter_runs.mean()
    players = pd.concat(
        {
            role: faced.groupby(role).batter_runs.agg(["size", "sum"])
            for role in faced.columns[:2]
        }
    )
    matchup_counts = pd.crosstab(faced.batter, faced.bowler).to_numpy()
    system = np.diag(players["size"] + 100.0)
    system[: len(matchup_counts), len(matchup_counts) :] = matchup_counts
    system[len(matchup_counts) :, : len(matchup_counts)] = matchup_counts.T
    expected = mean_runs + np.linalg.solve(
        system, players["sum"] - mean_runs * players["size"]
    )

    fitted = modelling.player_impact(spark, data_dir).toPandas()
    fitted = fitted.set_index(["role", "player"]).sort_index()
    assert list(fitted.balls.items()) == list(players["size"].items())
    np.testing.assert_allclose(fitted.adjusted_runs, expected, rtol=0.005)


def test_similar_batters_match_exact_nearest_neighbours(spark, data_dir):
    features = (
        table(data_dir, BATTER_STYLES_SQL).set_index("batter").drop(columns="balls")
    )
    actual = modelling.similar_batters(spark, data_dir).toPandas().sort_values("place")

    assert set(actual.batter) == set(features.index)
    for batter, neighbours in actual.groupby("batter"):
        distances = ((features.drop(batter) - features.loc[batter]) ** 2).sum(
            axis=1
        ) ** 0.5
        assert (
            list(neighbours.place) == [1, 2, 3, 4, 5] and neighbours.neighbour.is_unique
        )
        np.testing.assert_allclose(neighbours.distance, distances[neighbours.neighbour])
        np.testing.assert_allclose(neighbours.distance, distances.nsmallest(5))


def test_style_clusters_converge_with_low_inertia(spark, data_dir):
    clustered_df = modelling.batter_style_clusters(spark, data_dir)
    assert_same_rows(
        clustered_df.drop("cluster"), run_duckdb_query(data_dir, BATTER_STYLES_SQL)
    )

    batters = clustered_df.toPandas()
    features = batters.filter(like="_share")
    centroids = features.groupby(batters.cluster).mean()
    sq_distances = centroids.T.apply(
        lambda centroid: ((features - centroid) ** 2).sum(axis=1)
    )
    sq_errors = ((features - centroids.loc[batters.cluster].to_numpy()) ** 2).sum(
        axis=1
    )
    assert set(batters.cluster) <= set(range(5))
    assert (sq_distances.idxmin(axis=1) == batters.cluster).mean() >= 0.9
    assert sq_errors.sum() <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()


def test_chase_features_match_reference_sql(spark, data_dir):
    scored_df = modelling.chase_win_probability(spark, data_dir)
    assert_same_rows(
        scored_df.drop("win_probability"),
        run_duckdb_query(data_dir, HOLDOUT_CHASES_SQL),
    )
    assert scored_df.toPandas().win_probability.between(0, 1).all()


def test_first_innings_features_match_reference_sql(spark, data_dir):
    scored_df = modelling.first_innings_forecast(spark, data_dir)
    assert_same_rows(
        scored_df.drop("predicted_runs"),
        run_duckdb_query(data_dir, HOLDOUT_FIRST_INNINGS_SQL),
    )
    assert np.isfinite(scored_df.toPandas().predicted_runs).all()


def test_win_probability_has_low_brier_score_on_holdout(spark, large_sample_dir):
    scored = modelling.chase_win_probability(spark, large_sample_dir).toPandas()
    assert ((scored.win_probability - scored.chaser_won) ** 2).mean() <= 0.17


def test_forecast_beats_doubling_baseline_on_holdout(spark, large_sample_dir):
    scored = modelling.first_innings_forecast(spark, large_sample_dir).toPandas()
    error = np.linalg.norm(scored.predicted_runs - scored.final_runs)
    assert error <= 0.95 * np.linalg.norm(2 * scored.runs_10 - scored.final_runs)


@pytest.mark.parametrize(
    "model", [forecasts.chase_win_probability, forecasts.first_innings_forecast]
)
def test_holdout_matches_do_not_leak_into_training(spark, sample_dir, model):
    balls_df = dataset.balls(spark, sample_dir)
    matches_df = dataset.matches(spark, sample_dir)
    without_last_year = model(
        balls_df, matches_df.where(col("meta_date") < "2024")
    ).toPandas()
    *join_keys, prediction_col = without_last_year.columns
    joined = without_last_year.merge(
        model(balls_df, matches_df).toPandas(), on=join_keys
    )
    assert 0 < len(joined) == len(without_last_year)
    np.testing.assert_allclose(
        joined[f"{prediction_col}_x"], joined[f"{prediction_col}_y"], atol=1e-6
    )


def test_forecasts_fall_back_without_training_matches(spark, messy_dir):
    inputs = dataset.balls(spark, messy_dir), dataset.matches(spark, messy_dir)
    chase_predictions = forecasts.chase_win_probability(
        *inputs, first_scored_year=1900
    ).toPandas()
    run_predictions = forecasts.first_innings_forecast(
        *inputs, first_scored_year=1900
    ).toPandas()
    assert set(chase_predictions.win_probability) == {0.5}
    assert set(run_predictions.predicted_runs - 2 * run_predictions.runs_10) == {0}


@pytest.mark.parametrize("winner", ["Reds", "Blues"])
def test_models_handle_single_training_match_with_constant_runs(spark, winner):
    info = {
        "toss": {"winner": "Reds", "decision": "bat"},
        "outcome": {"winner": winner},
    }
    dates = ["2022-05-01", "2023-05-01"]
    matches_df = make_matches_df(
        spark, [{"id": day, "match_date": day, "info": info} for day in dates]
    )
    ball_keys = product(dates, ["Reds", "Blues"], range(12), range(6))
    rows = [ball(over, n, 1, id=day, team=team) for day, team, over, n in ball_keys]
    balls_df = make_df(spark, "ball_log", rows)

    probabilities = (
        forecasts.chase_win_probability(balls_df, matches_df).toPandas().win_probability
    )
    assert len(probabilities) == 12 and probabilities.between(0, 1).all()
    assert (
        forecasts.first_innings_forecast(balls_df, matches_df).first().predicted_runs
        == 72
    )
    assert batter_style_clusters(balls_df).first().cluster == 0


def test_active_player_estimates_are_within_five_percent(spark, data_dir):
    balls = table(
        data_dir, "SELECT meta_date, batter, bowler, non_striker FROM ball_log"
    )
    dates = pd.to_datetime(balls.meta_date, format="%Y-%m-%d", errors="coerce")
    balls["year"] = dates.dt.year.where(
        dates.dt.strftime("%Y-%m-%d") == balls.meta_date, 0
    )
    scopes = {("year", year): rows for year, rows in balls.groupby("year")} | {
        ("all", 0): balls
    }

    estimates = statistics.approx_active_players(spark, data_dir).fillna(0).collect()
    assert sorted(row[:2] for row in estimates) == sorted(scopes)
    for scope, year, players, pairings in estimates:
        rows = scopes[scope, year]
        exact_players = rows[["batter", "bowler", "non_striker"]].melt().value.nunique()
        exact_pairs = len(rows[["batter", "bowler"]].dropna().drop_duplicates())
        assert (players, pairings) == pytest.approx(
            (exact_players, exact_pairs), rel=0.05, abs=2
        )


def test_par_score_rank_error_is_within_one_percent(spark, data_dir):
    scores = (
        table(data_dir, cross_check_sql("over_progression"))
        .groupby("over_no")
        .runs_so_far
    )
    par_scores = statistics.approx_par_scores(spark, data_dir).collect()

    assert {row.over_no: row.innings for row in par_scores} == scores.size().to_dict()
    for row in par_scores:
        runs = scores.get_group(row.over_no)
        for quantile, par in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert par in set(runs)
            assert (runs < par).mean() <= quantile + 0.01 and (
                runs <= par
            ).mean() >= quantile - 0.01


def test_frequent_batters_are_within_error_bounds(spark, data_dir):
    counts = table(data_dir, "SELECT batter FROM ball_log").batter.value_counts()
    actual = dict(statistics.approx_frequent_batters(spark, data_dir).collect())

    assert set(counts.index[counts >= 0.002 * counts.sum()]) <= set(actual)
    assert set(actual) <= set(counts.index[counts >= 0.001 * counts.sum()])
    assert actual == pytest.approx(
        counts[list(actual)].to_dict(), abs=max(1, 0.0005 * counts.sum())
    )


def test_frequent_batters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    batter_expr = "CASE WHEN id % 3 = 0 THEN 'star' WHEN id % 30 = 1 THEN 'regular' ELSE string(id) END"
    balls_df = spark.range(0, 90_000, numPartitions=5).select(
        expr(batter_expr).alias("batter")
    )
    actual = dict(frequent_batters(balls_df, share=0.02).collect())
    assert actual == pytest.approx(
        {"star": 30_000, "regular": 3_000}, abs=0.005 * 90_000
    )
