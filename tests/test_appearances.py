"""Test edge-case handling and shuffle volume for the player appearances fact table."""

from stumpline.operators.appearances import player_match_facts
from stumpline.queries import dataset
from tests.support.rows import ball, count_shuffled_rows, sorted_tuples, write_dataset

STAT_COLUMNS = ["runs", "balls_faced", "balls_bowled", "conceded", "wickets", "catches"]


def make_header(match_id="1", **squads):
    return {"id": match_id, "info": {"players": list(squads.items())}}


def build_player_facts(spark, folder, balls, headers):
    data_dir = write_dataset(folder, ball_log=balls, match_headers=headers)
    return player_match_facts(
        dataset.balls(spark, data_dir), dataset.matches(spark, data_dir)
    )


def test_shuffles_player_stats_twice_and_squads_once(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    balls = [ball(0, n, 1) for n in range(6)] * 50
    facts = build_player_facts(
        spark, tmp_path, balls, [make_header(Reds=["r1", "r2"], Blues=["b1"])] * 50
    )
    n_batters, n_bowlers, n_squad_players = 1, 1, 3
    assert count_shuffled_rows(facts) == 2 * (n_batters + n_bowlers) + n_squad_players


def test_handles_nulls_duplicates_and_shared_player_names(spark, tmp_path):
    balls = [ball(0, 0, 4), ball(0, 1, 9, wickets_kind="caught and bowled")] * 2
    balls += [ball(0, 2, None), ball(0, 3, 1, batter=None, bowler="unlisted")]
    balls += [ball(0, 4, 6, team=None), ball(0, 5, 6, id=None)]
    shared_name_header = make_header(Reds=["r1", "r1", None, "b1"], Blues=["b1"])
    headers = [
        shared_name_header,
        shared_name_header,
        make_header(Reds=["r2"]),
        make_header(None, Reds=["r1"]),
        {"id": "2"},
    ]
    facts = build_player_facts(spark, tmp_path, balls, headers)
    assert sorted_tuples(facts, "id", "team", "player", *STAT_COLUMNS) == [
        (None, "Reds", "r1", 0, 0, 0, 0, 0, 0),
        ("1", "Blues", "b1", 0, 0, 3, 13, 1, 1),
        ("1", "Reds", "b1", 0, 0, 0, 0, 0, 0),
        ("1", "Reds", "r1", 13, 3, 0, 0, 0, 0),
        ("1", "Reds", "r2", 0, 0, 0, 0, 0, 0),
    ]
