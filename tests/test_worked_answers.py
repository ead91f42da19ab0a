"""Test statistics and audits on a small synthetic season against manually calculated results."""

import pytest

from stumpline.queries import all_queries
from stumpline.schema import DELIVERY_SCHEMA
from tests.support.rows import ball, write_dataset


def out(kind, player, *fielders):
    wicket = {
        "kind": kind,
        "player_out": player,
        "fielders": [{"name": name} for name in fielders],
    }
    return {"wickets": [wicket], "wickets_kind": kind, "wickets_player_out": player}


def make_header(match_id, date, teams, winner, toss, players, people, **info):
    info |= {"teams": teams, "players": players, "registry": {"people": people}}
    info |= {"toss": dict(zip(("winner", "decision"), toss)), "gender": "female"}
    defaults = {
        "event": {"name": "Cup"},
        "venue": "Oval",
        "outcome": {"winner": winner},
    }
    return {"id": match_id, "match_date": date, "info": defaults | info}


BLUES = {"team": "Blues", "batter": "b1", "non_striker": "b2", "bowler": "r1"}
SECOND_MATCH = {"id": "2", "meta_date": "2024-06-02"}

BALLS = [
    # Match 1. Reds score 11 for 2 off four legal balls, and their first ball is duplicated.
    ball(0, 0, 4),
    ball(0, 0, 4),
    ball(0, 1, 0, total=1, extras=1, wides=1),
    ball(0, 2, 0, **out("caught", "r1", "b2")),
    ball(0, 3, 0, batter="r3", **out("bowled", "r3")),
    ball(6, 0, 6, batter="r2", non_striker=None, bowler="b2"),
    # Blues score 2 for 1. One ball has null runs, and the ball before it is missing.
    ball(0, 0, 2, **BLUES),
    ball(0, 2, None, **BLUES, **out("run out", "b2", "r2", "r2", None)),
    # Match 2. Blues face a maiden over. Reds total 3, but batter runs and extras sum to only 2.
    *(ball(0, n, 0, **BLUES, **SECOND_MATCH) for n in range(6)),
    ball(15, 0, 2, total=3, **SECOND_MATCH, **out("retired hurt", "r1")),
    # Match 9 has no header, a null batter and an invalid date.
    ball(0, 0, 1, id="9", meta_date="2024-02-30", batter=None),
]

FIRST_HEADER = make_header(
    "1",
    "2024-06-01",
    ["Reds", "Blues"],
    "Reds",
    ("Reds", "bat"),
    {"Reds": ["r1", "r2"], "Blues": ["b1", "b2"]},
    {"r1": "P1", "r2": "P2", "b1": None},
    outcome={"winner": "Reds", "by": {"runs": 8}},
    player_of_match=["r2"],
    officials={"umpires": ["u1", "u1", None]},
)
HEADERS = [
    FIRST_HEADER,
    FIRST_HEADER,
    make_header(
        "2",
        "2024-06-02",
        ["Reds", "Blues"],
        "Reds",
        ("Reds", "field"),
        {"Reds": ["r1", "r3", "r3"], "Blues": ["b1", None]},
        {"R1": "P1", "r2": "P3"},
        dates=["2023-12-31"],
    ),
    make_header(
        "3",
        "2024-06-02",
        ["Blues", "Reds"],
        None,
        ("Greens", "bat"),
        {"Reds": ["r1", "b2"]},
        {},
    ),
    make_header(
        "4", "soon", ["Reds"], "Greens", (), {"Reds": ["g1"]}, {"g1": "P4"}, event=None
    ),
]

EXPECTED_ROWS = {
    "career_batting": [
        ("r1", 2, 6, 3, 1, 0, 4, 0, 1, 6.0, 200.0),
        ("r2", 1, 6, 1, 0, 1, 6, 0, 0, None, 600.0),
        ("r3", 1, 0, 1, 0, 0, 0, 0, 1, 0.0, 0.0),
        ("b1", 2, 2, 8, 0, 0, 2, 0, 0, None, 25.0),
    ],
    "career_bowling": [
        ("b1", 3, 5, 9, 2, 0, 2, 5, 10.8, 4.5),
        ("b2", 1, 1, 6, 0, 0, 0, 6, 36.0, None),
        ("r1", 2, 8, 2, 0, 1, 0, 0, 1.5, None),
    ],
    "career_fielding": [("b2", 1, 0, 0, 1), ("r2", 0, 0, 1, 1)],
    "batter_vs_bowler": [
        ("r1", "b1", 2, 3, 1, 6, 1, 1, 200.0),
        ("r3", "b1", 1, 1, 1, 0, 0, 1, 0.0),
        ("r2", "b2", 1, 1, 0, 6, 1, 0, 600.0),
        ("b1", "r1", 2, 8, 6, 2, 0, 0, 25.0),
    ],
    "batter_form": [
        ("r1", "1", "Reds", "2024-06-01", 4, 2, 1, 4, 4, 200.0),
        ("r1", "2", "Reds", "2024-06-02", 2, 1, 2, 6, 6, 200.0),
        ("r2", "1", "Reds", "2024-06-01", 6, 1, 1, 6, 6, 600.0),
        ("r3", "1", "Reds", "2024-06-01", 0, 1, 1, 0, 0, 0.0),
        ("b1", "1", "Blues", "2024-06-01", 2, 2, 1, 2, 2, 100.0),
        ("b1", "2", "Blues", "2024-06-02", 0, 6, 2, 2, 2, 25.0),
    ],
    "partnerships": [
        ("1", "Reds", 1, "r1", "r2", 5, 2, True),
        ("1", "Reds", 2, "r2", "r3", 0, 1, True),
        ("1", "Reds", 3, "r2", "r2", 6, 1, False),
        ("1", "Blues", 1, "b1", "b2", 2, 2, True),
        ("2", "Blues", 1, "b1", "b2", 0, 6, False),
        ("2", "Reds", 1, "r1", "r2", 3, 1, True),
        ("9", "Reds", 1, "r2", "r2", 1, 1, False),
    ],
    "wicket_streaks": [("1", "Reds", 0, 2, "b1", 2, False)],
    "over_progression": [
        ("1", "Reds", 0, 5, 2, 5, 2, 10.0, 3),
        ("1", "Reds", 6, 6, 0, 11, 2, 16.5, None),
        ("1", "Blues", 0, 2, 1, 2, 1, 6.0, -3),
        ("2", "Blues", 0, 0, 0, 0, 0, 0.0, None),
        ("2", "Reds", 15, 3, 1, 3, 1, 18.0, None),
        ("9", "Reds", 0, 1, 0, 1, 0, 6.0, None),
    ],
    "event_leaders": [
        (2024, "Cup", "runs", "r1", 6, 1),
        (2024, "Cup", "runs", "r2", 6, 1),
        (2024, "Cup", "runs", "b1", 2, 3),
        (2024, "Cup", "wickets", "b1", 2, 1),
    ],
    # Reds scored 14 off 5 legal balls, and Blues 2 off 8.
    "event_standings": [
        (2024, "Cup", "Reds", 3, 2, 0, 5, 1, 15.3),
        (2024, "Cup", "Blues", 3, 0, 2, 1, 2, -15.3),
    ],
    "head_to_head": [("Blues", "Reds", 3, 0, 2, 1, "3", "2024-06-02")],
    "venue_profile": [("Oval", 2, 2, 1, 2, 5.5, 5.5)],
    "scoring_rollup": [
        (3, "female", 2024, "powerplay", 11, 7, 3, 1, 3.818182),
        (3, "female", 2024, "middle", 1, 6, 0, 1, 36.0),
        (3, "female", 2024, "death", 1, 3, 1, 0, 18.0),
        (3, None, None, "powerplay", 1, 1, 0, 0, 6.0),
        (2, "female", 2024, None, 13, 16, 4, 2, 7.384615),
        (2, None, None, None, 1, 1, 0, 0, 6.0),
        (1, "female", None, None, 13, 16, 4, 2, 7.384615),
        (1, None, None, None, 1, 1, 0, 0, 6.0),
        (0, None, None, None, 14, 17, 4, 2, 7.285714),
    ],
    "win_streaks": [("Reds", 3, 2, "1", "2", 0), ("Blues", 3, 0, None, None, 0)],
    "player_directory": [
        ("P1", "R1", ["R1", "r1"], 2, "2024-06-01", "2024-06-02"),
        ("P2", "r2", ["r2"], 1, "2024-06-01", "2024-06-01"),
        ("P3", "r2", ["r2"], 1, "2024-06-02", "2024-06-02"),
        ("P4", "g1", ["g1"], 1, None, None),
    ],
    "player_identity_groups": [
        ("P1", "P1", 1, 2),
        ("P2", "P2", 2, 1),
        ("P3", "P2", 2, 1),
        ("P4", "P4", 1, 1),
    ],
    "teammate_distance": [
        ("r1", 3, 0),
        ("r2", 1, 1),
        ("r3", 1, 1),
        ("b2", 2, 1),
        ("b1", 2, 2),
        ("g1", 1, None),
    ],
    "umpire_records": [("u1", 1, 2, 0, 0.0)],
    "player_match_facts": [
        ("1", "Reds", "r1", "P1", 4, 2, 2, 2, 0, 0, True, False),
        ("1", "Reds", "r2", "P2", 6, 1, 0, 0, 0, 0, True, True),
        ("1", "Blues", "b1", None, 2, 2, 3, 5, 2, 0, False, False),
        ("1", "Blues", "b2", None, 0, 0, 1, 6, 0, 1, False, False),
        ("2", "Reds", "r1", None, 2, 1, 6, 0, 0, 0, True, False),
        ("2", "Reds", "r3", None, 0, 0, 0, 0, 0, 0, True, False),
        ("2", "Blues", "b1", None, 0, 6, 1, 3, 0, 0, False, False),
        ("3", "Reds", "r1", None, 0, 0, 0, 0, 0, 0, None, False),
        ("3", "Reds", "b2", None, 0, 0, 0, 0, 0, 0, None, False),
        ("4", "Reds", "g1", "P4", 0, 0, 0, 0, 0, 0, False, False),
    ],
    "delivery_audit": [
        ("1", "Reds", 0, 0, "repeated"),
        ("1", "Reds", 0, 3, "not_in_squad"),
        ("1", "Reds", 6, 0, "missing_name"),
        ("1", "Blues", 0, 2, "missing_runs"),
        ("1", "Blues", 0, 2, "gap"),
        ("2", "Reds", 15, 0, "bad_total"),
        ("9", "Reds", 0, 0, "missing_name"),
        ("9", "Reds", 0, 0, "no_header"),
    ],
    "header_audit": [
        ("1", "repeated"),
        *(
            ("2", rule)
            for rule in ("misfiled", "hidden", "bad_squad", "no_result_text")
        ),
        *(("3", rule) for rule in ("bad_toss", "bad_squad", "no_result_text")),
        *(
            ("4", rule)
            for rule in ("bad_date", "no_event", "bad_teams", "bad_toss", "bad_winner")
        ),
        ("4", "no_result_text"),
    ],
    "result_audit": [
        ("1", "Reds", 11, 2, 8, "wrong_margin"),
        ("2", "Reds", 3, 0, None, "ok"),
    ],
    "resolve_player_ids": [
        ("1", "r1", "P1", "exact"),
        ("1", "r2", "P2", "exact"),
        ("2", "r1", "P1", "folded"),
        ("2", "r2", "P3", "exact"),
        *(("1", name, None, "unresolved") for name in ("r3", "b1", "b2")),
        *(("2", name, None, "unresolved") for name in ("b1", "b2")),
        *(("9", name, None, "unresolved") for name in ("r2", "b1")),
    ],
    "schema_drift": [
        ("notes", 2, 2, "6.json"),
        ("innings.overs.deliveries.extras.byes", 2, 1, "5.json"),
    ],
    "super_overs": [("5", 3, "Reds", 2, 6, 1), ("5", 4, None, 0, 0, 0)] * 2,
    "revision_changes": [
        ("5", "Reds", 0, 1, "changed", ["total", "wickets"], None, 2),
        ("5", None, 0, 0, "removed", DELIVERY_SCHEMA.names[5:], 6, None),
    ],
}

SIX = {"runs": {"total": 6}}
TWO_BALL_INNINGS = {
    "team": "Reds",
    "overs": [{"over": 0, "deliveries": [SIX, {"wickets": []}]}],
}
INNINGS_WITHOUT_TEAM = {"overs": [{"over": 0, "deliveries": [SIX]}]}
LANDED_DOCUMENT = {
    "id": "5",
    "innings": [TWO_BALL_INNINGS, INNINGS_WITHOUT_TEAM, TWO_BALL_INNINGS, {}],
}
FILES = {
    "5.json": """{"innings": [{"team": "Reds", "overs": [{"over": 0, "deliveries": [
        {"runs": {"total": 6}, "extras": {"byes": null}},
        {"runs": {"total": 2}, "extras": {"byes": 2}}
    ]}]}]}""",
    "6.json": '[{"notes": {"deeper": 1}, "info": {"players": {"Reds": []}}}, {"notes": null}]',
    "7.json": '{"cut": ',
}


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("season"),
        ball_log=BALLS,
        match_headers=HEADERS,
        match_docs=[LANDED_DOCUMENT, LANDED_DOCUMENT],
        match_files=[{"file_name": name, "body": body} for name, body in FILES.items()],
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, season, name):
    rows = all_queries()[name](spark, season).collect()
    actual = [
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(EXPECTED_ROWS[name], key=repr)
