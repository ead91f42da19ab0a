"""Test the scorecard against manually calculated expected results."""

from decimal import Decimal
from itertools import groupby

import pytest

from stumpline.operators import (
    batting,
    bowling,
    deliveries,
    headers,
    innings,
    navigation,
)
from stumpline.operators.scorecard import match_scorecard
from stumpline.queries import dataset
from stumpline.rendering import render_scorecard
from tests.support.golden import golden_document
from tests.support.rows import (
    ball,
    make_df,
    make_matches_df,
    sorted_tuples,
    collect_tuples,
)


@pytest.fixture(scope="module")
def golden(spark):
    documents = [
        golden_document() | {"id": match_id} for match_id in ("9001", "09001", "10000")
    ]
    documents_df = make_df(spark, "match_docs", documents)
    balls_df = deliveries.deliveries(deliveries.raw_innings(documents_df))
    return balls_df, headers.staged_info(headers.raw_info(documents_df))


@pytest.fixture(scope="module")
def page(golden):
    return match_scorecard(*golden, match_id="9001").orderBy("innings_no").collect()


def test_scorecard_has_two_regular_innings_in_toss_order(page):
    assert [row[:3] for row in page] == [("9001", "Reds", 1), ("9001", "Blues", 2)]
    assert {row.result_by for row in page} == {"Reds won by 14 runs"}
    assert {row.toss_text for row in page} == {"Toss: Blues,elected field first"}


def test_innings_labels(page):
    assert [(row.score, row.extras, row.did_not_bat) for row in page] == [
        ("19-4(1.4)", "3 ( 1 LB,1 NB,1 WD)", "r5,r6"),
        ("5-5(20)", "1 ( 0 LB,0 NB,1 WD)", "b2"),
    ]
    assert [row.fall_of_wickets for row in page] == [
        "13-1 (r1,0.5),18-2 (r2,1.1),18-3 (r3,1.2),19-4 (r5,1.3)",
        "1-1 (b1,19.0),5-2 (b3,19.2),5-3 (b4,19.3),5-4 (b5,19.4),5-5 (b4,19.5)",
    ]


def test_batting_cards(page):
    assert [tuple(entry) for row in page for entry in row.batting] == [
        (1, "r1", "c b2 b b5", "11", 4, 1, 1, 275),
        (2, "r2", "hit wicket b b4", "2", 3, 0, 0, Decimal("66.67")),
        (3, "r3", "run out (b1,b3)", "0", 1, 0, 0, 0),
        (4, "r4", "Not Out", "1", 2, 0, 0, 50),
        (1, "b1", "st r1 b r6", "0", 0, 0, 0, 0),
        (2, "b3", "Not Out", "4", 2, 1, 0, 200),
        (3, "b4", "b r6", "0", 2, 0, 0, 0),
        (3, "b4", "retired hurt", "0", 2, 0, 0, 0),
        (4, "b5", "lbw r6", "0", 1, 0, 0, 0),
    ]


def test_bowling_cards(page):
    assert [tuple(entry) for row in page for entry in row.bowling] == [
        (1, "b5", 1, "15", "1", "0", 1),
        (2, "b4", 1, "4", "0", "1", 0),
        (1, "r6", 1, "5", "1", "0", 4),
    ]


def test_renders_scorecard_as_text(page):
    assert render_scorecard(page).splitlines()[:7] == [
        "Reds won by 14 runs",
        "Toss: Blues,elected field first",
        "",
        "Reds 19-4(1.4)",
        "Batter                   R   B  4s  6s  SR",
        "r1      c b2 b b5        11  4  1   1   275.00",
        "r2      hit wicket b b4  2   3  0   0   66.67",
    ]
    assert render_scorecard([]) == "No deliveries are stored for this match."


def test_formats_match_result_text(spark):
    outcomes_by_text = {
        "Reds Won by 1 wickets": {"winner": "Reds", "by": {"wickets": 1}},
        "Reds won by 5 runs": {"winner": "Reds", "by": {"wickets": 1, "runs": 5}},
        "match tie and Reds Eliminated from tournament": {
            "result": "tie",
            "eliminator": "Reds",
        },
        "match tie and in bowl out Reds won": {"result": "tie", "bowl_out": "Reds"},
        "no result": {"result": "no result"},
        None: {"winner": "Reds", "by": {"runs": 5, "innings": 1}},
    }
    rows = [
        {"id": "1", "info": {"outcome": outcome}}
        for outcome in outcomes_by_text.values()
    ]
    results = headers.match_result(make_matches_df(spark, rows)).collect()
    assert [row.result_by for row in results] == list(outcomes_by_text)


def test_strike_rate_rounds_half_up_exactly(spark):
    balls_df = make_df(
        spark, "ball_log", [ball(n // 6, n % 6, int(n < 23)) for n in range(160)]
    )
    assert collect_tuples(batting.batting_score(balls_df), "sr") == [
        (Decimal("14.38"),)
    ]


@pytest.mark.parametrize(
    "last, label",
    [((14, 5), "14.6"), ((14, 6), "14.7"), ((19, 4), "19.5"), ((19, 7), "20")],
)
def test_over_status_rounds_up_only_for_full_innings(spark, last, label):
    balls_df = make_df(spark, "ball_log", [ball(*last), ball(3, 9)])
    assert collect_tuples(innings.overs_status(balls_df), "over_status") == [(label,)]


def test_extreme_over_and_ball_numbers_preserve_order(spark):
    limit = 2**63 - 2
    positions = [(-limit, 0), (0, -3), (0, limit), (1, 0), (limit, 0), (limit, limit)]
    balls_df = make_df(
        spark,
        "ball_log",
        [ball(*pos, batter=f"r{n}") for n, pos in enumerate(positions, 1)],
    )
    order = sorted_tuples(batting.batting_order(balls_df), "batter", "batter_order")
    assert order == [(f"r{n}", n) for n in range(1, 7)]
    assert collect_tuples(innings.overs_status(balls_df), "over_status") == [
        (f"{limit}.{limit + 1}",)
    ]


@pytest.mark.parametrize("innings_key", [("1", "Reds"), (None, None)])
def test_fall_of_wickets_handles_nulls_duplicates_and_long_overs(spark, innings_key):
    events = [
        (0, 0, None, "a"),
        (0, 1, 2, None),
        (0, 7, 1, "b"),
        (0, 7, 1, "b"),
        (0, 8, 3, "c"),
    ]
    events += [(1, None, 5, "d"), (1, 0, 4, None), (2, 0, None, "e"), (2, 1, 6, None)]
    events += [(2, 0, 1, "f"), (2, 0, 1, None)]
    key = dict(zip(("id", "team"), innings_key))
    rows = [
        ball(*ball_args, wickets_player_out=player_out, **key)
        for *ball_args, player_out in events
    ]
    balls_df = make_df(spark, "ball_log", rows)
    expected = "4-2 (b,0.7),4-2 (b,0.7),7-3 (c,0.8),13-5 (e,2.0),13-5 (f,2.0)"
    scorecard_df = match_scorecard(balls_df, make_matches_df(spark, []))
    assert collect_tuples(scorecard_df, "id", "team", "fall_of_wickets") == [
        (*innings_key, expected)
    ]
    assert collect_tuples(innings.fall_of_wickets(balls_df)) == [
        (*innings_key, expected)
    ]


def test_navigation_filters_by_year_event_and_teams(golden):
    _, matches_df = golden
    event_name = "Governor's Trophy"
    assert collect_tuples(navigation.list_events(matches_df, 2021)) == [
        (2021, event_name)
    ]
    assert navigation.list_events(matches_df, 2020).isEmpty()
    assert navigation.list_matches(matches_df, 2021, event_name).count() == 3
    selected_df = navigation.select_match(matches_df, 2021, event_name, "Reds", "Blues")
    assert collect_tuples(selected_df, "id", "n_matches") == [("09001", 3)]
    assert navigation.select_match(matches_df, team1="Blues", team2="Reds").isEmpty()


def test_lookup_compares_ids_as_strings(golden):
    totals_df = innings.innings_totals(golden[0])
    assert sorted_tuples(navigation.match_lookup(totals_df, 9001), "id", "team") == [
        ("9001", "Blues"),
        ("9001", "Reds"),
    ]
    assert navigation.match_lookup(totals_df, team="Reds").count() == 3
    assert navigation.match_lookup(totals_df, "x' OR 1=1").isEmpty()


@pytest.mark.parametrize(
    "display, order",
    [
        (batting.batting_display, ["batter_order", "status"]),
        (bowling.bowling_display, ["bowler_order", "bowler"]),
    ],
)
def test_display_rows_are_grouped_by_innings_and_sorted(
    spark, messy_dir, display, order
):
    rows = collect_tuples(
        display(dataset.balls(spark, messy_dir)), "id", "team", *order
    )
    cards = [list(card) for _, card in groupby(rows, key=lambda row: row[:2])]
    assert len(cards) == len({row[:2] for row in rows})
    for card in cards:
        assert card == sorted(
            card, key=lambda row: [(value is None, value) for value in row]
        )


def test_years_and_bowler_first_overs_are_sorted(spark, messy_dir):
    years_df = navigation.list_years(dataset.matches(spark, messy_dir))
    assert [row.year for row in years_df.collect()] == [2024, 2023, 2022, 2021, None]
    teams = collect_tuples(
        bowling.bowler_first_over(dataset.balls(spark, messy_dir)), "team"
    )
    assert teams == sorted(teams)
