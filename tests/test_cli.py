"""End-to-end CLI tests, from a staging folder to query results."""

import json

import pyarrow.parquet as pq
import pytest

from stumpline.cli import main
from stumpline.sources.tables import read_table
from tests.support.golden import golden_document
from tests.support.rows import arrow_table, message


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a folder with one staged match, its refreshed tables, and a feed updating one ball."""
    base_dir = tmp_path_factory.mktemp("cli")
    for name in ("staging", "feed"):
        (base_dir / name).mkdir()
    (base_dir / "staging" / "1.json").write_text(json.dumps(golden_document()))
    pq.write_table(
        arrow_table("ball_feed", [message(1, runs=6)]), base_dir / "feed" / "0.parquet"
    )
    main(["refresh", f"{base_dir}/staging", "cli", "--folder", f"{base_dir}/tables"])
    return base_dir


@pytest.mark.parametrize(
    "command, printed",
    [
        ("inspect {home}/staging", "innings|array|false|1"),
        (
            "inspect {home}/staging --drift",
            "innings.overs.deliveries.extras.byes|1|1|1.json",
        ),
        ("validate {home}/staging {new}", "ok|1"),
        ("page {home}/tables 1", "19-4(1.4)"),
        ("menu {home}/tables", "|2021|"),
        ("menu {home}/tables --year 2021", "2021|Governor'sTrophy"),
        ("upsert {home}/tables/raw_matches {home}/staging {new}", "updated|1"),
        ("refresh-totals {home}/tables/deliveries {home}/feed {new}", "Reds|19|21|4|4"),
        ("follow {home}/feed {new} scores", "6-0(0.1)"),
        ("follow-events {home}/feed {home}/tables/staged_info {new}", "Trophy|1|0|0|1"),
    ],
)
def test_commands_print_expected_output(home, tmp_path, capsys, command, printed):
    main([arg.format(home=home, new=tmp_path) for arg in command.split()])
    assert printed in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "command, table, rows",
    [
        ("load", "raw_matches", 1),
        ("load --lossless", "raw_matches_lossless", 1),
        ("scorecards", "scorecards", 2),
        ("watch", "deliveries", 17),
    ],
)
def test_commands_write_expected_row_counts(
    spark, home, tmp_path, command, table, rows
):
    main([*command.split(), f"{home}/staging", str(tmp_path)])
    assert read_table(spark, f"{tmp_path}/{table}").count() == rows


def test_sql_reads_tables_and_views(spark, home, tmp_path):
    statement = "SELECT name, score FROM innings_score JOIN match_event USING (id) WHERE team = :t"
    output = str(tmp_path / "answer")
    main(
        [
            "sql",
            f"{home}/tables",
            statement,
            "--parameter",
            "t",
            "Blues",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).collect() == [("Governor's Trophy", "5-5(20)")]


@pytest.mark.parametrize(
    "teams, printed", [("Reds Blues", "19-4(1.4)"), ("Blues Reds", "No deliveries")]
)
def test_page_looks_up_match_by_year_event_and_teams(home, capsys, teams, printed):
    filter_args = [
        "--year",
        "2021",
        "--event",
        "Governor's Trophy",
        "--teams",
        *teams.split(),
    ]
    main(["page", f"{home}/tables", *filter_args])
    assert printed in capsys.readouterr().out


def test_merge_then_compact(home, tmp_path, capsys):
    main(["merge-feed", f"{home}/tables/deliveries", f"{home}/feed", str(tmp_path)])
    main(["compact", str(tmp_path), "id", "team", "over_no", "ball"])
    assert capsys.readouterr().out.count(str(tmp_path)) == 2


def test_named_query_accepts_parameters(spark, messy_dir, capsys):
    main(["query", messy_dir, "list_events", "--parameter", "year", "2021"])
    stdout = capsys.readouterr().out
    assert "2021|Shield" in stdout and "2022" not in stdout
