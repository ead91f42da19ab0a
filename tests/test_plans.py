"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest
from pyspark.sql.functions import explode, lit, sequence

from stumpline.operators import innings
from stumpline.operators.audits import duplicate_matches
from stumpline.operators.navigation import match_lookup
from stumpline.operators.scorecard import match_scorecard
from stumpline.plans.publish import scorecard_views
from stumpline.queries import dataset, scorecards, statistics, upkeep
from stumpline.sources.documents import explode_documents, parse_files
from tests.support.rows import (
    ball,
    make_df,
    physical_plan,
    count_shuffled_rows,
    write_dataset,
)

REPORTS = [
    scorecards.match_scorecard,
    scorecards.register_views,
    statistics.career_batting,
    statistics.career_bowling,
    statistics.career_fielding,
    statistics.batter_vs_bowler,
    statistics.partnerships,
    statistics.wicket_streaks,
    statistics.over_progression,
    statistics.event_leaders,
    statistics.event_standings,
    statistics.venue_profile,
    statistics.scoring_rollup,
    upkeep.delivery_audit,
    upkeep.result_audit,
]


@pytest.fixture
def tables(spark, sample_dir):
    return dataset.balls(spark, sample_dir), dataset.matches(spark, sample_dir)


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, sample_dir, settings, report
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|EvalPython", physical_plan(report(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "report, scans, shuffles",
    [
        (scorecards.match_scorecard, 3, 7),
        (scorecards.batting_card, 2, 4),
        (scorecards.batting_card_ordered, 2, 4),
        (scorecards.batting_display, 2, 4),
        (scorecards.fall_of_wickets, 1, 2),
    ],
)
def test_scorecards_have_expected_scan_and_shuffle_counts(
    spark, sample_dir, report, scans, shuffles
):
    plan = report(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("FileScan.*ball_log", plan)) == scans
    assert plan.count("- Exchange") == shuffles
    assert "rangepartitioning" not in plan
    # Each deliveries scan must be partially aggregated before it is shuffled.
    above_scans = re.split("FileScan.*ball_log", plan)[:-1]
    assert all(
        "partial_" in fragment.rpartition("- Exchange")[2] for fragment in above_scans
    )


def test_scorecard_shuffles_each_wicket_only_twice(spark, tmp_path):
    rows = [ball(over, n, 1) for over in range(2) for n in range(5)]
    rows += [ball(over, 5, wickets_player_out="r1") for over in range(2)]
    dataset_dir = write_dataset(
        tmp_path, ball_log=rows * 50, match_headers=[{"id": "1"}] * 50
    )
    batters = 1
    bowlers = 1
    overs = 2
    wickets = 2
    cards = 1
    headers = 1
    scorecard_df = scorecards.match_scorecard(spark, dataset_dir)
    assert (
        count_shuffled_rows(scorecard_df)
        == 2 * (batters + bowlers + overs + wickets) + cards + headers
    )


def test_match_id_filter_is_pushed_down_to_every_scan(tables):
    lookups = [match_lookup(view, "77") for view in scorecard_views(*tables).values()]
    for df in [*lookups, match_scorecard(*tables, match_id="77")]:
        plan = physical_plan(df)
        assert plan.count("EqualTo(id,77)") == plan.count("ReadSchema") > 0


def test_unused_nested_fields_are_pruned(spark, sample_dir):
    plan = physical_plan(statistics.scoring_rollup(spark, sample_dir))
    schemas = re.findall("ReadSchema: .*", plan)
    assert not re.search("registry|players|fielders|non_striker", "".join(schemas))


def test_file_is_parsed_once_when_filtered_and_exploded(spark, sample_dir):
    parsed_df = parse_files(dataset.read_file_archive(spark, sample_dir)).filter(
        "n_documents = 1"
    )
    assert physical_plan(explode_documents(parsed_df)).count("from_json(") == 1


@pytest.fixture
def low_skew_threshold(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def test_duplicate_matches_splits_skewed_partitions(spark, low_skew_threshold):
    match_df = make_df(
        spark, "match_docs", [{"innings": [{"overs": [{"deliveries": [{}]}]}]}]
    )
    ids = explode(sequence(lit(1), lit(20_000)).cast("array<string>"))
    duplicates_df = duplicate_matches(match_df.withColumn("id", ids).repartition(8))
    assert {row[1:] for row in duplicates_df.collect()} == {("1", 20_000)}
    assert "skew=true" in physical_plan(duplicates_df)


def test_running_score_splits_skewed_partitions(spark, low_skew_threshold):
    rows = [ball(0, 0, 1)] * 60_000 + [ball(over, 1, 1) for over in range(20)]
    scores_df = innings.running_score(make_df(spark, "ball_log", rows).repartition(8))
    assert max(row.sum_ball for row in scores_df.collect()) == 60_020
    assert "skew=true" in physical_plan(scores_df)
