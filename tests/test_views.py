"""Test the scorecard and menu views registered in a catalog namespace."""

import json

import pytest
from pyspark.sql.functions import col

from stumpline.operators import navigation
from stumpline.plans import refresh, views
from stumpline.plans.publish import scorecard_views
from stumpline.queries import dataset
from stumpline.sources.storage import releasing
from stumpline.sources.tables import create_temp_namespace
from tests.support.golden import golden_document
from tests.support.rows import (
    assert_same_rows,
    make_df,
    physical_plan,
    sorted_tuples,
    collect_tuples,
)


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    """Yield a namespace built from the messy dataset and the expected operator output per view."""
    balls_df = dataset.balls(spark, messy_dir)
    matches_df = dataset.matches(spark, messy_dir)
    with releasing():
        warehouse = create_temp_namespace(spark)
        refresh.store_with_views(balls_df, matches_df, warehouse)
        warehouse.write("staged_info", matches_df)
        views.create_or_replace_views(
            warehouse, views.SCORECARD_VIEWS | views.MENU_VIEWS
        )
        menu_dfs = {
            name: getattr(navigation, name)(matches_df) for name in views.MENU_VIEWS
        }
        yield warehouse.namespace, scorecard_views(balls_df, matches_df) | menu_dfs


@pytest.fixture(scope="module")
def league(spark):
    """Yield a refreshed warehouse with two matches of the same pairing and one unplayed match."""
    unplayed_doc = golden_document() | {"innings": []}
    unplayed_doc["info"]["teams"] = ["Blues", "Reds"]
    documents = {
        "10": golden_document(),
        "9": golden_document("Blues"),
        "11": unplayed_doc,
    }
    files = [
        {"file_name": f"{id_}.json", "body": json.dumps(d)}
        for id_, d in documents.items()
    ]
    with releasing():
        warehouse = create_temp_namespace(spark)
        refresh.refresh_namespace(make_df(spark, "match_files", files), warehouse)
        yield warehouse


@pytest.mark.parametrize("name", views.SCORECARD_VIEWS | views.MENU_VIEWS)
def test_view_matches_operator_output_in_new_session(spark, messy, name):
    namespace, expected = messy
    view_df = spark.newSession().table(f"{namespace}.{name}")
    assert view_df.dtypes == expected[name].dtypes
    assert_same_rows(view_df, expected[name])


def test_match_id_filter_is_pushed_down_to_every_scan(spark, messy):
    for name in views.SCORECARD_VIEWS:
        plan = physical_plan(spark.table(f"{messy[0]}.{name}").filter("id = '77'"))
        assert plan.count("EqualTo(id,77)") == plan.count("ReadSchema") > 0


def test_card_view_reflects_rebuilt_summary_in_existing_session(spark, league):
    reader_session = spark.newSession()
    query = (
        f"SELECT runs FROM {league.namespace}.batting_card_ordered WHERE batter = 'r1'"
    )
    assert collect_tuples(reader_session.sql(query)) == [(11,), (11,)]
    league.write(
        "batting_score",
        league.read("batting_score").withColumn("runs", col("runs") + 1),
    )
    assert collect_tuples(reader_session.sql(query)) == [(12,), (12,)]


def test_browse_returns_scorecards_matching_filters(spark, league):
    def browse_rows(*filters):
        scorecards_df = views.browse(spark, league.namespace, *filters)
        return sorted_tuples(
            scorecards_df, "id", "n_matches", "team", "score", "result_by"
        )

    result = "Reds won by 14 runs"
    played_rows = [
        ("10", 2, "Blues", "5-5(20)", result),
        ("10", 2, "Reds", "19-4(1.4)", result),
    ]
    assert browse_rows(2021, "Governor's Trophy", "Reds", "Blues") == played_rows
    assert browse_rows(2021) == [*played_rows, ("11", 1, None, None, result)]
    assert browse_rows(2021, "x' OR 'a' = 'a", "Reds", "Blues") == []
