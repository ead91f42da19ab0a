"""Full refresh of the warehouse tables. Each table is overwritten."""

from pyspark.sql import DataFrame

from stumpline.operators import batting, bowling, deliveries, headers
from stumpline.operators.scorecard import match_scorecard
from stumpline.plans.ingest import accepted_documents, write_accepted
from stumpline.plans.views import MENU_VIEWS, SCORECARD_VIEWS, create_or_replace_views
from stumpline.schema import RAW_SCHEMA
from stumpline.session import run_concurrently
from stumpline.sources.storage import Scratch
from stumpline.sources.tables import Warehouse


def match_tables(matches: DataFrame) -> dict[str, DataFrame]:
    """Normalize the match header fields into six tables."""
    return {
        "match_event": headers.match_event(matches),
        "match_officials": headers.match_officials(matches),
        "match_outcome": headers.match_outcome(matches),
        "match_players": headers.match_players(matches),
        "match_toss": headers.match_toss(matches),
        "match_info": headers.match_info(matches),
    }


def header_tables(documents: DataFrame) -> dict[str, DataFrame]:
    """Build the eight tables derived from the document headers."""
    raw_info = headers.raw_info(documents)
    matches = headers.staged_info(raw_info)
    return {"raw_info": raw_info, "staged_info": matches, **match_tables(matches)}


def play_tables(documents: DataFrame) -> dict[str, DataFrame]:
    """Build the nested innings table and the flattened deliveries table."""
    raw_innings = deliveries.raw_innings(documents)
    return {
        "raw_innings": raw_innings,
        "deliveries": deliveries.deliveries(raw_innings),
    }


def summary_tables(balls: DataFrame) -> dict[str, DataFrame]:
    """Build the batting, bowling and dismissal summary tables from the deliveries."""
    return {
        "batting_score": batting.batting_score(balls),
        "bowling_score": bowling.bowling_score(balls),
        "dismissals": batting.dismissals(balls),
    }


def _reports(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.path("reports"))


def refresh_tables(files: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild all fourteen tables from the staged files and return them by name.

    Unreadable files and duplicate ids go to reports/quarantine in the warehouse directory.
    """
    accepted = write_accepted(
        files, warehouse.draft("raw_matches"), _reports(warehouse)
    )
    documents = warehouse.switch("raw_matches", accepted, RAW_SCHEMA)
    tables = play_tables(documents) | header_tables(documents)
    balls = tables.pop("deliveries")

    def write_deliveries_and_summaries() -> dict[str, DataFrame]:
        deliveries_df = warehouse.write("deliveries", balls)
        return {"deliveries": deliveries_df} | warehouse.write_all(
            summary_tables(deliveries_df)
        )

    jobs = write_deliveries_and_summaries, lambda: warehouse.write_all(tables)
    delivery_tables, other_tables = run_concurrently(warehouse.spark, jobs)
    return {"raw_matches": documents} | other_tables | delivery_tables


def refresh_namespace(files: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild all tables in the warehouse's namespace and recreate its scorecard and menu views."""
    tables = refresh_tables(files, warehouse)
    create_or_replace_views(warehouse, SCORECARD_VIEWS | MENU_VIEWS)
    return tables


def register_namespace(warehouse: Warehouse) -> None:
    """Register a refreshed warehouse's tables, scorecard views and menu views in a new catalog."""
    warehouse.enter_tables()
    create_or_replace_views(warehouse, SCORECARD_VIEWS | MENU_VIEWS)


def store_with_views(
    balls: DataFrame, matches: DataFrame, warehouse: Warehouse
) -> None:
    """Replace the scorecard views and their six source tables in the warehouse's namespace."""
    base_tables = warehouse.write_all(
        {
            "deliveries": balls,
            "match_outcome": headers.match_outcome(matches),
            "match_players": headers.match_players(matches),
        }
    )
    warehouse.write_all(summary_tables(base_tables["deliveries"]))
    create_or_replace_views(warehouse)


def build_scorecards(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the ``scorecards`` table directly from the staged files and return it.

    Unreadable files and duplicate ids go to reports/quarantine in the warehouse directory.
    """
    with (
        accepted_documents(files, _reports(warehouse)) as documents,
        Scratch(warehouse.spark, "deliveries") as scratch,
    ):
        # Each card reads only a few columns, so materialize a flat table for efficient column pruning.
        balls = scratch.store(
            deliveries.filter_scorecard_deliveries(play_tables(documents)["deliveries"])
        )
        matches = headers.staged_info(headers.raw_info(documents))
        return warehouse.write("scorecards", match_scorecard(balls, matches))
