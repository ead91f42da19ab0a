"""Load cricket match files, keep their tables current, and query them."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from stumpline.operators import inspection
from stumpline.operators.deliveries import filter_scorecard_deliveries
from stumpline.operators.navigation import filter_by_values
from stumpline.operators.scorecard import match_scorecard
from stumpline.plans import ingest, merges, publish, refresh, views
from stumpline.queries import all_queries
from stumpline.rendering import render_scorecard
from stumpline.session import build_session, local_session, create_isolated_session
from stumpline.sources.documents import parse_variant_documents
from stumpline.sources.keyed_table import KeyedTable
from stumpline.sources.staging import read_staging
from stumpline.sources.storage import releasing
from stumpline.sources.tables import Warehouse, create_temp_namespace, read_table
from stumpline.streaming import live
from stumpline.streaming.ingest import ingest_files
from stumpline.streaming.runtime import read_feed

_LIVE_TABLES = {
    "log": live.keep_message_log,
    "scores": live.keep_live_scores,
    "batting": live.keep_live_batting,
    "bowling": live.keep_live_bowling,
    "sessions": live.keep_play_sessions,
    "history": live.keep_delivery_history,
}


def _run_inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the top-level columns of the staged files, or their undeclared fields."""
    documents = parse_variant_documents(read_staging(spark, args.staging, args.prefix))
    return (
        inspection.schema_drift(documents)
        if args.drift
        else inspection.infer_schema(documents)
    )


def _run_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the staged files and quarantine the invalid ones."""
    validation_results = ingest.validate(
        read_staging(spark, args.staging), Warehouse(spark, args.folder)
    )
    return validation_results.groupBy("verdict").count()


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load the staged files into the raw table."""
    load = ingest.load_lossless if args.lossless else ingest.load_raw
    load(read_staging(spark, args.staging), Warehouse(spark, args.folder))


def _run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all fourteen tables from the staged files, along with their views and menus."""
    warehouse = Warehouse.in_namespace(spark, args.namespace, args.folder)
    tables = refresh.refresh_namespace(read_staging(spark, args.staging), warehouse)
    return publish.summarize_relations(tables, "table_name")


def _run_scorecards(spark: SparkSession, args: Namespace) -> None:
    """Build the scorecard table from the staged files."""
    refresh.build_scorecards(
        read_staging(spark, args.staging), Warehouse(spark, args.folder)
    )


def _open_warehouse(spark: SparkSession, warehouse_dir: str) -> SparkSession:
    """Return a session with a refreshed warehouse's tables, views and menus in its namespace."""
    warehouse = create_temp_namespace(spark, warehouse_dir)
    refresh.register_namespace(warehouse)
    session = create_isolated_session(spark, {})
    session.catalog.setCurrentDatabase(warehouse.namespace)
    return session


def _run_menu(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a refreshed warehouse's years, the events of a year, or the fixtures of an event."""
    session = _open_warehouse(spark, args.folder)
    if args.event is not None:
        return filter_by_values(
            session.table("list_matches"), year=args.year, event_name=args.event
        )
    return filter_by_values(
        session.table("list_events" if args.year else "list_years"), year=args.year
    )


def _run_page(spark: SparkSession, args: Namespace) -> None:
    """Print the scorecard of one match in a refreshed warehouse."""
    if args.id is not None:
        warehouse = Warehouse(spark, args.folder)
        deliveries = filter_scorecard_deliveries(warehouse.read("deliveries"))
        scorecard = match_scorecard(
            deliveries, warehouse.read("staged_info"), args.id, unplayed=True
        )
    elif None in (args.year, args.event, args.teams):
        raise SystemExit("Name a match id, or else --year, --event and --teams")
    else:
        session = _open_warehouse(spark, args.folder)
        namespace = session.catalog.currentDatabase()
        scorecard = views.browse(session, namespace, args.year, args.event, *args.teams)
    print(render_scorecard(scorecard.orderBy("innings_no", "team").collect()))


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against the tables, views and menus of a refreshed warehouse."""
    return publish.run_sql(
        _open_warehouse(spark, args.folder), args.statement, **dict(args.parameter)
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List warehouse subdirectories that are no longer referenced by any table."""
    for path in Warehouse(spark, args.folder).superseded():
        print(path)


def _run_upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the staged files into a store, initializing it from the given documents if needed."""
    store = merges.DocumentStore(spark, args.store)
    if not store.exists():
        store.start_from(read_table(spark, args.documents))
    return store.merge(read_staging(spark, args.staging)).groupBy("action").count()


def _run_merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge feed messages into a store, initializing it from the given deliveries if needed."""
    store = merges.DeliveryStore(spark, args.store)
    if not store.exists():
        store.start_from(
            filter_scorecard_deliveries(read_table(spark, args.deliveries))
        )
    store.merge(spark.read.parquet(args.feed))


def _run_refresh_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the stored totals for innings affected by feed messages."""
    deliveries = filter_scorecard_deliveries(read_table(spark, args.deliveries))
    store = merges.TotalsStore(spark, args.store)
    if not store.exists():
        store.start_from(deliveries)
    return store.refresh(deliveries, spark.read.parquet(args.feed))


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's change sets into a snapshot and list the superseded subdirectories."""
    for path in KeyedTable(spark, args.store, args.key).compact():
        print(path)


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Load each file as it is staged."""
    ingest_files(args.staging, Warehouse(spark, args.folder), args.every)


def _run_follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream a directory of incoming feed files into one live table."""
    return _LIVE_TABLES[args.table](
        read_feed(spark, args.feed), args.folder, args.every
    )


def _run_follow_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain hourly feed traffic aggregates per event, using the staged_info table."""
    matches = read_table(spark, args.matches)
    feed = read_feed(spark, args.feed)
    return live.keep_event_activity(feed, matches, args.folder, args.every)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a dataset directory."""
    return all_queries()[args.name](spark, args.data_dir, **dict(args.parameter))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stumpline", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="tune Spark for this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        if get_type_hints(handler)["return"] is DataFrame:
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=20, help="rows to print otherwise"
            )
        return subparser

    inspect = add_command("inspect", _run_inspect, "staging")
    inspect.add_argument(
        "--prefix", default="", help="only files whose name starts with this"
    )
    inspect.add_argument(
        "--drift", action="store_true", help="list the undeclared fields"
    )
    add_command("validate", _run_validate, "staging", "folder")
    add_command("load", _run_load, "staging", "folder").add_argument(
        "--lossless", action="store_true", help="keep undeclared fields too"
    )
    add_command("refresh", _run_refresh, "staging", "namespace").add_argument(
        "--folder", help="where the tables go; by default the namespace's location"
    )
    add_command("scorecards", _run_scorecards, "staging", "folder")
    menu = add_command("menu", _run_menu, "folder")
    page = add_command("page", _run_page, "folder")
    page.add_argument(
        "id", nargs="?", help="the match; or choose --year, --event and --teams"
    )
    page.add_argument("--teams", nargs=2, metavar=("TEAM1", "TEAM2"))
    for command_parser in (menu, page):
        command_parser.add_argument("--year", type=int)
        command_parser.add_argument("--event")
    add_command("superseded", _superseded, "folder")
    add_command("upsert", _run_upsert, "documents", "staging", "store")
    add_command("merge-feed", _run_merge_feed, "deliveries", "feed", "store")
    add_command("refresh-totals", _run_refresh_totals, "deliveries", "feed", "store")
    add_command("compact", _run_compact, "store").add_argument("key", nargs="+")

    follow = add_command("follow", _run_follow, "feed", "folder")
    follow.add_argument("table", choices=_LIVE_TABLES)
    events = add_command(
        "follow-events", _run_follow_events, "feed", "matches", "folder"
    )
    for stream_parser in (
        follow,
        events,
        add_command("watch", _run_watch, "staging", "folder"),
    ):
        stream_parser.add_argument(
            "--every", help="keep running at this interval, such as '10 seconds'"
        )

    query = add_command("query", _run_query, "data_dir")
    query.add_argument("name", choices=all_queries(), metavar="name")
    for query_parser in (query, add_command("sql", _run_sql, "folder", "statement")):
        query_parser.add_argument(
            "--parameter",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    with releasing():
        result = args.run(local_session() if args.local else build_session(), args)
        if result is None:
            return
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
