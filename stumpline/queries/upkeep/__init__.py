"""Incremental merges and data quality checks for the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from stumpline.operators import audits, people
from stumpline.operators.deliveries import all_deliveries, array_sum
from stumpline.plans.merges import (
    DeliveryStore,
    DocumentStore,
    TotalsStore,
    preview_merge,
)
from stumpline.queries.dataset import (
    balls,
    documents,
    read_file_archive,
    matches,
    messages,
    new_warehouse,
)
from stumpline.schema import DELIVERY_KEY
from stumpline.sources.storage import new_folder


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged files into a copy of the landed documents and summarize the result."""
    document_store = DocumentStore(spark, new_folder(spark, "documents"))
    document_store.start_from(documents(spark, data_dir))
    merge_actions = document_store.merge(read_file_archive(spark, data_dir))

    delivery_runs = all_deliveries(col("innings"))["runs"]["total"]
    match_summaries = document_store.read().select(
        "id",
        "meta.created",
        "info.outcome.winner",
        size(delivery_runs).cast("long").alias("n_deliveries"),
        array_sum(delivery_runs).alias("runs"),
    )
    result_df = match_summaries.join(merge_actions, "id", "left").fillna(
        {"action": "kept"}
    )
    return result_df.select("id", "action", "created", "winner", "n_deliveries", "runs")


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the delivery-level changes that staged corrections would make to the landed matches."""
    landed_documents = documents(spark, data_dir)
    files = read_file_archive(spark, data_dir)
    return preview_merge(landed_documents, files, new_warehouse(spark, "revisions"))


def merge_ball_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scorer messages into a copy of the deliveries table."""
    delivery_store = DeliveryStore(spark, new_folder(spark, "deliveries"))
    delivery_store.start_from(balls(spark, data_dir))
    delivery_store.merge(messages(spark, data_dir))
    output_columns = [
        "batter",
        "bowler",
        "batter_runs",
        "total",
        "wickets_kind",
        "wickets_player_out",
    ]
    return delivery_store.read().select(*DELIVERY_KEY, *output_columns, "msg_id")


def refresh_changed_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all innings totals, refresh those affected by messages and compare old and new values."""
    deliveries_df = balls(spark, data_dir)
    totals_store = TotalsStore(spark, new_folder(spark, "totals"))
    totals_store.start_from(deliveries_df)
    return totals_store.refresh(deliveries_df, messages(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored deliveries that would produce an incorrect scorecard, with reasons."""
    return audits.delivery_audit(balls(spark, data_dir), matches(spark, data_dir))


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headers that cause missing or misplaced menu entries or incorrect scorecards, with reasons."""
    return audits.header_audit(matches(spark, data_dir))


def result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each recorded result with the ball-by-ball totals."""
    return audits.result_audit(balls(spark, data_dir), matches(spark, data_dir))


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches ingested under different ids."""
    return audits.duplicate_matches(documents(spark, data_dir))


def resolve_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the player names in each match's deliveries to registry person ids."""
    return people.resolve_player_ids(balls(spark, data_dir), matches(spark, data_dir))
