"""Streaming jobs. Each processes all available input and returns the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.operators.innings import innings_summary
from stumpline.queries.dataset import (
    matches,
    read_message_stream,
    new_warehouse,
    staging_folder,
)
from stumpline.schema import DELIVERY_KEY, INNINGS_KEY
from stumpline.sources.storage import new_folder
from stumpline.streaming import ingest, live


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each staged file exactly once and return the totals per innings."""
    warehouse = new_warehouse(spark, "arrivals")
    with staging_folder(spark, data_dir) as staging_dir:
        ingest.ingest_files(staging_dir, warehouse)
    totals = innings_summary(warehouse.read("deliveries"))
    return totals.select(*INNINGS_KEY, "deliveries", "runs", "wickets")


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated log of feed messages, flagging late arrivals."""
    message_log = live.keep_message_log(
        read_message_stream(spark, data_dir), new_folder(spark, "message-log")
    )
    return message_log.select("msg_id", *DELIVERY_KEY, "voided", "total", "late")


def stream_live_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the headline score of each live innings."""
    feed = read_message_stream(spark, data_dir)
    return live.keep_live_scores(feed, new_folder(spark, "live-scores"))


def stream_live_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain batting figures for each batter in a live innings."""
    feed = read_message_stream(spark, data_dir)
    return live.keep_live_batting(feed, new_folder(spark, "live-batting"))


def stream_live_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain bowling figures for each bowler in a live innings."""
    feed = read_message_stream(spark, data_dir)
    return live.keep_live_bowling(feed, new_folder(spark, "live-bowling"))


def stream_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly feed traffic per event."""
    feed = read_message_stream(spark, data_dir)
    output_dir = new_folder(spark, "event-activity")
    return live.keep_event_activity(feed, matches(spark, data_dir), output_dir)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each live match into periods of uninterrupted play."""
    feed = read_message_stream(spark, data_dir)
    return live.keep_play_sessions(feed, new_folder(spark, "play-sessions"))


def stream_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the version history of each corrected delivery."""
    feed = read_message_stream(spark, data_dir)
    history = live.keep_delivery_history(feed, new_folder(spark, "delivery-history"))
    return history.select("msg_id", *history.drop("msg_id").columns)
