"""The scorers' change feed: each message upserts a full delivery or deletes it (``voided``).

For each delivery, the message with the highest msg_id takes precedence, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    unix_micros,
    when,
)

from stumpline.algorithms.joins import join_grouped
from stumpline.functions import scoring
from stumpline.operators.repeats import aggregate_distinct_deliveries
from stumpline.schema import DELIVERY_KEY, INNINGS_KEY

LATE_AFTER_SECONDS = 600


def is_late() -> Column:
    """Check whether a message's delay exceeds ``LATE_AFTER_SECONDS``; null if it is unknown."""
    delay_micros = unix_micros("received_at") - unix_micros("bowled_at")
    return delay_micros > LATE_AFTER_SECONDS * 1_000_000


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per delivery. Spark prunes older ones before the shuffle."""
    latest_first_window = Window.partitionBy(*DELIVERY_KEY).orderBy(desc("msg_id"))
    ranked = messages.withColumn("recency", row_number().over(latest_first_window))
    return ranked.filter(col("recency") == 1).drop("recency")


def apply_feed_messages(balls: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply the feed's upserts and deletes to the delivery table, leaving other rows unchanged."""
    upserts = get_latest_messages(messages).filter(~col("voided"))
    unchanged_rows = join_grouped(
        balls, messages.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_anti"
    )
    return unchanged_rows.unionByName(upserts.select(*balls.columns))


def deduplicated_innings_totals(balls: DataFrame) -> DataFrame:
    """Return runs and wickets per innings, counting each delivery once."""
    return aggregate_distinct_deliveries(
        balls,
        INNINGS_KEY,
        sums={"runs": "total"},
        counts={"wickets": scoring.has_wicket()},
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Return the change history of each delivery with multiple messages, versioned by msg_id.

    ``versions`` must already be deduplicated. Each message gets a one-based ``version``, its
    ``next_msg_id``, and the ``runs_change`` from the previous version.
    """
    version_window = Window.partitionBy(*DELIVERY_KEY).orderBy("msg_id")
    effective_runs = coalesce(when(~col("voided"), col("total")), lit(0))
    history = versions.select(
        *DELIVERY_KEY,
        "msg_id",
        row_number().over(version_window).cast("long").alias("version"),
        "voided",
        "total",
        lead("msg_id").over(version_window).alias("next_msg_id"),
        (effective_runs - lag(effective_runs, default=0).over(version_window)).alias(
            "runs_change"
        ),
    )
    return history.filter((col("version") > 1) | col("next_msg_id").isNotNull())


def merge_sessions(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge non-overlapping intervals at most ``gap_seconds`` apart into sessions.

    ``intervals`` has the columns id, started_at, ended_at and messages.
    """
    time_window = Window.partitionBy("id").orderBy("started_at")
    gap_micros = unix_micros("started_at") - lag(unix_micros("ended_at")).over(
        time_window
    )
    return (
        intervals.withColumn(
            "session", count_if(gap_micros > gap_seconds * 1_000_000).over(time_window)
        )
        .groupBy("id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )
