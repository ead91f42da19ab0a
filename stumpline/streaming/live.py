"""Streaming jobs that maintain live tables from the scorers' feed.

``messages`` is a streaming DataFrame, e.g. from :func:`runtime.read_feed`. All processing runs in
the JVM, and every state row has a fixed size: a delivery's latest message, a message id, or a
counter. When a result depends on many such facts, they are also persisted to a fact table, and each
micro-batch recomputes only the affected innings, matches or deliveries.

If ``every`` is not set, a job processes all available data and returns its table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from stumpline.operators.batting import batting_figures
from stumpline.operators.bowling import bowling_score
from stumpline.operators.feed import is_late, merge_sessions, version_history
from stumpline.operators.innings import innings_summary
from stumpline.schema import DELIVERY_KEY, INNINGS_KEY
from stumpline.sources.keyed_table import KeyedTable
from stumpline.sources.storage import cached
from stumpline.streaming.runtime import run, stateful_writer

SESSION_GAP_SECONDS = 600

_MICROS_PER_HOUR = 3_600_000_000

Summary = Callable[[DataFrame], DataFrame]


def _run_foreach_batch(
    updates: DataFrame, write_batch: Callable, folder: str, every: str | None
) -> DataFrame:
    """Run ``write_batch`` on each micro-batch and return an empty DataFrame of the same schema."""
    run(
        stateful_writer(updates).outputMode("update").foreachBatch(write_batch),
        folder,
        every,
    )
    return updates.sparkSession.createDataFrame([], updates.schema)


def _upsert_stream(
    updates: DataFrame, key: Sequence[str], folder: str, every: str | None
) -> DataFrame:
    """Upsert each micro-batch of updates into the output table by ``key``."""
    table = KeyedTable(updates.sparkSession, f"{folder}/table", key)
    empty_df = _run_foreach_batch(
        updates,
        lambda batch_df, batch_id: table.replace(batch_df, version=batch_id),
        folder,
        every,
    )
    return table.read() if table.exists() else empty_df


def _maintain_summary(
    updates: DataFrame,
    key: Sequence[str],
    group: Sequence[str],
    summarize: Summary,
    folder: str,
    every: str | None,
    only_grows: bool = False,
) -> DataFrame:
    """Upsert updates into a fact table by ``key`` and recompute each affected ``group``'s summary.

    Set ``only_grows`` if keys never repeat and a group's summary is never deleted. Each micro-batch
    can then skip searching for its own facts and clearing stale summaries.
    """
    facts = KeyedTable(updates.sparkSession, f"{folder}/facts", key)
    table = KeyedTable(updates.sparkSession, f"{folder}/table", group)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_groups = facts.replace(batch_df, version=batch_id).select(*group)
        if only_grows:
            table.replace(
                summarize(facts.look_up(affected_groups, added=batch_id)),
                version=batch_id,
            )
        else:
            affected_groups = affected_groups.distinct()
            table.replace(
                summarize(facts.look_up(affected_groups)),
                cleared=affected_groups,
                version=batch_id,
            )

    empty_df = _run_foreach_batch(updates, write_batch, folder, every)
    return table.read() if table.exists() else summarize(empty_df)


def _maintain_innings_summary(
    messages: DataFrame,
    columns: Sequence[str],
    summarize: Summary,
    folder: str,
    every: str | None,
) -> DataFrame:
    """Maintain a per-innings summary of the given columns, excluding voided deliveries."""
    latest_values = (
        max_by(name, "msg_id").alias(name) for name in ("voided", *columns)
    )
    updates = messages.groupBy(*DELIVERY_KEY).agg(*latest_values)

    def summarize_non_voided(deliveries: DataFrame) -> DataFrame:
        return summarize(deliveries.filter(~col("voided")))

    return _maintain_summary(
        updates, DELIVERY_KEY, INNINGS_KEY, summarize_non_voided, folder, every
    )


def keep_message_log(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Deduplicate messages by msg_id, add a ``late`` flag and append them to a log."""
    log_path = f"{folder}/table"
    deduped_df = messages.dropDuplicates(["msg_id"]).withColumn("late", is_late())
    run(
        stateful_writer(deduped_df).format("parquet").option("path", log_path),
        folder,
        every,
    )
    return messages.sparkSession.read.schema(deduped_df.schema).parquet(log_path)


def keep_live_scores(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain the live score of every innings with at least one non-voided delivery."""

    def summarize(deliveries: DataFrame) -> DataFrame:
        scores = innings_summary(deliveries.fillna({"total": 0}))
        return scores.select(
            *INNINGS_KEY, "deliveries", "runs", "wickets", "over_status", "score"
        )

    return _maintain_innings_summary(
        messages, ["total", "wickets"], summarize, folder, every
    )


def keep_live_batting(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain batting figures, dropping a batter if corrections remove all their deliveries."""

    def summarize(deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy(*INNINGS_KEY, "batter").agg(*batting_figures())

    return _maintain_innings_summary(
        messages, ["batter", "batter_runs", "wides"], summarize, folder, every
    )


def keep_live_bowling(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain bowling figures, using the same rules as the scorecard."""

    def summarize(deliveries: DataFrame) -> DataFrame:
        return bowling_score(deliveries.withColumn("meta_date", lit(""))).drop(
            "meta_date"
        )

    columns = ["bowler", "total", "wides", "noballs", "wickets_kind"]
    return _maintain_innings_summary(messages, columns, summarize, folder, every)


def keep_event_activity(
    messages: DataFrame, matches: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain counts of messages, voids, late messages and matches per event and UTC hour of play.

    ``matches`` is read once at startup and cached for the join with each micro-batch. Messages for
    unknown matches are counted under a null event; those with a null ``bowled_at`` are dropped.
    """
    micros = unix_micros("bowled_at")
    hour = timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))
    # Streaming aggregations do not support distinct counts. Instead, each message also emits a
    # marker row with a null msg_id, and deduplication leaves one marker per hour and match.
    messages_with_markers = (
        messages.dropna(subset="bowled_at")
        .select(
            hour.alias("window_start"),
            "id",
            "msg_id",
            "voided",
            is_late().alias("late"),
        )
        .withColumn("msg_id", explode(array("msg_id", lit(None))))
        .dropDuplicates(["window_start", "id", "msg_id"])
    )
    is_message = col("msg_id").isNotNull()
    count_conditions = {
        "messages": is_message,
        "voids": is_message & col("voided"),
        "late": is_message & col("late"),
        "matches": ~is_message,
    }
    events = matches.select("id", col("event.name").alias("event_name")).distinct()
    key = ["window_start", "event_name"]
    with cached(events.repartition("id").sortWithinPartitions("id")) as event_lookup:
        hourly_counts = (
            messages_with_markers.join(event_lookup, "id", "left")
            .groupBy(*key)
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            )
        )
        return _upsert_stream(hourly_counts, key, folder, every)


def keep_play_sessions(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Sessionize each match into periods of continuous play. A late message can merge two sessions.

    A gap longer than ``SESSION_GAP_SECONDS`` starts a new session, so innings breaks and rain
    delays appear as gaps between rows.
    """
    # Buckets are as wide as the session gap, so messages in one bucket always share a session.
    time_bucket = floor(unix_seconds("bowled_at") / SESSION_GAP_SECONDS).alias("period")
    timestamped_df = messages.dropna(subset="bowled_at").select(
        "msg_id", "id", "bowled_at"
    )
    bucket_intervals = (
        timestamped_df.dropDuplicates(["msg_id"])
        .groupBy("id", time_bucket)
        .agg(
            F.min("bowled_at").alias("started_at"),
            F.max("bowled_at").alias("ended_at"),
            count("*").alias("messages"),
        )
    )

    def summarize(intervals: DataFrame) -> DataFrame:
        return merge_sessions(intervals, SESSION_GAP_SECONDS)

    return _maintain_summary(
        bucket_intervals, ["id", "period"], ["id"], summarize, folder, every
    )


def keep_delivery_history(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain the version history and score changes of each delivery with multiple versions.

    Versions are ordered by msg_id, so a late-arriving version renumbers those after it.
    """
    deduped_df = messages.select(
        *DELIVERY_KEY, "msg_id", "voided", "total"
    ).dropDuplicates(["msg_id"])
    key = [*DELIVERY_KEY, "msg_id"]
    return _maintain_summary(
        deduped_df, key, DELIVERY_KEY, version_history, folder, every, only_grows=True
    )
