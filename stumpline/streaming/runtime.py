"""Helpers for reading streams and running streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stumpline.schema import MESSAGE_SCHEMA
from stumpline.session import with_settings

# By default, the file source ignores files more than a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# The jobs accept arbitrarily late corrections, so state is stored on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, bytes_per_batch: int = 4 * 2**30
) -> DataFrame:
    """Stream the scorers' messages from a directory of incoming Parquet files or a single file.

    A backlog is processed in micro-batches of bounded size, which also limits how much data
    a hot key can send to one task.
    """
    parent, separator, name = path.rpartition("/")
    if name.endswith(".parquet"):
        # Spark can only stream a single file if the path is a glob pattern.
        path = f"{parent}{separator}{{{name}}}"
    options = NO_FILE_AGE_LIMIT_OPTIONS | {"maxBytesPerTrigger": str(bytes_per_batch)}
    return spark.readStream.load(path, "parquet", MESSAGE_SCHEMA, **options)


def stateful_writer(df: DataFrame) -> DataStreamWriter:
    """Return a stream writer that uses the RocksDB state store, regardless of session config."""
    return with_settings(df, _ROCKSDB_STATE_SETTINGS).writeStream


def interval_seconds(spark: SparkSession, every: str) -> float:
    """Convert a trigger interval, such as '1 minute', to seconds."""
    micros_sql = "SELECT unix_micros(timestamp_micros(0) + CAST(:every AS INTERVAL))"
    return spark.sql(micros_sql, {"every": every}).first()[0] / 1_000_000


@contextmanager
def running(
    writer: DataStreamWriter, folder: str, every: str | None
) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it on exit.

    The query triggers at the interval ``every``, such as '10 seconds'. If that is not set, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start(checkpointLocation=f"{folder}/checkpoint")
    try:
        yield query
    finally:
        query.stop()


def run(writer: DataStreamWriter, folder: str, every: str | None) -> None:
    """Start a streaming query with :func:`running` and block until it terminates."""
    with running(writer, folder, every) as query:
        query.awaitTermination()
