"""Streaming ingestion of staged match files."""

from pyspark.sql import DataFrame

from stumpline.operators.deliveries import deliveries, raw_innings
from stumpline.plans.ingest import INVALID_PARTITION, write_raw
from stumpline.schema import RAW_SCHEMA
from stumpline.session import create_isolated_session
from stumpline.sources.staging import log_arrivals, watch_staging
from stumpline.sources.storage import is_folder, remove_own_folder
from stumpline.sources.tables import ID_BLOOM_FILTER_OPTIONS, Warehouse
from stumpline.streaming.runtime import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    interval_seconds,
    running,
)

# Keep Arrow batches small: a task holds the full content of every file in a batch in memory.
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}


def _write_batch(files_df: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
    """Write a micro-batch to its partition in each table, overwriting any previous attempt."""

    def partition_path(table: str) -> str:
        return f"{warehouse.path(table)}/batch={batch_id}"

    raw_path, unreadable_df = write_raw(files_df, partition_path("raw_matches"))
    raw_df = files_df.sparkSession.read.schema(RAW_SCHEMA).parquet(raw_path)
    tables = {
        "deliveries": deliveries(raw_innings(raw_df)),
        "unreadable_files": unreadable_df,
    }
    for table, df in tables.items():
        df.write.options(**ID_BLOOM_FILTER_OPTIONS).parquet(
            partition_path(table), mode="overwrite"
        )
    remove_own_folder(
        warehouse.spark, f"{partition_path('raw_matches')}/{INVALID_PARTITION}"
    )


def read_ingested_documents(warehouse: Warehouse) -> DataFrame:
    """Read the valid raw documents that :func:`ingest_files` has ingested so far."""
    reader = warehouse.spark.read.schema(f"{RAW_SCHEMA.toDDL()}, sound boolean")
    return (
        reader.parquet(warehouse.path("raw_matches"))
        .filter("sound")
        .select(*RAW_SCHEMA.names)
    )


def ingest_files(
    staging: str,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> None:
    """Append each new file to the raw_matches and deliveries tables, or to unreadable_files.

    Each micro-batch overwrites its own partition in each table, so retries are idempotent.
    Executors discover new files and record them in arrival_log, which the stream reads. Discovery
    runs once at startup and, if the job runs continuously, again at the interval ``every``.
    """
    spark = create_isolated_session(warehouse.spark, _SMALL_ARROW_BATCH_SETTINGS)
    log_path = warehouse.path("arrival_log")
    if is_folder(spark, warehouse.path("checkpoint")) and not is_folder(
        spark, log_path
    ):
        raise FileNotFoundError(
            f"Resuming without {log_path} would load files twice. Load into a new folder instead."
        )
    log_arrivals(spark, staging, log_path, files_per_batch)
    options = NO_FILE_AGE_LIMIT_OPTIONS | {"maxFilesPerTrigger": str(files_per_batch)}
    writer = watch_staging(
        spark, staging, log_path, **options
    ).writeStream.foreachBatch(
        lambda files_df, batch_id: _write_batch(files_df, warehouse, batch_id)
    )
    with running(writer, warehouse.folder, every) as query:
        if every:
            poll_seconds = max(interval_seconds(spark, every), 1)
            while not query.awaitTermination(poll_seconds):
                log_arrivals(spark, staging, log_path, files_per_batch)
        query.awaitTermination()
