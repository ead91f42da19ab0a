"""Readers for the five dataset tables. Each table is a Parquet file or a directory of them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stumpline import schema
from stumpline.operators.headers import staged_info
from stumpline.sources.staging import restore_staging
from stumpline.sources.storage import Scratch, new_folder
from stumpline.sources.tables import Warehouse
from stumpline.streaming.runtime import read_feed

TABLES = {
    "match_files": schema.STAGED_FILE_SCHEMA,
    "match_docs": schema.LANDED_DOCUMENT_SCHEMA,
    "match_headers": schema.HEADER_SCHEMA,
    "ball_log": schema.DELIVERY_SCHEMA,
    "ball_feed": schema.MESSAGE_SCHEMA,
}


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(_table_path(data_dir, table))


def read_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``match_files``, which has one (file_name, body) row per staged JSON file."""
    return _read_table(spark, data_dir, "match_files")


@contextmanager
def staging_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary staging directory restored from the archive, and delete it on exit."""
    with Scratch(spark, "staging") as scratch:
        restore_staging(read_file_archive(spark, data_dir), scratch.folder)
        yield scratch.folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed documents from ``match_docs``."""
    return _read_table(spark, data_dir, "match_docs")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``match_headers`` and flatten the header fields into columns."""
    return staged_info(_read_table(spark, data_dir, "match_headers"))


def balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries from ``ball_log``."""
    return _read_table(spark, data_dir, "ball_log")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scorer messages from ``ball_feed``."""
    return _read_table(spark, data_dir, "ball_feed")


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scorer messages as a streaming DataFrame."""
    return read_feed(spark, _table_path(data_dir, "ball_feed"))


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """Create an empty warehouse for the output tables of a single query run."""
    return Warehouse(spark, new_folder(spark, label))
