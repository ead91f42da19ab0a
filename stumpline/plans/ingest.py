"""Ingestion of staged files, given as rows of (file_name, body).

Each file is read, parsed and written once. The output is partitioned by validity: one partition
serves directly as the raw table, and the other holds the few files that need further checks.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, map_filter, when

from stumpline.operators.inspection import OK, file_verdicts
from stumpline.schema import DOCUMENT_SCHEMA, RAW_SCHEMA
from stumpline.session import run_concurrently
from stumpline.sources.documents import match_id, parse_variant_documents, parse_files
from stumpline.sources.storage import Scratch, make_folder
from stumpline.sources.tables import ID_BLOOM_FILTER_OPTIONS, Warehouse

INVALID_PARTITION = "sound=false"

_VERDICT_COLUMNS = ["file_name", "id", "n_documents", "verdict", "detail"]


def _write_by_validity(
    df: DataFrame, is_valid: Column, folder: str
) -> tuple[str, DataFrame]:
    """Overwrite ``folder``, and return the path of the valid partition and the invalid rows."""
    spark = df.sparkSession
    writer = (
        df.withColumn("sound", is_valid).write.partitionBy("sound").mode("overwrite")
    )
    writer.options(partitionOverwriteMode="static", **ID_BLOOM_FILTER_OPTIONS).parquet(
        folder
    )
    valid_path = f"{folder}/sound=true"
    invalid_path = f"{folder}/{INVALID_PARTITION}"
    make_folder(spark, valid_path)
    make_folder(spark, invalid_path)
    return valid_path, spark.read.schema(df.schema).parquet(invalid_path)


def write_raw(files: DataFrame, folder: str) -> tuple[str, DataFrame]:
    """Parse files into a folder, and return the path of the documents and the unreadable files."""
    parsed = parse_files(files).filter(
        col("problem").isNotNull() | (col("n_documents") > 0)
    )
    parsed = parsed.select("id", inline_outer("documents"), "file_name", "problem")
    location, unreadable = _write_by_validity(parsed, col("problem").isNull(), folder)
    return location, unreadable.select("file_name", "problem")


def load_raw(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw_matches and unreadable_files tables, and return raw_matches."""
    location, unreadable = write_raw(files, warehouse.draft("raw_matches"))
    warehouse.write("unreadable_files", unreadable)
    return warehouse.switch("raw_matches", location, RAW_SCHEMA)


def load_lossless(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return raw_matches_lossless, which also preserves undeclared fields.

    meta, info and innings are variants; ``other`` maps any remaining top-level key to its value.
    """
    fields = col("fields")
    declared_names = DOCUMENT_SCHEMA.names
    raw = parse_variant_documents(files).select(
        "id",
        *(fields[name].alias(name) for name in declared_names),
        map_filter(fields, lambda key, _: ~key.isin(declared_names)).alias("other"),
    )
    return warehouse.write("raw_matches_lossless", raw)


def _prevalidate_files(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse files, flagging as ``certain`` those that are valid regardless of other files' content.

    The rest keep their body for quarantine. Possible duplicate ids are found from file names alone.
    """
    files_with_id = files.select("file_name", "body", match_id())
    duplicate_ids = scratch.store(
        files_with_id.groupBy("id").count().filter(col("count") > 1)
    )
    is_known_valid = (col("n_documents") == 1) & col("count").isNull()
    parsed = parse_files(files_with_id.join(duplicate_ids, "id", "left")).withColumn(
        "certain", is_known_valid
    )
    return parsed.withColumn("body", when(~col("certain"), col("body"))).drop("count")


def _write_quarantine(verdicts: DataFrame, reports: Warehouse) -> None:
    rejected = verdicts.filter(col("verdict") != OK)
    reports.write("quarantine", rejected.select(*_VERDICT_COLUMNS, "body"))


def validate(files: DataFrame, reports: Warehouse) -> DataFrame:
    """Overwrite file_verdicts and quarantine, and return file_verdicts. No documents are loaded."""
    with Scratch(reports.spark, "parsed-files") as scratch:
        verdicts = file_verdicts(
            scratch.store(_prevalidate_files(files, scratch).drop("documents"))
        )
        _write_quarantine(verdicts, reports)
        return reports.write("file_verdicts", verdicts.select(*_VERDICT_COLUMNS))


def write_accepted(files: DataFrame, folder: str, reports: Warehouse) -> str:
    """Parse files into a new folder, and return the path of the documents with a unique id.

    All other files are written to the quarantine table, with their verdict and content.
    """
    with Scratch(reports.spark, "shared-ids") as scratch:
        parsed = _prevalidate_files(files, scratch).select(
            "*", inline_outer(F.slice("documents", 1, 1))
        )
        location, unverified = _write_by_validity(
            parsed.drop("documents"), col("certain"), folder
        )
    verdicts = file_verdicts(unverified)
    accepted = verdicts.filter(col("verdict") == OK).select(*RAW_SCHEMA.names)
    run_concurrently(
        reports.spark,
        [
            lambda: _write_quarantine(verdicts, reports),
            lambda: accepted.write.options(**ID_BLOOM_FILTER_OPTIONS).parquet(
                location, mode="append"
            ),
        ],
    )
    return location


@contextmanager
def accepted_documents(files: DataFrame, reports: Warehouse) -> Iterator[DataFrame]:
    """Yield the documents from :func:`write_accepted`, readable until the ``with`` block exits."""
    with Scratch(reports.spark, "parsed-files") as scratch:
        location = write_accepted(files, scratch.folder, reports)
        yield reports.spark.read.schema(RAW_SCHEMA).parquet(location)
