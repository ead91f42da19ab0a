"""Read the staging folder as one (file_name, body) row per match file.

All files are ingested regardless of name or depth, so upload elsewhere and move each file in once
it is complete. Listing is parallelized by subfolder on the executors, so spread large numbers of
files across subfolders. Files may also be bundled as Parquet rows in the ``_bundles`` subfolder.
"""

import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, substring_index

from stumpline.schema import STAGED_FILE_SCHEMA
from stumpline.sources.storage import (
    Scratch,
    append_files,
    is_folder,
    make_folder,
    qualified_uri,
    store,
)

BUNDLES_FOLDER = "_bundles"

_BYTES_PER_TASK = 64 * 2**20
_FILES_PER_SUBFOLDER = 500
_LISTING_SCHEMA = "path string, size long"

# File names that are valid on every file system Spark reads.
_VALID_FILE_NAME_PATTERN = re.compile(rb"(?!\.\.?\Z)[^/:\\\x00-\x1f]{1,240}")


def _resolve_arrow_path(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    file_system, root = fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", qualified_uri(spark, folder))
    )
    return file_system, root.rstrip("/")


def _file_name() -> Column:
    return substring_index("path", "/", -1).alias("file_name")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lazily list the relative ``path`` and ``size`` of each unbundled file on the executors."""
    file_system, root = _resolve_arrow_path(spark, folder)

    def list_entries(path: str, recursive: bool) -> pa.RecordBatch:
        """List a folder. Subfolders have a null size and are omitted from recursive listings."""
        entries = file_system.get_file_info(fs.FileSelector(path, recursive=recursive))
        entries = [entry for entry in entries if entry.is_file or not recursive]
        paths = pa.array(
            [entry.path[len(root) + 1 :] for entry in entries], pa.string()
        )
        sizes = pa.array([entry.size for entry in entries], pa.int64())
        return pa.record_batch({"path": paths, "size": sizes})

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_null()
            for name in batch["path"].filter(batch["size"].is_null()).to_pylist():
                yield list_entries(f"{root}/{name}", recursive=True).cast(batch.schema)

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        lambda batches: (list_entries(root, recursive=False) for _ in batches),
        _LISTING_SCHEMA,
    )
    repartitioned_df = top_level_df.filter(col("path") != BUNDLES_FOLDER).repartition(
        spark.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(expand_subfolders, _LISTING_SCHEMA)


def _read_file_contents(
    listing_df: DataFrame, folder: str, missing_ok: bool = False
) -> DataFrame:
    """Read listed files as (file_name, body). With ``missing_ok``, missing files get a null body."""
    file_system, root = _resolve_arrow_path(listing_df.sparkSession, folder)

    @arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        def read_file(path: str) -> bytes | None:
            try:
                with file_system.open_input_file(f"{root}/{path}") as file:
                    return file.read()
            except FileNotFoundError:
                if missing_ok:
                    return None
                raise

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    return listing_df.select(
        _file_name(), read_contents("path").cast("string").alias("body")
    )


def read_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read (file_name, body) for a materialized listing, opening files only if ``body`` is used."""
    total_bytes = listing_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = (
        total_bytes // _BYTES_PER_TASK
        + listing_df.sparkSession.sparkContext.defaultParallelism
    )
    return _read_file_contents(listing_df.repartition(num_partitions, "path"), folder)


def read_staging(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read all currently staged files whose names start with ``prefix``, including empty files."""
    listing_df = store(
        list_files(spark, folder).filter(_file_name().startswith(prefix)), "listing"
    )
    files_df = read_files(listing_df, folder)
    if is_folder(spark, f"{folder}/{BUNDLES_FOLDER}"):
        bundled_df = spark.read.schema(STAGED_FILE_SCHEMA).parquet(
            f"{folder}/{BUNDLES_FOLDER}"
        )
        files_df = files_df.union(
            bundled_df.filter(col("file_name").startswith(prefix))
        )
    return files_df


def log_arrivals(
    spark: SparkSession, folder: str, log: str, files_per_batch: int
) -> None:
    """Append newly discovered unbundled files to the log, as one Parquet file per batch.

    Each batch is committed independently, so the next call resumes an interrupted one. Concurrent
    writers are not supported. A new log gets an initial batch even if no files are staged.
    """
    make_folder(spark, log)
    logged_df = spark.read.schema(_LISTING_SCHEMA).parquet(log)
    min_batches = 0 if logged_df.inputFiles() else 1
    # Force a sort-merge join: paths compress so well that Spark would broadcast a large log.
    new_files_df = list_files(spark, folder).join(
        logged_df.hint("merge"), "path", "left_anti"
    )
    with Scratch(spark, "new-files") as scratch:
        new_files_df = scratch.store(new_files_df)
        if num_batches := max(
            math.ceil(new_files_df.count() / files_per_batch), min_batches
        ):
            append_files(
                new_files_df.repartition(num_batches),
                log,
                maxRecordsPerFile=str(files_per_batch),
            )


def watch_staging(
    spark: SparkSession, folder: str, log: str, **options: str
) -> DataFrame:
    """Stream the files logged by :func:`log_arrivals` together with the bundled files.

    Spark's file source tracks every path it has seen on the driver, so it monitors the log instead
    of the folder. Files deleted before processing have a null body. ``options`` are passed to the
    file source.
    """
    log_options = options | {"maxFilesPerTrigger": "1"}
    new_files_df = spark.readStream.load(log, "parquet", _LISTING_SCHEMA, **log_options)
    repartitioned_df = new_files_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    bundles_glob = f"{folder}/{BUNDLES_FOLDER}/*.parquet"
    bundled_df = spark.readStream.load(
        bundles_glob, "parquet", STAGED_FILE_SCHEMA, **options
    )
    return _read_file_contents(repartitioned_df, folder, missing_ok=True).union(
        bundled_df
    )


def restore_staging(archive_df: DataFrame, folder: str) -> None:
    """Restore a staging folder from an archive of (file_name, body) rows.

    Executors write the files to subfolders, hash-partitioned by file name. Rows with a null body or
    an invalid file name are written to a bundle instead, which prevents both data loss and path
    traversal.
    """
    file_system, root = _resolve_arrow_path(archive_df.sparkSession, folder)
    num_subfolders = archive_df.count() // _FILES_PER_SUBFOLDER + 1

    def try_write_file(name: str, body: bytes | None) -> bool:
        if body is None or not _VALID_FILE_NAME_PATTERN.fullmatch(name.encode()):
            return False
        subfolder = f"{root}/{zlib.crc32(name.encode()) % num_subfolders:x}"
        file_system.create_dir(subfolder)
        with file_system.open_output_stream(
            f"{subfolder}/{name}", compression=None
        ) as file:
            file.write(body)
        return True

    def write_and_yield_rejected(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["file_name"], batch["body"].cast(pa.large_binary()))
            rejected_mask = [
                not try_write_file(name.as_py(), body.as_py()) for name, body in files
            ]
            yield batch.filter(pa.array(rejected_mask, pa.bool_()))

    rejected_df = archive_df.select(*STAGED_FILE_SCHEMA.names).mapInArrow(
        write_and_yield_rejected, STAGED_FILE_SCHEMA
    )
    rejected_df.write.mode("append").parquet(f"{folder}/{BUNDLES_FOLDER}")
