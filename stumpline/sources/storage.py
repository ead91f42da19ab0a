"""File system helpers and scratch folders on storage shared by all executors.

Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``. This truncates
their lineage, protects them from executor loss, and gives the optimizer accurate size statistics.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Write option that creates a _SUCCESS marker on commit, regardless of the cluster default.
MARK_COMPLETION = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def _hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualified_hadoop_path(spark: SparkSession, path: str):
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme that Spark resolves it to."""
    return _qualified_hadoop_path(spark, path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    return _qualified_hadoop_path(spark, path).toUri().toASCIIString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a folder."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in statuses)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically."""
    file_system, temp_path = _hadoop_path(spark, f"{path}.{uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not file_system.rename(temp_path, _hadoop_path(spark, path)[1]):
        raise FileExistsError(path)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="stumpline-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    file_system, hadoop_path = _hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def append_files(rows: DataFrame, folder: str, **options: str) -> None:
    """Append ``rows`` to a folder as Parquet, committing each file atomically.

    Spark's append mode would also commit partial output left behind by a killed job.
    """
    spark = rows.sparkSession
    temp_folder = f"{folder}/_draft-{uuid4().hex}"
    file_system, temp_path = _hadoop_path(spark, temp_folder)
    try:
        rows.write.options(**options).parquet(temp_folder)
        for status in file_system.listStatus(temp_path):
            if (name := status.getPath().getName()).endswith(".parquet"):
                target_path = _hadoop_path(spark, f"{folder}/{name}")[1]
                if not file_system.rename(status.getPath(), target_path):
                    raise OSError(f"Could not add {name} to {folder}")
    finally:
        remove_own_folder(spark, temp_folder)


@contextmanager
def releasing() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the ``with`` block.

    DataFrames returned by jobs may read from these folders, so write or collect them before exit.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the enclosing :func:`releasing` block, if any, exits."""
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(callback)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder and register it for cleanup."""
    folder = f"{shared_folder(spark).rstrip('/')}/stumpline/{label}-{uuid4().hex}"
    register_cleanup(lambda: remove_own_folder(spark, folder))
    return folder


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared folder and return the stored copy."""
    return _write_and_read(rows, new_folder(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the ``with`` block, preserving partitioning."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


class Scratch:
    """Context manager for a scratch folder of intermediate tables that is deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.folder = new_folder(spark, label)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and return a copy that is readable until the context exits."""
        return _write_and_read(rows, f"{self.folder}/{uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        remove_own_folder(self._spark, self.folder)
