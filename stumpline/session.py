"""Spark session builders, default settings and job isolation helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # List a table's files on every query, since another session may have overwritten the table.
    "spark.sql.filesourceTableRelationCacheSize": "0",
}

# Local inputs are small, so per-task and per-query overhead dominates.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(**overrides: str) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from ``spark-submit``."""
    settings = RECOMMENDED_SETTINGS | overrides
    return SparkSession.builder.appName("stumpline").config(map=settings).getOrCreate()


def local_session(cores: int | str = "*", **overrides: str) -> SparkSession:
    """Get or create a session in local mode."""
    return build_session(
        **{"spark.master": f"local[{cores}]"} | LOCAL_SETTINGS | overrides
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` and apply ``settings`` to that session only."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if initial_conf.get(key) != value:
            # A builder can leave application-wide settings on a session, where they have no effect.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a batch or streaming DataFrame to another session in the same application."""
    name = f"stumpline_{uuid4().hex}"
    # Dropping a view uncaches its plan. Add a dummy column so the caller's plan stays cached.
    df.withColumn(name, lit(True)).createGlobalTempView(name)
    try:
        global_temp_db = session.conf.get("spark.sql.globalTempDatabase")
        return session.table(f"{global_temp_db}.{name}").drop(name)
    finally:
        session.catalog.dropGlobalTempView(name)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to an isolated session with ``settings``, which derived DataFrames inherit."""
    return rebind_to_session(df, create_isolated_session(df.sparkSession, settings))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent jobs concurrently to keep executors busy, and return their results."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
