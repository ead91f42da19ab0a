"""All jobs and reports, exposed as functions of ``(spark, data_dir)`` and grouped by topic.

``data_dir`` is a dataset directory containing the Parquet tables described in :mod:`.dataset`.
Queries that write tables use a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have a DuckDB SQL file of the same name in their package.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loading",
    "matches",
    "scorecards",
    "upkeep",
    "statistics",
    "modelling",
    "live",
)


def all_queries() -> dict[str, Query]:
    """Return the public query functions from all topics, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    topic_dirs = (resources.files(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for topic_dir in topic_dirs
        for file in topic_dir.iterdir()
        if file.name.endswith(".sql")
    }


def list_cross_checked_queries() -> list[str]:
    """Return the names of the queries that have a DuckDB cross-check statement."""
    statements = _load_sql_statements()
    return [name for name in all_queries() if name in statements]


def cross_check_sql(name: str) -> str:
    """Return the named DuckDB statement, recursively expanding each ``${other}`` into a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({cross_check_sql(match[1])})",
        _load_sql_statements()[name],
    )
