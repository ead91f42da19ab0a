"""Helpers for building small test inputs and comparing results."""

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stumpline.operators.headers import staged_info
from stumpline.queries.dataset import TABLES

NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)


def ball(over_no=0, ball=0, runs=0, **overrides):
    """Build a default delivery row for Reds' innings in match '1', with optional overrides."""
    defaults = {"id": "1", "meta_date": "2024-06-01", "team": "Reds", "extras": 0}
    players = {"batter": "r1", "non_striker": "r2", "bowler": "b1"}
    delivery_fields = {
        "over_no": over_no,
        "ball": ball,
        "batter_runs": runs,
        "total": runs,
    }
    return defaults | players | delivery_fields | overrides


def message(msg_id, *ball_args, at=0, delay=1, voided=False, **overrides):
    """Build a feed message for a ball bowled ``at`` seconds after noon."""
    bowled_at = NOON + timedelta(seconds=at)
    timestamps = {
        "bowled_at": bowled_at,
        "received_at": bowled_at + timedelta(seconds=delay),
    }
    return (
        {"msg_id": msg_id, "voided": voided}
        | timestamps
        | ball(*ball_args, **overrides)
    )


def arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_df(spark, table_name, rows):
    """Create a DataFrame with the named table's schema. Missing fields default to null."""
    return spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name])


def make_matches_df(spark, headers):
    return staged_info(make_df(spark, "match_headers", headers))


def write_dataset(folder, **tables):
    """Write each table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(field)) for name, field in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables have equal column names and rows, in any row order."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, table.to_pylist())) for table in tables
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:2]}\nmissing: {missing[:2]}"


def collect_tuples(df, *columns):
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_tuples(df, *columns):
    """Collect a DataFrame as tuples, sorted ascending with nulls first."""
    return collect_tuples(df.orderBy(*(columns or df.columns)), *columns)


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())
