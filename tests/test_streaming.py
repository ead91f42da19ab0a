"""Test streaming jobs with out-of-order data, small batches, restarts and batch replays."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from stumpline.operators.innings import innings_summary
from stumpline.queries import cross_check_sql, dataset
from stumpline.sources.staging import log_arrivals, restore_staging
from stumpline.sources.tables import Warehouse
from stumpline.streaming import live
from stumpline.streaming.ingest import read_ingested_documents, ingest_files
from stumpline.streaming.runtime import read_feed, running
from tests.support.rows import (
    arrow_table,
    assert_same_rows,
    run_duckdb_query,
    message,
    sorted_tuples,
)

JOBS = {
    "stream_feed_dedup": live.keep_message_log,
    "stream_live_score": live.keep_live_scores,
    "stream_live_batting": live.keep_live_batting,
    "stream_live_bowling": live.keep_live_bowling,
    "stream_event_activity": live.keep_event_activity,
    "stream_play_sessions": live.keep_play_sessions,
    "stream_delivery_history": live.keep_delivery_history,
}


def remove_last_commit(job_dir):
    """Simulate a crash after the last batch was written but before Spark committed it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()
    return last_batch_id


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends feed files and streams them, one file per micro-batch."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def append_and_stream(*tables):
        for table in tables:
            pq.write_table(table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")
        return read_feed(spark, str(feed_dir), bytes_per_batch=1)

    return append_and_stream


def test_empty_feed_produces_empty_table(feed, tmp_path):
    assert (
        live.keep_live_scores(feed(), str(tmp_path / "job")).select("score").isEmpty()
    )


def test_state_is_persisted_to_disk(feed, tmp_path):
    live.keep_message_log(
        feed(arrow_table("ball_feed", [message(1)])), str(tmp_path / "job")
    )
    assert list(tmp_path.glob("job/checkpoint/state/0/*/*.changelog"))


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "stream_event_activity"]
)
def test_stateful_plan_has_no_python_udfs_or_collect_aggregates(
    feed, tmp_path, monkeypatch, name
):
    def check_plan_and_abort(updates_df):
        plan = updates_df._jdf.queryExecution().analyzed().toString()
        assert not re.search("Python|Pandas|Arrow|collect_", plan)
        raise InterruptedError

    monkeypatch.setattr(live, "stateful_writer", check_plan_and_abort)
    with pytest.raises(InterruptedError):
        JOBS[name](feed(), str(tmp_path / "job"))


def test_corrections_retract_previous_rows(feed, tmp_path):
    def process_batch(*messages):
        batting_df = live.keep_live_batting(
            feed(arrow_table("ball_feed", messages)), f"{tmp_path}/job"
        )
        return sorted_tuples(batting_df, "batter", "runs")

    assert process_batch(message(1, runs=4, batter="r1")) == [("r1", 4)]
    assert process_batch(message(3, runs=6, batter="r2")) == [("r2", 6)]
    assert process_batch(message(4, voided=True), message(2, runs=1)) == []


def test_late_message_merges_two_sessions(feed, tmp_path):
    def process_batch(*messages):
        sessions_df = live.keep_play_sessions(
            feed(arrow_table("ball_feed", messages)), f"{tmp_path}/job"
        )
        return [row.messages for row in sessions_df.orderBy("started_at").collect()]

    assert process_batch(
        message(1, at=0), message(2, at=600), message(3, at=1200.001)
    ) == [2, 1]
    assert process_batch(message(4, at=900, delay=86_400)) == [4]


def test_history_excludes_single_version_deliveries(spark, feed, tmp_path):
    messages = [message(n, 0, n) for n in range(5)] + [message(5, 0, 0, 4)]
    live.keep_delivery_history(
        feed(arrow_table("ball_feed", messages)), f"{tmp_path}/job"
    )
    assert sorted_tuples(spark.read.parquet(f"{tmp_path}/job/table/*"), "msg_id") == [
        (0,),
        (5,),
    ]


def test_history_handles_null_keys_duplicates_and_late_messages(feed, tmp_path):
    def process_batch(*messages):
        stream_df = feed(arrow_table("ball_feed", messages))
        history_df = live.keep_delivery_history(stream_df, f"{tmp_path}/job")
        return sorted_tuples(
            history_df, "msg_id", "version", "next_msg_id", "runs_change"
        )

    original = message(1, runs=1, team=None)
    correction = message(3, runs=4, team=None)
    assert process_batch(correction, correction, message(2)) == []
    assert process_batch(original, correction) == [(1, 1, 3, 1), (3, 2, None, 3)]


def test_files_are_ingested_exactly_once(spark, messy_dir, tmp_path):
    archive_df = dataset.read_file_archive(spark, messy_dir)
    staging = str(tmp_path / "staging")
    warehouse = Warehouse(spark, str(tmp_path / "tables"))

    restore_staging(archive_df.where("crc32(file_name) % 2 = 0"), staging)
    ingest_files(staging, warehouse, files_per_batch=20)
    remove_last_commit(tmp_path / "tables")
    restore_staging(archive_df.where("crc32(file_name) % 2 = 1"), staging)
    ingest_files(staging, warehouse)

    expected = run_duckdb_query(messy_dir, cross_check_sql("stream_file_ingest"))
    totals_df = innings_summary(warehouse.read("deliveries"))
    assert_same_rows(totals_df.select(*expected.column_names), expected)
    verdicts_pdf = run_duckdb_query(
        messy_dir, cross_check_sql("file_verdicts")
    ).to_pandas()
    assert warehouse.read("raw_matches").count() == verdicts_pdf.n_documents.sum()
    assert (
        warehouse.read("unreadable_files").count()
        == (verdicts_pdf.verdict == "unreadable").sum()
    )


def test_empty_and_hidden_files_are_ingested_or_reported_once(spark, tmp_path):
    staging = tmp_path / "staging"
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    new_paths = [
        "2.json",
        "_3.json",
        "a/.4.json",
        "_b/5.json",
        "_c=d/6.json",
        "_metadata7.json",
    ]
    for files in ({"1.json": ""}, dict.fromkeys(new_paths, "{}"), {}):
        for name, body in files.items():
            (staging / name).parent.mkdir(parents=True, exist_ok=True)
            (staging / name).write_text(body)
        ingest_files(str(staging), warehouse)
        assert sorted_tuples(warehouse.read("unreadable_files"), "file_name") == [
            ("1.json",)
        ]
    ids = sorted(row.id for row in read_ingested_documents(warehouse).collect())
    assert ids == [".4", "2", "5", "6", "_3", "_metadata7"]


@pytest.fixture
def staging(tmp_path):
    (tmp_path / "staging").mkdir()
    return tmp_path / "staging"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


def test_file_source_log_has_one_entry_per_batch(staging, warehouse, tmp_path):
    for n in range(150):
        (staging / f"{n:03d}.json").write_text("{}")
    ingest_files(str(staging), warehouse, files_per_batch=100)
    assert sorted_tuples(read_ingested_documents(warehouse), "id") == [
        (f"{n:03d}",) for n in range(150)
    ]
    source_logs = (tmp_path / "tables").glob("checkpoint/sources/*/[0-9]*")
    assert sum(log_file.read_text().count('"path"') for log_file in source_logs) == 2


def test_interrupted_arrival_log_write_causes_no_loss_or_duplicates(
    staging, warehouse, tmp_path
):
    for n in range(4):
        (staging / f"{n}.json").write_text("{}")
    log_dir = tmp_path / "tables" / "arrival_log"
    log_arrivals(warehouse.spark, str(staging), str(log_dir), files_per_batch=2)
    # Move one batch file into _temporary to simulate a write killed before its commit.
    task_dir = log_dir / "_temporary/0/task_0_0000_m_000000"
    batch_file = next(log_dir.glob("*.parquet"))
    task_dir.mkdir(parents=True)
    batch_file.rename(task_dir / batch_file.name)
    ingest_files(str(staging), warehouse)
    assert sorted_tuples(read_ingested_documents(warehouse), "id") == [
        (str(n),) for n in range(4)
    ]


def test_file_deleted_before_batch_replay_is_reported_unreadable(
    staging, warehouse, tmp_path
):
    for name in ("1.json", "2.json"):
        (staging / name).write_text("{}")
    ingest_files(str(staging), warehouse)
    remove_last_commit(tmp_path / "tables")
    (staging / "1.json").unlink()
    ingest_files(str(staging), warehouse)
    assert sorted_tuples(read_ingested_documents(warehouse), "id") == [("2",)]
    assert sorted_tuples(warehouse.read("unreadable_files"), "file_name") == [
        ("1.json",)
    ]


def test_running_job_ingests_new_files(staging, warehouse, tmp_path, monkeypatch):
    started_queries = []

    @contextmanager
    def spy_running(*args):
        with running(*args) as query:
            started_queries.append(query)
            yield query

    def await_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"tables/checkpoint/commits/{batch_id}").exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    monkeypatch.setattr("stumpline.streaming.ingest.running", spy_running)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(ingest_files, str(staging), warehouse, "1 second")
        try:
            await_batch(0)
            for batch_id, name in enumerate(["1.json", "_2.json"], 1):
                (tmp_path / name).write_text("{}")
                (tmp_path / name).rename(staging / name)
                await_batch(batch_id)
        finally:
            for query in started_queries:
                query.stop()
            future.result()
    assert sorted_tuples(read_ingested_documents(warehouse), "id") == [("1",), ("_2",)]


def test_resuming_checkpoint_without_arrival_log_raises(staging, warehouse, tmp_path):
    (tmp_path / "tables" / "checkpoint").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="arrival_log"):
        ingest_files(str(staging), warehouse)
