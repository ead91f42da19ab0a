"""Test scratch directories, keyed table upserts, and the merges built on them."""

import json
import os
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from stumpline.plans.merges import DeliveryStore, DocumentStore, TotalsStore
from stumpline.session import rebind_to_session, with_settings
from stumpline.sources import storage
from stumpline.sources.keyed_table import KeyedTable
from stumpline.sources.tables import create_temp_namespace
from tests.support.golden import golden_document
from tests.support.rows import (
    ball,
    make_df,
    message,
    physical_plan,
    count_shuffled_rows,
    sorted_tuples,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value long")


@pytest.fixture
def table(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.overwrite(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    return table


def test_scratch_uses_shared_dir_and_deletes_only_its_own_files(spark, pairs):
    retained_df = storage.store(pairs(("a", 1)), "kept-by-test")
    pattern = f"{storage.shared_folder(spark)}/stumpline/passing-by-test-*"
    with storage.Scratch(spark, "passing-by-test") as scratch:
        assert scratch.store(retained_df).count() == 1
        assert storage.glob_paths(spark, pattern)
    assert not storage.glob_paths(spark, pattern)
    assert retained_df.count() == 1


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_and_cleans_up_shared_dir(tmp_path):
    """Run in a subprocess, because a session's checkpoint directory cannot be unset."""
    script = (
        "from stumpline.session import local_session; from stumpline.sources.storage import store;"
        "print(*store(local_session(1).range(1), 'numbers').inputFiles())"
    )
    env_overrides = {
        "SPARK_CONF_DIR": str(tmp_path),
        "TMPDIR": str(tmp_path),
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | env_overrides,
        timeout=300,
    )
    assert f"{tmp_path}/stumpline-" in stdout.decode()
    assert not list(tmp_path.glob("stumpline-*"))


def test_scope_releases_only_resources_created_within_it(spark, pairs, tmp_path):
    retained_df = storage.store(pairs(("a", 1)), "kept-by-test")
    with storage.releasing():
        storage.store(retained_df, "released-by-test")
        managed = create_temp_namespace(spark)
        external = create_temp_namespace(spark, str(tmp_path))
        managed.write("pairs", retained_df)
        external.write("pairs", retained_df)
    assert not storage.glob_paths(
        spark, f"{storage.shared_folder(spark)}/*/released-by-test-*"
    )
    assert not storage.is_folder(spark, managed.folder)
    assert not any(
        spark.catalog.databaseExists(w.namespace) for w in (managed, external)
    )
    assert retained_df.count() == external.read("pairs").count() == 1


def test_job_settings_are_isolated_from_parent_session(spark, settings):
    settings({"spark.sql.shuffle.partitions": "3"})
    with storage.cached(spark.range(2)) as cached_df:
        non_ansi_df = with_settings(cached_df, {"spark.sql.ansi.enabled": "false"})
        assert sorted_tuples(non_ansi_df.selectExpr("1 / id AS share")) == [
            (None,),
            (1.0,),
        ]
        assert non_ansi_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
        assert (
            rebind_to_session(non_ansi_df, spark).sparkSession is spark
            and cached_df.storageLevel.useMemory
        )


def test_accumulated_change_sets_trigger_tiered_compaction(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr("stumpline.sources.keyed_table.MERGE_FACTOR", 2)
    KeyedTable(spark, str(tmp_path), ["key"]).overwrite(pairs(("old", 0), ("gone", 0)))
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for version in (1, 2, 3, 3, 4, 5, 6):
        table.replace(pairs((f"k{version % 2}", version)), pairs(("gone", 0)), version)
    assert sorted_tuples(table.read()) == [("k0", 6), ("k1", 5), ("old", 0)]
    scanned_dirs = {
        path.split("/")[-2].lstrip("0") for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"-snapshot", "3-since-1", "5-since-4", "6-changes"}
    assert len(list(tmp_path.iterdir())) == len(scanned_dirs) + 2


def test_lookup_pushes_down_key_filter_to_every_scan(table, pairs):
    table.replace(pairs(("a", 10), ("d", 60)))
    table.replace(pairs((None, 50)))
    result_df = table.look_up(pairs(("a", 0), ("b", 0), (None, 0)).select("key"))
    assert sorted_tuples(result_df) == [(None, 50), ("a", 10), ("b", 3)]
    assert physical_plan(result_df).count("In(_shard") == physical_plan(
        result_df
    ).count("ReadSchema")


def test_lookup_does_not_shuffle_newly_added_rows(spark, tmp_path, pairs, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(spark, str(tmp_path), ["key", "value"])
    initial_keys_df = table.replace(
        pairs(("a", 1), ("b", 2), (None, 3)), version=0
    ).select("key")
    assert count_shuffled_rows(table.look_up(initial_keys_df, added=0)) == 0

    lookup_keys_df = table.replace(
        pairs(("a", 4), (None, 5), ("c", 6)), version=1
    ).select("key")
    expected = [(None, 3), (None, 5), ("a", 1), ("a", 4), ("c", 6)]
    assert sorted_tuples(table.look_up(lookup_keys_df, added=1)) == expected
    # Only the three lookup keys and the two existing rows that match them are shuffled.
    assert count_shuffled_rows(table.look_up(lookup_keys_df, added=1)) == 3 + 2
    table.compact()
    assert sorted_tuples(table.look_up(lookup_keys_df, added=1)) == expected


def test_read_returns_latest_rows_per_key(table, pairs):
    table.replace(
        pairs(("a", 10), (None, 50), ("d", 60)), cleared=pairs(("b", 0), ("a", 0))
    )
    table.replace(pairs(("a", 11), ("a", 12)), cleared=pairs(("d", 0)))
    assert sorted_tuples(table.read()) == [(None, 50), ("a", 11), ("a", 12), ("c", 4)]


def test_failed_write_leaves_table_unchanged(table, pairs):
    original_rows = sorted_tuples(table.read())
    with pytest.raises(PySparkException):
        table.replace(pairs(("a", 9)).filter(assert_true(col("value") < 0).isNull()))
    assert sorted_tuples(table.read()) == original_rows
    table.replace(pairs(("a", 9)))
    assert ("a", 9) in sorted_tuples(table.read())


def test_compaction_preserves_rows_and_tolerates_batch_replay(table, pairs):
    table.replace(pairs(("a", 10)), cleared=pairs(("b", 0)), version=1)
    superseded_dirs = [path.rpartition("/")[2] for path in table.compact()]
    assert superseded_dirs == ["0000000000-snapshot", "0000000001-changes"]
    table.replace(pairs(("a", 10)), cleared=pairs(("b", 0)), version=1)
    table.replace(pairs(("c", 40)), version=2)
    assert sorted_tuples(table.read()) == [(None, 5), ("a", 10), ("c", 40)]


def test_document_merge_is_idempotent(spark, tmp_path):
    existing_docs = [
        golden_document() | {"id": match_id} for match_id in ("1", "1", "2", "2")
    ]
    corrected_json = json.dumps(golden_document(winner="Blues"))
    names = ["1.json", "2.json", "2.json.json", "3.json"]
    files_df = make_df(
        spark,
        "match_files",
        [{"file_name": name, "body": corrected_json} for name in names],
    )
    store = DocumentStore(spark, str(tmp_path))
    store.start_from(make_df(spark, "match_docs", existing_docs))

    assert sorted_tuples(store.merge(files_df)) == [("1", "updated"), ("3", "inserted")]
    expected = [("1", "Blues"), ("2", "Reds"), ("2", "Reds"), ("3", "Blues")]
    assert sorted_tuples(store.read(), "id", "info.outcome.winner") == expected
    store.merge(files_df)
    assert sorted_tuples(store.read(), "id", "info.outcome.winner") == expected


def test_delivery_merge_ignores_stale_messages(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    store.start_from(
        make_df(spark, "ball_log", [ball(0, n, 1) for n in (0, 1, 2, 3, 3)])
    )
    first_batch = [
        message(10, 0, 0, 4),
        message(11, 0, 1, voided=True),
        message(12, 0, 2, voided=True),
    ]
    second_batch = [
        message(5, 0, 0, 6),
        message(6, 0, 1, 6),
        message(13, 0, 2, 2),
        message(14, 0, 4, 3),
    ]
    for messages in (first_batch, second_batch, first_batch):
        store.merge(make_df(spark, "ball_feed", messages))
    merged_rows = sorted_tuples(store.read(), "ball", "total", "msg_id")
    assert merged_rows == [(0, 4, 10), (2, 2, 13), (3, 1, None), (4, 3, 14)]


def test_unchanged_deliveries_are_not_shuffled(spark, tmp_path, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = DeliveryStore(spark, str(tmp_path))
    shuffle_counts = []
    original_overwrite = store.table.overwrite

    def spy_overwrite(rows):
        shuffle_counts.append(count_shuffled_rows(rows))
        original_overwrite(rows)

    monkeypatch.setattr(store.table, "overwrite", spy_overwrite)
    existing_rows = [ball(over, n, 1) for over in range(1000) for n in range(6)]
    store.start_from(make_df(spark, "ball_log", existing_rows + existing_rows[:5]))
    messages = [
        message(1, 0, 0, 4),
        message(2, 7, 1, voided=True),
        message(3, runs=6, id="live"),
    ]
    store.merge(make_df(spark, "ball_feed", messages))

    assert sorted_tuples(store.read().groupBy("total").count()) == [
        (1, 5998),
        (4, 1),
        (6, 1),
    ]
    assert shuffle_counts[0] < 60
    assert count_shuffled_rows(store.read()) < 60


def test_saturated_bloom_filter_does_not_drop_unchanged_rows(table, pairs, monkeypatch):
    monkeypatch.setattr("stumpline.algorithms.joins._FILTER_WORD_BITS", 1)
    table.overwrite(pairs((None, 0), *((str(n), 0) for n in range(600))))
    table.replace(pairs(*((str(n), 1) for n in range(1, 600, 2))))
    assert sorted_tuples(table.read()) == [
        (None, 0),
        *sorted((str(n), n % 2) for n in range(600)),
    ]


def test_upsert_supports_key_type_widening(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.overwrite(
        spark.createDataFrame([(1, "old"), (2, "old")], "key int, value string")
    )
    table.replace(
        spark.createDataFrame([(1, "new"), (2**40, "new")], "key long, value string")
    )
    assert sorted_tuples(table.read()) == [(1, "new"), (2, "old"), (2**40, "new")]


def test_refresh_rewrites_only_affected_innings(spark, tmp_path):
    balls_df = make_df(
        spark, "ball_log", [ball(runs=2, id=match_id) for match_id in "1223"]
    )
    messages = [
        message(1, runs=6),
        message(2, id="2", voided=True),
        message(3, id="live", runs=1),
    ]
    store = TotalsStore(spark, str(tmp_path))
    store.start_from(balls_df)

    changes_df = store.refresh(balls_df, make_df(spark, "ball_feed", messages))
    assert sorted_tuples(changes_df, "id", "old_runs", "new_runs") == [
        ("1", 2, 6),
        ("2", 2, 0),
    ]
    assert sorted_tuples(store.read(), "id", "runs") == [("1", 6), ("2", 0), ("3", 2)]
    assert spark.read.parquet(f"{tmp_path}/*-changes").count() == 2
