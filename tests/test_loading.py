"""Tests for the staging reader and batch load jobs. The malformed files are synthetic."""

import json

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, udf

from stumpline.operators.inspection import infer_schema
from stumpline.plans import ingest, publish, refresh
from stumpline.queries import dataset, loading, matches
from stumpline.sources.documents import parse_variant_documents, parse_files
from stumpline.sources.staging import read_staging, restore_staging
from stumpline.sources.tables import Warehouse, read_table
from tests.support.golden import golden_document
from tests.support.rows import (
    assert_same_rows,
    make_df,
    sorted_tuples,
    collect_tuples,
    write_dataset,
)

MATCH_JSON = json.dumps(golden_document())
STAGED_FILES = {
    "1.json": MATCH_JSON,
    "2 a+b%20é[1].json": f"[{MATCH_JSON}]",
    "3.json": MATCH_JSON,
    "3.json.json": MATCH_JSON,
    "4.json": f"[{MATCH_JSON}, {MATCH_JSON}]",
    "5.json": MATCH_JSON[:-5],
    "6.json": "",
    "7.json": "[]",
}
HIDDEN_FILES = {
    "_7.json": MATCH_JSON,
    ".8.json": MATCH_JSON,
    "9.json._COPYING_": MATCH_JSON[:9],
}


@pytest.fixture
def staging(tmp_path):
    staging_dir = tmp_path / "staging area"
    staging_dir.mkdir()
    for name, body in STAGED_FILES.items():
        (staging_dir / name).write_text(body)
    return str(staging_dir)


@pytest.fixture
def files(spark, staging):
    return read_staging(spark, staging)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_read_staging_preserves_file_names_and_empty_files(files):
    assert dict(collect_tuples(files)) == STAGED_FILES


@pytest.mark.parametrize(
    "prefix, count", [("3", 2), ("2 a+b%20é[", 1), ("6", 1), ("*", 0)]
)
def test_read_staging_filters_by_prefix(spark, staging, prefix, count):
    assert read_staging(spark, staging, prefix).count() == count


def test_archive_round_trips_through_staging(spark, messy_dir, tmp_path):
    archive_df = dataset.read_file_archive(spark, messy_dir)
    restore_staging(archive_df, str(tmp_path / "staging"))
    assert_same_rows(read_staging(spark, str(tmp_path / "staging")), archive_df)
    assert [path.name for path in tmp_path.iterdir()] == ["staging"]


def test_restore_staging_splits_files_across_subfolders(spark, tmp_path):
    archive_df = spark.range(1200).selectExpr(
        "'_é' || id || '.json' AS file_name", "'{}' AS body"
    )
    restore_staging(archive_df, str(tmp_path))
    restored_paths = list(tmp_path.glob("*/*.json"))
    assert (
        len(restored_paths) == 1200
        and len({path.parent for path in restored_paths}) == 3
    )
    assert_same_rows(read_staging(spark, str(tmp_path)), archive_df)


def test_hidden_and_nested_files_are_loaded_or_reported(spark, tmp_path, warehouse):
    for subdir, (name, body) in zip(("", "a/_b/", ".c/"), HIDDEN_FILES.items()):
        (tmp_path / "in" / subdir).mkdir(parents=True)
        (tmp_path / "in" / subdir / name).write_text(body)
    raw_df = ingest.load_raw(read_staging(spark, str(tmp_path / "in")), warehouse)
    assert sorted_tuples(raw_df, "id") == [(".8",), ("_7",)]
    assert collect_tuples(warehouse.read("unreadable_files"), "file_name") == [
        ("9.json._COPYING_",)
    ]


def test_load_reads_each_file_once_despite_name_collisions(spark, files, warehouse):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda body: read_count.add(1) or body, "string")
    with ingest.accepted_documents(
        files.withColumn("body", count_reads_udf("body")), warehouse
    ) as accepted_df:
        assert accepted_df.count() == 2
    assert read_count.value == len(STAGED_FILES)
    assert warehouse.read("quarantine").filter("body IS NOT NULL").count() == 6


def test_failed_write_leaves_previous_table_readable(spark, tmp_path):
    warehouse = Warehouse.in_namespace(spark, "sturdy", str(tmp_path))
    original_df = warehouse.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.write(
            "numbers", spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert (
        warehouse.read("numbers").count() == spark.table("sturdy.numbers").count() == 3
    )

    warehouse.write("numbers", spark.range(5).withColumn("more", lit("x")))
    assert spark.table("sturdy.numbers").filter("more = 'x'").count() == 5
    assert original_df.count() == 3 and len(warehouse.superseded()) == 2


def test_unreadable_files_report_parse_errors(spark):
    expected_errors = {
        None: "the file is empty",
        '{"info": {': "the file is cut off or is not JSON",
        "{'info': {}}": "the file is cut off or is not JSON",
        "{} {}": "the file is cut off or is not JSON",
        "{}, {}": "text follows the JSON value",
        "{}]]}": "text follows the JSON value",
        "[{}], [{}]": "text follows the JSON value",
        "[{}, 1]": "a document is not a JSON object",
        '{"info": {"overs": "20"}}': "a value does not fit the declared schema",
        '{"info": {"season": 2021, "weather": {}}}': None,
    }
    files_df = make_df(
        spark,
        "match_files",
        [{"file_name": "f", "body": body} for body in expected_errors],
    )
    assert (
        dict(collect_tuples(parse_files(files_df), "body", "problem"))
        == expected_errors
    )


def test_infer_schema_reports_field_types(spark):
    bodies = [
        '{"a": 1, "b": null, "c": [], "d": {}}',
        '[{"a": 2.5, "c": "x", "d": {}, "e": true}]',
    ]
    files_df = make_df(
        spark, "match_files", [{"file_name": "f", "body": body} for body in bodies]
    )
    assert sorted_tuples(infer_schema(parse_variant_documents(files_df))) == [
        ("a", "number", False, 2),
        ("b", "variant", True, 0),
        ("c", "variant", False, 2),
        ("d", "object", False, 2),
        ("e", "boolean", True, 1),
    ]


def test_raw_load_keeps_duplicates_reports_unreadable_files_and_overwrites(
    files, warehouse
):
    ingest.load_raw(files, warehouse)
    ids = [row.id for row in ingest.load_raw(files, warehouse).orderBy("id").collect()]
    assert ids == ["1", "2 a+b%20é[1]", "3", "3", "4", "4"]
    unreadable_df = warehouse.read("unreadable_files")
    assert sorted_tuples(unreadable_df, "file_name") == [("5.json",), ("6.json",)]


def test_lossless_load_keeps_every_field(spark, warehouse):
    document = golden_document() | {"notes": ["wet", {"delay": 1.5}]}
    files_df = make_df(
        spark, "match_files", [{"file_name": "1.json", "body": json.dumps(document)}]
    )
    stored = json.loads(ingest.load_lossless(files_df, warehouse).toJSON().first())
    assert stored.pop("other") | stored == document | {"id": "1"}


def test_lossless_load_keeps_last_value_of_duplicate_key(spark, warehouse, settings):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    files_df = make_df(
        spark, "match_files", [{"file_name": "1", "body": '{"meta": {"a": 1, "a": 2}}'}]
    )
    assert ingest.load_lossless(files_df, warehouse).first().meta.toPython() == {"a": 2}


def test_validation_quarantines_invalid_files_with_their_content(files, warehouse):
    verdicts = dict(
        collect_tuples(ingest.validate(files, warehouse), "file_name", "verdict")
    )
    expected = ["ok"] * 2 + ["duplicate_id"] * 3 + ["unreadable"] * 2 + ["no_documents"]
    assert verdicts == dict(zip(STAGED_FILES, expected))
    assert sorted_tuples(
        warehouse.read("quarantine"), "file_name", "verdict", "body"
    ) == [
        (name, verdicts[name], body)
        for name, body in STAGED_FILES.items()
        if verdicts[name] != "ok"
    ]


def test_refresh_recovers_after_interruption(spark, files, tmp_path, monkeypatch):
    def raise_interrupted(balls):
        raise InterruptedError

    tables_dir = str(tmp_path / "tables")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "summary_tables", raise_interrupted)
        refresh.refresh_tables(files, Warehouse.in_namespace(spark, "club", tables_dir))
    # Simulate a new session, whose catalog has no entries for the tables already on disk.
    spark.sql("DROP TABLE club.deliveries")

    tables = refresh.refresh_tables(files, Warehouse.in_namespace(spark, "club"))
    catalog_tables = (
        spark.sql("SHOW TABLES IN club").filter("NOT isTemporary").collect()
    )
    assert {row.tableName for row in catalog_tables} == set(tables) and len(
        tables
    ) == 14
    assert spark.table("club.match_info").count() == 2
    assert spark.table("club.deliveries").count() == 2 * 17
    assert read_table(spark, f"{tables_dir}/reports/quarantine").count() == 6


def test_new_namespace_defaults_to_catalog_location(spark):
    warehouse = Warehouse.in_namespace(spark, "county")
    warehouse.write("numbers", spark.range(3))
    assert spark.table("county.numbers").count() == 3
    assert warehouse.folder.endswith("county.db") and warehouse.table_names() == [
        "numbers"
    ]


def test_bloom_filter_allows_file_skipping_on_id_lookup(spark, warehouse):
    warehouse.write(
        "ids", spark.range(4000).repartition(4).selectExpr("string(id) AS id")
    )
    probe = f"parquet_bloom_probe('{warehouse.path('ids')}/*/*.parquet', 'id', '2000')"
    assert duckdb.sql(
        f"SELECT count_if(bloom_filter_excludes) FROM {probe}"
    ).fetchall() == [(3,)]
    assert warehouse.read("ids").filter("id = '2000'").count() == 1


def test_sql_parameters_are_bound_as_literals(spark):
    publish.register_temp_views(
        {"teams": spark.createDataFrame([("Reds",), ("O'Neill XI",)], "name string")}
    )
    statement = "SELECT name FROM teams WHERE name = :name"
    assert collect_tuples(publish.run_sql(spark, statement, name="O'Neill XI")) == [
        ("O'Neill XI",)
    ]
    assert publish.run_sql(spark, statement, name="x' OR 'a' = 'a").isEmpty()


def test_json_source_indexes_documents_in_each_readable_file(spark, tmp_path):
    bodies = {
        "a.json": '[{"meta": {"created": "x", "revision": 2}}, {"info": {"season": 2021}}]',
        "b.json": "{}",
        "c.json": "[]",
        "d.json": "{",
    }
    rows = [{"file_name": name, "body": body} for name, body in bodies.items()]
    assert sorted_tuples(
        loading.json_source(spark, write_dataset(tmp_path, match_files=rows))
    ) == [
        ("a.json", 0, '{"meta":{"created":"x"}}'),
        ("a.json", 1, '{"info":{"season":"2021"}}'),
        ("b.json", 0, "{}"),
    ]


def test_headers_are_flattened_with_map_fields_as_json_strings(spark, tmp_path):
    info = {
        "outcome": {"by": {"runs": 4}},
        "players": {"Reds": ["r1", None]},
        "teams": ["Reds"],
    }
    header = {"id": "1", "match_date": "2021-07-15", "info": info}
    raw_document = {"id": "1", "meta": {"created": "2021-07-15"}, "info": {"overs": 20}}
    dataset_dir = write_dataset(
        tmp_path, match_headers=[header, header, {"id": "2"}], match_docs=[raw_document]
    )
    columns = "id", "meta_date", "team1", "team2", "outcome", "players", "registry"
    expected_row = (
        "1",
        "2021-07-15",
        "Reds",
        None,
        '{"by":{"runs":4}}',
        '{"Reds":["r1",null]}',
        None,
    )
    assert sorted_tuples(matches.staged_info(spark, dataset_dir), *columns) == [
        expected_row,
        expected_row,
        ("2", *[None] * 6),
    ]
    assert collect_tuples(loading.raw_info(spark, dataset_dir)) == [
        ("1", "2021-07-15", '{"overs":20}')
    ]
