"""Test file parsing against Python's JSON parser on synthetic files corrupted at every position."""

import json
import random

import pytest
from pyspark.sql.types import ArrayType, LongType, MapType, StructType

from stumpline.queries import loading, upkeep
from stumpline.schema import DOCUMENT_SCHEMA
from stumpline.session import RECOMMENDED_SETTINGS
from stumpline.sources.documents import parse_variant_documents, parse_files
from tests.support.golden import golden_document
from tests.support.rows import make_df, sorted_tuples, collect_tuples, write_dataset

VALUES = [
    None,
    1,
    -1.5,
    2**63,
    "",
    "1",
    True,
    [],
    [None],
    [1],
    [[]],
    [{}],
    {},
    {"k": "v"},
]


def make_example_value(data_type):
    """Build a value of the given Spark type with every field populated."""
    if isinstance(data_type, StructType):
        return {field.name: make_example_value(field.dataType) for field in data_type}
    if isinstance(data_type, MapType):
        return {"key": make_example_value(data_type.valueType)}
    if isinstance(data_type, ArrayType):
        return [make_example_value(data_type.elementType)]
    return 1 if isinstance(data_type, LongType) else "text"


def conforms_to_schema(value, data_type):
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return type(value) is dict and all(
            conforms_to_schema(value.get(f.name), f.dataType) for f in data_type
        )
    if isinstance(data_type, MapType):
        return type(value) is dict and all(
            conforms_to_schema(v, data_type.valueType) for v in value.values()
        )
    if isinstance(data_type, ArrayType):
        return type(value) is list and all(
            conforms_to_schema(v, data_type.elementType) for v in value
        )
    return not isinstance(data_type, LongType) or (
        type(value) is int and abs(value) < 2**63
    )


def mutate_value(value):
    """Yield mutations of the value, placing each of VALUES at each nested position in turn."""
    yield from VALUES
    if isinstance(value, dict):
        for key, child in value.items():
            yield from (value | {key: mutated} for mutated in mutate_value(child))
    elif isinstance(value, list):
        yield from ([mutated, *value] for mutated in mutate_value(value[0]))


def corrupt_text(text):
    """Yield a truncation, a character deletion and a random insertion at every offset."""
    rng = random.Random(5)
    for offset in range(len(text) + 1):
        yield text[:offset]
        yield text[:offset] + text[offset + 1 :]
        yield text[:offset] + rng.choice('{}[]",:\\0 \n\0') + text[offset:]


def reference_parse_documents(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    documents = value if isinstance(value, list) else [value]
    return (
        documents if all(isinstance(document, dict) for document in documents) else None
    )


@pytest.fixture(scope="module")
def bodies():
    document = make_example_value(DOCUMENT_SCHEMA)
    texts = [
        *map(json.dumps, mutate_value(document)),
        *corrupt_text(json.dumps(document)),
    ]
    return dict(
        enumerate(
            [*texts, *corrupt_text(json.dumps([{"meta": {}}, {"innings": [{}]}]))]
        )
    )


@pytest.fixture(scope="module")
def files(spark, bodies):
    rows = [{"file_name": str(n), "body": body} for n, body in bodies.items()]
    return make_df(spark, "match_files", rows)


def test_file_is_readable_iff_valid_json_conforming_to_schema(files, bodies):
    for name, count, error in collect_tuples(
        parse_files(files), "file_name", "n_documents", "problem"
    ):
        body = bodies[int(name)]
        documents = reference_parse_documents(body)
        is_readable = documents is not None and conforms_to_schema(
            documents, ArrayType(DOCUMENT_SCHEMA)
        )
        assert (error is None, count) == (
            is_readable,
            len(documents) if is_readable else 0,
        ), body


def test_variant_parser_accepts_any_json_objects(files, bodies):
    actual_counts = dict(
        parse_variant_documents(files).groupBy("file_name").count().collect()
    )
    documents_by_file = {
        str(n): reference_parse_documents(body) for n, body in bodies.items()
    }
    assert actual_counts == {
        name: len(documents)
        for name, documents in documents_by_file.items()
        if documents
    }


@pytest.fixture(scope="module")
def plain(spark):
    """Create a Spark session without the recommended settings."""
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, RECOMMENDED_SETTINGS):
        session.conf.unset(key)
    return session


@pytest.fixture
def staged(tmp_path):
    """Return a function that writes a dataset with the given bodies as 1.json, 2.json and so on."""

    def write_files(*bodies, **tables):
        files = [
            {"file_name": f"{n}.json", "body": body} for n, body in enumerate(bodies, 1)
        ]
        return write_dataset(tmp_path, match_files=files, **tables)

    return write_files


def test_json_envelope_injection_cannot_overwrite_match(plain, staged):
    dataset_dir = staged(
        '[{"info":{"season":"x"}}]],"x":[1',
        '{"info":{"season":"x"}}]],"complete":true} junk',
        '[{"info":{"season":"x"}}],[{"meta":{"created":"x"}}]]} junk',
        '{"info":{"season":"x"}}],[{}]],"x":[[1',
        match_docs=[golden_document() | {"id": "1"}],
    )
    assert (
        collect_tuples(loading.validate_files(plain, dataset_dir), "verdict")
        == [("unreadable",)] * 4
    )
    assert loading.infer_schema(plain, dataset_dir).isEmpty()
    assert collect_tuples(
        upkeep.upsert_matches(plain, dataset_dir), "id", "action", "winner"
    ) == [("1", "kept", "Reds")]


def test_schema_inspection_includes_files_with_duplicate_keys(plain, staged):
    dataset_dir = staged('{"meta":{"created":"x","created":"y"},"dupkey":1}')
    assert sorted_tuples(loading.infer_schema(plain, dataset_dir)) == [
        ("dupkey", "number", False, 1),
        ("meta", "object", False, 1),
    ]
    assert collect_tuples(loading.schema_drift(plain, dataset_dir)) == [
        ("dupkey", 1, 1, "1.json")
    ]
    assert plain.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_map_keeps_last_value_of_duplicate_key(plain, staged):
    body = """{
        "info": {
            "players": {"T": ["a", "x"], "U": null, "T": ["a", "y"]},
            "registry": {"people": {"b": "0"}, "people": {"a": "1", "a": "2"}},
            "outcome": {"winner": "T", "by": {"runs": 1, "runs": 2}}
        },
        "innings": [{"team": "T", "overs": [{"over": 0, "deliveries": [{"batter": "a"}]}]}]
    }"""
    scorecards_df = loading.scorecards_from_files(plain, staged(body))
    assert collect_tuples(scorecards_df, "team", "did_not_bat", "result_by") == [
        ("T", "y", "T won by 2 runs")
    ]
    parsed_df = parse_files(
        make_df(plain, "match_files", [{"file_name": "1", "body": body}])
    )
    maps_df = parsed_df.selectExpr("inline(documents)").selectExpr(
        "to_json(info.players)", "to_json(info.registry)"
    )
    assert collect_tuples(maps_df) == [
        ('{"T":["a","y"],"U":null}', '{"people":{"a":"2"}}')
    ]


def test_number_in_string_field_preserves_digits(plain, staged):
    seasons = {
        "12345678.5": "12345678.5",
        "0.0001": "0.0001",
        "-1.10": "-1.10",
        "2E3": "2000",
        "1" * 42: "1" * 42,
        '"1.0E-4"': "1.0E-4",
        r'"\\\":1.5,"': '\\":1.5,',
        '[1.10, "2.50"]': '[1.10,"2.50"]',
    }
    dataset_dir = staged(
        *(
            f'{{"x": 0.5, "info": {{"season": {text} , "overs": 20}}}}'
            for text in seasons
        )
    )
    actual = sorted_tuples(loading.raw_matches(plain, dataset_dir), "id", "season")
    assert [season for _, season in actual] == list(seasons.values())


def test_both_readers_avoid_scientific_notation_and_reject_decimals_as_integers(
    plain, staged
):
    extras = '[{"overs": [{"deliveries": [{"extras": {"byes": 4.0, "penalty": 5}}]}]}]'
    meta = '{"data_version": 0.00000001, "revision": 25' + "0" * 40 + "}"
    body = f'{{"meta": {meta}, "info": {{"overs": 12345678.5}}, "innings": {extras}}}'
    dataset_dir = staged(body, '{"info": {"overs": 20.0}}')
    first_row, _ = sorted_tuples(loading.raw_matches_lossless(plain, dataset_dir))
    assert first_row == ("1", "0.00000001", "25" + "0" * 40, "12345678.5", 0, 5)
    assert loading.raw_matches(plain, dataset_dir).isEmpty()
