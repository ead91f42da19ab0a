"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "de": "sch ein ung ver ge ber tz keit ü ä lich au".split(),
    "fr": "eau ment oi é è que eux ç elle ier tre ou".split(),
}


def words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, n_words, lang)).capitalize() + "."


def make_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from the rows, coalesced to two partitions."""
    return spark.createDataFrame(rows, schema).coalesce(2)


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by doc_id, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def read_column(data_dir, table, key, column) -> dict:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[key], columns[column]))


def write_corpus(folder, documents=(), labels=()) -> str:
    """Write documents (doc_id, text, lang) and labels (doc_id, quality) and return the path."""
    document_rows = [
        (i, text, lang, "made-up", len(text or "")) for i, text, lang in documents
    ]
    tables = {
        "documents": (document_rows, DOCUMENT_SCHEMA),
        "labels": (labels, LABEL_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
