"""Corpus pipeline that filters, deduplicates, resamples and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. ``sf_dir`` is the dataset directory, whose ``labels``
table is used to train the two classifiers.

Every stage treats null text as empty, accepts null or duplicate doc_ids, passes extra columns
through regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from stumpline.llm import columns, queries
from stumpline.llm.jaccard_join import drop_near_duplicates
from stumpline.llm.line_dedup import remove_repeated_lines
from stumpline.llm.mixing import sample_mixture
from stumpline.llm.quality import filter_by_quality
from stumpline.sources.storage import Scratch, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules. If no rows are labelled, all rows are kept."""
    model = queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, including single lines that are long or frequent.

    Modified rows have ``n_chars`` recomputed and are dropped if their text becomes blank.
    """
    other_columns = struct("*").withField("text", lit("")).alias("row")
    deduped = remove_repeated_lines(docs.select("doc_id", "text", other_columns))
    changed = col("n_removed") > 0
    n_chars = when(changed, length("text")).otherwise(col("row.n_chars"))
    filtered = deduped.filter(~changed | col("text").rlike(r"\S")).withColumn(
        "n_chars", n_chars
    )
    return columns.unpack_input_columns(filtered, "text", "n_chars")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows to match each language's target token share.

    If no rows are labelled, each row is kept exactly once.
    """
    mixture = queries.fit_language_mixture(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return sample_mixture(docs, mixture)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id and SentencePiece token ids, verified by round-trip decoding."""
    return queries.piece_encoding(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("mixing", mix_languages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    *preprocessing_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir), last_name)
