"""Entry points that run each corpus operator on a dataset directory, given ``(spark, data_dir)``.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) for manually reviewed documents, and ``embeddings`` (vec_id,
embedding). The TOKENIZER_DIR environment variable points to the directory of vocabulary files.
"""

import os
import zlib
from importlib import resources
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from stumpline.llm import arrays, columns
from stumpline.llm.domains import fit_domain_classifier
from stumpline.llm.embedding_dedup import embedding_components
from stumpline.llm.jaccard_join import jaccard_components
from stumpline.llm.license_templates import COMMON_NAMES, TEMPLATES
from stumpline.llm.licenses import scan_licenses
from stumpline.llm.line_dedup import remove_repeated_lines
from stumpline.llm.mixing import Mixture, fit_mixture, assign_sampling_rates
from stumpline.llm.pieces import encode_pieces
from stumpline.llm.quality import fit_quality_model, score_quality
from stumpline.llm.rule_ensemble import RuleEnsemble
from stumpline.llm.suffix_dedup import remove_repeated_strings
from stumpline.llm.token_files import write_tokens
from stumpline.sources.storage import new_folder

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_cross_check_sql(name: str) -> str:
    """Read the named DuckDB query from this package's SQL files."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit quality rules on two thirds of the labels, holding out the rest for evaluation."""
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def fit_language_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates for ``LANGUAGE_WEIGHTS``, trusting only reviewed documents' ``lang``."""
    language_tags = documents.select("doc_id", col("lang").alias("domain"))
    reviewed_tags = language_tags.join(labels.select("doc_id"), "doc_id", "left_semi")
    return fit_mixture(
        documents, fit_domain_classifier(documents, reviewed_tags), LANGUAGE_WEIGHTS
    )


def piece_encoding(documents: DataFrame) -> DataFrame:
    """Return each row's four best segmentations and whether the best one round-trips exactly."""
    encoded_df = encode_pieces(
        documents.select("doc_id", "text"), vocabulary_file(PIECE_MODEL)
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "score",
        "alternatives",
        "decoded",
        (col("decoded") == columns.text_or_empty()).alias("round_trip"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, data_dir)
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored_df = score_quality(documents, model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's location and checksum."""

    @arrow_udf("long")
    def compute_checksum(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(id_lists)
        ids = ids.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    token_dataset = write_tokens(
        read_table(spark, data_dir),
        new_folder(spark, "tokens"),
        vocabulary_file(WORD_VOCABULARY),
        END_OF_DOCUMENT,
        by_word=True,
    )
    return token_dataset.digests(compute_checksum("ids").alias("ids_crc32"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 3-word shingle Jaccard similarity >= 0.9."""
    return jaccard_components(read_table(spark, data_dir), width=3, percent=90)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.95, and the vector to keep from each."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. The base columns cover only the three common names."""
    common_template_ids = [TEMPLATES.index(name) for name in COMMON_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match.template.isin(common_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.first_word).alias("first_word"),
        array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long or frequent runs of lines that already appear earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's N-best SentencePiece segmentations and the decoded text."""
    return piece_encoding(read_table(spark, data_dir))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and summarise the removed and kept bytes per document."""
    return remove_repeated_strings(read_table(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def soft_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posterior, sampling rate and copies in the target mixture."""
    documents = read_table(spark, data_dir)
    mixture = fit_language_mixture(documents, read_table(spark, data_dir, "labels"))
    domains = array(*map(lit, mixture.classifier.domains)).cast("array<string>")
    top_domain_index = (
        array_position("posterior", array_max("posterior")).cast("int") - 1
    )
    return assign_sampling_rates(documents, mixture).select(
        "doc_id",
        "source",
        "n_tokens",
        get(domains, top_domain_index).alias("domain"),
        arrays_zip(domains.alias("domain"), col("posterior").alias("share")).alias(
            "posterior"
        ),
        "rate",
        "copies",
    )
