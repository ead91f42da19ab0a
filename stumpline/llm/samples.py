"""Bounded samples of labelled texts, for fitting a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from stumpline.llm import columns


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return (key, text, label) for the ``max_rows`` label rows with the smallest hashes.

    ``labels`` must have ``doc_id`` and ``label_col`` columns. Rows with a null in either column or
    no matching document are ignored, and a document with two labels appears once per label. At
    most ``max_rows`` labels are broadcast, so no text is shuffled.
    """
    texts = documents.select(columns.document_id(), columns.text_or_empty())
    valid_labels = (
        labels.select(columns.document_id(), col(label_col).alias("label"))
        .dropna()
        .distinct()
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Filter out hashes too large to be selected, so the final top-N task processes few rows.
    hash_fraction = shiftrightunsigned(xxhash64("doc_id", "label"), 11) / 2**53
    is_candidate = hash_fraction * valid_labels.count() < 2 * max_rows + 100
    sampled_labels = (
        valid_labels.filter(is_candidate).orderBy(hash_fraction).limit(max_rows)
    )
    key = columns.content_key("doc_id", "text", "label").alias("key")
    return texts.join(broadcast(sampled_labels), "doc_id").select(key, "text", "label")


def sort_and_limit(sample_df: DataFrame, max_rows: int) -> DataFrame:
    """Deduplicate a sample, sort it by key and cap it at ``max_rows``, even if ids repeat.

    The resulting order is deterministic.
    """
    return sample_df.distinct().orderBy("key").limit(max_rows).drop("key")
