"""Column expressions and projections shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lpad,
    struct,
    unhex,
    xxhash64,
)

MAX_DOC_ID = 2**63 - 1


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def content_key(*values: Column | str) -> Column:
    """Return a 16-byte hash of the values, wide enough to use as a key at any corpus size."""
    halves = (lpad(F.hex(xxhash64(lit(seed), *values)), 16, "0") for seed in (1, 2))
    return unhex(concat(*halves))


def document_key() -> Column:
    """Return a surrogate key that identifies a document even when IDs are null or duplicated."""
    return content_key(document_id(), text_or_empty())


def document_sort_key() -> Column:
    """Return a sort key that orders documents by ID (nulls last), then by document key."""
    return struct(
        coalesce(document_id(), lit(MAX_DOC_ID)).alias("id"),
        document_key().alias("key"),
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer inlines a plain projection into every filter and lambda that uses it, which is
    very expensive for expressions that scan a whole text. Generator output is not inlined.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def pack_input_columns(rows: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` and add the working columns alongside it."""
    return rows.select(struct("*").alias("row"), *working_cols)


def unpack_input_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns in ``row`` and add the result columns, replacing any of the same name."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): col("row").getField(name).alias(name) for name in names}
    return rows.select(*(columns | {name: col(name) for name in result_cols}).values())
