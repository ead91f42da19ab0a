"""Skew-aware joins and a Bloom filter that reduces the rows shuffled by a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_FILTER_WORD_BITS = 20
_BITS_PER_KEY = 4


def join_grouped(
    df: DataFrame,
    aggregated_df: DataFrame,
    join_key: str | Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join to a DataFrame aggregated by the join key, allowing Spark to split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. The aggregate is
    already partitioned by the key, so a plain join would send all rows of a hot key to one task.
    """
    return df.join(aggregated_df.hint("rebalance"), join_key, how)


def _bloom_word_and_mask(key_cols: Sequence[str | Column]) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit word in the Bloom filter and its bitmask in that word."""
    key_hash = xxhash64(*key_cols)
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        position = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS), mask


def flag_possible_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col`` to mark rows whose key may be in ``keys``, with no false negatives.

    ``df`` is not shuffled. Only a Bloom filter of the keys is broadcast, capped at about a million
    words regardless of the key count. With ten million keys the false positive rate is about 5%.
    Key comparison is null-safe.
    """
    word_index, mask = _bloom_word_and_mask(
        [keys[name].try_cast(df.schema[name].dataType) for name in keys.columns]
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask(keys.columns)
    return (
        df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(
            flag_col, coalesce(col("_bits").bitwiseAND(mask) == mask, lit(False))
        )
        .drop("_word", "_bits")
    )
