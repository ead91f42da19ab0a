"""Deduplication and counting of duplicate deliveries.

``distinct`` would shuffle every delivery. Instead, each innings is split into buckets (tiles) of
8 overs by 8 balls, and each delivery sets one bit in its bucket's 64-bit bitmap. Duplicates set
the same bit, so map-side aggregation removes any number of them and only a few bitmaps per
innings are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    getbit,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    when,
)

from stumpline.functions.scoring import sum_columns
from stumpline.schema import INNINGS_KEY

_LOW_BITS = 3
_COPIES_PER_CHUNK = 100_000


def _bitmap_bucket_columns() -> list[Column]:
    return [
        shiftright("over_no", 3).alias("over_tile"),
        shiftright("ball", 3).alias("ball_tile"),
    ]


def _delivery_bitmap(condition: Column | None = None) -> Column:
    """Aggregate a bucket into a bitmap with one bit set per delivery that meets the condition."""
    bit = expr("shiftleft(1L, int((over_no & 7) * 8 + (ball & 7)))")
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def _count_distinct_deliveries(condition: Column | None = None) -> Column:
    return bit_count(_delivery_bitmap(condition))


def aggregate_distinct_deliveries(
    balls: DataFrame,
    group_by: Sequence[str],
    sums: Mapping[str, Column | str] | None = None,
    counts: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by the ``group_by`` columns, counting each delivery once.

    ``sums`` maps output names to integer columns to sum, treating nulls as 0. ``counts`` maps
    output names to conditions to count. ``partition_by`` lists the keys of a downstream
    aggregation or window, so that it needs no extra shuffle.

    Each sum uses one bitmap for each of the value's three low bits. The high bits, which are 0
    for typical scores, are added to the grouping key so that the sum is exact for any value.
    """
    sums, counts = sums or {}, counts or {}
    bucket_key = [*dict.fromkeys([*INNINGS_KEY, *group_by]), *_bitmap_bucket_columns()]
    measures = []
    for name, column in sums.items():
        value = coalesce(column, lit(0))
        high_bits = value.bitwiseAND(-(1 << _LOW_BITS))
        bucket_key.append(high_bits)
        total = high_bits * _count_distinct_deliveries()
        for bit in range(_LOW_BITS):
            total += _count_distinct_deliveries(value.bitwiseAND(1 << bit) != 0) * (
                1 << bit
            )
        measures.append(total.alias(name))
    measures += [
        _count_distinct_deliveries(condition).alias(name)
        for name, condition in counts.items()
    ]

    bucket_totals = balls.groupBy(*bucket_key).agg(*measures)
    if partition_by:
        bucket_totals = bucket_totals.repartition(*partition_by)
    return bucket_totals.groupBy(*group_by).agg(*sum_columns(*sums, *counts))


def delivery_sets(balls: DataFrame, *columns: str) -> DataFrame:
    """Build a delivery bitmap per innings, bucket and ``columns``, with its bit count in ``size``.

    Logic that depends only on those columns can run once per bitmap, before :func:`members`.
    """
    bitmaps = balls.groupBy(*INNINGS_KEY, *_bitmap_bucket_columns(), *columns).agg(
        _delivery_bitmap().alias("mask")
    )
    return bitmaps.withColumn("size", bit_count("mask"))


def members(bitmaps: DataFrame) -> DataFrame:
    """Explode :func:`delivery_sets` into one row per delivery, with ``over_no`` and ``ball``."""
    offsets = explode(sequence(lit(0), lit(7)))
    return (
        bitmaps.withColumn("over_offset", offsets)
        .withColumn("mask", expr("shiftright(mask, over_offset * 8) & 255"))
        .filter(col("mask") != 0)
        .withColumn("ball_offset", offsets)
        .filter(getbit("mask", "ball_offset") == 1)
        .withColumn("over_no", col("over_tile") * 8 + col("over_offset"))
        .withColumn("ball", col("ball_tile") * 8 + col("ball_offset"))
        .drop("over_tile", "over_offset", "ball_tile", "ball_offset", "mask", "size")
    )


def count_delivery_copies(balls: DataFrame) -> DataFrame:
    """Count the rows of each delivery (``copies``) and of the previous ball (``copies_before``)."""
    # Each bucket holds counters for eight balls of an over. Its last ball is also counted in the
    # next bucket, to provide copies_before there.
    buckets = sequence(shiftright("ball", 3), shiftright(col("ball") + 1, 3))
    offset = col("ball") - col("ball_tile") * 8
    counters = array(*(count_if(offset == n) for n in range(-1, 8)))
    return (
        balls.withColumn("ball_tile", explode(buckets))
        .groupBy(*INNINGS_KEY, "over_no", "ball_tile")
        .agg(counters.alias("counters"))
        .select("*", posexplode("counters").alias("index", "copies"))
        .filter((col("index") > 0) & (col("copies") > 0))
        .select(
            *INNINGS_KEY,
            "over_no",
            (col("ball_tile") * 8 + col("index") - 1).alias("ball"),
            "copies",
            get("counters", col("index") - 1).alias("copies_before"),
        )
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def repeated(value: Column, copies: Column | None = None) -> Column:
    """Return an array of ``value`` repeated ``copies`` times (default: the ``copies`` column)."""
    return array_repeat(
        value, (col("copies") if copies is None else copies).cast("int")
    )


def restore_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times.

    Each match stays in one partition, except that heavily duplicated rows are spread out in chunks.
    Shuffling only those chunks would need a second pass over all rows, which costs more than this
    full shuffle.
    """
    chunk_start = explode(sequence(lit(1), "copies", lit(_COPIES_PER_CHUNK)))
    chunk_end = least(col("first_copy") + (_COPIES_PER_CHUNK - 1), "copies")
    # Use an explicit partition count: chunks are tiny until exploded, so AQE would coalesce them.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("first_copy", chunk_start)
        .repartition(n_partitions, "id", "first_copy")
        .withColumn("copy", explode(sequence("first_copy", chunk_end)))
        .drop("copies", "first_copy", "copy")
    )
