"""Tests for deduplicating deliveries and restoring duplicate rows."""

from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from stumpline.operators import repeats
from stumpline.schema import DELIVERY_KEY, INNINGS_KEY
from tests.support.rows import (
    assert_same_rows,
    ball,
    make_df,
    sorted_tuples,
    collect_tuples,
)

POSITIONS = [
    (over, n) for over in (-9, -1, 0, 7, 8, 63, 64, 2**62) for n in (0, 7, 8, 9, 64)
]
VALUES = [None, -(2**40), -8, -1, 0, 1, 7, 8, 2**40 + 3]


def make_edge_case_balls():
    return [
        ball(*position, VALUES[n % len(VALUES)]) for n, position in enumerate(POSITIONS)
    ]


def test_totals_are_exact_for_edge_case_positions_and_values(spark):
    rows = make_edge_case_balls()
    totals_df = repeats.aggregate_distinct_deliveries(
        make_df(spark, "ball_log", rows * 2 + rows[:7]),
        INNINGS_KEY,
        sums={"runs": "total"},
        counts={"scoring": col("total") > 0},
    )
    values = [row["total"] or 0 for row in rows]
    assert collect_tuples(totals_df) == [
        ("1", "Reds", sum(values), sum(value > 0 for value in values))
    ]


def test_delivery_sets_round_trip_to_distinct_deliveries(spark):
    balls_df = make_df(spark, "ball_log", make_edge_case_balls() * 3).select(
        *DELIVERY_KEY, "total"
    )
    restored_df = repeats.members(repeats.delivery_sets(balls_df, "total"))
    assert_same_rows(restored_df.select(*balls_df.columns), balls_df.distinct())


def test_duplicates_are_counted_across_long_over(spark):
    balls_df = make_df(spark, "ball_log", [ball(0, n) for n in (0, 7, 7, 8, 15, 24)])
    counts = sorted_tuples(
        repeats.count_delivery_copies(balls_df), "ball", "copies", "copies_before"
    )
    assert counts == [(0, 1, 0), (7, 2, 0), (8, 1, 2), (15, 1, 0), (24, 1, 0)]


def test_restore_copies_spreads_hot_key_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("hot", 1_000_001), ("cold", 1)], "id string, copies long"
    )
    restored_df = repeats.restore_copies(counts_df).withColumn(
        "task", spark_partition_id()
    )
    distribution_df = restored_df.groupBy("id").agg(
        count("*"), count_distinct("task") > 1
    )
    assert sorted(collect_tuples(distribution_df)) == [
        ("cold", 1, False),
        ("hot", 1_000_001, True),
    ]
