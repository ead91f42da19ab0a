"""Cumulative and rolling sums over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
)

from stumpline.sources.storage import store

_ROWS_PER_BLOCK = 10_000


def running_totals(
    df: DataFrame, group_col: str, order_cols: Sequence[str], **measures: Column | str
) -> DataFrame:
    """Add the cumulative sum of each measure within its group, including the current row.

    Rows are range-partitioned by (group_col, order_cols), so a large group spans many partitions.
    Each partition is summed independently and offset by the totals of the preceding ones. Range
    boundaries are sampled, so the data is materialized to give both passes the same partitioning.
    """
    partitioned = df.repartitionByRange(group_col, *order_cols).withColumn(
        "segment", spark_partition_id()
    )
    segments = store(partitioned, "segments")

    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = segments.groupBy(group_col, "segment").agg(
        *(
            coalesce(F.sum(F.sum(measure)).over(preceding_window), lit(0)).alias(name)
            for name, measure in measures.items()
        )
    )
    cumulative_window = (
        Window.partitionBy(group_col, "segment")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: col(name) + F.sum(measure).over(cumulative_window)
        for name, measure in measures.items()
    }
    return (
        segments.join(offsets, [group_col, "segment"])
        .withColumns(totals)
        .drop("segment")
    )


def trailing_totals(
    df: DataFrame,
    group_col: str,
    position_col: str,
    window_size: int,
    **measures: Column | str,
) -> DataFrame:
    """Add the rolling sum of each measure over the last ``window_size`` rows of its group.

    ``position_col`` must number each group's rows consecutively. It is used to split groups into
    blocks, and the last rows of each block are replicated into the next to complete its windows.
    """
    row_block = floor(col(position_col) / _ROWS_PER_BLOCK)
    last_overlap_block = floor((col(position_col) + window_size - 1) / _ROWS_PER_BLOCK)
    rolling_window = (
        Window.partitionBy(group_col, "block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("block", explode(sequence(row_block, last_overlap_block)))
        .withColumns(
            {
                name: F.sum(measure).over(rolling_window)
                for name, measure in measures.items()
            }
        )
        .filter(col("block") == row_block)
        .drop("block")
    )
