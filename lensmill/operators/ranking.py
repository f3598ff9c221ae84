"""Window functions for ranks, shares and running sums. Apply them to aggregated rows, never to individual jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, try_divide

from lensmill.operators.evaluation import checkpoint_to_storage

LEADERBOARD_SIZE = 11


def with_rank(
    df: DataFrame, within: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add the 1-based row number within each group as ``place``. Groups must be small, such as one row per lab."""
    return _with_row_number(df, within, order).withColumn(
        "place", col("place").cast("bigint")
    )


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order: Sequence[str | Column], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group. Each task applies the limit locally before the shuffle."""
    top_df = _with_row_number(df, within, order).filter(col("place") <= size)
    return top_df.withColumn("place", col("place").cast("bigint"))


def leaderboard_order(score_col: str) -> list[Column]:
    """Return the leaderboard sort order: score descending, with ties broken by lab descending."""
    return [desc(score_col), desc("lab")]


def share_of_group(measure: str, *within: str) -> Column:
    """Return each row's fraction of its group total, or null if the total is 0."""
    return try_divide(col(measure), F.sum(measure).over(Window.partitionBy(*within)))


def running_sum(
    measure: str | Column, within: Sequence[str], *order: str | Column
) -> Column:
    """Return the cumulative sum within a small group, including the current row and its ties."""
    return F.sum(measure).over(Window.partitionBy(*within).orderBy(*order))


def with_running_sum(
    df: DataFrame,
    measure: str | Column,
    within: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Add the ``running_sum`` as ``up_to_here`` and the group total as ``of_group``, for groups of any size.

    Rows are range-partitioned by group and sort order. Each task computes a local running sum, offset by
    the totals of the preceding partitions. Spark samples to choose the range boundaries, so a checkpoint
    ensures that both steps see the same partitions.
    """
    partitioned_df = df.repartitionByRange(*within, *order).withColumn(
        "range_no", spark_partition_id()
    )
    checkpointed_df = checkpoint_to_storage(partitioned_df)
    range_keys = [*within, "range_no"]
    range_totals = checkpointed_df.groupBy(*range_keys).agg(
        F.sum(measure).alias("of_range")
    )
    offsets = range_totals.select(
        *range_keys,
        (running_sum("of_range", within, "range_no") - col("of_range")).alias(
            "before_range"
        ),
        F.sum("of_range").over(Window.partitionBy(*within)).alias("of_group"),
    )
    cumulative_sum = col("before_range") + running_sum(measure, range_keys, *order)
    return checkpointed_df.join(offsets, range_keys).select(
        *df.columns, cumulative_sum.alias("up_to_here"), "of_group"
    )


def _with_row_number(
    df: DataFrame, within: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
