"""Last-write-wins deduplication of time-series points, keyed by series, tags and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from lensmill.operators.points import POINT_KEY, group_by_point_key, is_complete_point
from lensmill.sources.tables import read_table


def get_latest_writes(points: DataFrame) -> DataFrame:
    """Return the latest write for each point, breaking ``received_at`` ties by the largest ``amount``."""
    aggregated = group_by_point_key(points.filter(is_complete_point())).agg(
        F.max(struct("received_at", "amount")).alias("last"),
        count("*").alias("writes"),
        F.sum("amount").alias("written"),
    )
    overwritten = (col("written") - col("last.amount")).alias("overwritten")
    return aggregated.select(
        *POINT_KEY, "last.amount", "last.received_at", "writes", overwritten
    )


def points_last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the write log to the points that a time-series store would retain.

    Reads all series in ``production_points``. Lenses sent together share their tags and timestamp, so they
    overwrite each other in the store. For each point, returns its ``amount`` and ``received_at``, the
    number of ``writes`` and the production that was ``overwritten``.
    """
    return get_latest_writes(read_table(spark, data_dir, "production_points"))
