"""Aggregations for the two production views: job counts by index and lab, and by power, index and lab.

All layers share these functions, so batch and real-time counts stay consistent. Spark partially aggregates
before the shuffle, so even a skewed key with a third of all jobs shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lensmill.functions.optics import is_valid_job, job_meridian

INDEX_KEY = ("n_index", "lab")
POWER_KEY = ("meridian", *INDEX_KEY)


def with_view_keys(jobs: DataFrame) -> DataFrame:
    """Add the view key columns ``meridian`` and ``lab`` to typed jobs."""
    return jobs.withColumns({"meridian": job_meridian(), "lab": col("lab_id")})


def valid_jobs_with_keys(jobs: DataFrame) -> DataFrame:
    """Filter out invalid typed jobs and add the view key columns."""
    return with_view_keys(jobs.filter(is_valid_job()))


def count_by_power(jobs: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Count valid jobs by meridian, index and lab."""
    return valid_jobs_with_keys(jobs).groupBy(*extra_keys, *POWER_KEY).count()


def count_by_index(jobs: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Count valid jobs by index and lab."""
    return valid_jobs_with_keys(jobs).groupBy(*extra_keys, *INDEX_KEY).count()


def sum_by(df: DataFrame, keys: Sequence[str | Column], *measures: str) -> DataFrame:
    """Group by ``keys`` and sum each measure, keeping its column name."""
    return df.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def roll_up_to_index_view(power_view: DataFrame) -> DataFrame:
    """Roll up the power view to the index view without rescanning the jobs."""
    return sum_by(power_view, INDEX_KEY, "count")


def align_counts_by_key(keys: Sequence[str], **counts: DataFrame) -> DataFrame:
    """Combine each table's ``count`` by key, in a column named after its keyword, with 0 for missing keys.

    This is a full outer join written as a union and a sum: it takes one shuffle and holds no input in memory.
    """
    union_df = None
    for source_name, source_df in counts.items():
        measures = [
            (col("count") if name == source_name else lit(0)).alias(name)
            for name in counts
        ]
        padded_df = source_df.select(*keys, *measures)
        union_df = padded_df if union_df is None else union_df.unionByName(padded_df)
    return sum_by(union_df, keys, *counts)


def merge_views(
    batch_view: DataFrame,
    realtime_view: DataFrame,
    keys: Sequence[str] = POWER_KEY,
    *,
    known_keys_only: bool = False,
) -> DataFrame:
    """Return the batch count ``count_x``, real-time count ``count_y`` and their sum ``count`` per key.

    With ``known_keys_only``, drop keys that are not yet in the batch view.
    """
    aligned_df = align_counts_by_key(keys, count_x=batch_view, count_y=realtime_view)
    merged_df = aligned_df.withColumn("count", col("count_x") + col("count_y"))
    return merged_df.filter(col("count_x") > 0) if known_keys_only else merged_df


def upsert_outcome(was_stored: Column, is_changed: Column) -> Column:
    """Classify the result of upserting a key as ``insert``, ``update`` or ``keep``."""
    return when(~was_stored, "insert").when(is_changed, "update").otherwise("keep")
