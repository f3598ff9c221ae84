"""Batch jobs over the full history of monitoring points: downsampling, alerts and reconciliation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, sort_array, when

from lensmill.functions.times import MINUTE, time_bucket, time_bucket_from_ns
from lensmill.operators.counts import align_counts_by_key, sum_by
from lensmill.operators.hours import hour_start, jobs_in_hours, production_in_hours
from lensmill.operators.points import ReceivedTimeRange, production_points
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sources.tables import read_table

WIDTH_MINUTES = (5, 10, 60, 1440)

DOWNSAMPLED_LAYOUT = TableLayout(
    "bucket_start timestamp, lab string, production bigint, points bigint, width_minutes int",
    partition_by=("width_minutes",),
)


def downsample(
    points: DataFrame, width_minutes: Sequence[int] = WIDTH_MINUTES
) -> DataFrame:
    """Sum production and count points per lab and time bucket, rolling up the finest buckets to each width."""
    finest_bucket = time_bucket_from_ns(col("ts_ns"), math.gcd(*width_minutes) * MINUTE)
    buckets_by_width = (
        production_points(points)
        .groupBy(finest_bucket.alias("bucket_start"), "lab")
        .agg(F.sum("amount").alias("production"), count("*").alias("points"))
        .withColumn("width_minutes", explode(lit(list(width_minutes))))
        .withColumn(
            "bucket_start",
            time_bucket(col("bucket_start"), col("width_minutes") * MINUTE),
        )
    )
    return sum_by(
        buckets_by_width,
        ["width_minutes", "bucket_start", "lab"],
        "production",
        "points",
    )


def detect_production_drops(
    points: DataFrame, hours: range, min_baseline: int = 3, drop_factor: int = 4
) -> DataFrame:
    """Return the hours in which a lab's production fell below its baseline divided by ``drop_factor``.

    The baseline is the median of the same hour on the previous three days. Each hourly total is
    exploded to the three later hours it is compared with, so an hour with no points can trigger
    an alert without a cross join of all labs and hours.
    """
    hourly_totals = sum_by(
        production_in_hours(points, hours), ["lab", "hour"], "amount"
    )
    shifted_totals = (
        hourly_totals.withColumn("days_before", explode(lit([0, 1, 2, 3])))
        .withColumn("hour", col("hour") + 24 * col("days_before"))
        .filter(col("hour").between(hours.start + 3 * 24, hours.stop - 1))
    )
    production, *prior_production = (
        F.sum(when(col("days_before") == days, col("amount")).otherwise(0))
        for days in range(4)
    )
    with_baseline = shifted_totals.groupBy("lab", hour_start(col("hour"))).agg(
        production.alias("production"),
        sort_array(array(*prior_production))[1].alias("usual"),
    )
    baseline = col("usual")
    return with_baseline.filter(
        (baseline >= min_baseline) & (col("production") * drop_factor < baseline)
    )


def reconcile_production(
    master: DataFrame, points: DataFrame, hours: range
) -> DataFrame:
    """Compare job counts in the master data with monitored production, per lab and hour."""
    jobs = jobs_in_hours(master, hours).withColumn("count", lit(1))
    monitored = production_in_hours(points, hours).withColumnRenamed("amount", "count")
    difference = col("production") - col("jobs")
    status = (
        when(difference == 0, "match").when(difference < 0, "under").otherwise("over")
    )
    return (
        align_counts_by_key(["hour", "lab"], jobs=jobs, production=monitored)
        .select(hour_start(col("hour")), "lab", "jobs", "production")
        .withColumns({"difference": difference, "status": status})
    )


def production_downsample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample production to four resolutions for long-range queries, writing one partition per resolution.

    Reads ``production_points``. For ``width_minutes`` of 5, 10, 60 and 1440, returns the number of
    ``points`` and the total ``production`` for each ``bucket_start`` and ``lab`` that has data.
    """
    downsampled = downsample(read_table(spark, data_dir, "production_points"))
    table = PublishedTable(
        spark, output_dir or new_work_path(spark, "resolutions"), DOWNSAMPLED_LAYOUT
    )
    return table.publish(downsampled).read().select(*downsampled.columns)


def production_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a lab produced less than a quarter of its baseline for that time of day.

    Reads ``production_points``. Each alert contains the ``lab``, ``hour_start``, ``production`` and
    baseline (``usual``). Partially monitored hours and hours with a low baseline never trigger an alert.
    """
    points = read_table(spark, data_dir, "production_points")
    return detect_production_drops(points, ReceivedTimeRange.of(points).whole_hours())


def jobs_points_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monitoring with the master data over the monitored hours to find missing and duplicate points.

    For each ``hour_start`` and ``lab``, returns ``jobs`` from ``master_jobs``, ``production`` from
    ``production_points`` and their ``difference``. ``status`` marks monitoring as "match", "under" or "over".
    """
    points = read_table(spark, data_dir, "production_points")
    return reconcile_production(
        read_table(spark, data_dir, "master_jobs"),
        points,
        ReceivedTimeRange.of(points).whole_hours(),
    )
