"""Bucket jobs and monitored production by UTC hour, expressed as hours since the epoch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_seconds

from lensmill.functions.times import HOUR, MS_PER_HOUR, NS_PER_HOUR, floor_div
from lensmill.operators.points import filter_production_between


def jobs_in_hours(master: DataFrame, hours: range) -> DataFrame:
    """The ``lab`` and ``hour`` of every job in those hours that has a lab, whatever its prescription."""
    in_range = col("ts_ms").between(
        hours.start * MS_PER_HOUR, hours.stop * MS_PER_HOUR - 1
    )
    return master.filter(col("lab_id").isNotNull() & in_range).select(
        col("lab_id").alias("lab"), floor_div(col("ts_ms"), MS_PER_HOUR).alias("hour")
    )


def production_in_hours(points: DataFrame, hours: range) -> DataFrame:
    """Return ``lab``, ``hour`` and ``amount`` for each production point in ``hours``."""
    filtered_df = filter_production_between(
        points, hours.start * NS_PER_HOUR, hours.stop * NS_PER_HOUR - 1
    )
    return filtered_df.select(
        "lab", floor_div(col("ts_ns"), NS_PER_HOUR).alias("hour"), "amount"
    )


def hour_start(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to a timestamp column named ``hour_start``."""
    return timestamp_seconds(epoch_hour.cast("bigint") * HOUR).alias("hour_start")
