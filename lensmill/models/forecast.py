"""Forecast each lab's hourly production for one day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from lensmill.functions.times import floor_div
from lensmill.operators.hours import hour_start, jobs_in_hours
from lensmill.sources.tables import read_table

WEEKS = 3
TARGET_DAY = date(2024, 4, 8)

# Prior strength: at this many jobs per day, a lab's own weekday ratio and the global ratio have equal weight.
PRIOR_DAILY_JOBS = 100

_DAYS = 7 * WEEKS
_HOURS = 24


def forecast_day(master: DataFrame, day: date) -> DataFrame:
    """Forecast job counts for each UTC hour of ``day``, for every lab active in the preceding ``WEEKS`` weeks.

    The forecast is the lab's mean for the hour, scaled by the ratio of that weekday's volume to the daily
    average. Weekday volume is the median across weeks, so it is robust to a single outage or spike. Ratios
    for small labs are shrunk towards the global ratio. No data from ``day`` onwards is read.
    """
    first_hour = _first_hour(day)
    days_before = floor_div(first_hour - 1 - col("hour"), _HOURS) + 1
    week_cols = [f"week_{week}" for week in range(1, WEEKS + 1)]
    hourly_stats = (
        jobs_in_hours(master, range(first_hour - _DAYS * _HOURS, first_hour))
        .groupBy("lab", pmod("hour", lit(_HOURS)).alias("hour_of_day"))
        .agg(
            (count("*") / _DAYS).alias("mean"),
            *(
                count_if(days_before == 7 * lag).alias(name)
                for lag, name in enumerate(week_cols, start=1)
            ),
        )
    )
    weekday_median = sort_array(array(*map(F.sum, week_cols)))[WEEKS // 2]
    daily_mean = F.sum("mean")
    global_ratio = hourly_stats.agg(weekday_median / daily_mean).scalar()
    lab_stats = hourly_stats.groupBy("lab").agg(
        map_from_entries(collect_list(struct("hour_of_day", "mean"))).alias("means"),
        weekday_median.alias("weekday"),
        daily_mean.alias("average_day"),
    )
    ratio = (col("weekday") + PRIOR_DAILY_JOBS * global_ratio) / (
        col("average_day") + PRIOR_DAILY_JOBS
    )
    hourly_mean = coalesce(try_element_at("means", "hour_of_day"), lit(0.0))
    return lab_stats.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(_HOURS - 1)))
    ).select(
        "lab",
        hour_start(first_hour + col("hour_of_day")),
        (hourly_mean * ratio).alias("forecast"),
    )


def with_actuals(forecast: DataFrame, master: DataFrame, day: date) -> DataFrame:
    """Join the actual hourly job counts for ``day`` to its forecast."""
    first_hour = _first_hour(day)
    jobs = jobs_in_hours(master, range(first_hour, first_hour + _HOURS))
    actuals = jobs.groupBy("lab", hour_start(col("hour"))).count()
    return forecast.join(actuals, ["lab", "hour_start"], "left").select(
        "lab", "hour_start", coalesce("count", lit(0)).alias("actual"), "forecast"
    )


def production_forecast(
    spark: SparkSession, data_dir: str, day: date = TARGET_DAY
) -> DataFrame:
    """Forecast one day of each lab's production from the previous three weeks and join the actuals.

    Reads ``master_jobs``. Returns ``actual`` and ``forecast`` job counts for each ``lab`` active in those
    weeks and each ``hour_start`` of the UTC ``day``, for planning shifts and lens blanks.
    """
    master = read_table(spark, data_dir, "master_jobs")
    return with_actuals(forecast_day(master, day), master, day)


def _first_hour(day: date) -> int:
    return (day - date(1970, 1, 1)).days * _HOURS
