"""Reports that join the job history with the registry of licensed labs."""

from __future__ import annotations

from functools import cache
from string import ascii_lowercase, ascii_uppercase
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    lit,
    split,
    translate,
    trim,
    try_make_timestamp,
    when,
)

from lensmill.functions.optics import is_valid_job
from lensmill.functions.times import is_valid_job_time, local_day
from lensmill.operators.counts import align_counts_by_key
from lensmill.operators.lookups import with_join_hint
from lensmill.sources.tables import read_table

UNKNOWN_COUNTRY = "unknown"


def daily_production_by_country(master: DataFrame, labs: DataFrame) -> DataFrame:
    """Count valid jobs and active labs by country, index and the lab's local date.

    Jobs from labs that are unregistered or have no valid time zone are kept and fall back to UTC.
    """
    lab_lookup = labs.select(
        "lab_id", "country", _valid_iana_zone(col("time_zone")).alias("zone")
    )
    valid_jobs = master.filter(is_valid_job() & is_valid_job_time(col("ts_ms")))
    enriched_jobs = valid_jobs.join(with_join_hint(lab_lookup), "lab_id", "left")
    per_lab = enriched_jobs.groupBy(
        coalesce("country", lit(UNKNOWN_COUNTRY)).alias("country"),
        local_day(col("ts_ms"), coalesce("zone", lit("UTC"))).alias("local_day"),
        "n_index",
        "lab_id",
    ).count()
    return per_lab.groupBy("country", "local_day", "n_index").agg(
        F.sum("count").alias("count"), count("*").alias("labs")
    )


def audit_lab_ids(master: DataFrame, labs: DataFrame) -> DataFrame:
    """Classify each lab id as ``active``, ``silent`` (registered but without jobs), ``variant`` or ``unknown``.

    A variant differs from a registered id only in leading or trailing spaces and ASCII letter case.
    """
    lab_counts = align_counts_by_key(
        ["lab_id"],
        jobs=master.filter(col("lab_id").isNotNull()).withColumn("count", lit(1)),
        licences=labs.withColumn("count", lit(1)),
    )
    is_registered = col("licences") > 0
    normalised_id_window = Window.partitionBy(
        translate(trim("lab_id"), ascii_uppercase, ascii_lowercase)
    )
    exact_id = when(is_registered, col("lab_id"))
    matched = lab_counts.withColumn(
        "registered_id", coalesce(exact_id, F.min(exact_id).over(normalised_id_window))
    )
    status = (
        when(is_registered & (col("jobs") > 0), "active")
        .when(is_registered, "silent")
        .when(col("registered_id").isNotNull(), "variant")
        .otherwise("unknown")
    )
    return matched.select("lab_id", "jobs", status.alias("status"), "registered_id")


def country_daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily production per country and index, using each lab's local time zone.

    Reads ``master_jobs`` and ``labs``. Returns the job ``count`` and the number of distinct ``labs`` for each
    ``country``, ``local_day`` and ``n_index``. Labs with no country in the registry are grouped under "unknown".
    """
    master, labs = (
        read_table(spark, data_dir, name) for name in ("master_jobs", "labs")
    )
    return daily_production_by_country(master, labs)


def lab_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt lab ids that split counts, unlicensed senders and registered labs with no jobs.

    Returns every ``lab_id`` in ``master_jobs`` or ``labs`` with its master row count as ``jobs``, its ``status``
    (see ``audit_lab_ids``) and the matching ``registered_id``, if any.
    """
    master, labs = (
        read_table(spark, data_dir, name) for name in ("master_jobs", "labs")
    )
    return audit_lab_ids(master, labs)


def _valid_iana_zone(zone: Column) -> Column:
    """Return ``zone`` if it is a supported IANA name, else null. Spark alone also accepts ``PST`` or ``+01:00``."""
    is_iana_name = array_contains(split(lit(_iana_zone_names()), ","), zone)
    is_supported = try_make_timestamp(
        *map(lit, (2000, 1, 1, 0, 0, 0)), zone
    ).isNotNull()
    return when(is_iana_name & is_supported, zone)


@cache
def _iana_zone_names() -> str:
    return ",".join(sorted(available_timezones()))
