"""Data quality audits of the labs' records in the master data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from lensmill.functions.optics import (
    has_finite_power,
    index_band,
    is_finite,
    is_off_grid,
    job_meridian,
)
from lensmill.functions.times import LATEST_JOB_MS
from lensmill.operators.ranking import share_of_group
from lensmill.sources.tables import read_table

# Expected prescription limits: power and addition in dioptres, axis in degrees.
MAX_POWER = 10.75
MAX_ADDITION = 3.75
MAX_AXIS = 180

# A job timestamp before September 2001 indicates an unset clock or a value in seconds.
EARLIEST_PLAUSIBLE_MS = 1_000_000_000_000


def audit_index_bands(master: DataFrame) -> DataFrame:
    """Count each lab's jobs by recorded index and by the index expected for their power."""
    banded = master.select(
        col("lab_id").alias("lab"), "n_index", index_band(job_meridian()).alias("band")
    )
    counts = banded.groupBy("lab", "n_index", "band").count().dropna()
    return counts.withColumns(
        {
            "agrees": col("n_index") == col("band"),
            "share": share_of_group("count", "lab"),
        }
    )


def job_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each quality check, by name. A master row may fail several checks."""
    sph, cyl, axis, addition = (
        col(f"prescription.{name}") for name in ("sph", "cyl", "axis", "addition")
    )
    ts_ms = col("ts_ms")

    def is_out_of_range(power: Column, lower: float, upper: float) -> Column:
        return is_finite(power) & ~power.between(lower, upper)

    return {
        "no_index": col("n_index").isNull(),
        "no_power": ~has_finite_power(),
        "off_grid": is_off_grid(sph) | is_off_grid(cyl) | is_off_grid(addition),
        "plus_cyl": is_finite(cyl) & (cyl > 0),
        "out_of_range": (
            is_out_of_range(sph, -MAX_POWER, MAX_POWER)
            | is_out_of_range(cyl, -MAX_POWER, MAX_POWER)
            | is_out_of_range(addition, 0, MAX_ADDITION)
            | ~axis.between(0, MAX_AXIS)
        ),
        "bad_time": ts_ms.isNull()
        | ~ts_ms.between(EARLIEST_PLAUSIBLE_MS, LATEST_JOB_MS),
    }


def count_failed_checks(master: DataFrame) -> DataFrame:
    """Count rows and failures of each check per lab. Rows with a null lab form their own group."""
    failure_counts = (
        count_if(condition).alias(name)
        for name, condition in job_quality_checks().items()
    )
    return master.groupBy(col("lab_id").alias("lab")).agg(
        count("*").alias("jobs"), *failure_counts
    )


def index_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lab's recorded indexes with those expected from the power bands.

    Reads ``master_jobs``. For each ``lab``, recorded ``n_index`` and ``band``, returns the ``count``, its
    ``share`` of the lab's total and whether the index ``agrees`` with the band. A NaN power maps to band "0".
    """
    return audit_index_bands(read_table(spark, data_dir, "master_jobs"))


def prescription_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, anomalous prescriptions and invalid timestamps per lab.

    Covers every row of ``master_jobs``, including those excluded from the views. For each ``lab``, returns
    the number of ``jobs`` and one failure count column per check in ``job_quality_checks``.
    """
    return count_failed_checks(read_table(spark, data_dir, "master_jobs"))
