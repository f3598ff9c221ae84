"""Parse jobs in the legacy format, which contains arrays of lens designs and labs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, inline, posexplode_outer, when

from lensmill.functions.products import product_key
from lensmill.functions.times import LATEST_JOB_MS, parse_epoch_ms, iso_to_ms
from lensmill.operators.evaluation import with_columns_once

PRODUCT = ("design_name", "design_type")


def design_job_ms() -> Column:
    """Parse the job's ``ts_text`` to epoch milliseconds, or null if it is invalid."""
    epoch_ms = parse_epoch_ms(col("ts_text"))
    return coalesce(
        iso_to_ms(col("ts_text")), when(epoch_ms <= LATEST_JOB_MS, epoch_ms)
    )


def producing_lab() -> Column:
    """Return the first element of the job's ``lab`` array, or null if there is none."""
    return get("lab", 0)


def with_product_key(df: DataFrame) -> DataFrame:
    """Add a ``product_key`` column derived from the design name and type."""
    return df.withColumn(
        "product_key", product_key(col("design_name"), col("design_type"))
    )


def flatten_designs(design_jobs: DataFrame) -> DataFrame:
    """Explode to one row per design, numbered from 1. A job with no designs keeps a row with null design fields."""
    jobs = design_jobs.select(
        design_job_ms().alias("ts_ms"),
        "product_id",
        producing_lab()["lab_name"].alias("lab_id"),
        producing_lab()["country"].alias("country"),
        "design",
    )
    exploded_df = jobs.select(
        "*", posexplode_outer("design").alias("position", "entry")
    )
    return with_product_key(
        exploded_df.select(
            "ts_ms",
            "product_id",
            "lab_id",
            "country",
            (col("position") + 1).alias("design_no"),
            "entry.*",
        )
    )


def extract_product_entries(
    design_jobs: DataFrame, col_name: str, job_expr: Column
) -> DataFrame:
    """Explode designs with ``job_expr`` as ``col_name``, dropping rows with a null value, design name or type."""
    jobs = with_columns_once(design_jobs, **{col_name: job_expr}).filter(
        col(col_name).isNotNull()
    )
    return jobs.select(col_name, inline("design")).dropna(subset=list(PRODUCT))
