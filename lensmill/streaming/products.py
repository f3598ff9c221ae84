"""Counts lens products in a stream of design jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from lensmill.functions.times import STREAM_INTERVAL
from lensmill.operators.designs import (
    PRODUCT,
    design_job_ms,
    extract_product_entries,
    with_product_key,
)
from lensmill.session import new_work_path
from lensmill.sources.tables import stream_table
from lensmill.streaming.windows import WindowedTotals


class ProductCounts(WindowedTotals):
    """Counts design entries by event-time window, design name and design type."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: int = STREAM_INTERVAL,
        lateness: str | None = None,
    ):
        super().__init__(spark, path, PRODUCT, seconds, lateness)

    def events(self, source: DataFrame) -> DataFrame:
        entries_df = extract_product_entries(
            source, "event_time", timestamp_millis(design_job_ms())
        )
        return entries_df.withColumn("amount", lit(1))

    def read(self) -> DataFrame:
        """Return the windowed counts with their product keys."""
        counts_df = with_product_key(self.totals())
        return counts_df.select(
            "window_start", *PRODUCT, "product_key", col("total").alias("count")
        )


def stream_product_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the design jobs and count each product in two-minute event-time windows.

    Returns the ``product_key`` and ``count`` of ``design_jobs`` entries per ``window_start``, ``design_name``
    and ``design_type``. Jobs with an unparseable timestamp can't be assigned a window and are dropped.
    """
    job = ProductCounts(spark, output_dir or new_work_path(spark, "product-counts"))
    job.drain(stream_table(spark, data_dir, "design_jobs"))
    return job.read()
