"""Audits enrichment by reconciling the raw stream with the enriched stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from lensmill.operators.messages import decode_envelopes
from lensmill.session import new_work_path
from lensmill.sources.tables import stream_table
from lensmill.streaming.jobs import SummaryJob

_JOB_KEY = ("lab_id", "ts_ms")


def union_topics(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Union both topics with an ``is_raw`` flag, as the source for ``DeliveryAudit``."""
    return raw.withColumn("is_raw", lit(True)).unionByName(
        enriched.withColumn("is_raw", lit(False))
    )


class DeliveryAudit(SummaryJob):
    """Counts each topic's records by lab and job timestamp, the only fields that identify a job.

    A stream-stream join would match duplicates many-to-many and would need a bound on the delay
    before it could report a job as lost. Aggregating the union avoids both problems.
    """

    schema = (
        "lab_id string, ts_ms bigint, raw_records bigint, enriched_records bigint, "
        "first_raw_us bigint, first_enriched_us bigint"
    )
    # With one row per job, compaction barely shrinks the table and large compactions would only stall the stream.
    fold_levels = 1

    def transform(self, source: DataFrame) -> DataFrame:
        is_raw = col("is_raw")
        arrival_us = unix_micros("arrived_at")
        keyed_records = decode_envelopes(source).dropna(subset=list(_JOB_KEY))
        return keyed_records.select(
            *_JOB_KEY,
            is_raw.cast("int").alias("raw_records"),
            (~is_raw).cast("int").alias("enriched_records"),
            when(is_raw, arrival_us).alias("first_raw_us"),
            when(~is_raw, arrival_us).alias("first_enriched_us"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_JOB_KEY).agg(
            *(F.sum(name).alias(name) for name in ("raw_records", "enriched_records")),
            *(
                F.min(name).alias(name)
                for name in ("first_raw_us", "first_enriched_us")
            ),
        )

    def read(self) -> DataFrame:
        """Return each job's status (``lost``, ``orphan``, ``delivered`` or ``uneven``) and enrichment latency."""
        raw_count = col("raw_records")
        enriched_count = col("enriched_records")
        status = (
            when(enriched_count == 0, "lost")
            .when(raw_count == 0, "orphan")
            .when(raw_count == enriched_count, "delivered")
            .otherwise("uneven")
        )
        delay_us = col("first_enriched_us") - col("first_raw_us")
        return self.summary.read().select(
            *_JOB_KEY,
            raw_count,
            enriched_count,
            status.alias("status"),
            delay_us.alias("delay_us"),
        )


def etl_delivery_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both topics to find jobs that enrichment lost or duplicated, and measure its latency.

    For each ``lab_id`` and ``ts_ms``, counts ``raw_records`` in ``raw_messages`` and ``enriched_records`` in
    ``job_messages``. ``status`` is "lost" (raw only), "orphan" (enriched only), "delivered" (counts match) or
    "uneven" (counts differ). ``delay_us`` is the time from the first raw record to the first enriched record.
    """
    raw, enriched = (
        stream_table(spark, data_dir, name) for name in ("raw_messages", "job_messages")
    )
    job = DeliveryAudit(spark, output_dir or new_work_path(spark, "delivery-audit"))
    job.drain(union_topics(raw, enriched))
    return job.read()
