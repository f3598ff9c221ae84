"""Batch jobs over recorded topics: message decoding and offset audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    unix_micros,
    when,
)

from lensmill.operators.messages import (
    STATUS_OK,
    POSITION_COLUMNS,
    decode_jobs,
    is_accepted,
)
from lensmill.operators.ranking import share_of_group
from lensmill.schemas import JOB_SCHEMA, JOB_COLUMNS, REJECTED_RECORD_SCHEMA
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import (
    QUARANTINE_PART,
    ROWS_PART,
    PublishedTable,
    TableVersion,
)
from lensmill.sources.tables import read_table

# Offsets are merged hierarchically: in blocks of 2**21, then 2**42, then across the full 64-bit range.
OFFSET_BLOCK_BITS = (21, 42)

_PARTITION_KEY = ("source_table", "partition_id")


def publish_decoded(records: DataFrame, path: str) -> TableVersion:
    """Decode each message once, publishing valid ones as typed jobs and the rest to ``QUARANTINE_PART``."""
    is_rejected = ~is_accepted()
    decoded = decode_jobs(records).select(
        *POSITION_COLUMNS,
        *JOB_COLUMNS,
        when(is_rejected, col("payload")).alias("payload"),
        when(is_rejected, col("status")).alias("reason"),
    )
    jobs_layout = TableLayout(f"partition_id bigint, msg_offset bigint, {JOB_SCHEMA}")
    table = PublishedTable(
        records.sparkSession,
        path,
        jobs_layout,
        quarantine=TableLayout(REJECTED_RECORD_SCHEMA),
    )
    return table.publish_split(
        decoded, when(col("reason").isNull(), ROWS_PART).otherwise(QUARANTINE_PART)
    )


def audit_offsets(
    records: DataFrame, block_bits: Sequence[int] = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Report offset gaps, longest inter-arrival time and load for each partition of each ``source_table``.

    A skewed partition may hold much of a topic, so it is never sorted in a single task. Records are
    merged into offset ranges block by block, and those ranges are merged in the same way. This limits
    each window to about four million rows, regardless of the offset distribution.
    """
    offset = col("msg_offset")
    arrival_us = unix_micros("arrived_at")
    offset_ranges = records.select(
        *_PARTITION_KEY,
        lit(1).alias("records"),
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        arrival_us.alias("first_arrival"),
        arrival_us.alias("last_arrival"),
        lit(0).alias("holes"),
        lit(None).cast("bigint").alias("longest_pause_us"),
    )
    for bits in block_bits:
        with_block = offset_ranges.withColumn("block", shiftright("first_offset", bits))
        offset_ranges = _merge_offset_ranges(with_block, [*_PARTITION_KEY, "block"])
    missing_count = col("last_offset") - col("first_offset") - (col("records") - 1)
    return _merge_offset_ranges(offset_ranges, _PARTITION_KEY).select(
        *_PARTITION_KEY,
        "records",
        "first_offset",
        "last_offset",
        "holes",
        missing_count.alias("missing"),
        "longest_pause_us",
        share_of_group("records", "source_table").alias("share"),
    )


def message_decode_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the enriched messages, quarantine invalid ones with a reason, and return the status of each.

    Returns every record of ``job_messages`` with its position and a ``status``: "ok" with the job's
    fields, or "malformed", "bad_lab", "bad_index" or "bad_prescription" with null job fields.
    """
    records = read_table(spark, data_dir, "job_messages")
    version = publish_decoded(
        records, output_dir or new_work_path(spark, "decoded-jobs")
    )
    jobs = version.read().select(
        *POSITION_COLUMNS,
        lit(STATUS_OK).alias("status"),
        "ts_ms",
        "lab_id",
        "n_index",
        "prescription.*",
    )
    quarantined = version.read(QUARANTINE_PART).select(
        *POSITION_COLUMNS, col("reason").alias("status")
    )
    return jobs.unionByName(quarantined, allowMissingColumns=True)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the partitions of the raw and enriched topics for offset gaps, pauses and skew.

    For each partition of ``raw_messages`` and ``job_messages``, returns the number of ``records``, their
    ``share`` of the topic, ``first_offset`` and ``last_offset``, the number of offset gaps (``holes``),
    the total ``missing`` offsets and the longest time between consecutive records (``longest_pause_us``).
    """
    raw, enriched = (
        read_table(spark, data_dir, name).withColumn("source_table", lit(name))
        for name in ("raw_messages", "job_messages")
    )
    return audit_offsets(raw.unionByName(enriched))


def _merge_offset_ranges(
    offset_ranges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Merge each group's offset ranges into one, accounting for gaps and pauses between adjacent ranges."""
    offset_window = Window.partitionBy(*group_keys).orderBy("first_offset")
    with_deltas = offset_ranges.withColumns(
        {
            "step": col("first_offset") - lag("last_offset").over(offset_window),
            "pause": col("first_arrival") - lag("last_arrival").over(offset_window),
        }
    )
    return with_deltas.groupBy(*group_keys).agg(
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        min_by("first_arrival", "first_offset").alias("first_arrival"),
        max_by("last_arrival", "last_offset").alias("last_arrival"),
        (F.sum("holes") + count_if(col("step") > 1)).alias("holes"),
        F.max(greatest("longest_pause_us", "pause")).alias("longest_pause_us"),
    )
