"""Writes jobs to the landing zone partitioned by arrival interval, regardless of micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, from_json, pmod, xxhash64

from lensmill.functions.times import STREAM_INTERVAL, period_label
from lensmill.operators.evaluation import cached
from lensmill.operators.lookups import with_join_hint
from lensmill.operators.messages import (
    POSITION_COLUMNS,
    accepted,
    decode_keys,
    to_single_line_json,
    rejected,
)
from lensmill.session import new_work_path
from lensmill.sources.landing import LINES_PER_PIECE, LandingZone
from lensmill.sources.tables import stream_table
from lensmill.streaming.jobs import REJECTED_RECORDS_LAYOUT, StreamJob
from lensmill.streaming.progress import observe_record_counts


class IntervalLanding(StreamJob):
    """Writes valid payloads, including any extra keys, to a folder named after their interval's end time.

    Unlike the speed layer's folders, these stay the same when a backlog is processed in a single micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        landing: LandingZone,
        seconds: int = STREAM_INTERVAL,
    ):
        super().__init__(spark, path)
        self.quarantine = self.output("quarantine", REJECTED_RECORDS_LAYOUT)
        self._landing = landing
        self._seconds = seconds

    def transform(self, source: DataFrame) -> DataFrame:
        dir_name = period_label(col("arrived_at"), self._seconds).alias("dir_name")
        return observe_record_counts(
            decode_keys(source).select(*POSITION_COLUMNS, "payload", "status", dir_name)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        line_text = to_single_line_json(col("payload")).alias("line_text")
        with cached(batch_df):
            lines = _repartition_by_interval(accepted(batch_df)).select(
                "dir_name", line_text
            )
            self._landing.land(lines, self.stream_id, batch_id)
            self.quarantine.append(rejected(batch_df), batch_id)


def summarise_folders(landing: LandingZone) -> DataFrame:
    """Count jobs and distinct labs per folder. Assumes the landing zone contains only valid jobs."""
    lab = from_json("line_text", "lab_id string")["lab_id"].alias("lab")
    lab_counts = landing.read().groupBy("dir_name", lab).count()
    return lab_counts.groupBy("dir_name").agg(
        F.sum("count").alias("jobs"), count("*").alias("labs")
    )


def landing_dump_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched messages to one landing folder per two-minute interval and summarise the folders.

    Invalid records in ``job_messages`` are quarantined, and intervals with no valid records get no folder.
    The ``jobs`` and ``labs`` counts for each ``dir_name`` are computed by reading back the written files.
    """
    root = output_dir or new_work_path(spark, "interval-landing")
    landing = LandingZone(spark, f"{root}/landing")
    IntervalLanding(spark, f"{root}/stream", landing).drain(
        stream_table(spark, data_dir, "job_messages")
    )
    return summarise_folders(landing)


def _repartition_by_interval(jobs: DataFrame) -> DataFrame:
    """Repartition so that a small interval is written to one file and a large one is salted across many tasks.

    Uses row counts because rebalancing relies on compressed size and so misses skew caused by duplicates.
    For the same reason the partition count is explicit; otherwise adaptive execution would coalesce them.
    """
    bucket_counts = jobs.groupBy("dir_name").agg(
        ceil(count("*") / LINES_PER_PIECE).alias("pieces")
    )
    salt = pmod(xxhash64(*POSITION_COLUMNS), "pieces")
    num_partitions = max(
        jobs.sparkSession.sparkContext.defaultParallelism,
        -(-jobs.count() // LINES_PER_PIECE),
    )
    return jobs.join(with_join_hint(bucket_counts), "dir_name").repartition(
        num_partitions, "dir_name", salt
    )
