"""The first streaming stage: transforms raw job messages into enriched jobs and monitoring points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, when
from pyspark.sql.streaming import DataStreamWriter

from lensmill.functions.point_lines import point_line
from lensmill.operators.evaluation import cached
from lensmill.operators.messages import (
    POSITION_COLUMNS,
    WIRE_JOB_SCHEMA,
    accepted,
    enrich_raw,
    is_accepted,
    job_json,
    rejected,
)
from lensmill.schemas import TOPIC_RECORD_SCHEMA
from lensmill.session import new_work_path
from lensmill.sinks.folders import TEXT_LINES_LAYOUT, Location
from lensmill.sources.tables import stream_parquet, stream_table
from lensmill.sources.topics import FolderTopic, Topic
from lensmill.streaming.jobs import REJECTED_RECORDS_LAYOUT, Stream, StreamJob
from lensmill.streaming.progress import observe_record_counts

ENRICHED_TOPIC = "enriched_jobs"


def enrich_records(raw: DataFrame) -> DataFrame:
    """Return topic records with a ``status``. Accepted records get a JSON job payload and a ``point_line``."""
    records = enrich_raw(raw).select(
        *POSITION_COLUMNS,
        lit(ENRICHED_TOPIC).alias("topic"),
        "msg_key",
        when(is_accepted(), job_json()).otherwise(col("payload")).alias("payload"),
        "arrived_at",
        "status",
        when(is_accepted(), _job_point_line()).alias("point_line"),
    )
    return observe_record_counts(records)


def filter_enriched_jobs(records: DataFrame) -> DataFrame:
    """Return the accepted rows from ``enrich_records`` as plain topic records."""
    return accepted(records).drop("status", "point_line")


class Enrichment(StreamJob):
    """Publishes every accepted raw record as a JSON job on ``jobs_topic`` and as a line in ``points``.

    In a ``FolderTopic``, each job keeps the partition, offset, key and arrival time of its raw record.
    """

    def __init__(self, spark: SparkSession, path: str, jobs_topic: Topic | None):
        super().__init__(spark, path)
        self.points = self.output("points", TEXT_LINES_LAYOUT)
        self.quarantine = self.output("quarantine", REJECTED_RECORDS_LAYOUT)
        self._jobs_topic = jobs_topic

    def transform(self, source: DataFrame) -> DataFrame:
        return enrich_records(source)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if self._jobs_topic is not None:
                self._jobs_topic.publish(
                    filter_enriched_jobs(batch_df), self.stream_id, batch_id
                )
            self.points.append(accepted(batch_df).select("point_line"), batch_id)
            self.quarantine.append(rejected(batch_df), batch_id)


class EnrichmentJournal(Stream):
    """Writes ``enrich_records`` output to Spark's file sink, for multiple streams that poll it every few seconds.

    Consumers read the sink's commit log, so they never list the files of past micro-batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._records = Location(spark, path) / "records"

    def transform(self, source: DataFrame) -> DataFrame:
        return enrich_records(source)

    def stream(self) -> DataFrame:
        """Return a stream of existing and future committed records."""
        (self._records / "_spark_metadata").create_folder()
        return stream_parquet(
            self.spark,
            self._records.path,
            f"{TOPIC_RECORD_SCHEMA}, status string, point_line string",
        )

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.stream_id is None and (self._records / "_spark_metadata").names():
            raise RuntimeError(
                f"A stream with a new checkpoint can't go on with {self._records.path}."
            )
        return writer.format("parquet").option("path", self._records.path)


class JournalOutputs(Enrichment):
    """Writes the outputs of ``Enrichment`` from the records of an ``EnrichmentJournal``."""

    def transform(self, source: DataFrame) -> DataFrame:
        return source


def etl_enrich_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw messages through enrichment and return the published jobs with their point lines.

    Records in ``raw_messages`` are quarantined unless they have a timestamp, a lab and at least nine bytes
    of data. Each job is read back from the enriched topic with its source partition and offset, ``ts_ms``,
    ``lab_id``, decoded prescription, derived ``n_index`` and ``point_line``.
    """
    root = output_dir or new_work_path(spark, "enrichment")
    jobs_topic = FolderTopic(spark, f"{root}/jobs")
    Enrichment(spark, root, jobs_topic).drain(
        stream_table(spark, data_dir, "raw_messages")
    )
    jobs = jobs_topic.read().select(
        *POSITION_COLUMNS, from_json("payload", WIRE_JOB_SCHEMA).alias("job")
    )
    return jobs.select(
        *POSITION_COLUMNS,
        col("job.timestamp").alias("ts_ms"),
        "job.lab_id",
        "job.prescription.sph",
        "job.prescription.cyl",
        "job.prescription.axis",
        col("job.prescription.add").alias("addition"),
        col("job.index").alias("n_index"),
    ).withColumn("point_line", _job_point_line())


def _job_point_line() -> Column:
    return point_line(col("ts_ms"), col("lab_id"), col("n_index"))
