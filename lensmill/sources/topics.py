"""Topics of job messages, backed by Kafka or, when there is no broker, by a directory of Parquet files.

Both stream rows with ``schemas.TOPIC_RECORD_SCHEMA``, so consumers are independent of the backend.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, get, lit, struct

from lensmill.schemas import TOPIC_RECORD_SCHEMA
from lensmill.sinks.batches import BatchLog
from lensmill.sinks.folders import TableLayout, Location
from lensmill.sources.tables import stream_parquet

# Process a Kafka backlog in micro-batches of at most this many records.
MAX_RECORDS_PER_BATCH = 10**9

# Republished records are deduplicated within this window, which matches Kafka's default retention.
DEDUPLICATION_WINDOW = "7 days"

_ORIGIN_HEADER = "lensmill-origin"


class Topic(Protocol):
    """The interface for reading from and publishing to a topic."""

    def create(self) -> Topic:
        """Ensure the topic exists, so that a consumer can start before the first record is published."""

    def stream(self) -> DataFrame:
        """Return the topic's records as a streaming DataFrame."""

    def publish(self, records_df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Publish the records produced by one micro-batch of a stream."""


class FolderTopic:
    """A directory-backed topic. Each stream's micro-batches are published exactly once, even when retried."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self._folder = Location(spark, path)
        self._files_per_batch = files_per_batch

    def create(self) -> FolderTopic:
        self._folder.create_folder()
        return self

    def stream(self) -> DataFrame:
        """Stream records from all files recursively, without partition discovery."""
        spark = self._folder.spark
        path = self._folder.path
        return stream_parquet(
            spark,
            path,
            TOPIC_RECORD_SCHEMA,
            self._files_per_batch,
            recursiveFileLookup=True,
        )

    def publish(self, records_df: DataFrame, stream_id: str, batch_id: int) -> None:
        stream_dir = self._folder / f"stream={stream_id}"
        BatchLog(
            stream_dir.spark, stream_dir.path, TableLayout(TOPIC_RECORD_SCHEMA)
        ).append(records_df, batch_id)

    def read(self) -> DataFrame:
        """Read all published records."""
        reader = self._folder.spark.read.schema(TOPIC_RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*self._folder.matches())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Offsets are stored in each stream's checkpoint. Spark's Kafka sink delivers at least once: a micro-batch
    retried after a crash is sent again. Records are therefore published with their source partition and offset,
    and a topic written by these jobs (``is_relayed``) is read from the earliest offset and deduplicated.
    """

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    is_relayed: bool = False

    def create(self) -> KafkaTopic:
        """No-op: Kafka topics are created by the broker or its administrator."""
        return self

    def read_options(self) -> dict[str, str]:
        """Return the source options. ``minPartitions`` splits a skewed partition across tasks by offset range."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest" if self.is_relayed else "latest",
            **({"includeHeaders": "true"} if self.is_relayed else {}),
            "maxOffsetsPerTrigger": str(MAX_RECORDS_PER_BATCH),
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }

    def stream(self) -> DataFrame:
        kafka_df = (
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )
        return from_kafka_rows(
            deduplicate_by_origin(kafka_df) if self.is_relayed else kafka_df
        )

    def publish(self, records_df: DataFrame, stream_id: str, batch_id: int) -> None:
        to_kafka_rows(records_df, stream_id).write.format("kafka").options(
            **self.write_options()
        ).save()


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        "topic",
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("arrived_at"),
    )


def to_kafka_rows(records_df: DataFrame, stream_id: str) -> DataFrame:
    """Convert topic records to Kafka sink rows. The broker assigns new offsets, so a header keeps the originals."""
    origin = concat_ws(":", lit(stream_id), "partition_id", "msg_offset").cast("binary")
    headers = array(struct(lit(_ORIGIN_HEADER).alias("key"), origin.alias("value")))
    return records_df.select(
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        headers.alias("headers"),
    )


def deduplicate_by_origin(kafka_df: DataFrame) -> DataFrame:
    """Deduplicate a Kafka stream by origin header, falling back to the row's own partition and offset."""
    origin_header = get(
        F.filter("headers", lambda header: header["key"] == _ORIGIN_HEADER), 0
    )
    origin = coalesce(
        origin_header["value"].cast("string"), concat_ws(":", "partition", "offset")
    )
    watermarked_df = kafka_df.withColumn("origin", origin).withWatermark(
        "timestamp", DEDUPLICATION_WINDOW
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["origin"]).drop("origin")


def open_topic(spark: SparkSession, address: str, *, is_relayed: bool = False) -> Topic:
    """Open ``kafka://HOST:PORT,HOST:PORT/TOPIC?option=value``, or treat any other address as a directory."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark,
            url.netloc,
            url.path.strip("/"),
            dict(parse_qsl(url.query)),
            is_relayed,
        )
    return FolderTopic(spark, address)
