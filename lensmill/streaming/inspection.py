"""Topic inspection tools for operators: a full dump, or a preview of each interval's first records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, octet_length

from lensmill.operators.messages import POSITION_COLUMNS
from lensmill.operators.ranking import top_n_per_group
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sources.tables import stream_table
from lensmill.streaming.intervals import arrival_interval
from lensmill.streaming.jobs import StreamJob, SummaryJob

# Format of a dumped record (topic, partition, offset, key, payload) and the placeholder for a null key or payload.
RECORD_FORMAT = "%s:%d:%d: key=%s value=%s"
NULL_PLACEHOLDER = "None"


class RecordDump(StreamJob):
    """Writes every record as text with its partition and offset. Uses Parquet because payloads may span lines."""

    _LAYOUT = TableLayout(
        "partition_id bigint, msg_offset bigint, record_text string, payload_bytes bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.records = self.output("records", self._LAYOUT)

    def transform(self, source: DataFrame) -> DataFrame:
        key, payload = (
            coalesce(name, lit(NULL_PLACEHOLDER)) for name in ("msg_key", "payload")
        )
        return source.select(
            *POSITION_COLUMNS,
            format_string(
                RECORD_FORMAT, "topic", *POSITION_COLUMNS, key, payload
            ).alias("record_text"),
            octet_length("payload").cast("bigint").alias("payload_bytes"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(batch_df, batch_id)


class ConsoleTail(StreamJob):
    """Prints the first ``size`` records of every micro-batch and stores nothing but its position."""

    def __init__(self, spark: SparkSession, path: str, size: int = 10):
        super().__init__(spark, path)
        self._size = size

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("arrived_at", *POSITION_COLUMNS, "payload")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.orderBy("arrived_at", *POSITION_COLUMNS).show(
            self._size, truncate=False
        )


class StreamPreview(SummaryJob):
    """Keeps the first ``size`` records of each interval, plus one extra to detect truncation."""

    schema = (
        "interval_start timestamp, place bigint, arrived_at timestamp, "
        "partition_id bigint, msg_offset bigint, payload string"
    )

    def __init__(self, spark: SparkSession, path: str, size: int = 10):
        super().__init__(spark, path)
        self._size = size

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select(
            arrival_interval(), "arrived_at", *POSITION_COLUMNS, "payload"
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, ["interval_start"], ["arrived_at", *POSITION_COLUMNS], self._size + 1
        )

    def read(self) -> DataFrame:
        """Return the first ``size`` records of each interval with a ``has_more`` flag."""
        has_more = (
            F.max("place").over(Window.partitionBy("interval_start")) > self._size
        )
        summary_df = self.summary.read()
        preview_df = summary_df.select(
            "interval_start",
            "place",
            *POSITION_COLUMNS,
            "payload",
            has_more.alias("has_more"),
        )
        return preview_df.filter(col("place") <= self._size)


def topic_record_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw messages into a dump that shows each with its topic, partition, offset and key.

    Returns every record in ``raw_messages``, including malformed ones, with its partition and offset, its
    full ``record_text`` in ``RECORD_FORMAT`` and its payload size as ``payload_bytes``.
    """
    job = RecordDump(spark, output_dir or new_work_path(spark, "record-dump"))
    job.drain(stream_table(spark, data_dir, "raw_messages"))
    return job.records.read()


def stream_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the enriched messages and return the first ten records of each two-minute interval.

    Records in ``job_messages`` are ranked by arrival (``place``) within each ``interval_start`` and keep their
    partition, offset and original ``payload``. ``has_more`` is true if the interval has more than ten records.
    """
    job = StreamPreview(spark, output_dir or new_work_path(spark, "preview"))
    job.drain(stream_table(spark, data_dir, "job_messages"))
    return job.read()
