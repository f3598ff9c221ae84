"""Base classes for streaming jobs, covering query startup and checkpointing."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lensmill.functions.times import STREAM_INTERVAL
from lensmill.schemas import REJECTED_RECORD_SCHEMA
from lensmill.sinks.batches import BatchLog, UpsertTable
from lensmill.sinks.folders import TableLayout, Location, claim_folder

REJECTED_RECORDS_LAYOUT = TableLayout(REJECTED_RECORD_SCHEMA)


class Stream(ABC):
    """A Structured Streaming query whose outputs and checkpoint share one folder.

    A new instance for the same folder resumes from the checkpoint. Outputs are keyed by micro-batch id,
    which is only meaningful within that checkpoint, so outputs whose checkpoint is missing are rejected.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Build the streaming plan. Select only the columns the outputs need, as Spark won't prune them later."""

    @property
    def stream_id(self) -> str | None:
        """The unique query id from the checkpoint metadata, or ``None`` if the stream has never started."""
        metadata = Location(self.spark, f"{self.path}/checkpoint/metadata")
        return json.loads(metadata.read_text())["id"] if metadata.exists() else None

    def start(
        self, source: DataFrame, interval: float = STREAM_INTERVAL
    ) -> StreamingQuery:
        """Start the query in the background, triggering a micro-batch every ``interval`` seconds."""
        return (
            self._writer(source)
            .trigger(processingTime=f"{interval * 1000:.0f} milliseconds")
            .start()
        )

    def drain(self, source: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self._writer(source).trigger(availableNow=True).start().awaitTermination()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return self._with_sink(
            self.transform(source)
            .writeStream.queryName(f"{type(self).__name__} in {self.path}")
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
        )

    @abstractmethod
    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer's sink."""


class StreamJob(Stream):
    """A stream that writes each micro-batch to any number of outputs using ``foreachBatch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def output(self, name: str, layout: TableLayout) -> BatchLog:
        """Return an append-only output in the job's folder."""
        return BatchLog(self.spark, f"{self.path}/{name}", layout)

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        def claim_and_write(batch_df: DataFrame, batch_id: int) -> None:
            claim_folder(Location(self.spark, self.path), self.stream_id)
            self._on_batch(batch_df, batch_id)

        return writer.foreachBatch(claim_and_write)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.write_batch(batch_df, batch_id)


class SummaryJob(StreamJob):
    """A job that upserts every micro-batch into a summary table with the given ``schema``.

    The table replaces streaming state and watermarking, so late records are never dropped.
    """

    schema: str
    fold_levels = 3

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.summary = UpsertTable(
            spark, f"{path}/summary", self.schema, self.merge, levels=self.fold_levels
        )

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate rows that have the table's schema; see ``UpsertTable``."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.upsert(batch_df, batch_id)


class StatefulJob(SummaryJob):
    """A summary job that uses a stateful streaming aggregation. It must write its summary last."""

    output_mode = "update"

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.summary.has(batch_id):
            # A replayed batch has nothing left to write, but must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        self.write_batch(batch_df, batch_id)
