"""Totals per event-time window, with running sums held in Spark's state store."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, window

from lensmill.streaming.jobs import StatefulJob


class WindowedTotals(StatefulJob):
    """Sums ``amount`` by epoch-aligned tumbling window and string keys, and upserts the changed totals.

    Without ``lateness`` there is no watermark: windows stay open and no events are dropped. This is the
    default because event times come from the senders' clocks, and one clock running decades ahead would
    advance the watermark past all valid events. For a source with reliable clocks, ``lateness="2 days"``
    sets a watermark, which evicts the state of older windows and drops events that arrive later than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        seconds: int,
        lateness: str | None,
    ):
        key_columns = ", ".join(f"{key} string" for key in keys)
        self.schema = (
            f"window_start timestamp, {key_columns}, total bigint, batch_id bigint"
        )
        super().__init__(spark, path)
        self._keys = keys
        self._seconds = seconds
        self._lateness = lateness

    @abstractmethod
    def events(self, source_df: DataFrame) -> DataFrame:
        """Convert the source to rows with ``event_time``, the key columns and ``amount``."""

    def transform(self, source_df: DataFrame) -> DataFrame:
        events_df = self.events(source_df)
        if self._lateness:
            events_df = events_df.withWatermark("event_time", self._lateness)
        return (
            events_df.groupBy(
                window("event_time", f"{self._seconds} seconds"), *self._keys
            )
            .agg(F.sum("amount").alias("total"))
            .select(col("window.start").alias("window_start"), *self._keys, "total")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.upsert(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Keep the latest micro-batch's row for each window and key, since totals are cumulative."""
        return df.groupBy("window_start", *self._keys).agg(
            max_by("total", "batch_id").alias("total"),
            F.max("batch_id").alias("batch_id"),
        )

    def totals(self) -> DataFrame:
        """Return the current ``total`` for each ``window_start`` and key."""
        return self.summary.read().drop("batch_id")
