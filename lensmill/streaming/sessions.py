"""Sessionizes each lab's production points and computes the idle time between sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from lensmill.functions.times import MINUTE, MS_PER_SECOND, NS_PER_MS, floor_div
from lensmill.operators.points import production_points
from lensmill.session import new_work_path
from lensmill.sources.tables import stream_table
from lensmill.streaming.jobs import SummaryJob


class LabSessions(SummaryJob):
    """Groups each lab's points into sessions, split by gaps longer than ``gap_seconds``.

    Points are bucketed into time slots of ``gap_seconds``. All points in a slot belong to the same session,
    so the stream stores one row per lab and slot, and these rows are merged into sessions on read. Unlike
    ``session_window``, this avoids shuffling a busy lab's points to one task and never drops late points.
    """

    schema = "lab string, start_ms bigint, end_ms bigint, production bigint"

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 30 * MINUTE):
        super().__init__(spark, path)
        self._gap_ms = gap_seconds * MS_PER_SECOND

    def transform(self, source_df: DataFrame) -> DataFrame:
        ts_ms = floor_div(col("ts_ns"), NS_PER_MS)
        return production_points(source_df).select(
            "lab",
            ts_ms.alias("start_ms"),
            ts_ms.alias("end_ms"),
            col("amount").alias("production"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        slot = floor_div(col("start_ms"), self._gap_ms).alias("slot")
        return df.groupBy("lab", slot).agg(*_session_aggregates()).drop("slot")

    def read(self) -> DataFrame:
        """Return one row per session, including the idle time since the lab's previous session."""
        lab_window = Window.partitionBy("lab").orderBy("start_ms")
        idle_ms = col("start_ms") - lag("end_ms").over(lab_window)
        return (
            self.summary.read()
            .withColumn("stoppage", when(idle_ms > self._gap_ms, idle_ms))
            .withColumn("session", count("stoppage").over(lab_window))
            .groupBy("lab", "session")
            .agg(*_session_aggregates(), F.max("stoppage").alias("idle_before_ms"))
            .drop("session")
        )


def stream_lab_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``production_points`` and sessionize them by lab with a 30-minute inactivity gap.

    Returns one row per session with its ``lab``, ``start_ms``, ``end_ms`` and total ``production``.
    ``idle_before_ms`` is the idle time since the lab's previous session.
    """
    job = LabSessions(spark, output_dir or new_work_path(spark, "lab-sessions"))
    job.drain(stream_table(spark, data_dir, "production_points"))
    return job.read()


def _session_aggregates() -> list[Column]:
    return [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("production").alias("production"),
    ]
