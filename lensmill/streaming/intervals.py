"""Aggregations of the job stream by arrival interval: power counts, a change log and live leaderboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, unix_seconds, when

from lensmill.functions.times import HOUR, STREAM_INTERVAL, time_bucket, floor_div
from lensmill.operators.counts import INDEX_KEY, POWER_KEY, sum_by
from lensmill.operators.evaluation import cached
from lensmill.operators.messages import keyed_messages
from lensmill.operators.ranking import (
    LEADERBOARD_SIZE,
    with_running_sum,
    leaderboard_order,
    running_sum,
    top_n_per_group,
)
from lensmill.schemas import POWER_VIEW_SCHEMA
from lensmill.session import new_work_path
from lensmill.sinks.sliced import SlicedTable
from lensmill.sources.tables import stream_table
from lensmill.streaming.jobs import SummaryJob


def arrival_interval() -> Column:
    """Return the start of the stream interval in which a record arrived."""
    return time_bucket(col("arrived_at"), STREAM_INTERVAL).alias("interval_start")


class IntervalPowerCounts(SummaryJob):
    """Counts valid jobs by interval, power, index and lab."""

    schema = f"interval_start timestamp, {POWER_VIEW_SCHEMA}"

    def transform(self, source: DataFrame) -> DataFrame:
        return keyed_messages(source).select(
            arrival_interval(), *POWER_KEY, lit(1).alias("count")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return sum_by(df, ["interval_start", *POWER_KEY], "count")

    def ranked(self) -> DataFrame:
        """Rank each interval's counts in descending order, computing ``place`` as a running row count."""
        order = [desc("count"), *POWER_KEY]
        ranked_counts = with_running_sum(
            self.summary.read(), lit(1), within=["interval_start"], order=order
        )
        return ranked_counts.withColumnRenamed("up_to_here", "place").drop("of_group")


class IndexChangeLog(SummaryJob):
    """Maintains a ``log`` of per-interval increments to each key of the real-time index view.

    A late record changes all subsequent running counts, so each micro-batch rewrites the log starting
    at the hour of its earliest interval. Earlier hours are left unchanged.
    """

    schema = "interval_start timestamp, n_index string, lab string, added bigint"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.log = SlicedTable(
            spark,
            f"{path}/change_log",
            f"{self.schema}, count bigint, is_insert boolean",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return keyed_messages(source).select(
            arrival_interval(), *INDEX_KEY, lit(1).alias("added")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = floor_div(unix_seconds("interval_start"), HOUR)
        with cached(self.merge(batch_df)) as changes:
            self.summary.upsert(changes, batch_id)
            first_hour = changes.agg(F.min(hour)).first()[0]
        metadata = {"batch_id": batch_id}
        if first_hour is None or self.log.contents().about == metadata:
            return
        # Collapse each key's earlier intervals into one null-start row, which sorts first and seeds the running sum.
        start_or_null = when(hour >= first_hour, col("interval_start"))
        increments = self.merge(
            self.summary.read().withColumn("interval_start", start_or_null)
        )
        log_df = increments.withColumn(
            "count", running_sum("added", INDEX_KEY, "interval_start")
        ).dropna()
        self.log.replace(
            log_df.withColumn("is_insert", col("count") == col("added")), hour, metadata
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return sum_by(df, ["interval_start", *INDEX_KEY], "added")


class LiveLeaderboards(SummaryJob):
    """Tracks each lab's score per index: its job count in its latest non-empty interval."""

    schema = "n_index string, lab string, scored_at timestamp, score bigint"

    def transform(self, source: DataFrame) -> DataFrame:
        jobs = keyed_messages(source)
        return jobs.select(
            *INDEX_KEY, arrival_interval().alias("scored_at"), lit(1).alias("score")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Sum partial scores per interval, then keep each key's latest interval regardless of delivery order."""
        scores = sum_by(df, [*INDEX_KEY, "scored_at"], "score")
        return scores.groupBy(*INDEX_KEY).agg(
            F.max("scored_at").alias("scored_at"),
            max_by("score", "scored_at").alias("score"),
        )

    def boards(self, size: int = LEADERBOARD_SIZE) -> DataFrame:
        """Return the top ``size`` labs for each index."""
        top_labs = top_n_per_group(
            self.summary.read(), ["n_index"], leaderboard_order("score"), size
        )
        return top_labs.select("n_index", "place", "lab", "score", "scored_at")


def interval_power_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the enriched messages and rank the counts per power, index and lab in each two-minute interval.

    Intervals are based on arrival time in ``job_messages``, not on micro-batch boundaries, so a backlog yields
    the same rows as a live run: one per ``interval_start`` and key, with its ``count`` and rank (``place``).
    """
    job = IntervalPowerCounts(
        spark, output_dir or new_work_path(spark, "interval-counts")
    )
    job.drain(stream_table(spark, data_dir, "job_messages"))
    return job.ranked()


def running_index_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the enriched messages and return a per-interval change log of the real-time index view.

    Reads ``job_messages``. For each ``interval_start``, ``n_index`` and ``lab``, the log has the number of jobs
    ``added``, the running ``count`` and whether the key was new to the view (``is_insert``).
    """
    job = IndexChangeLog(spark, output_dir or new_work_path(spark, "index-change-log"))
    job.drain(stream_table(spark, data_dir, "job_messages"))
    return job.log.read()


def leaderboard_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the enriched messages and upsert each lab's latest score into the leaderboards.

    Scores reflect the latest activity, not totals over all of ``job_messages``. Returns the top eleven labs per
    ``n_index`` with their rank (``place``), ``score`` and the interval of that score (``scored_at``).
    """
    job = LiveLeaderboards(
        spark, output_dir or new_work_path(spark, "live-leaderboards")
    )
    job.drain(stream_table(spark, data_dir, "job_messages"))
    return job.boards()
