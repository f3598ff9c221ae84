"""Monitoring graph and pie chart, published from a stream of jobs and refreshed every minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_millis,
    unix_seconds,
    when,
)

from lensmill.functions.times import HOUR, MINUTE, MS_PER_SECOND, floor_div
from lensmill.operators.counts import sum_by
from lensmill.operators.evaluation import cached
from lensmill.operators.messages import (
    POSITION_COLUMNS,
    decode_raw,
    is_accepted,
    rejected,
)
from lensmill.operators.ranking import running_sum
from lensmill.plans.dashboard import (
    DASHBOARD_RANGE,
    GRAPH_BUCKET,
    SMALL_SHARE_THRESHOLD,
    pie_slices,
)
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sinks.sliced import SlicedTable
from lensmill.sources.tables import stream_table
from lensmill.streaming.jobs import REJECTED_RECORDS_LAYOUT, SummaryJob
from lensmill.streaming.progress import observe_record_counts

PIE_PART = "pie"

# Refreshes are indexed by minutes since the epoch, and buckets by ten-minute intervals since the epoch.
_MINUTE_MS = MINUTE * MS_PER_SECOND
_MINUTES_PER_HOUR = HOUR // MINUTE
_MINUTES_PER_BUCKET = GRAPH_BUCKET // MINUTE
_MINUTES_PER_RANGE = DASHBOARD_RANGE // MINUTE
_LOOKBACK_BUCKETS = DASHBOARD_RANGE // GRAPH_BUCKET

_REFRESH_SCHEMA = "refresh_at timestamp, lab string, production bigint, graph array<bigint>, is_others boolean, slice_share double"
_GRAPH_LAYOUT = TableLayout("bucket_start timestamp, lab string, production bigint")
_PIE_LAYOUT = TableLayout(
    "lab string, is_others boolean, production bigint, share double, place bigint"
)


class LiveDashboard(SummaryJob):
    """Publishes the latest refresh to ``figures`` (the graph and its ``PIE_PART``) and maintains a ``history``.

    There is one refresh per whole minute, up to and including the first after the latest arrival. Each covers
    the jobs that arrived before it and have an event time in the preceding two hours. The summary counts jobs by
    the first and last refresh that include them, so the result is independent of micro-batch boundaries.
    A micro-batch rewrites the history only from the hourly partition of the earliest refresh it affects.
    """

    schema = "lab string, bucket bigint, first bigint, last bigint, jobs bigint, newest bigint"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.quarantine = self.output("quarantine", REJECTED_RECORDS_LAYOUT)
        self.history = SlicedTable(spark, f"{path}/history", _REFRESH_SCHEMA)
        self.figures = PublishedTable(
            spark, f"{path}/figures", _GRAPH_LAYOUT, pie=_PIE_LAYOUT
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Assign each record its refresh range. Records in no refresh get null keys but still advance the clock."""
        ts_ms = when(is_accepted(), col("ts_ms"))
        arrival_refresh = floor_div(unix_millis("arrived_at"), _MINUTE_MS) + 1
        first_refresh = greatest(
            arrival_refresh, floor_div(ts_ms + (_MINUTE_MS - 1), _MINUTE_MS)
        )
        last_refresh = floor_div(ts_ms, _MINUTE_MS) + _MINUTES_PER_RANGE
        bucket = floor_div(ts_ms, _MINUTES_PER_BUCKET * _MINUTE_MS)
        keys = {
            "lab": col("lab_id"),
            "bucket": bucket,
            "first": first_refresh,
            "last": last_refresh,
        }
        key_cols = (
            when(first_refresh <= last_refresh, value).alias(name)
            for name, value in keys.items()
        )
        rejected_payload = when(~is_accepted(), col("payload")).alias("payload")
        return observe_record_counts(
            decode_raw(source).select(
                *POSITION_COLUMNS,
                rejected_payload,
                "status",
                *key_cols,
                arrival_refresh.alias("newest"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.summary.upsert(batch_df.withColumn("jobs", lit(1)), batch_id)
            self.quarantine.append(rejected(batch_df), batch_id)
            min_refresh, max_refresh = batch_df.agg(
                F.min("newest"), F.max("newest")
            ).first()
        if max_refresh is None:
            return
        previous_metadata = self.history.contents().about
        if previous_metadata.get("batch_id") != batch_id:
            previous_refresh = previous_metadata.get("newest", min_refresh)
            metadata = {
                "batch_id": batch_id,
                "newest": max(max_refresh, previous_refresh),
            }
            start_minute = (
                min(min_refresh, previous_refresh + 1)
                // _MINUTES_PER_HOUR
                * _MINUTES_PER_HOUR
            )
            hour = floor_div(unix_seconds("refresh_at"), HOUR)
            self.history.replace(
                _compute_refreshes(
                    self.summary.read(), start_minute, metadata["newest"]
                ),
                hour,
                metadata,
            )
        self._publish_newest()

    def merge(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy("lab", "bucket", "first", "last")
        return grouped.agg(F.sum("jobs").alias("jobs"), F.max("newest").alias("newest"))

    def _publish_newest(self) -> None:
        metadata = self.history.contents().about
        if self.figures.current().about() == metadata:
            return
        latest_refresh = metadata["newest"]
        latest_df = self.history.read(
            [str(latest_refresh // _MINUTES_PER_HOUR)]
        ).filter(unix_seconds("refresh_at") == latest_refresh * MINUTE)
        buckets_df = latest_df.select(
            "lab", posexplode("graph").alias("place", "production")
        )
        bucket_start_s = (
            col("place").cast("bigint")
            + (latest_refresh // _MINUTES_PER_BUCKET - _LOOKBACK_BUCKETS)
        ) * GRAPH_BUCKET
        graph_df = buckets_df.select(
            timestamp_seconds(bucket_start_s).alias("bucket_start"), "lab", "production"
        )
        self.figures.publish(
            graph_df,
            pie=pie_slices(latest_df.select("lab", "production")),
            about=metadata,
        )


def live_dashboard_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monitoring graph and pie chart from the raw stream and return the refresh history.

    A ``raw_messages`` record needs only a timestamp and a lab. Returns one row per ``refresh_at`` and ``lab``
    with jobs in the preceding two hours: the job count (``production``), a ``graph`` of thirteen ten-minute
    buckets (null where empty), whether the pie groups it with the small labs (``is_others``) and its ``slice_share``.
    """
    job = LiveDashboard(spark, output_dir or new_work_path(spark, "live-dashboard"))
    job.drain(stream_table(spark, data_dir, "raw_messages"))
    return job.history.read()


def _compute_refreshes(
    summary_df: DataFrame, start_minute: int, end_minute: int
) -> DataFrame:
    """Compute the dashboard rows for each refresh from ``start_minute`` to ``end_minute``, inclusive.

    Each summary row's job count is added at its first refresh and subtracted after its last. Only each bucket's
    running total is exploded by minute, not every summary row, and a window partition holds at most about 130 rows.
    """
    job_count = col("jobs")
    bucket_key = ["lab", "bucket"]
    deltas = (greatest("first", lit(start_minute)), job_count), (
        least("last", lit(end_minute)) + 1,
        -job_count,
    )
    deltas = inline(
        array(
            *(
                struct(minute.alias("minute"), delta.alias("change"))
                for minute, delta in deltas
            )
        )
    )
    deltas_df = summary_df.filter(
        (col("first") <= end_minute) & (col("last") >= start_minute)
    ).select(*bucket_key, deltas)
    running_totals_df = sum_by(
        deltas_df, [*bucket_key, "minute"], "change"
    ).withColumns(
        {
            "jobs": running_sum("change", bucket_key, "minute"),
            "until": lead("minute").over(
                Window.partitionBy(*bucket_key).orderBy("minute")
            ),
        }
    )
    per_minute_df = running_totals_df.filter(job_count > 0).withColumn(
        "minute", explode(sequence("minute", col("until") - 1))
    )
    lab_totals_df = per_minute_df.groupBy("minute", "lab").agg(
        F.sum(job_count).alias("production"),
        map_from_entries(collect_list(struct("bucket", job_count))).alias("totals"),
    )
    refresh_window = Window.partitionBy("minute")
    production = col("production")
    lab_totals_df = lab_totals_df.withColumn(
        "total", F.sum(production).over(refresh_window)
    )
    is_small = production < col("total") * lit(SMALL_SHARE_THRESHOLD)
    slice_production = when(
        is_small, F.sum(when(is_small, production)).over(refresh_window)
    ).otherwise(production)
    last_bucket = floor_div(col("minute"), _MINUTES_PER_BUCKET)
    buckets = sequence(last_bucket - _LOOKBACK_BUCKETS, last_bucket)
    graph = F.transform(buckets, lambda bucket: try_element_at("totals", bucket))
    return lab_totals_df.select(
        timestamp_seconds(col("minute") * MINUTE).alias("refresh_at"),
        "lab",
        production,
        graph.alias("graph"),
        is_small.alias("is_others"),
        (slice_production / col("total")).alias("slice_share"),
    )
