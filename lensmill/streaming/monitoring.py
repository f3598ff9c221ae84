"""Production totals per lab and time bucket, updated incrementally from streams of points or raw jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    try_multiply,
    unix_micros,
    when,
)

from lensmill.functions.point_lines import point_line
from lensmill.functions.times import (
    HOUR,
    MINUTE,
    NS_PER_US,
    time_bucket_from_ns,
    floor_div,
    ms_to_ns,
    add_seconds,
)
from lensmill.operators.counts import sum_by
from lensmill.operators.evaluation import cached
from lensmill.operators.messages import (
    POSITION_COLUMNS,
    accepted,
    decode_raw,
    is_accepted,
    rejected,
)
from lensmill.operators.points import (
    as_production_points,
    is_production_point,
    production_points,
)
from lensmill.operators.ranking import share_of_group
from lensmill.schemas import TABLE_SCHEMAS
from lensmill.session import new_work_path
from lensmill.sinks.folders import TEXT_LINES_LAYOUT, TableLayout
from lensmill.sources.tables import stream_table
from lensmill.streaming.jobs import REJECTED_RECORDS_LAYOUT, SummaryJob
from lensmill.streaming.progress import observe_record_counts
from lensmill.streaming.windows import WindowedTotals

BUCKET_KEY = ("bucket_start", "lab")


class ProductionTotals(WindowedTotals):
    """Aggregates production by event-time bucket and lab."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: int = 10 * MINUTE,
        lateness: str | None = None,
    ):
        super().__init__(spark, path, ["lab"], seconds, lateness)

    def events(self, source: DataFrame) -> DataFrame:
        event_time = timestamp_micros(floor_div(col("ts_ns"), NS_PER_US))
        return production_points(source).select(
            event_time.alias("event_time"), "lab", "amount"
        )

    def read(self) -> DataFrame:
        """Return the ``production`` of each bucket and lab that has points."""
        return self.totals().withColumnsRenamed(
            {"window_start": "bucket_start", "total": "production"}
        )

    def points_between(self, start_s: int, end_s: int) -> DataFrame:
        """Return one dashboard point per lab and bucket starting in an inclusive range of epoch seconds."""
        bounds = (timestamp_seconds(lit(epoch_s)) for epoch_s in (start_s, end_s))
        buckets_df = self.read().filter(col("bucket_start").between(*bounds))
        ts_ns = try_multiply(unix_micros("bucket_start"), lit(NS_PER_US))
        return as_production_points(buckets_df, col("lab"), ts_ns, col("production"))

    def trailing(self, seconds: int = 2 * HOUR) -> DataFrame:
        """Return each lab's production and share over sliding windows of ``seconds`` ending with each bucket.

        Bucket totals are exploded into their windows, which is much cheaper than exploding individual points.
        """
        step = lit(self._seconds)
        exploded_df = self.read().withColumn(
            "after", explode(sequence(step, lit(seconds), step))
        )
        window_end = add_seconds(col("bucket_start"), col("after")).alias("window_end")
        window_totals_df = sum_by(exploded_df, [window_end, "lab"], "production")
        return window_totals_df.withColumn(
            "share", share_of_group("production", "window_end")
        )


class ClosingBuckets(SummaryJob):
    """Bucket totals that close ``grace_seconds`` after the bucket ends, with late points sent to a side output.

    Lateness is determined by each point's own ``received_at``, so the result is independent of stream order.
    """

    _MEASURES = ("production", "late_production", "late_points")

    schema = (
        "bucket_start timestamp, lab string, production bigint, late_production bigint, "
        "late_points bigint, received_at timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_seconds: int = 10 * MINUTE,
        grace_seconds: int = 2 * HOUR,
    ):
        super().__init__(spark, path)
        self.late_points = self.output(
            "late_points", TableLayout(TABLE_SCHEMAS["production_points"])
        )
        self._bucket_seconds = bucket_seconds
        self._grace_seconds = grace_seconds

    def transform(self, source: DataFrame) -> DataFrame:
        """Assign production points to buckets. Other writes get a null bucket and only advance the store's clock."""
        bucket_start = when(
            is_production_point(),
            time_bucket_from_ns(col("ts_ns"), self._bucket_seconds),
        )
        return source.withColumn("bucket_start", bucket_start)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("received_at") > self._closing_time()
        amount = col("amount")
        with cached(batch_df):
            updates_df = batch_df.select(
                "bucket_start",
                when(col("bucket_start").isNotNull(), col("lab_id")).alias("lab"),
                when(~is_late, amount).otherwise(0).alias("production"),
                when(is_late, amount).otherwise(0).alias("late_production"),
                when(is_late, 1).otherwise(0).alias("late_points"),
                "received_at",
            )
            self.summary.upsert(updates_df, batch_id)
            self.late_points.append(
                batch_df.filter(is_late).drop("bucket_start"), batch_id
            )

    def merge(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(measure).alias(measure) for measure in self._MEASURES)
        return df.groupBy(*BUCKET_KEY).agg(
            *sums, F.max("received_at").alias("received_at")
        )

    def read(self) -> DataFrame:
        """Return the bucket totals. A bucket ``is_closed`` once any write is received after its closing time."""
        summary_df = self.summary.read()
        is_closed = summary_df.agg(F.max("received_at")).scalar() > self._closing_time()
        buckets_df = summary_df.filter(col("bucket_start").isNotNull())
        return buckets_df.select(
            *BUCKET_KEY, *self._MEASURES, is_closed.alias("is_closed")
        )

    def _closing_time(self) -> Column:
        return add_seconds(
            col("bucket_start"), self._bucket_seconds + self._grace_seconds
        )


class RawMonitoring(SummaryJob):
    """Writes bucket totals and one point per raw job (with no refractive index), independently of enrichment."""

    schema = "bucket_start timestamp, lab string, production bigint, last_ms bigint"

    def __init__(
        self, spark: SparkSession, path: str, bucket_seconds: int = 5 * MINUTE
    ):
        super().__init__(spark, path)
        self.points = self.output("points", TEXT_LINES_LAYOUT)
        self.quarantine = self.output("quarantine", REJECTED_RECORDS_LAYOUT)
        self._bucket_seconds = bucket_seconds

    def transform(self, source: DataFrame) -> DataFrame:
        rejected_payload = when(~is_accepted(), col("payload")).alias("payload")
        return observe_record_counts(
            decode_raw(source).select(
                *POSITION_COLUMNS, rejected_payload, "status", "ts_ms", "lab_id"
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ts_ms, lab_id = col("ts_ms"), col("lab_id")
        with cached(batch_df):
            updates_df = accepted(batch_df).select(
                time_bucket_from_ns(ms_to_ns(ts_ms), self._bucket_seconds).alias(
                    "bucket_start"
                ),
                lab_id.alias("lab"),
                lit(1).alias("production"),
                ts_ms.alias("last_ms"),
            )
            self.summary.upsert(updates_df, batch_id)
            self.points.append(
                accepted(batch_df).select(point_line(ts_ms, lab_id)), batch_id
            )
            self.quarantine.append(rejected(batch_df), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*BUCKET_KEY).agg(
            F.sum("production").alias("production"), F.max("last_ms").alias("last_ms")
        )

    def read(self) -> DataFrame:
        """Return the total for each bucket and lab, with its latest point line."""
        last_line = point_line(col("last_ms"), col("lab"))
        return self.summary.read().select(
            *BUCKET_KEY, "production", last_line.alias("last_line")
        )


def stream_production_10m(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``production_points`` into ten-minute totals per lab, accepting arbitrarily late data.

    The final ``production`` for each ``bucket_start`` and ``lab`` matches the batch result,
    but each micro-batch writes only the buckets it changed.
    """
    job = ProductionTotals(
        spark, output_dir or new_work_path(spark, "production-totals")
    )
    job.drain(stream_table(spark, data_dir, "production_points"))
    return job.read()


def stream_trailing_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``production_points`` into per-lab totals over a two-hour window that slides every ten minutes.

    This is the dashboard's pie chart as a time series. Returns one row per ``window_end`` and ``lab`` with
    points in that window, containing its ``production`` and its ``share`` of the total across labs.
    """
    job = ProductionTotals(spark, output_dir or new_work_path(spark, "trailing-totals"))
    job.drain(stream_table(spark, data_dir, "production_points"))
    return job.trailing()


def stream_closed_buckets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``production_points`` into ten-minute totals with a two-hour grace period, tracking late points.

    Once a bucket ``is_closed``, its ``production`` is final for every lab and safe to use in reports.
    Points that arrive after that go to a side output and count only towards the bucket's
    ``late_production`` and ``late_points``.
    """
    job = ClosingBuckets(spark, output_dir or new_work_path(spark, "closing-buckets"))
    job.drain(stream_table(spark, data_dir, "production_points"))
    return job.read()


def raw_to_dashboard_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw messages directly into point lines and five-minute totals per lab.

    A ``raw_messages`` record needs only a timestamp and a lab, so production stays visible when enrichment
    is down or rejects the record. Returns ``production`` and ``last_line`` per ``bucket_start`` and ``lab``.
    """
    job = RawMonitoring(spark, output_dir or new_work_path(spark, "raw-monitoring"))
    job.drain(stream_table(spark, data_dir, "raw_messages"))
    return job.read()
