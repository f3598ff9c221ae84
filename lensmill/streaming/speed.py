"""Speed layer: counts incoming jobs in real time and writes them to the batch layer's landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lensmill.functions.times import DAY, period_label
from lensmill.operators.counts import INDEX_KEY, POWER_KEY, sum_by
from lensmill.operators.evaluation import cached
from lensmill.operators.messages import (
    POSITION_COLUMNS,
    accepted,
    decode_keys,
    keyed_messages,
    to_single_line_json,
    rejected,
)
from lensmill.session import new_work_path
from lensmill.sinks.realtime import Coverage, RealTimeView
from lensmill.sources.landing import LandingZone
from lensmill.sources.tables import stream_table
from lensmill.streaming.jobs import REJECTED_RECORDS_LAYOUT, StreamJob
from lensmill.streaming.progress import observe_record_counts


class PowerCounter(StreamJob):
    """Maintains only the real-time power ``view``, for use when jobs are landed separately."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.view = RealTimeView.by_power(spark, path)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return keyed_messages(source_df).select(_arrival_period(DAY), *POWER_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.view.append(batch_df.groupBy("up_to", *POWER_KEY).count(), batch_id)


class SpeedLayer(StreamJob):
    """Decodes each micro-batch once and writes to both real-time views, the landing zone and a quarantine.

    Counts and landing directories are partitioned by arrival ``period`` (in seconds), so a batch run can use
    any period boundary as its cutoff. The landing zone is written last, so a batch run never picks up a
    micro-batch that hasn't been counted yet.
    """

    def __init__(
        self, spark: SparkSession, path: str, landing: LandingZone, period: int = DAY
    ):
        super().__init__(spark, path)
        self.power_view = RealTimeView.by_power(spark, path)
        self.index_view = RealTimeView.by_index(spark, path)
        self.quarantine = self.output("quarantine", REJECTED_RECORDS_LAYOUT)
        self._landing = landing
        self._period = period

    def transform(self, source_df: DataFrame) -> DataFrame:
        period = _arrival_period(self._period)
        return observe_record_counts(
            decode_keys(source_df).select(
                *POSITION_COLUMNS, "payload", "status", period, *POWER_KEY
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        landing_columns = col("up_to").alias("dir_name"), to_single_line_json(
            col("payload")
        ).alias("line_text")
        with cached(batch_df):
            accepted_df = accepted(batch_df)
            self.power_view.append(
                accepted_df.groupBy("up_to", *POWER_KEY).count(), batch_id
            )
            index_counts_df = sum_by(
                self.power_view.log.read([batch_id]), ["up_to", *INDEX_KEY], "count"
            )
            self.index_view.append(index_counts_df, batch_id)
            self.quarantine.append(rejected(batch_df), batch_id)
            self._landing.land_together(
                accepted_df.select(*landing_columns), self.stream_id, batch_id
            )

    def cover(self, coverage: Coverage) -> None:
        """Expire the real-time counts that are now covered by a batch view."""
        self.power_view.cover(coverage)
        self.index_view.cover(coverage)


def speed_layer_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the enriched messages through the speed layer and join its two views.

    Each record of ``job_messages`` is either counted and landed, or quarantined. Returns the power
    view's ``count`` for each ``meridian``, ``n_index`` and ``lab``, with the index view's count for
    the same ``n_index`` and ``lab`` as ``index_count``.
    """
    root = output_dir or new_work_path(spark, "speed-layer")
    speed_layer = SpeedLayer(
        spark, f"{root}/speed", LandingZone(spark, f"{root}/landing")
    )
    speed_layer.drain(stream_table(spark, data_dir, "job_messages"))
    index_counts_df = speed_layer.index_view.counts().withColumnRenamed(
        "count", "index_count"
    )
    joined_df = speed_layer.power_view.counts().join(index_counts_df, list(INDEX_KEY))
    return joined_df.select(*POWER_KEY, "count", "index_count")


def _arrival_period(seconds: int) -> Column:
    return period_label(col("arrived_at"), seconds).alias("up_to")
