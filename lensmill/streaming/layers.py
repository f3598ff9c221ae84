"""Orchestrates the speed, batch and serving layers under one root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from lensmill.functions.times import HOUR, time_bucket, folder_label_at
from lensmill.operators.ranking import leaderboard_order, with_rank
from lensmill.plans.batch_layer import BatchLayer
from lensmill.plans.serving import IndexServing, ServingLayer
from lensmill.session import new_work_path
from lensmill.sinks.realtime import Coverage
from lensmill.sources.landing import LandingZone
from lensmill.sources.master import MasterData
from lensmill.sources.tables import read_table, stream_table, table_path
from lensmill.sources.topics import FolderTopic
from lensmill.streaming.enrichment import Enrichment
from lensmill.streaming.speed import SpeedLayer


class Layers:
    """A pipeline stored in ``landing``, ``speed``, ``master``, ``batch_view``, ``total`` and ``by_index``.

    The speed layer keys a job's count and its landed line by the same micro-batch and period. A batch view
    records which of these it covers, and serving adds only the uncovered counts. No job is therefore missed or
    double-counted, regardless of when a layer runs, fails or is disabled. ``totals`` selects the totals to serve.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: str | None = None,
        period: int = HOUR,
        totals: Sequence[str] = ("power", "index"),
    ):
        self.landing = LandingZone(spark, f"{root}/landing")
        self.master = MasterData(spark, f"{root}/master", history)
        self.speed = SpeedLayer(spark, f"{root}/speed", self.landing, period)
        self.batch = BatchLayer(spark, self.landing, self.master, f"{root}/batch_view")
        self.serving = ServingLayer(
            spark, self.batch.view, self.speed.power_view, f"{root}/total"
        )
        self.index_serving = IndexServing(
            spark, self.batch.view, self.speed.index_view, f"{root}/by_index"
        )
        self._served = [
            {"power": self.serving, "index": self.index_serving}[name]
            for name in totals
        ]

    def run_once(
        self,
        jobs: DataFrame,
        *,
        speed: bool = True,
        batch: bool = True,
        serving: bool = True,
    ) -> None:
        """Run each enabled layer in order to catch up with the stream of enriched ``jobs``."""
        if speed:
            self.speed.drain(jobs)
        if batch:
            self.batch.run()
        self.hand_off(serving=serving)

    def hand_off(self, *, serving: bool = True) -> None:
        """Refresh the serving layers from the latest views, then expire real-time counts they no longer read."""
        coverage = Coverage.of(self.batch.view.current())
        for layer in self._served if serving else ():
            layer.refresh()
        self.speed.cover(coverage)


def last_hour_start(records: DataFrame) -> int | None:
    """Return the start of the latest arrival's UTC hour in epoch seconds, or ``None`` if there are no records."""
    return records.agg(unix_seconds(time_bucket(F.max("arrived_at"), HOUR))).first()[0]


def three_layer_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the recorded history, landing zone and messages through all layers, and return the total.

    The first batch run ingests ``landing_lines`` on top of ``master_jobs``, and the second ingests
    ``job_messages`` up to the start of their last hour. Together these make up ``count_x``. The last hour's
    messages are served from the real-time view as ``count_y``, and ``count`` is the sum of the two.
    """
    return _replay_pipeline(
        spark, data_dir, output_dir or new_work_path(spark, "layers"), "power"
    ).serving.total.read()


def serving_index_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve live totals by index and lab from the two index views, and rank the labs within each index.

    The layers run as in ``three_layer_run``, on ``master_jobs``, ``landing_lines`` and ``job_messages``. Each
    ``n_index`` and ``lab`` has its batch count ``count_x``, the last hour's real-time ``count_y``, their sum
    ``count`` and its rank (``place``), with ties broken by lab descending.
    """
    pipeline = _replay_pipeline(
        spark, data_dir, output_dir or new_work_path(spark, "index-layers"), "index"
    )
    return with_rank(
        pipeline.index_serving.total.read(), ["n_index"], leaderboard_order("count")
    )


def raw_to_total_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the raw messages through enrichment and the speed and serving layers of a new pipeline.

    One stream enriches ``raw_messages`` into a topic and a second aggregates that topic, each with its own
    checkpoint. No batch view exists yet, so each key's served ``count`` comes entirely from the real-time view.
    """
    root = output_dir or new_work_path(spark, "raw-to-total")
    topic = FolderTopic(spark, f"{root}/jobs").create()
    Enrichment(spark, f"{root}/enrichment", topic).drain(
        stream_table(spark, data_dir, "raw_messages")
    )
    pipeline = Layers(spark, root, totals=["power"])
    pipeline.run_once(topic.stream(), batch=False)
    return pipeline.serving.total.read().drop("count_x", "count_y")


def _replay_pipeline(
    spark: SparkSession, data_dir: str, root: str, total_name: str
) -> Layers:
    """Replay the recorded data into a pipeline whose batch view covers all but the last hour of messages."""
    pipeline = Layers(
        spark, root, history=table_path(data_dir, "master_jobs"), totals=[total_name]
    )
    cutoff_label = folder_label_at(
        last_hour_start(read_table(spark, data_dir, "job_messages")) or 0
    )
    pipeline.landing.restore(read_table(spark, data_dir, "landing_lines"))
    pipeline.batch.run(cutoff_label)
    pipeline.hand_off()
    pipeline.speed.drain(stream_table(spark, data_dir, "job_messages"))
    pipeline.batch.run(cutoff_label)
    pipeline.hand_off()
    return pipeline
