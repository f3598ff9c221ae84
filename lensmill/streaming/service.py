"""Runs the end-to-end pipeline as one long-running application, from raw messages to serving and monitoring."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Event

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lensmill.functions.times import HOUR, STREAM_INTERVAL, ms_to_ns
from lensmill.operators.messages import accepted, decode_raw
from lensmill.operators.points import as_production_points
from lensmill.session import new_work_path
from lensmill.sources.tables import read_table, stream_table, table_path
from lensmill.sources.topics import Topic
from lensmill.streaming.enrichment import (
    EnrichmentJournal,
    JournalOutputs,
    filter_enriched_jobs,
)
from lensmill.streaming.layers import Layers
from lensmill.streaming.live_dashboard import LiveDashboard
from lensmill.streaming.monitoring import ProductionTotals

log = logging.getLogger(__name__)

_POOL_PROPERTY = "spark.scheduler.pool"


@dataclass(frozen=True)
class Cadence:
    """Trigger intervals for the streaming queries and delays between runs of the periodic tasks, in seconds.

    ``None`` disables a component.
    """

    enrichment: float | None = 10
    speed: float | None = STREAM_INTERVAL
    monitoring: float | None = 60
    batch: float | None = 60
    serving: float | None = 10
    compaction: float | None = HOUR


# Recorded messages are all available up front, so there is no need to wait for more data between triggers.
REPLAY_CADENCE = Cadence(enrichment=0.2, speed=0.2, monitoring=0.2, compaction=None)


class ProductionService:
    """Runs enrichment, the three layers and monitoring concurrently, each in its own scheduler pool.

    A failed batch run or refresh publishes nothing; it is logged and retried after its configured delay.
    A failed streaming query stops the service, and a new service with the same ``root`` resumes it.
    Enriched jobs reach the layers exactly once, through a journal under ``root``. If a ``jobs_topic`` is
    given, they are also published there for other consumers.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_df: DataFrame,
        root: str,
        history: str | None = None,
        jobs_topic: Topic | None = None,
    ):
        self.journal = EnrichmentJournal(spark, f"{root}/journal")
        self.enrichment = JournalOutputs(spark, f"{root}/enrichment", jobs_topic)
        self.layers = Layers(spark, root, history)
        self.monitoring = ProductionTotals(spark, f"{root}/monitoring")
        self.dashboard = LiveDashboard(spark, f"{root}/dashboard")
        self._spark = spark
        self._raw_records = raw_df

    def run_forever(self, cadence: Cadence = Cadence()) -> None:
        """Run until a streaming query is stopped or fails."""
        with self.running(cadence) as queries:
            while all(query.isActive for query in queries):
                self._spark.streams.awaitAnyTermination()
                self._spark.streams.resetTerminated()

    def run_until_idle(self, cadence: Cadence = REPLAY_CADENCE) -> None:
        """Run until all available raw records are reflected in the total."""
        with self.running(cadence) as queries:
            for query in queries:
                query.processAllAvailable()

    @contextmanager
    def running(self, cadence: Cadence) -> Iterator[list[StreamingQuery]]:
        """Run all enabled components within the context and yield the streaming queries, upstream first.

        On exit, wait for any in-progress batch run to finish, then refresh the total one last time.
        """
        spark, layers = self._spark, self.layers
        queries: list[StreamingQuery] = []
        with ExitStack() as stack:
            for name, step, pause in (
                ("batch", layers.batch.run, cadence.batch),
                ("serving", layers.hand_off, cadence.serving),
                ("compaction", layers.master.compact, cadence.compaction),
            ):
                if pause is not None:
                    stack.enter_context(_run_periodically(spark, name, step, pause))
            journal_df = self.journal.stream()
            for name, job, source, trigger_interval in (
                ("enrichment", self.journal, self._raw_records, cadence.enrichment),
                ("enrichment", self.enrichment, journal_df, cadence.enrichment),
                (
                    "speed",
                    layers.speed,
                    filter_enriched_jobs(journal_df),
                    cadence.speed,
                ),
                (
                    "monitoring",
                    self.monitoring,
                    _to_points(filter_enriched_jobs(journal_df)),
                    cadence.monitoring,
                ),
                (
                    "monitoring",
                    self.dashboard,
                    filter_enriched_jobs(journal_df),
                    cadence.monitoring,
                ),
            ):
                if trigger_interval is not None:
                    with _scheduler_pool(spark, name):
                        queries.append(job.start(source, trigger_interval))
                    stack.callback(queries[-1].stop)
            yield queries
            for query in queries:
                if error := query.exception():
                    raise error
        layers.hand_off(serving=cadence.serving is not None)


def live_layers_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full service on the recorded tables until all raw messages are processed, and return the total.

    All components run concurrently, as in ``lensmill service``, seeded from ``master_jobs`` and ``landing_lines``.
    Which layer ends up holding a ``raw_messages`` job depends on timing, but ``count`` is deterministic.
    """
    raw_df = stream_table(spark, data_dir, "raw_messages")
    history_path = table_path(data_dir, "master_jobs")
    service = ProductionService(
        spark, raw_df, output_dir or new_work_path(spark, "service"), history_path
    )
    service.layers.landing.restore(read_table(spark, data_dir, "landing_lines"))
    service.run_until_idle()
    return service.layers.serving.total.read().drop("count_x", "count_y")


def _to_points(records_df: DataFrame) -> DataFrame:
    """Convert each enriched job directly to a point, since point lines are unescaped and can't always be parsed."""
    jobs_df = accepted(decode_raw(records_df))
    return as_production_points(
        jobs_df, col("lab_id"), ms_to_ns(col("ts_ms")), amount=lit(1)
    )


@contextmanager
def _scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Use the named scheduler pool for streaming queries and threads started within the context."""
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty(_POOL_PROPERTY)
    sc.setLocalProperty(_POOL_PROPERTY, name)
    try:
        yield
    finally:
        sc.setLocalProperty(_POOL_PROPERTY, previous_pool)


@contextmanager
def _run_periodically(
    spark: SparkSession, name: str, step: Callable[[], object], pause: float
) -> Iterator[None]:
    """Run ``step`` repeatedly in a background thread until the context exits. Re-raise if the last attempt failed."""
    stop_event = Event()
    last_error: Exception | None = None

    def run_loop() -> None:
        nonlocal last_error
        while True:
            try:
                step()
                last_error = None
            except Exception as error:
                last_error = error
                log.exception(
                    "The %s layer failed and will try again in %s seconds.", name, pause
                )
            if stop_event.wait(pause):
                return

    with _scheduler_pool(spark, name):
        thread = InheritableThread(target=run_loop, name=name, session=spark)
        thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    if last_error:
        raise last_error
