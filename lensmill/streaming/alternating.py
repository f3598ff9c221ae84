"""Two alternating real-time index views, for a batch layer that completes on a fixed schedule.

The main speed layer needs only one view, because a batch view records which micro-batches it covers.
When the batch layer is an external system without that metadata, both views receive the same updates
and batch runs clear them alternately. The other view then spans the last two cycles and is served.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros

from lensmill.functions.times import HOUR, US_PER_SECOND, floor_div
from lensmill.operators.counts import INDEX_KEY, sum_by
from lensmill.operators.evaluation import cached
from lensmill.operators.messages import decode_keys
from lensmill.schemas import INDEX_VIEW_SCHEMA
from lensmill.session import new_work_path
from lensmill.sinks.batches import NO_BATCH
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sources.tables import stream_table
from lensmill.streaming.jobs import StreamJob


@dataclass(frozen=True)
class CycleRange:
    """The first and last batch cycles in which records arrived. A batch run completes at each cycle boundary."""

    first: int
    last: int

    @property
    def active_view(self) -> int:
        """The view to serve: the one the last run did not clear. Odd runs clear view 2 and even runs view 1."""
        completed_runs = self.last - self.first
        return 2 if completed_runs > 0 and completed_runs % 2 == 0 else 1


class AlternatingViews(StreamJob):
    """Maintains both views as per-cycle counts, so the result is independent of processing order."""

    _LAYOUT = TableLayout(
        f"view_no int, is_active boolean, cycle bigint, {INDEX_VIEW_SCHEMA}"
    )

    def __init__(self, spark: SparkSession, path: str, cycle_seconds: int = HOUR):
        super().__init__(spark, path)
        self._views = PublishedTable(spark, f"{path}/views", self._LAYOUT)
        self._cycle_seconds = cycle_seconds

    def transform(self, source: DataFrame) -> DataFrame:
        """Assign records to cycles. Invalid records get a null key: they advance the cycle but are not counted."""
        cycle = floor_div(
            unix_micros("arrived_at"), self._cycle_seconds * US_PER_SECOND
        )
        return decode_keys(source).select(cycle.alias("cycle"), *INDEX_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self._views.current()
        prev_metadata = snapshot.about()
        if batch_id <= prev_metadata.get("batch_id", NO_BATCH):
            return
        with cached(batch_df.groupBy("cycle", *INDEX_KEY).count()) as new_counts:
            bounds = [
                *new_counts.agg(F.min("cycle"), F.max("cycle")).first(),
                *prev_metadata.get("cycles", {}).values(),
            ]
            bounds = [cycle for cycle in bounds if cycle is not None]
            if not bounds:
                return
            cycles = CycleRange(min(bounds), max(bounds))
            counts = (
                snapshot.read()
                .filter("is_active")
                .select(*new_counts.columns)
                .unionByName(new_counts.dropna())
            )
            metadata = {
                "batch_id": batch_id,
                "cycles": asdict(cycles),
                "active_view": cycles.active_view,
            }
            self._views.publish(_assign_counts_to_views(counts, cycles), about=metadata)

    def read(self) -> DataFrame:
        """Return the counts of both views, summed across cycles."""
        views = sum_by(
            self._views.read(), ["view_no", "is_active", *INDEX_KEY], "count"
        )
        return views.select("view_no", *INDEX_KEY, "count", "is_active")


def speed_views_alternating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the enriched messages into two index views that hourly batch runs clear alternately.

    Reads ``job_messages``, assuming a batch run completes on every hour of arrival time. Each ``view_no`` has
    the ``count`` per ``n_index`` and ``lab`` since it was last cleared; ``is_active`` marks the view to serve.
    """
    job = AlternatingViews(
        spark, output_dir or new_work_path(spark, "alternating-views")
    )
    job.drain(stream_table(spark, data_dir, "job_messages"))
    return job.read()


def _assign_counts_to_views(counts: DataFrame, cycles: CycleRange) -> DataFrame:
    """Assign the latest cycle to both views and the previous cycle to the active view; drop older counts."""
    recent_counts = counts.filter(col("cycle") >= cycles.last - 1)
    return (
        sum_by(recent_counts, ["cycle", *INDEX_KEY], "count")
        .withColumn("view_no", explode(lit([1, 2])))
        .withColumn("is_active", col("view_no") == cycles.active_view)
        .filter(col("is_active") | (col("cycle") == cycles.last))
    )
