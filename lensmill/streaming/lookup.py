"""Flags incoming jobs with a power and material combination that their lab has never produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from lensmill.operators.counts import POWER_KEY, count_by_power
from lensmill.operators.lookups import with_join_hint
from lensmill.operators.messages import POSITION_COLUMNS, keyed_messages
from lensmill.plans.views import power_view_table
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sources.tables import read_table, stream_table
from lensmill.streaming.jobs import StreamJob


class BatchViewLookup(StreamJob):
    """Joins each micro-batch with the current batch view, so a new view is picked up without a restart."""

    _LAYOUT = TableLayout(
        "partition_id bigint, msg_offset bigint, meridian double, n_index string, lab string, "
        "batch_count bigint, is_new boolean"
    )

    def __init__(self, spark: SparkSession, path: str, batch_view: PublishedTable):
        super().__init__(spark, path)
        self.results = self.output("results", self._LAYOUT)
        self._batch_view = batch_view

    def transform(self, source: DataFrame) -> DataFrame:
        return keyed_messages(source).select(*POSITION_COLUMNS, *POWER_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_count = coalesce("count", lit(0))
        joined_df = batch_df.join(
            with_join_hint(self._batch_view.read()), list(POWER_KEY), "left"
        ).select(
            *POSITION_COLUMNS,
            *POWER_KEY,
            batch_count.alias("batch_count"),
            (batch_count == 0).alias("is_new"),
        )
        self.results.append(joined_df, batch_id)


def stream_view_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the enriched messages and look up each job in the historical power view.

    Returns each valid ``job_messages`` record with its partition and offset, its join key and that key's
    ``batch_count`` in ``master_jobs``. ``is_new`` flags jobs that are new to their lab and worth reviewing.
    """
    root = output_dir or new_work_path(spark, "view-lookup")
    batch_view = power_view_table(spark, f"{root}/batch_view")
    batch_view.publish(count_by_power(read_table(spark, data_dir, "master_jobs")))
    job = BatchViewLookup(spark, f"{root}/stream", batch_view)
    job.drain(stream_table(spark, data_dir, "job_messages"))
    return job.results.read()
