"""Deduplicates resent job messages, regardless of the number of duplicates or the time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from lensmill.operators.counts import INDEX_KEY, sum_by
from lensmill.operators.evaluation import cached
from lensmill.operators.messages import keyed_messages
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sources.tables import stream_table
from lensmill.streaming.jobs import StatefulJob


class ResendFilter(StatefulJob):
    """Deduplicates records by exact payload, since jobs have no ID.

    The streaming state holds a digest and a count per payload (40 bytes regardless of payload size) and
    survives restarts. An aggregation is used instead of ``dropDuplicates`` because it combines duplicates
    map-side before the shuffle, so a producer stuck resending one message doesn't cause skew.
    """

    schema = "n_index string, lab string, count bigint, resends bigint"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.jobs = self.output(
            "jobs", TableLayout("n_index string, lab string, payload string")
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Return the micro-batch's payloads, plus one row per digest with its cumulative count."""
        payloads_df = source.select(
            unhex(sha2("payload", 256)).alias("digest"), "payload"
        )
        cumulative_counts_df = payloads_df.groupBy("digest").agg(
            count("*").alias("seen_ever")
        )
        return payloads_df.unionByName(cumulative_counts_df, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.groupBy("digest").agg(
            F.max("payload").alias("payload"),
            count("payload").alias("seen_now"),
            F.max("seen_ever").alias("seen_ever"),
        )
        is_new = col("seen_now") == col("seen_ever")
        with cached(keyed_messages(deduplicated_df)) as jobs_df:
            self.jobs.append(
                jobs_df.filter(is_new).select(*INDEX_KEY, "payload"), batch_id
            )
            new_job_count = is_new.cast("int")
            updates_df = jobs_df.withColumns(
                {"count": new_job_count, "resends": col("seen_now") - new_job_count}
            )
            self.summary.upsert(updates_df, batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return sum_by(df, INDEX_KEY, "count", "resends")

    def counts(self) -> DataFrame:
        """Return the distinct job count and duplicate count by index and lab."""
        return self.summary.read()


def stream_resend_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the enriched messages and count distinct jobs and duplicates by index and lab.

    Returns the ``count`` of distinct jobs per ``n_index`` and ``lab``. The speed layer counts every
    ``job_messages`` record, so ``resends`` is the amount by which it overcounts.
    """
    job = ResendFilter(spark, output_dir or new_work_path(spark, "resend-filter"))
    job.drain(stream_table(spark, data_dir, "job_messages"))
    return job.counts()
