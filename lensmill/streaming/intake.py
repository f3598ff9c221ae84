"""Incrementally ingests landing zone files into the master data, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from lensmill.functions.names import from_file_name
from lensmill.operators.counts import sum_by
from lensmill.operators.evaluation import cached
from lensmill.operators.messages import accepted, decode_jobs, is_accepted, rejected
from lensmill.schemas import JOB_COLUMNS
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sources.landing import LandingZone
from lensmill.sources.master import MasterData
from lensmill.sources.tables import read_table
from lensmill.streaming.jobs import StreamJob
from lensmill.streaming.progress import observe_record_counts

_FILE = ("dir_name", "file_name")
_ORIGIN_COLUMNS = (*_FILE, "speed_batch", "path")


class LandingIngestion(StreamJob):
    """Reads ``LandingZone.stream`` and appends each micro-batch of files to the master data as one run.

    Spark's checkpoint tracks processed files, so a file that remains in the landing zone is not
    ingested again. The ``ledger`` audit table is written last and records each file's line counts.
    """

    _LEDGER = TableLayout(
        "dir_name string, file_name string, appended bigint, quarantined bigint, speed_batch bigint, path string"
    )
    _QUARANTINE = TableLayout(
        "dir_name string, file_name string, line_text string, reason string"
    )

    def __init__(self, spark: SparkSession, landing: LandingZone, master: MasterData):
        super().__init__(spark, f"{master.path}/intake")
        self.ledger = self.output("ledger", self._LEDGER)
        self.quarantine = self.output("quarantine", self._QUARANTINE)
        self._landing = landing
        self._master = master

    def take_in(self, cutoff_label: str | None = None) -> None:
        """Ingest and then clear landed files. Speed layer folders are included up to the time ``cutoff_label``."""
        with self._landing.clearing(cutoff_label):
            self.drain(self._landing.stream(up_to=cutoff_label))

    def transform(self, source: DataFrame) -> DataFrame:
        bad_line = when(~is_accepted(), col("line_text")).alias("line_text")
        return observe_record_counts(
            decode_jobs(source, "line_text").select(
                "file_uri", "status", bad_line, *JOB_COLUMNS
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ledger.has(batch_id):
            return
        with cached(batch_df):
            self._master.append(accepted(batch_df), origin=f"intake{batch_id:06d}")
            self.quarantine.append(
                rejected(
                    self._landing.with_origin(batch_df), keep=(*_FILE, "line_text")
                ),
                batch_id,
            )
            line_counts = batch_df.groupBy("file_uri").agg(
                count_if(is_accepted()).alias("appended"),
                count_if(~is_accepted()).alias("quarantined"),
            )
            self.ledger.append(
                sum_by(
                    self._landing.with_origin(line_counts),
                    _ORIGIN_COLUMNS,
                    "appended",
                    "quarantined",
                ),
                batch_id,
            )


def landing_handoff_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the recorded landing zone files into the master data and report line counts per file.

    Returns the audit table: for each data file in ``landing_lines``, keyed by ``dir_name`` and ``file_name``,
    the number of lines ``appended`` as jobs and the number ``quarantined``.
    """
    root = output_dir or new_work_path(spark, "intake")
    landing = LandingZone(spark, f"{root}/landing")
    landing.restore(read_table(spark, data_dir, "landing_lines"))
    ingestion = LandingIngestion(spark, landing, MasterData(spark, f"{root}/master"))
    ingestion.take_in()
    file_columns = (from_file_name(col(name)).alias(name) for name in _FILE)
    return ingestion.ledger.read().select(*file_columns, "appended", "quarantined")
