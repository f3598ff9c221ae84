"""The batch layer: ingest landed jobs into the master data and recompute counts over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from lensmill.operators.counts import count_by_power
from lensmill.plans.views import power_view_table
from lensmill.session import new_work_path
from lensmill.sinks.batches import NO_BATCH
from lensmill.sinks.published import TableVersion
from lensmill.sinks.realtime import Coverage
from lensmill.sources.landing import LandingZone
from lensmill.sources.master import MasterData
from lensmill.sources.tables import read_table, table_path
from lensmill.streaming.intake import LandingIngestion


class BatchLayer:
    """Publishes a new power view and its coverage metadata on each ``run``.

    The metadata determines which jobs move from the real-time view to the batch view. It is committed
    atomically with the counts, so a run that fails at any point hands off nothing and is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: LandingZone,
        master: MasterData,
        view_path: str,
    ):
        self.intake = LandingIngestion(spark, landing, master)
        self.view = power_view_table(spark, view_path)
        self.landing = landing
        self._master = master

    def run(self, cutoff: str | None = None) -> TableVersion:
        """Ingest landed files, recount all jobs and publish the result.

        ``cutoff`` is the end label of a speed layer period. If given, later arrivals are left for a future run.
        """
        metadata = self.take_in(cutoff)
        return self.view.publish(count_by_power(self._master.read()), about=metadata)

    def take_in(self, cutoff: str | None = None) -> dict:
        """Run only the ingestion step and return the metadata for a view of the resulting master data.

        If an earlier run ingested past the cutoff, advance it to match, so a single timestamp bounds the coverage.
        """
        self.intake.take_in(cutoff)
        previous = self.view.current()
        intake_batch, coverage = previous.about().get(
            "intake_batch", NO_BATCH
        ), Coverage.of(previous)
        if new_batch_ids := self.intake.ledger.batch_ids(after=intake_batch):
            ledger_df = self.intake.ledger.read(new_batch_ids).filter(
                col("speed_batch").isNotNull()
            )
            max_exprs = (
                greatest(F.max(name), lit(prev_max))
                for name, prev_max in zip(("speed_batch", "dir_name"), coverage)
            )
            intake_batch, coverage = new_batch_ids[-1], Coverage(
                *ledger_df.agg(*max_exprs).first()
            )
        if cutoff is not None and coverage.up_to > cutoff:
            return self.take_in(coverage.up_to)
        return {"intake_batch": intake_batch, "coverage": coverage, "cut": cutoff}


def batch_layer_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch layer over the recorded landing zone and history, and return the published view.

    The files recorded in ``landing_lines`` are appended to the ``master_jobs`` history as a new run, and
    invalid lines are quarantined. The view has the ``count`` of all valid jobs per ``meridian``, ``n_index``
    and ``lab``. Because it is fully recomputed, it corrects any speed layer errors.
    """
    root = output_dir or new_work_path(spark, "batch-layer")
    landing = LandingZone(spark, f"{root}/landing")
    landing.restore(read_table(spark, data_dir, "landing_lines"))
    master = MasterData(
        spark, f"{root}/master", history=table_path(data_dir, "master_jobs")
    )
    return BatchLayer(spark, landing, master, f"{root}/batch_view").run().read()
