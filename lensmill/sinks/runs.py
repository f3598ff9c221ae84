"""Incremental summaries of the master data, stored per batch run so that unchanged runs are not recomputed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from lensmill.operators.evaluation import cached
from lensmill.operators.lookups import with_join_hint
from lensmill.sinks.batches import BatchLog
from lensmill.sinks.folders import TableLayout


class RunSummaries:
    """A table of master data summaries computed by ``summarise``, whose output must include ``run_dir``.

    Each summary is stored with its run's row count, so runs may arrive out of name order, and a run
    that has gained rows is summarised again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        summarise: Callable[[DataFrame], DataFrame],
    ):
        self._log = BatchLog(
            spark, path, TableLayout(f"{schema}, run_rows bigint, update_no int")
        )
        self._summarise = summarise

    def update(self, master_df: DataFrame) -> None:
        """Atomically append summaries of new or changed runs. Only ``run_dir`` is needed from the other runs."""
        update_no = len(self._log.batch_ids())
        run_counts_df = master_df.groupBy("run_dir").agg(count("*").alias("run_rows"))
        with cached(
            run_counts_df.join(self._latest(), ["run_dir", "run_rows"], "left_anti")
        ) as new_runs_df:
            first_run = new_runs_df.agg(F.min("run_dir")).first()[0]
            if first_run is None and update_no:
                return
            hinted_runs_df = with_join_hint(new_runs_df)
            # The semi join selects the runs; the lower bound only lets the scan prune files of earlier runs.
            input_df = master_df.filter(col("run_dir") >= first_run).join(
                hinted_runs_df, "run_dir", "left_semi"
            )
            summaries_df = self._summarise(input_df).join(hinted_runs_df, "run_dir")
            self._log.append(
                summaries_df.withColumn("update_no", lit(update_no)), update_no
            )

    def read(self) -> DataFrame:
        """Return the latest summary for each run."""
        latest_df = self._log.read().join(
            self._latest(), ["run_dir", "update_no"], "left_semi"
        )
        return latest_df.drop("run_rows", "update_no")

    def _latest(self) -> DataFrame:
        agg_exprs = F.max("update_no").alias("update_no"), max_by(
            "run_rows", "update_no"
        ).alias("run_rows")
        return self._log.read().groupBy("run_dir").agg(*agg_exprs)
