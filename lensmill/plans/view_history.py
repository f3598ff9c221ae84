"""Maintains the power view incrementally, without recomputing it from the master data."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from lensmill.functions.optics import is_valid_job
from lensmill.operators.counts import (
    POWER_KEY,
    count_by_power,
    align_counts_by_key,
    sum_by,
    upsert_outcome,
    with_view_keys,
)
from lensmill.operators.messages import keyed_messages
from lensmill.operators.ranking import running_sum
from lensmill.schemas import POWER_VIEW_SCHEMA
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout, Location
from lensmill.sinks.published import PublishedTable
from lensmill.sinks.runs import RunSummaries
from lensmill.sources.landing import data_file_lines
from lensmill.sources.tables import read_table


class PowerViewHistory:
    """Stores each batch run's per-key deltas, so the view can be reconstructed as of any run."""

    def __init__(self, spark: SparkSession, path: str):
        self._changes = RunSummaries(
            spark, path, f"run_dir string, {POWER_VIEW_SCHEMA}", _changes_by_run
        )

    def update(self, master: DataFrame) -> None:
        """Record the deltas of any new runs."""
        self._changes.update(master)

    def as_of(self, run_dir: str) -> DataFrame:
        """Return a snapshot of the power view after the given run."""
        return sum_by(
            self._changes.read().filter(col("run_dir") <= run_dir).dropna(),
            POWER_KEY,
            "count",
        )

    def summary(self) -> DataFrame:
        """Return each run's changes and resulting view size. The running-sum windows process one row per run."""
        has_key = col("lab").isNotNull()
        is_new = col("run_dir") == col("first_run")
        run_stats = (
            self._changes.read()
            .withColumn(
                "first_run", F.min("run_dir").over(Window.partitionBy(*POWER_KEY))
            )
            .groupBy("run_dir")
            .agg(
                F.sum(when(has_key, col("count")).otherwise(0)).alias("added_jobs"),
                count_if(has_key & is_new).alias("inserted_keys"),
                count_if(has_key & ~is_new).alias("updated_keys"),
            )
        )
        return run_stats.withColumns(
            {
                "view_keys": running_sum("inserted_keys", [], "run_dir"),
                "view_jobs": running_sum("added_jobs", [], "run_dir"),
            }
        )


class IncrementalPowerView:
    """A stored power view updated incrementally from landing folders, applying each file exactly once.

    The names of the applied files are published atomically with the counts. Per-file deltas are also
    stored, so a late-arriving file doesn't count its folder twice in a key's ``increments``.
    """

    _MEASURES = ("old_count", "added", "increments")
    _FILE = ("dir_name", "file_name")
    _APPLIED = TableLayout("dir_name string, file_name string, update string")
    _CHANGES = TableLayout(f"{POWER_VIEW_SCHEMA}, {_APPLIED.schema}")

    def __init__(self, spark: SparkSession, path: str):
        measures_schema = ", ".join(f"{name} bigint" for name in self._MEASURES)
        counts_layout = TableLayout(
            f"meridian double, n_index string, lab string, {measures_schema}"
        )
        self._table = PublishedTable(spark, path, counts_layout, applied=self._APPLIED)
        self._changes = Location(spark, path) / "changes"

    def exists(self) -> bool:
        return self._table.current().number > 0

    def start_from(self, power_view: DataFrame) -> None:
        """Reset the table to a fully recomputed power view."""
        zero = lit(0).cast("bigint")
        initial_counts = power_view.withColumnRenamed("count", "old_count")
        self._table.publish(
            initial_counts.withColumns({"added": zero, "increments": zero})
        )

    def apply(self, file_counts: DataFrame) -> None:
        """Add power counts grouped by ``dir_name`` and ``file_name``, skipping files already applied."""
        version = self._table.current()
        update_id = uuid4().hex
        spark = file_counts.sparkSession
        applied_files = version.read("applied")
        folder = self._changes / f"update={update_id}"
        self._CHANGES.write(
            file_counts.join(applied_files, list(self._FILE), "left_anti"), folder
        )
        new_counts = self._CHANGES.read(spark, [folder]).withColumn(
            "update", lit(update_id)
        )
        prior_updates = (
            applied_files.join(new_counts, "dir_name", "left_semi")
            .select("update", "dir_name")
            .distinct()
        )
        prior_counts = self._CHANGES.read(
            spark, [] if prior_updates.isEmpty() else [self._changes]
        )
        prior_counts = prior_counts.join(
            prior_updates, ["update", "dir_name"], "left_semi"
        )
        folder_counts = align_counts_by_key(
            ["dir_name", *POWER_KEY], added=new_counts, before=prior_counts
        )
        increments = (col("before") == 0).cast("int").alias("increments")
        changes = folder_counts.select(
            *POWER_KEY, "added", increments, lit(0).alias("old_count")
        )
        self._table.publish(
            sum_by(version.read().unionByName(changes), POWER_KEY, *self._MEASURES),
            applied=applied_files.unionByName(
                new_counts.select(*applied_files.columns).distinct()
            ),
        )

    def read(self) -> DataFrame:
        """Return the view with the upsert outcome for each key."""
        old_count = col("old_count")
        added = col("added")
        return self._table.read().select(
            *POWER_KEY,
            old_count,
            added,
            (old_count + added).alias("count"),
            "increments",
            upsert_outcome(old_count > 0, added > 0).alias("outcome"),
        )


def batch_view_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each batch run's changes to the power view and summarise each version.

    Reads ``master_jobs``. For each ``run_dir``, returns the number of ``added_jobs``, new keys
    (``inserted_keys``) and existing keys changed (``updated_keys``). ``view_keys`` and ``view_jobs`` give
    the size of the view after that run. Use ``PowerViewHistory.as_of`` to read the full snapshot.
    """
    history = PowerViewHistory(
        spark, output_dir or new_work_path(spark, "view-history")
    )
    history.update(read_table(spark, data_dir, "master_jobs"))
    return history.summary()


def view_upsert_increment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the historical power view and upsert the counts from the landing folders into it.

    For each key, returns ``old_count`` from ``master_jobs``, the jobs ``added`` from ``landing_lines``, the
    number of contributing folders (``increments``), the current ``count`` and the ``outcome``: "insert",
    "update" or "keep". Only the first run aggregates the history; later runs apply only new files.
    """
    view = IncrementalPowerView(
        spark, output_dir or new_work_path(spark, "incremented-view")
    )
    if not view.exists():
        view.start_from(count_by_power(read_table(spark, data_dir, "master_jobs")))
    landed_jobs = keyed_messages(
        data_file_lines(read_table(spark, data_dir, "landing_lines")), "line_text"
    )
    view.apply(landed_jobs.groupBy("dir_name", "file_name", *POWER_KEY).count())
    return view.read()


def _changes_by_run(master: DataFrame) -> DataFrame:
    """Count jobs by run and power key. Invalid rows are counted under a null key, so every run has a row."""
    keys = (when(is_valid_job(), col(key)).alias(key) for key in POWER_KEY)
    return with_view_keys(master).groupBy("run_dir", *keys).count()
