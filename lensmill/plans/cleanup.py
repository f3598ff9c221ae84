"""Identify a deployment's obsolete data using only its persisted state."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    inline,
    lit,
    when,
)

from lensmill.functions.times import (
    HOUR,
    STREAM_INTERVAL,
    folder_label_at,
    label_to_timestamp,
)
from lensmill.plans.batch_layer import BatchLayer
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout, Location
from lensmill.sinks.published import PublishedTable
from lensmill.sinks.realtime import Coverage, RealTimeView
from lensmill.sources.tables import read_table, stream_table
from lensmill.streaming.layers import Layers, last_hour_start
from lensmill.streaming.speed import SpeedLayer

_CLEANUP_ITEM_SCHEMA = (
    "kind string, up_to string, jobs bigint, is_cleared boolean, path string"
)


class Cleanup:
    """Soft-deletes ingested landing files, real-time counts covered by a batch view, and superseded batch views.

    A soft-deleted item (``is_cleared``) is hidden from all readers and marked as removable in a stored manifest.
    Nothing is physically deleted here: a process only deletes files it wrote itself, so the rest is left to
    the storage administrator. Cleanup is idempotent and safe to rerun after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        speed: SpeedLayer,
        batch: BatchLayer,
        manifest_path: str,
    ):
        self.listed = PublishedTable(
            spark, manifest_path, TableLayout(_CLEANUP_ITEM_SCHEMA)
        )
        self._spark = spark
        self._speed = speed
        self._batch = batch

    def run(self) -> DataFrame:
        """List each stored item's ``kind``, ``up_to``, ``jobs`` and ``path``, then soft-delete obsolete items."""
        current_version = self._batch.view.current()
        coverage = Coverage.of(current_version)
        item_dfs = [
            self._landed_files(),
            self._counts("realtime", self._speed.power_view, coverage),
            self._counts("realtime_index", self._speed.index_view, coverage),
            self._batch_views(current_version.number),
        ]
        manifest = self.listed.publish(reduce(DataFrame.unionByName, item_dfs))
        self._speed.cover(coverage)
        return manifest.read()

    def removable(self) -> DataFrame:
        """Return ``kind`` and ``path`` for items that the last run soft-deleted and that are still in storage."""
        return self.listed.read().filter("is_cleared").select("kind", "path").dropna()

    def _landed_files(self) -> DataFrame:
        """List landing files. A file already deleted by its writer is still in the ledger and gets a null path."""
        landing = self._batch.landing
        join_keys = ["dir_name", "path"]
        files = (
            landing.read()
            .groupBy(*join_keys)
            .count()
            .join(self._batch.intake.ledger.read(), join_keys, "full")
        )
        job_count = coalesce("appended", "count")
        is_ingested = col("appended").isNotNull()
        path = when(col("count").isNotNull(), col("path"))
        return files.select(
            *_cleanup_item_columns(
                "landing", col("dir_name"), job_count, is_ingested, landing.root, path
            )
        )

    def _counts(self, kind: str, view: RealTimeView, coverage: Coverage) -> DataFrame:
        layout = TableLayout("count bigint, batch_id bigint, up_to string")
        by_partition = layout.read(
            self._spark, [view.root] if view.parts() else []
        ).groupBy("batch_id", "up_to")
        is_covered = (col("batch_id") <= coverage.speed_batch) & (
            col("up_to") <= coverage.up_to
        )
        path = format_string("batch_id=%d/up_to=%s", "batch_id", "up_to")
        totals = by_partition.agg(F.sum("count").alias("count"))
        return totals.select(
            *_cleanup_item_columns(
                kind, col("up_to"), col("count"), is_covered, view.root, path
            )
        )

    def _batch_views(self, current_version: int) -> DataFrame:
        table = self._batch.view
        cutoffs = [
            {"version": version.number, "cut": version.about().get("cut")}
            for version in table.versions()
        ]
        cutoffs_col = from_json(
            lit(json.dumps(cutoffs)), "array<struct<version: int, cut: string>>"
        )
        stored_df = TableLayout("count bigint, version int, part string").read(
            self._spark, [table.root] if cutoffs else []
        )
        totals = stored_df.groupBy("version").agg(F.sum("count").alias("count"))
        versions = (
            self._spark.range(1)
            .select(inline(cutoffs_col))
            .join(totals, "version", "left")
        )
        job_count = coalesce("count", lit(0))
        path = format_string("version=%d", "version")
        return versions.select(
            *_cleanup_item_columns(
                "batch_view",
                col("cut"),
                job_count,
                col("version") < current_version,
                table.root,
                path,
            )
        )


def restart_cleanup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a pipeline interrupted during a batch handoff, run cleanup after a restart, and list its items.

    ``job_messages`` is landed and counted in two-minute periods. Three batch runs ingest data up to each of
    the last three hour boundaries, and the third stops before publishing. Each "landing" directory,
    "realtime" count and "batch_view" is reported with its ``kind``, end time ``up_to``, number of ``jobs`` and
    ``is_cleared`` flag. Together, the remaining counts and view include every job exactly once.
    """
    root = new_work_path(spark, "cleanup")
    interrupted = Layers(spark, root, period=STREAM_INTERVAL)
    interrupted.speed.drain(stream_table(spark, data_dir, "job_messages"))
    if (
        last_hour := last_hour_start(read_table(spark, data_dir, "job_messages"))
    ) is not None:
        for hours_before in (2, 1):
            interrupted.batch.run(folder_label_at(last_hour - hours_before * HOUR))
        interrupted.batch.take_in(folder_label_at(last_hour))
    restarted = Layers(spark, root)
    manifest_df = Cleanup(
        spark, restarted.speed, restarted.batch, f"{root}/cleanup"
    ).run()
    by_period = manifest_df.filter(col("kind") != "realtime_index").groupBy(
        "kind", label_to_timestamp(col("up_to")).alias("up_to")
    )
    return by_period.agg(
        F.sum("jobs").alias("jobs"), bool_and("is_cleared").alias("is_cleared")
    )


def _cleanup_item_columns(
    kind: str,
    up_to: Column,
    job_count: Column,
    is_cleared: Column,
    root: Location,
    relative_path: Column,
) -> list[Column]:
    columns = (
        lit(kind),
        up_to,
        job_count,
        is_cleared,
        concat(lit(f"{root.path}/"), relative_path),
    )
    return [
        column.alias(field.split()[0])
        for column, field in zip(columns, _CLEANUP_ITEM_SCHEMA.split(", "))
    ]
