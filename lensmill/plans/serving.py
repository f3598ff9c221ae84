"""The serving layer: merges the batch view with the real-time counts it does not cover yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lensmill.operators.counts import (
    POWER_KEY,
    roll_up_to_index_view,
    merge_views,
    count_by_power,
)
from lensmill.plans.views import index_view_table, power_view_table
from lensmill.schemas import INDEX_TOTAL_SCHEMA, POWER_TOTAL_SCHEMA
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sinks.realtime import Coverage, RealTimeView
from lensmill.sources.tables import read_table, stream_table
from lensmill.streaming.speed import PowerCounter


def total_table(
    spark: SparkSession, path: str, keys: Sequence[str] = POWER_KEY
) -> PublishedTable:
    """Return the consumer-facing table of totals, keyed by power or by index."""
    return PublishedTable(
        spark,
        path,
        TableLayout(POWER_TOTAL_SCHEMA if keys == POWER_KEY else INDEX_TOTAL_SCHEMA),
    )


class ServingLayer:
    """Maintains the ``total`` table. Each job is counted once, in either the batch or the real-time view.

    ``known_keys_only`` is for consumers that expect only the keys in the batch view.
    When set, the previous total is also retained while either view is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        batch_view: PublishedTable,
        realtime_view: RealTimeView,
        total_path: str,
        *,
        known_keys_only: bool = False,
    ):
        self.total = total_table(spark, total_path, realtime_view.keys)
        self.batch_view = batch_view
        self._realtime_view = realtime_view
        self._known_keys_only = known_keys_only

    def refresh(self) -> bool:
        """Refresh the total and return whether it was republished. Runs no Spark job if neither view changed."""
        batch_version = self.batch_view.current()
        uncovered_parts = self._realtime_view.uncovered(Coverage.of(batch_version))
        speed_batch_id = max((part.batch_id for part in uncovered_parts), default=None)
        input_versions = {
            "batch_version": batch_version.number,
            "speed_batch": speed_batch_id,
        }
        if self.total.current().about() == input_versions:
            return False
        batch = batch_version.read()
        realtime = self._realtime_view.read(uncovered_parts)
        if self._known_keys_only and (batch.isEmpty() or realtime.isEmpty()):
            return False
        total = merge_views(
            batch,
            realtime,
            self._realtime_view.keys,
            known_keys_only=self._known_keys_only,
        )
        self.total.publish(total, about=input_versions)
        return True


class IndexServing(ServingLayer):
    """Maintains ``PATH/total`` by index and lab, and its input ``PATH/batch_view``, a rollup of the power view."""

    def __init__(
        self,
        spark: SparkSession,
        power_view: PublishedTable,
        realtime_view: RealTimeView,
        path: str,
    ):
        super().__init__(
            spark,
            index_view_table(spark, f"{path}/batch_view"),
            realtime_view,
            f"{path}/total",
        )
        self._power_view = power_view

    def refresh(self) -> bool:
        power_version = self._power_view.current()
        if (
            self.batch_view.current().about().get("power_version", 0)
            != power_version.number
        ):
            metadata = {
                "power_version": power_version.number,
                "coverage": Coverage.of(power_version),
            }
            self.batch_view.publish(
                roll_up_to_index_view(power_version.read()), about=metadata
            )
        return super().refresh()


def serving_total_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sum of the batch and real-time counts for keys in either view.

    Aggregates ``master_jobs`` into a stored batch view and ``job_messages`` into a stored real-time
    view. For each ``meridian``, ``n_index`` and ``lab``, the total contains the batch count (``count_x``),
    the real-time count (``count_y``) and their sum (``count``). A key missing from one view counts as 0 there.
    """
    root = output_dir or new_work_path(spark, "serving")
    return _serve_recorded_tables(spark, data_dir, root, known_keys_only=False)


def serving_total_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sum of the batch and real-time counts for keys in the batch view only.

    A variant of ``serving_total_refresh`` for consumers that can't handle a key before it appears in a
    batch run. If either view is empty, nothing is published and the previous total is retained.
    """
    root = output_dir or new_work_path(spark, "serving")
    return _serve_recorded_tables(spark, data_dir, root, known_keys_only=True)


def _serve_recorded_tables(
    spark: SparkSession, data_dir: str, root: str, known_keys_only: bool
) -> DataFrame:
    batch_view = power_view_table(spark, f"{root}/batch_view")
    batch_view.publish(count_by_power(read_table(spark, data_dir, "master_jobs")))
    speed_layer = PowerCounter(spark, f"{root}/speed")
    speed_layer.drain(stream_table(spark, data_dir, "job_messages"))
    serving = ServingLayer(
        spark,
        batch_view,
        speed_layer.view,
        f"{root}/total",
        known_keys_only=known_keys_only,
    )
    serving.refresh()
    return serving.total.read()
