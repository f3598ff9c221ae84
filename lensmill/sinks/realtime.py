"""Real-time counts, partitioned so that reads can exclude exactly those covered by a batch view."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lensmill.operators.counts import INDEX_KEY, POWER_KEY, sum_by
from lensmill.schemas import INDEX_VIEW_SCHEMA, POWER_VIEW_SCHEMA
from lensmill.sinks.batches import NO_BATCH, BatchLog
from lensmill.sinks.folders import TableLayout, Location
from lensmill.sinks.published import TableVersion

_PARTITION_PATTERN = re.compile(r"batch_id=(\d+)/up_to=(\w+)$")


class Coverage(NamedTuple):
    """A high-water mark covering speed-layer jobs through micro-batch ``speed_batch`` whose period ends by ``up_to``.

    ``up_to`` is a time label. Neither field decreases from one batch view to the next.
    """

    speed_batch: int = NO_BATCH
    up_to: str = ""

    @classmethod
    def of(cls, batch_view: TableVersion) -> Coverage:
        """Read the coverage from a batch view's metadata."""
        return cls(*batch_view.about().get("coverage", ()))

    def includes(self, partition: ViewPartition) -> bool:
        return partition.batch_id <= self.speed_batch and partition.up_to <= self.up_to


class ViewPartition(NamedTuple):
    """The partition that holds one micro-batch's counts for one arrival period."""

    batch_id: int
    up_to: str

    @property
    def path(self) -> str:
        return f"batch_id={self.batch_id}/up_to={self.up_to}"


class RealTimeView:
    """Counts per micro-batch and period. The view tracks batch-layer coverage and excludes it from its totals."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.keys = keys
        self.root = Location(spark, path)
        self.log = BatchLog(
            spark, path, TableLayout(f"{schema}, up_to string", partition_by=("up_to",))
        )
        self._layout = TableLayout(schema)
        self._marks = self.root / "_covered"
        self._own_mark: Location | None = None

    @classmethod
    def by_power(cls, spark: SparkSession, speed_path: str) -> RealTimeView:
        return cls(spark, f"{speed_path}/power_view", POWER_VIEW_SCHEMA, POWER_KEY)

    @classmethod
    def by_index(cls, spark: SparkSession, speed_path: str) -> RealTimeView:
        return cls(spark, f"{speed_path}/index_view", INDEX_VIEW_SCHEMA, INDEX_KEY)

    def append(self, counts_df: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch's counts per ``up_to`` and key."""
        self.log.append(counts_df, batch_id)

    def parts(self) -> list[ViewPartition]:
        """Return all stored partitions in sorted order, including covered ones."""
        matches = map(
            _PARTITION_PATTERN.search, (self.root / "batch_id=*" / "up_to=*").matches()
        )
        return sorted(ViewPartition(int(match[1]), match[2]) for match in matches)

    def covered(self) -> Coverage:
        """Return the latest recorded batch-layer coverage."""
        markers = (name.partition("+") for name in self._marks.names())
        return max(
            (Coverage(int(batch_id), up_to) for batch_id, _, up_to in markers),
            default=Coverage(),
        )

    def read(self, partitions: Sequence[ViewPartition]) -> DataFrame:
        return self._layout.read(
            self.root.spark, [self.root / partition.path for partition in partitions]
        )

    def uncovered(self, coverage: Coverage) -> list[ViewPartition]:
        return [
            partition for partition in self.parts() if not coverage.includes(partition)
        ]

    def counts(self) -> DataFrame:
        """Sum the counts by key over the partitions that the batch layer does not cover yet."""
        return sum_by(self.read(self.uncovered(self.covered())), self.keys, "count")

    def cover(self, coverage: Coverage) -> None:
        """Record batch-layer coverage and delete fully covered micro-batches written by this instance."""
        if coverage > self.covered():
            marker = self._marks / f"{coverage.speed_batch}+{coverage.up_to}"
            marker.create_folder()
            if self._own_mark is not None:
                self._own_mark.discard(with_content=False)
            self._own_mark = marker
        uncovered_batch_ids = [
            partition.batch_id for partition in self.uncovered(coverage)
        ]
        self.log.drop_through(min([coverage.speed_batch + 1, *uncovered_batch_ids]) - 1)
