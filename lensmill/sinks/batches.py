"""Idempotent sinks for ``foreachBatch`` streams.

After a restart, Spark replays the unfinished micro-batch with the same id and records. Each micro-batch
is written once to its own folder, so a replay writes only the missing output and creates no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lensmill.sinks.folders import TableLayout, Location, drafting

NO_BATCH = -1


class BatchLog:
    """An append-only sink of ``batch_id=N`` folders, also readable with plain ``spark.read``."""

    _PREFIX = "batch_id="

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self._root = Location(spark, path)
        self._layout = layout
        self._own_batches: dict[int, Location] = {}

    def has(self, batch_id: int) -> bool:
        return self._folder(batch_id).exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it has already been written."""
        if self.has(batch_id):
            return
        folder = self._folder(batch_id)
        with drafting(folder) as staging_folder:
            self._layout.write(df, staging_folder)
        self._own_batches[batch_id] = folder

    def batch_ids(self, after: int = NO_BATCH) -> list[int]:
        """Return the stored batch ids greater than ``after`` (all by default), in ascending order."""
        stored_ids = (
            int(name.removeprefix(self._PREFIX))
            for name in self._root.names(self._PREFIX)
        )
        return sorted(batch_id for batch_id in stored_ids if batch_id > after)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given micro-batches (all by default)."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        return self._layout.read(
            self._root.spark, [self._folder(batch_id) for batch_id in selected_ids]
        )

    def drop_through(self, last_batch_id: int) -> None:
        """Delete batches up to and including ``last_batch_id``, but only those written by this instance."""
        for batch_id in sorted(self._own_batches):
            if batch_id <= last_batch_id:
                self._own_batches.pop(batch_id).discard()

    def _folder(self, batch_id: int) -> Location:
        return self._root / f"{self._PREFIX}{batch_id}"


class _BatchRange(NamedTuple):
    """The inclusive range of micro-batch ids whose changes are stored in one folder."""

    first: int
    last: int


class UpsertTable:
    """A keyed merge-on-read table that upserts micro-batches without rewriting existing rows.

    ``merge`` reduces rows of the table's schema to one per key, by summing them or keeping the
    latest, and must be associative. An upsert stores the merged changes; a read merges all stored
    changes. To keep reads fast, every ``fan_in`` folders are compacted into one, every ``fan_in`` of
    those are compacted again, and so on for ``levels`` levels. This bounds both write amplification
    and the compaction work in a single micro-batch.
    """

    _PREFIX = "batches="

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
        levels: int = 3,
    ):
        self._root = Location(spark, path)
        self._layout = TableLayout(schema)
        self._merge = merge
        self._fan_in = fan_in
        self._longest_span = fan_in**levels
        self._own_spans: dict[_BatchRange, Location] = {}

    def has(self, batch_id: int) -> bool:
        return any(span.first <= batch_id <= span.last for span in self._live_spans())

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's changes unless they have already been applied."""
        self._store(changes, _BatchRange(batch_id, batch_id))
        span_length = 1
        while (
            span_length < self._longest_span
            and (batch_id + 1) % (span_length * self._fan_in) == 0
        ):
            span_length *= self._fan_in
        if span_length > 1:
            self._fold(_BatchRange(batch_id + 1 - span_length, batch_id))

    def read(self) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        spans = self._live_spans()
        changes = self._read(spans)
        return self._merge(changes) if len(spans) > 1 else changes

    def _store(self, df: DataFrame, span: _BatchRange) -> None:
        folder = self._folder(span)
        if folder.exists():
            return
        with drafting(folder) as staging_folder:
            self._layout.write(self._merge(df), staging_folder)
        self._own_spans[span] = folder

    def _fold(self, target: _BatchRange) -> None:
        """Compact a batch range. Delete folders superseded by the previous compaction, as they have no readers left."""
        live_spans = self._live_spans()
        if target in live_spans:
            return
        for span in self._own_spans.keys() - live_spans:
            self._own_spans.pop(span).discard()
        self._store(
            self._read(
                [
                    span
                    for span in live_spans
                    if target.first <= span.first <= target.last
                ]
            ),
            target,
        )

    def _live_spans(self) -> list[_BatchRange]:
        """Return the stored batch ranges that have not been superseded by compaction."""
        names = self._root.names(self._PREFIX)
        spans = [
            _BatchRange(*map(int, name.removeprefix(self._PREFIX).split("-")))
            for name in names
        ]
        live_spans: list[_BatchRange] = []
        for span in sorted(spans, key=lambda s: (s.first, -s.last)):
            if not live_spans or span.first > live_spans[-1].last:
                live_spans.append(span)
        return live_spans

    def _read(self, spans: list[_BatchRange]) -> DataFrame:
        return self._layout.read(
            self._root.spark, [self._folder(span) for span in spans]
        )

    def _folder(self, span: _BatchRange) -> Location:
        return self._root / f"{self._PREFIX}{span.first}-{span.last}"
