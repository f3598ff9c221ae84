"""Versioned tables that are replaced atomically, so readers always see a consistent snapshot."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from lensmill.sinks.folders import TableLayout, Location, drafting

# Every table has a main part. Some also have a quarantine part for records that could not be parsed.
ROWS_PART = "rows"
QUARANTINE_PART = "quarantine"

_VERSION_PREFIX = "version="
_METADATA_FILE = "_about.json"


@dataclass(frozen=True)
class TableVersion:
    """A published table version. Version 0 means nothing is published yet and has no rows or metadata."""

    number: int
    folder: Location
    layouts: Mapping[str, TableLayout]

    def read(self, part: str = ROWS_PART) -> DataFrame:
        part_dir = self.folder / f"part={part}"
        return self.layouts[part].read(
            part_dir.spark, [part_dir] if part_dir.exists() else []
        )

    def about(self) -> dict:
        """Return the metadata published with this version, such as the inputs it covers."""
        metadata_file = self.folder / _METADATA_FILE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}


class PublishedTable:
    """A table stored as ``version=N/part=rows`` directories, where the highest N is the current version.

    ``side_parts`` declares auxiliary tables, such as a quarantine, that are committed atomically with
    the main rows. The last ``KEPT_VERSIONS`` versions published by this instance are retained for
    in-flight readers, and its older ones are deleted. Pre-existing versions are never deleted.
    """

    KEPT_VERSIONS = 3

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        **side_parts: TableLayout,
    ):
        self.root = Location(spark, path)
        self._layouts = {ROWS_PART: layout, **side_parts}
        self._own_versions: deque[Location] = deque()

    def versions(self) -> list[TableVersion]:
        """Return the stored versions, oldest first."""
        return [self._version(number) for number in sorted(self._numbers())]

    def current(self) -> TableVersion:
        """Return the latest version. Reuse the result to read several parts from the same snapshot."""
        return self._version(max(self._numbers(), default=0))

    def read(self, part: str = ROWS_PART) -> DataFrame:
        return self.current().read(part)

    def publish(
        self,
        rows: DataFrame,
        *,
        about: Mapping | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        **side_parts: DataFrame,
    ) -> TableVersion:
        """Publish a new version. ``verify`` receives the staged rows and may raise to abort the commit."""
        with self._next_version() as (version, staging_dir):
            for part, part_df in {ROWS_PART: rows, **side_parts}.items():
                self._layouts[part].write(part_df, staging_dir / f"part={part}")
            if about:
                (staging_dir / _METADATA_FILE).write_text(json.dumps(about))
            if verify:
                verify(TableVersion(version.number, staging_dir, self._layouts).read())
        return version

    def publish_split(self, rows: DataFrame, part_col: Column) -> TableVersion:
        """Publish several unpartitioned Parquet parts in one pass, routing each row by ``part_col``."""
        with self._next_version() as (version, staging_dir):
            rows.withColumn("part", part_col).write.partitionBy("part").parquet(
                staging_dir.path
            )
        return version

    def _numbers(self) -> list[int]:
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self.root.names(_VERSION_PREFIX)
        ]

    def _version(self, number: int) -> TableVersion:
        return TableVersion(
            number, self.root / f"{_VERSION_PREFIX}{number}", self._layouts
        )

    @contextmanager
    def _next_version(self) -> Iterator[tuple[TableVersion, Location]]:
        version = self._version(self.current().number + 1)
        with drafting(version.folder) as staging_dir:
            yield version, staging_dir
        self._own_versions.append(version.folder)
        while len(self._own_versions) > self.KEPT_VERSIONS:
            self._own_versions.popleft().discard()
