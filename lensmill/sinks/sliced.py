"""Tables in which each commit replaces only some slices (partitions), such as the days affected by new data."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from lensmill.sinks.folders import TableLayout, Location, drafting
from lensmill.sinks.published import PublishedTable

_EDITION_PREFIX = "edition="
_MANIFEST_FILE = "_contents.json"
_SLICE_COLUMN = "slice"


@dataclass(frozen=True)
class Manifest:
    """A table snapshot as of one edition (commit): the edition that stores each slice, plus commit metadata."""

    edition: int = 0
    slices: Mapping[str, int] = field(default_factory=dict)
    about: Mapping = field(default_factory=dict)


class SlicedTable:
    """A table stored as ``edition=N/slice=NAME`` directories. The latest manifest locates every current slice.

    Editions are committed atomically, so readers see a consistent snapshot. Slice names must be path-safe, like
    the output of ``to_file_name``. Replaced slices have the same retention as ``PublishedTable`` versions, for
    in-flight readers, and are then deleted if this instance wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._root = Location(spark, path)
        self._layout = TableLayout(schema, partition_by=(_SLICE_COLUMN,))
        self._own_slices: dict[int, set[str]] = {}
        self._recent: deque[Manifest] = deque(maxlen=PublishedTable.KEPT_VERSIONS)

    def contents(self) -> Manifest:
        editions = [
            int(name.removeprefix(_EDITION_PREFIX))
            for name in self._root.names(_EDITION_PREFIX)
        ]
        if not editions:
            return Manifest()
        return Manifest(
            **json.loads((self._edition(max(editions)) / _MANIFEST_FILE).read_text())
        )

    def read(
        self, names: Iterable[str] | None = None, contents: Manifest | None = None
    ) -> DataFrame:
        """Read the named slices, skipping missing ones. Defaults to all slices and the latest manifest."""
        slices = (contents or self.contents()).slices
        selected_names = sorted(slices if names is None else slices.keys() & set(names))
        return self._layout.read(
            self._root.spark,
            [self._slice(slices[name], name) for name in selected_names],
        )

    def replace(
        self,
        df: DataFrame,
        slice_name: Column,
        metadata: Mapping,
        *,
        dropped: Iterable[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the slices present in ``df``, remove any others listed in ``dropped``, and keep the rest.

        Rebalancing writes a small slice as one file and splits a large one into several. ``verify`` receives the
        staged rows and may raise to abort the commit.
        """
        old_manifest, dropped = self.contents(), set(dropped)
        new_edition = old_manifest.edition + 1
        with drafting(self._edition(new_edition)) as staging_dir:
            self._layout.write(
                df.withColumn(_SLICE_COLUMN, slice_name).hint(
                    "rebalance", _SLICE_COLUMN
                ),
                staging_dir,
            )
            staged_slices = staging_dir.partitions(_SLICE_COLUMN)
            if verify:
                verify(self._layout.read(df.sparkSession, list(staged_slices.values())))
            retained_slices = {
                name: edition
                for name, edition in old_manifest.slices.items()
                if name not in dropped
            }
            new_manifest = Manifest(
                new_edition,
                retained_slices | dict.fromkeys(staged_slices, new_edition),
                metadata,
            )
            (staging_dir / _MANIFEST_FILE).write_text(json.dumps(asdict(new_manifest)))
        self._own_slices[new_edition] = set(staged_slices)
        self._recent.append(new_manifest)
        self._discard_unread()

    def _discard_unread(self) -> None:
        oldest_manifest = self._recent[0]
        for edition in [
            edition for edition in self._own_slices if edition < oldest_manifest.edition
        ]:
            expired = {
                name
                for name in self._own_slices[edition]
                if oldest_manifest.slices.get(name) != edition
            }
            self._own_slices[edition] -= expired
            if self._own_slices[edition]:
                for name in expired:
                    self._slice(edition, name).discard()
            else:
                del self._own_slices[edition]
                self._edition(edition).discard()

    def _edition(self, edition: int) -> Location:
        return self._root / f"{_EDITION_PREFIX}{edition}"

    def _slice(self, edition: int, name: str) -> Location:
        return self._edition(edition) / f"{_SLICE_COLUMN}={name.replace('%', '%25')}"
