"""Directory operations and table layouts for any Hadoop-compatible file system.

Every output is written to a hidden staging directory and then renamed. Like Spark's streaming
checkpoints, this requires a file system with atomic renames. Existing data is never overwritten.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# For line-based formats, a task that writes to fewer partitions than this keeps one file open per partition.
MAX_OPEN_FILES = 128

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_LINE_FORMATS = ("json", "text")


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child._files = self._files
        return child

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._files.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            path.rpartition("/")[2]
            for path in self._paths_of(self._files.listStatus(self._path))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def partitions(self, column: str) -> dict[str, Location]:
        """Map each partition value of ``column`` to its directory."""
        prefix = f"{column}="
        return {
            unquote(name.removeprefix(prefix)): self / name
            for name in self.names(prefix)
        }

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return self._paths_of(self._files.globStatus(self._path))

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"Could not rename {self.path} to {target.path}; is a second writer at work?"
            )

    def write_text(self, text: str) -> None:
        """Create a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def discard(self, *, with_content: bool = True) -> None:
        """Delete this path. Use only on paths that the caller wrote during the current run."""
        self._files.delete(self._path, with_content)

    def _paths_of(self, statuses) -> list[str]:
        """Convert file statuses to paths in bulk, avoiding a JVM round trip per entry."""
        if not statuses:
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@contextmanager
def drafting(target: Location) -> Iterator[Location]:
    """Yield a hidden staging directory, and atomically rename it to ``target`` if the block succeeds."""
    staging_dir = target.parent / "_drafts" / uuid4().hex
    try:
        yield staging_dir
        staging_dir.rename(target)
    except Exception:
        staging_dir.discard()
        raise
    log.info("Committed %s", target.path)


def claim_folder(directory: Location, stream_id: str) -> None:
    """Reserve a directory for one stream. A new stream's batch IDs restart and would be mistaken for retries."""
    owner = min((directory / "_writer").names(), default=None)
    if owner is None:
        (directory / "_writer" / stream_id).create_folder()
    elif owner != stream_id:
        raise RuntimeError(
            f"{directory.path} is written by the stream {owner}. A stream with a new checkpoint can't go on with it."
        )


@dataclass(frozen=True)
class TableLayout:
    """The schema, file format and partition columns of a stored table."""

    schema: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, directory: Location) -> None:
        """Write ``df`` to a new directory, failing if it already exists.

        Line-based formats use concurrent writers. Parquet rows are sorted by partition first, because each
        open file would buffer a row group.
        """
        use_concurrent_writers = self.partition_by and self.file_format in _LINE_FORMATS
        with (
            _concurrent_file_writers(df.sparkSession)
            if use_concurrent_writers
            else nullcontext()
        ):
            df.write.format(self.file_format).partitionBy(*self.partition_by).save(
                directory.path
            )

    def read(self, spark: SparkSession, directories: Sequence[Location]) -> DataFrame:
        """Read the directories as one DataFrame, which is empty if none are given."""
        return (
            spark.read.format(self.file_format)
            .schema(self.schema)
            .load([loc.path for loc in directories])
        )


TEXT_LINES_LAYOUT = TableLayout("value string", "text")


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let write tasks keep one file open per partition instead of buffering and sorting their rows."""
    previous_value = spark.conf.get(_MAX_OPEN_FILES_SETTING)
    spark.conf.set(_MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_OPEN_FILES_SETTING, previous_value)
