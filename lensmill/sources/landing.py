"""The landing zone: directories of JSON Lines files that hold streamed jobs until the batch layer ingests them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    split,
    url_decode,
    when,
)

from lensmill.functions.names import to_file_name
from lensmill.sinks.folders import (
    TEXT_LINES_LAYOUT,
    TableLayout,
    Location,
    claim_folder,
    drafting,
)
from lensmill.sources.tables import file_stream_reader

# Data file names start with this prefix; any other file is left over from a failed write.
DATA_FILE_PREFIX = "p"

# The lines of a file or directory are distributed across tasks in chunks of roughly this size.
LINES_PER_PIECE = 100_000

_BYTE_ORDER_MARK = "﻿"
_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?/"
_BATCH_PREFIX = "batch="
_RESTORED_PREFIX = "restored="
_FILE_LIST_LAYOUT = TableLayout("dir_name string, file_name string")


def data_file_lines(landing_lines_df: DataFrame) -> DataFrame:
    """Return the lines of a recorded landing zone's data files, split as a text reader would split them."""
    return _filter_data_files(landing_lines_df).withColumn(
        "line_text", explode(split("line_text", "\r\n?|\n"))
    )


def escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Double a leading byte order mark (BOM) on a file's first line, because readers strip the first one."""
    needs_escape = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    return when(needs_escape, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)


@dataclass(frozen=True)
class _LandedFolder:
    """A directory written by this process, the ``dir_name`` it is read under, and its parent if we created it."""

    folder: Location
    dir_name: str
    own_parent: Location | None


class LandingZone:
    """Files stored at ``PATH/FOLDER/FILE``. If a file is too large for one task, ``FILE`` is a directory of chunks.

    Directories that must be committed atomically share a parent: ``PATH/batch=N/dir_name=FOLDER`` for the speed
    layer, and ``PATH/restored=N/dir_name=FOLDER/file_name=FILE`` for recorded data. A zone supports one writing
    stream and one ingestion reader. Each instance tracks the paths it wrote and never deletes anything else.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._spark = spark
        self._outboxes = self.root / "_outbox"
        self._own: list[_LandedFolder] = []
        self._own_outbox: Location | None = None
        self._lock = Lock()

    def land_together(self, lines_df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Write a micro-batch's ``(dir_name, line_text)`` rows exactly once, in a single atomic commit."""
        staging_dir, is_owned = self._outbox(lines_df, stream_id, batch_id)
        if dir_names := list(staging_dir.partitions("dir_name")):
            batch_dir = self.root / f"{_BATCH_PREFIX}{batch_id}"
            staging_dir.rename(batch_dir)
            if is_owned:
                self._remember(
                    *(
                        _LandedFolder(batch_dir / f"dir_name={name}", name, batch_dir)
                        for name in dir_names
                    )
                )

    def land(self, lines_df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Append a micro-batch's ``(dir_name, line_text)`` rows exactly once, as one file per directory."""
        staging_dir, is_owned = self._outbox(lines_df, stream_id, batch_id)
        for dir_name, partition_dir in staging_dir.partitions("dir_name").items():
            target_dir = self.root / dir_name
            file = target_dir / f"part-{batch_id:06d}"
            owned_parent = None if target_dir.exists() else target_dir
            target_dir.create_folder()
            partition_dir.rename(file)
            if is_owned:
                self._remember(_LandedFolder(file, "", owned_parent))

    def restore(self, landing_lines_df: DataFrame) -> None:
        """Restore the data files of a recorded landing zone, skipping any that were already restored.

        Names are sanitised with ``to_file_name``. A file manifest is kept in the outbox, so each file is
        restored only once, even if it has since been ingested and deleted.
        """
        prior_restores = self._outboxes.names(_RESTORED_PREFIX)
        restored_df = _FILE_LIST_LAYOUT.read(
            self._spark, [self._outboxes / name / "files" for name in prior_restores]
        )
        lines_df = _filter_data_files(landing_lines_df)
        lines_df = (
            lines_df.join(restored_df, restored_df.columns, "left_anti")
            if prior_restores
            else lines_df
        )
        for name in prior_restores:
            if (self._outboxes / name / "lines").exists():
                (self._outboxes / name / "lines").rename(self.root / name)
        if prior_restores and lines_df.isEmpty():
            return
        name = f"{_RESTORED_PREFIX}{len(prior_restores)}"
        with drafting(self._outboxes / name) as staging_dir:
            _write_recorded_files(lines_df, staging_dir / "lines")
            _FILE_LIST_LAYOUT.write(
                lines_df.select(*restored_df.columns).distinct(), staging_dir / "files"
            )
        (self._outboxes / name / "lines").rename(self.root / name)
        self._remember(_LandedFolder(self.root / name, "", None))

    def data_files(self) -> list[str]:
        """Return the paths of all data files in the landing zone."""
        return self._data_files().matches()

    def read(self) -> DataFrame:
        """Read the data files as ``line_text`` plus the source columns added by ``with_origin``."""
        patterns = [self._data_files()] if self.data_files() else []
        return self.with_origin(
            _with_file_uri(TEXT_LINES_LAYOUT.read(self._spark, patterns))
        )

    def stream(
        self, files_per_batch: int | None = None, up_to: str | None = None
    ) -> DataFrame:
        """Stream ``line_text`` and ``file_uri`` as files arrive, excluding speed-layer directories after ``up_to``."""
        self.root.create_folder()
        return _with_file_uri(
            file_stream_reader(self._spark, files_per_batch).text(
                self._data_files(up_to).path
            )
        )

    def with_origin(self, df: DataFrame) -> DataFrame:
        """Replace ``file_uri`` with ``dir_name``, ``file_name``, a relative ``path`` and a nullable ``speed_batch``."""
        segments = split(regexp_replace("file_uri", _SCHEME_AND_HOST_PATTERN, ""), "/")
        depth = self.root.depth()
        first, second, third = (
            url_decode(replace(get(segments, depth + offset), lit("+"), lit("%2B")))
            for offset in range(3)
        )
        is_partitioned = second.startswith("dir_name=")

        def parse_partition_value(segment: Column, column: str) -> Column:
            return replace(
                regexp_replace(segment, f"^{column}=", ""), lit("%25"), lit("%")
            )

        origin_cols = {
            "dir_name": when(
                is_partitioned, parse_partition_value(second, "dir_name")
            ).otherwise(first),
            "file_name": when(
                is_partitioned, parse_partition_value(third, "file_name")
            ).otherwise(second),
            "path": concat_ws("/", first, second, when(is_partitioned, third)),
            "speed_batch": regexp_extract(
                first, rf"^{_BATCH_PREFIX}(\d+)\z", 1
            ).try_cast("bigint"),
        }
        return df.withColumns(origin_cols).drop("file_uri")

    @contextmanager
    def clearing(self, up_to: str | None = None) -> Iterator[None]:
        """Wrap a block that ingests all of ``stream(up_to)``, and clean up if it succeeds.

        Only files that this instance wrote before the block started are deleted.
        """
        with self._lock:
            to_delete = [
                entry for entry in self._own if up_to is None or entry.dir_name <= up_to
            ]
        yield
        with self._lock:
            self._own = [entry for entry in self._own if entry not in to_delete]
        for entry in to_delete:
            entry.folder.discard()
        for parent in {entry.own_parent for entry in to_delete} - {None}:
            if not parent.names():
                parent.discard(with_content=False)

    def _remember(self, *entries: _LandedFolder) -> None:
        with self._lock:
            self._own.extend(entries)

    def _outbox(
        self, lines_df: DataFrame, stream_id: str, batch_id: int
    ) -> tuple[Location, bool]:
        """Stage a micro-batch in a hidden outbox, and return its location and whether this instance wrote it.

        The emptied outbox is kept until the next micro-batch, so a retry writes nothing even if the files
        have since been ingested.
        """
        claim_folder(self.root, stream_id)
        outbox = self._outboxes / str(batch_id)
        if not outbox.exists():
            with drafting(outbox) as tmp_dir:
                writer = lines_df.select("dir_name", "line_text").write.partitionBy(
                    "dir_name"
                )
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
                ).text((tmp_dir / "lines").path)
            if self._own_outbox is not None:
                self._own_outbox.discard()
            self._own_outbox = outbox
        return (
            outbox / "lines",
            self._own_outbox is not None and self._own_outbox.path == outbox.path,
        )

    def _data_files(self, up_to: str | None = None) -> Location:
        labels = "*" if up_to is None else _labels_up_to_pattern(up_to)
        plain = f"[^_.]*/{DATA_FILE_PREFIX}*"
        batched = f"{_BATCH_PREFIX}*/dir_name={labels}/{DATA_FILE_PREFIX}*"
        return (
            self.root
            / f"{{{plain},{batched},{_RESTORED_PREFIX}*/dir_name=*/file_name=*/piece=*}}"
        )


def _with_file_uri(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        col("value").alias("line_text"), col("_metadata.file_path").alias("file_uri")
    )


def _filter_data_files(landing_lines_df: DataFrame) -> DataFrame:
    return landing_lines_df.filter(col("file_name").startswith(DATA_FILE_PREFIX))


def _labels_up_to_pattern(label: str) -> str:
    """Build a glob matching a time label and all earlier ones, i.e. those whose first differing digit is smaller."""
    earlier_globs = (
        f"{label[:i]}[0-{int(digit) - 1}]*"
        for i, digit in enumerate(label)
        if digit in "123456789"
    )
    return f"{{{','.join([*earlier_globs, label])}}}"


def _write_recorded_files(landing_lines_df: DataFrame, target: Location) -> None:
    keys = ("dir_name", "file_name", "piece")
    lines_df = landing_lines_df.select(
        to_file_name(col("dir_name")).alias("dir_name"),
        to_file_name(col("file_name")).alias("file_name"),
        ceil(col("line_no") / LINES_PER_PIECE).alias("piece"),
        "line_no",
        regexp_replace("line_text", "\r\n?", "\n").alias("line_text"),
    )
    is_first_line = row_number().over(Window.partitionBy(*keys).orderBy("line_no")) == 1
    output_df = lines_df.repartition(
        landing_lines_df.sparkSession.sparkContext.defaultParallelism, *keys
    )
    output_df.select(
        *keys, escape_leading_bom(col("line_text"), is_first_line)
    ).write.partitionBy(*keys).text(target.path)
