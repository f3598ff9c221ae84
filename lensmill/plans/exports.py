"""Text exports of jobs: JSON Lines, line protocol and raw copies of landing files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    spark_partition_id,
)

from lensmill.functions.names import from_file_name, to_file_name
from lensmill.functions.optics import is_valid_job
from lensmill.functions.point_lines import (
    is_single_line,
    extract_timestamp_ns,
    point_line,
)
from lensmill.functions.times import is_valid_job_time
from lensmill.operators.fingerprints import CopyMismatchError, fingerprint
from lensmill.operators.messages import WIRE_JOB_SCHEMA, wire_fields
from lensmill.schemas import MASTER_JOB_SCHEMA
from lensmill.session import new_work_path
from lensmill.sinks.folders import MAX_OPEN_FILES, TEXT_LINES_LAYOUT, TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sources.landing import LandingZone, escape_leading_bom, data_file_lines
from lensmill.sources.tables import read_table


class JsonExport:
    """JSON Lines export of the master data in wire format, partitioned by run. Each export replaces the last."""

    _LAYOUT = TableLayout(
        f"{WIRE_JOB_SCHEMA}, run_dir string", "json", partition_by=("run_dir",)
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(
            spark, path, self._LAYOUT, set_aside=TableLayout(MASTER_JOB_SCHEMA)
        )

    def write(self, master: DataFrame) -> None:
        """Export valid jobs, with each task streaming to one file per run to avoid buffering or a shuffle.

        The jobs are rebalanced by run only if a task reads enough runs to reach the open file limit.
        """
        valid_jobs = master.filter(is_valid_job())
        runs_per_partition = master.groupBy(spark_partition_id()).agg(
            count_distinct("run_dir").alias("runs")
        )
        if not runs_per_partition.filter(col("runs") >= MAX_OPEN_FILES).isEmpty():
            valid_jobs = valid_jobs.hint("rebalance", "run_dir")
        partition_col = to_file_name(col("run_dir")).alias("run_dir")
        self._table.publish(
            valid_jobs.select(*wire_fields(), partition_col),
            set_aside=master.filter(~is_valid_job()),
        )

    def read(self) -> DataFrame:
        """Read the jobs from all partitions, flattening the prescription into columns."""
        return self._table.read().select(
            from_file_name(col("run_dir")).alias("run_dir"),
            col("timestamp").alias("ts_ms"),
            "lab_id",
            col("index").alias("n_index"),
            "prescription.sph",
            "prescription.cyl",
            "prescription.axis",
            col("prescription.add").alias("addition"),
        )

    def set_aside(self) -> DataFrame:
        """Return the master rows that were rejected as invalid jobs."""
        return self._table.read("set_aside")


class PointBackfill:
    """Backfill of the monitoring feed from the master data, stored as line protocol text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(
            spark, path, TEXT_LINES_LAYOUT, set_aside=TableLayout(MASTER_JOB_SCHEMA)
        )

    def write(self, master: DataFrame) -> None:
        """A job needs a usable time, lab and index to become a line, but no prescription."""
        ts_ms = col("ts_ms")
        lab_id = col("lab_id")
        n_index = col("n_index")
        is_encodable = (
            is_valid_job_time(ts_ms) & is_single_line(lab_id) & is_single_line(n_index)
        )
        lines = master.filter(is_encodable).select(point_line(ts_ms, lab_id, n_index))
        self._table.publish(lines, set_aside=master.filter(~is_encodable))

    def read(self) -> DataFrame:
        """Read the lines from all files, each with its timestamp."""
        line = col("value")
        return self._table.read().select(
            extract_timestamp_ns(line).alias("ts_ns"), line.alias("point_line")
        )

    def set_aside(self) -> DataFrame:
        """Return the master rows that could not be encoded in line protocol."""
        return self._table.read("set_aside")


def copy_text_files(
    spark: SparkSession,
    source_paths: Sequence[str],
    target_path: str,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Publish the unparsed lines of the source files as one dataset and return the published copy.

    Before publishing, the copy is read back and verified against ``expected``, which defaults to the source
    lines. The target is not created if the input is empty.
    """
    lines = spark.read.text(list(source_paths))
    if lines.isEmpty():
        return lines

    def verify_copy(copied_lines: DataFrame) -> None:
        if fingerprint(copied_lines) != fingerprint(
            lines if expected is None else expected
        ):
            raise CopyMismatchError(
                f"The lines copied to {target_path} differ from their originals."
            )

    # Each task writes one file, and the low 33 bits of this id are the row number within the partition.
    is_first_line = monotonically_increasing_id() % 2**33 == 0
    escaped_lines = lines.select(
        escape_leading_bom(col("value"), is_first_line).alias("value")
    )
    return (
        PublishedTable(spark, target_path, TEXT_LINES_LAYOUT)
        .publish(escaped_lines, verify=verify_copy)
        .read()
    )


def master_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all valid jobs in the history as JSON Lines, and read the export back.

    The export lets any consumer of the enriched topic read ``master_jobs`` too. Returns every valid job
    with its ``run_dir`` and its values unchanged, except that JSON cannot represent a NaN or infinite
    addition. Invalid rows are quarantined next to the export.
    """
    export = JsonExport(spark, output_dir or new_work_path(spark, "json-export"))
    export.write(read_table(spark, data_dir, "master_jobs"))
    return export.read()


def line_protocol_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every job in the history in line protocol, so that the monitoring data can be rebuilt.

    Reads ``master_jobs``. Returns each written ``point_line`` with its timestamp as ``ts_ns``. Rows
    that cannot be encoded are quarantined next to the text files.
    """
    backfill = PointBackfill(
        spark, output_dir or new_work_path(spark, "point-backfill")
    )
    backfill.write(read_table(spark, data_dir, "master_jobs"))
    return backfill.read()


def landing_files_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the recorded landing zone's data files into one dataset, and count the occurrences of each line.

    Reads ``landing_lines``. Nothing is parsed, so malformed and empty lines are preserved for auditing. Returns
    every distinct ``line_text`` with its number of ``copies``.
    """
    root = output_dir or new_work_path(spark, "landing-copy")
    landing = LandingZone(spark, f"{root}/landing")
    recorded = read_table(spark, data_dir, "landing_lines")
    landing.restore(recorded)
    copied = copy_text_files(
        spark,
        landing.data_files(),
        f"{root}/copy",
        data_file_lines(recorded).select("line_text"),
    )
    return copied.groupBy(col("value").alias("line_text")).agg(
        count("*").alias("copies")
    )
