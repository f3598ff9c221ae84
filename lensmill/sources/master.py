"""The master data: the append-only history of typed jobs from which every batch view is recomputed."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from lensmill.functions.names import to_file_name
from lensmill.functions.times import folder_label_now
from lensmill.operators.fingerprints import CopyMismatchError
from lensmill.schemas import JOB_COLUMNS, MASTER_JOB_SCHEMA
from lensmill.sinks.folders import TableLayout, Location, drafting
from lensmill.sinks.sliced import SlicedTable

_RUN_PREFIX = "run_dir="
_DAY_LENGTH = len("yyyyMMdd")


def run_day() -> Column:
    """Extract the ``yyyyMMdd`` date prefix from ``run_dir``."""
    return substring("run_dir", 1, _DAY_LENGTH)


class MasterData:
    """Run directories under ``PATH/runs``, combined with an optional static ``history`` table.

    The history is read in place and never modified. Each run directory is named after the run's
    timestamp and the origin of its jobs, which allows duplicate appends to be detected.
    """

    def __init__(self, spark: SparkSession, path: str, history: str | None = None):
        self.path = path
        self._spark = spark
        self._runs = Location(spark, path) / "runs"
        self._history = history
        self._compacted = SlicedTable(spark, f"{path}/compacted", MASTER_JOB_SCHEMA)

    def runs(self) -> list[str]:
        """Return the names of the appended runs, oldest first."""
        return [
            name.removeprefix(_RUN_PREFIX) for name in self._runs.names(_RUN_PREFIX)
        ]

    def has(self, origin: str) -> bool:
        return bool((self._runs / f"{_RUN_PREFIX}*_{origin}").matches())

    def append(self, jobs_df: DataFrame, origin: str) -> None:
        """Append the jobs as a new run directory, unless a run with this origin already exists."""
        if self.has(origin):
            return
        with drafting(
            self._runs / f"{_RUN_PREFIX}{folder_label_now()}_{origin}"
        ) as staging_dir:
            jobs_df.select(*JOB_COLUMNS).write.parquet(staging_dir.path)

    def read(self) -> DataFrame:
        """Read all jobs, combining the compacted table with the runs appended since the last compaction.

        A late-arriving run may sort among the runs that are already compacted. In that case, reads fall back
        to the source data until the next compaction.
        """
        manifest = self._compacted.contents()
        runs = self.runs()
        num_covered = bisect_right(runs, manifest.about.get("last_run", ""))
        if (
            manifest.edition
            and manifest.about["history"] == self._history
            and num_covered == manifest.about["runs"]
        ):
            return self._compacted.read(contents=manifest).unionByName(
                self._read_runs(runs[num_covered:])
            )
        runs_df = TableLayout(MASTER_JOB_SCHEMA).read(
            self._spark, [self._runs] if runs else []
        )
        return self._read_history().unionByName(runs_df)

    def read_origins(self, pattern: str) -> DataFrame:
        """Read the appended jobs whose origin matches a glob pattern such as ``backfill*``."""
        return self._read_runs([f"*_{pattern}"] if self.has(pattern) else [])

    def compact(self) -> DataFrame:
        """Refresh and return the compacted table, which is partitioned by ``run_day`` and used by ``read``.

        Only days with new runs or rows are rewritten, and they are committed only if their row count matches
        the source. The source data is retained, and runs may be appended concurrently.
        """
        runs = self.runs()
        manifest = self._compacted.contents()
        history_df = self._read_history()
        day_col = to_file_name(run_day())
        run_counts_df = history_df.groupBy("run_dir").count()
        history_counts = Counter(
            dict(run_counts_df.groupBy(day_col).agg(F.sum("count")).collect())
        )
        runs_per_day = Counter(run[:_DAY_LENGTH] for run in runs)
        sizes = {
            day: [history_counts[day], runs_per_day[day]]
            for day in history_counts | runs_per_day
        }
        old_sizes = (
            manifest.about["days"]
            if manifest.edition and manifest.about["history"] == self._history
            else {}
        )
        changed_days = {
            day
            for day in sizes.keys() | manifest.slices.keys()
            if sizes.get(day, 0) != old_sizes.get(day)
        }
        metadata = {
            "history": self._history,
            "runs": len(runs),
            "last_run": max(runs, default=""),
            "days": sizes,
        }
        if metadata != manifest.about:
            runs_df = self._read_runs(
                [run for run in runs if run[:_DAY_LENGTH] in changed_days]
            )
            source_df = history_df.filter(
                day_col.isin(sorted(changed_days & history_counts.keys()))
            ).unionByName(runs_df)

            def verify_row_count(compacted_df: DataFrame) -> None:
                expected = source_df.count()
                actual = compacted_df.count()
                if actual != expected:
                    raise CopyMismatchError(
                        f"The changed days have {expected} rows but their copy has {actual}."
                    )

            self._compacted.replace(
                source_df,
                day_col,
                metadata,
                dropped=changed_days,
                verify=verify_row_count,
            )
        return self._compacted.read().withColumn("run_day", run_day())

    def _read_history(self) -> DataFrame:
        return self._spark.read.schema(MASTER_JOB_SCHEMA).parquet(
            *filter(None, [self._history])
        )

    def _read_runs(self, patterns: Sequence[str]) -> DataFrame:
        if not patterns:
            return TableLayout(MASTER_JOB_SCHEMA).read(self._spark, [])
        reader = self._spark.read.schema(MASTER_JOB_SCHEMA).option(
            "basePath", self._runs.path
        )
        return reader.parquet(
            *((self._runs / f"{_RUN_PREFIX}{pattern}").path for pattern in patterns)
        )
