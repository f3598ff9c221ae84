"""Master data maintenance. Each operation publishes a new copy and leaves the original unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from lensmill.functions.optics import (
    has_finite_power,
    index_band,
    job_meridian,
    prescription,
)
from lensmill.operators.counts import INDEX_KEY, count_by_index, align_counts_by_key
from lensmill.operators.grouping import aggregate_high_cardinality
from lensmill.operators.lookups import fits_broadcast
from lensmill.plans.views import index_view_table
from lensmill.schemas import MASTER_JOB_SCHEMA
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sources.master import MasterData
from lensmill.sources.tables import read_table, table_path

CLEANED_MASTER_LAYOUT = TableLayout(
    f"{MASTER_JOB_SCHEMA}, copies bigint, last_run string"
)

_PRESCRIPTION_FIELDS = ("sph", "cyl", "axis", "addition")
_JOB_KEY = ("ts_ms", "lab_id", "n_index", *_PRESCRIPTION_FIELDS)


def summarise_days(compacted: DataFrame) -> DataFrame:
    """Summarise the compacted data by day. Pre-aggregating by run and lab keeps the distinct counts cheap."""
    per_run_and_lab = compacted.groupBy("run_day", "run_dir", "lab_id").agg(
        count("*").alias("jobs"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
    )
    return per_run_and_lab.groupBy("run_day").agg(
        count_distinct("run_dir").alias("runs"),
        F.sum("jobs").alias("jobs"),
        count_distinct("lab_id").alias("labs"),
        F.min("min_ts_ms").alias("min_ts_ms"),
        F.max("max_ts_ms").alias("max_ts_ms"),
    )


def repair_indexes(master: DataFrame) -> DataFrame:
    """Recompute the index from the power band for jobs with a lab and a finite power. Other rows are unchanged."""
    return master.withColumn(
        "n_index",
        when(_is_repairable(), index_band(job_meridian())).otherwise(col("n_index")),
    )


def repair_report(master: DataFrame, repaired_view: DataFrame) -> DataFrame:
    """Compare the index view before and after the repair, and count the jobs whose null index was filled."""
    repairable = master.filter(_is_repairable()).withColumns(
        {"lab": col("lab_id"), "count": lit(1)}
    )
    had_index = col("n_index").isNotNull()
    return align_counts_by_key(
        INDEX_KEY,
        old_count=repairable.filter(had_index),
        new_count=repaired_view,
        filled=repair_indexes(repairable.filter(~had_index)),
    )


def deduplicate_jobs(master: DataFrame) -> DataFrame:
    """Return one row per job, from its earliest run, with its number of ``copies`` and its ``last_run``.

    Jobs have no id, so rows that match on every field except the run are treated as duplicates. Rows without
    a timestamp cannot be matched reliably and are all kept. Aggregating instead of ranking shuffles the history
    once, into partitions of bounded size, and avoids skew: partial aggregation reduces even a heavily
    replayed job to one row per scan task.
    """
    has_timestamp = col("ts_ms").isNotNull()
    run = col("run_dir")
    has_prescription = col("prescription").isNotNull().alias("prescribed")
    jobs = aggregate_high_cardinality(
        master.filter(has_timestamp).select("*", "prescription.*", has_prescription),
        _JOB_KEY,
        F.min(run).alias("run_dir"),
        F.min(when(col("prescribed"), run)).alias("first_prescribed"),
        count("*").alias("copies"),
        F.max(run).alias("last_run"),
    )
    struct_col = when(
        col("first_prescribed") == run, prescription(*map(col, _PRESCRIPTION_FIELDS))
    )
    deduplicated = jobs.select(
        "lab_id",
        "ts_ms",
        struct_col.alias("prescription"),
        "n_index",
        run,
        "copies",
        "last_run",
    )
    return deduplicated.unionByName(
        master.filter(~has_timestamp).withColumns({"copies": lit(1), "last_run": run})
    )


def duplicates_report(master: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Count each run's rows: in total, ``kept``, ``replayed`` from an earlier run and ``resent`` within the run.

    If a job appears in only one run, all its duplicates are resends. Only jobs that span multiple runs are
    looked up in the history again, to count their rows in their first run.
    """
    spans_runs = col("last_run") != col("run_dir")
    unit_count = lit(1).alias("count")
    single_run_counts = deduplicated.filter(~spans_runs).select(
        "run_dir", col("copies").alias("count")
    )
    run_counts = align_counts_by_key(
        ["run_dir"],
        jobs=master.select("run_dir", unit_count),
        kept=deduplicated.select("run_dir", unit_count),
        unreplayed=single_run_counts.unionByName(
            _first_run_counts(master, deduplicated.filter(spans_runs))
        ),
    )
    replayed = col("jobs") - col("unreplayed")
    resent = col("unreplayed") - col("kept")
    return run_counts.select(
        "run_dir", "jobs", "kept", replayed.alias("replayed"), resent.alias("resent")
    )


def master_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the master data's run directories into one partition per day, and summarise each day.

    All rows of ``master_jobs`` are preserved, but later recomputations open fewer files. Returns each ``run_day``
    with its counts of ``runs``, ``jobs`` and ``labs`` and its timestamp range, ``min_ts_ms`` to ``max_ts_ms``.
    """
    path = output_dir or new_work_path(spark, "compacted-master")
    return summarise_days(
        MasterData(spark, path, history=table_path(data_dir, "master_jobs")).compact()
    )


def master_index_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the history with every index recomputed, refresh the index view and report the changes.

    Use this to correct ``master_jobs`` after a faulty enrichment or a change to the power bands. For each
    ``n_index`` and ``lab``, returns ``old_count``, ``new_count`` and the number of null indexes ``filled``.
    """
    root = output_dir or new_work_path(spark, "repaired-master")
    master = read_table(spark, data_dir, "master_jobs")
    repaired = PublishedTable(
        spark, f"{root}/master", TableLayout(MASTER_JOB_SCHEMA)
    ).publish(repair_indexes(master))
    view = index_view_table(spark, f"{root}/index_view").publish(
        count_by_index(repaired.read())
    )
    return repair_report(master, view.read())


def master_replay_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a deduplicated copy of the history, and report the resent and replayed jobs per run.

    For each ``run_dir`` in ``master_jobs``, ``jobs`` is broken down into ``kept``, ``replayed``
    (indicating a repeated batch run) and ``resent`` (indicating duplicates from a sender).
    """
    master = read_table(spark, data_dir, "master_jobs")
    table = PublishedTable(
        spark,
        output_dir or new_work_path(spark, "cleaned-master"),
        CLEANED_MASTER_LAYOUT,
    )
    return duplicates_report(master, table.publish(deduplicate_jobs(master)).read())


def _first_run_counts(master: DataFrame, kept: DataFrame) -> DataFrame:
    """Return partial counts that sum, per ``run_dir``, to the occurrences of the ``kept`` jobs in their first run.

    If the keys are too large to broadcast, they are unioned with the history and aggregated. This avoids a
    sort-merge join, whose partitions would grow with the history.
    """
    join_cols = [*_JOB_KEY, "run_dir"]
    history, kept = (df.select("*", "prescription.*") for df in (master, kept))
    lookup = kept.select(join_cols)
    if fits_broadcast(lookup):
        matched = history.join(
            broadcast(lookup),
            [history[c].eqNullSafe(lookup[c]) for c in join_cols],
            "semi",
        )
        return matched.select("run_dir", lit(1).alias("count"))
    last_run = col("last_run")
    combined = history.select(join_cols).unionByName(
        kept.select(*join_cols, last_run), allowMissingColumns=True
    )
    job_counts = aggregate_high_cardinality(
        combined,
        join_cols,
        count_if(last_run.isNull()).alias("count"),
        F.max(last_run).alias("last_run"),
    )
    return job_counts.filter(last_run.isNotNull()).select("run_dir", "count")


def _is_repairable() -> Column:
    return col("lab_id").isNotNull() & has_finite_power()
