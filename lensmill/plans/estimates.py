"""Approximate queries backed by compact summaries: sketches, frequent items and samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    rand,
    row_number,
    sequence,
    spark_partition_id,
    unix_millis,
    xxhash64,
)

from lensmill.functions.optics import has_complete_prescription
from lensmill.functions.times import NS_PER_MS, floor_div
from lensmill.operators.counts import valid_jobs_with_keys
from lensmill.operators.evaluation import cached
from lensmill.operators.lookups import with_join_hint
from lensmill.operators.points import production_points
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sinks.runs import RunSummaries
from lensmill.sources.tables import read_table

PRESCRIPTION_SKETCH_SCHEMA = "run_dir string, lab string, jobs bigint, sketch binary"
POWER_SAMPLE_LAYOUT = TableLayout(
    "n_index string, lab string, meridian double, jobs bigint, weight double"
)

# 2**13 registers: a sketch takes at most about 4 KB and has a standard error of 1.15 percent.
SKETCH_PRECISION = 13

# KLL sketch size (k). Gives a worst-case normalised rank error of about 1/3,000.
QUANTILE_SKETCH_SIZE = 8_000

# Minimum share of all jobs for a prescription to be worth keeping in stock.
MIN_STOCK_SHARE = Decimal("0.001")

_TASKS_PER_MERGE = 256


def sketch_prescriptions(master: DataFrame) -> DataFrame:
    """Count the jobs with a complete prescription and build a HyperLogLog sketch of them, per run and lab."""
    jobs = master.filter(col("lab_id").isNotNull() & has_complete_prescription())
    sketch = hll_sketch_agg(xxhash64(*_prescription_values()), SKETCH_PRECISION)
    return jobs.groupBy("run_dir", col("lab_id").alias("lab")).agg(
        count("*").alias("jobs"), sketch.alias("sketch")
    )


def distinct_prescriptions(sketches: DataFrame) -> DataFrame:
    """Merge per-run sketches to estimate the number of distinct prescriptions per lab and overall."""
    merge_aggs = (
        coalesce(F.sum("jobs"), lit(0)).alias("jobs"),
        hll_union_agg("sketch").alias("sketch"),
    )
    per_lab = sketches.groupBy("lab").agg(*merge_aggs).withColumn("scope", lit("lab"))
    overall = per_lab.agg(*merge_aggs).withColumn("scope", lit("all"))
    return per_lab.unionByName(overall, allowMissingColumns=True).select(
        "scope",
        "lab",
        "jobs",
        hll_sketch_estimate("sketch").alias("distinct_prescriptions"),
    )


def delay_quantiles(points: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile ingestion delay of each lab's points.

    Each scan task builds one sketch per lab. The sketches are merged in two stages, first by task group,
    so that no single task receives a sketch from every file in the table.
    """
    delay_ms = unix_millis("received_at") - floor_div(col("ts_ns"), NS_PER_MS)
    delays = production_points(points).withColumn(
        "tasks", floor_div(spark_partition_id(), _TASKS_PER_MERGE)
    )
    sketch = kll_sketch_agg_bigint(delay_ms, QUANTILE_SKETCH_SIZE).alias("sketch")
    partials = delays.groupBy("lab", "tasks").agg(sketch)
    merged = partials.groupBy("lab").agg(
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
            f"p{percentile}_ms"
        )
        for percentile in (50, 95, 99)
    )
    return merged.select(
        "lab", kll_sketch_get_n_bigint("sketch").alias("points"), *quantiles
    )


def frequent_prescriptions(
    master: DataFrame, min_share: Decimal = MIN_STOCK_SHARE
) -> DataFrame:
    """Return the prescriptions that account for at least ``min_share`` of jobs with a complete prescription.

    Prescription values are discrete, so the partial aggregates stay bounded as the history grows.
    An exact count takes one scan, whereas a sketch plus a verification pass would take two.
    """
    counts = (
        master.filter(has_complete_prescription())
        .groupBy(*_prescription_values())
        .count()
    )
    return (
        counts.withColumn("total_jobs", counts.agg(F.sum("count")).scalar())
        .filter(col("count") >= col("total_jobs") * lit(min_share))
        .withColumnRenamed("count", "estimated_jobs")
    )


def publish_power_sample(
    master: DataFrame, path: str, sample_size: int = 2_000, seed: int = 0
) -> DataFrame:
    """Publish and return a uniform sample of up to ``sample_size`` valid jobs per index, each with its ``weight``.

    Random sort keys are assigned at scan time, so a retried task produces the same ones. Jobs whose key is too
    high to be sampled are filtered out before ranking, with a margin of more than ten standard deviations.
    """
    jobs = valid_jobs_with_keys(master).select("n_index", "lab", "meridian")
    index_window = Window.partitionBy("n_index")
    with cached(jobs.groupBy("n_index").agg(count("*").alias("jobs"))) as totals:
        sample = (
            jobs.withColumn("lot", rand(seed))
            .join(with_join_hint(totals), "n_index")
            .filter(col("lot") * col("jobs") < (sample_size**0.5 + 10) ** 2)
            .withColumn("draw", row_number().over(index_window.orderBy("lot")))
            .filter(col("draw") <= sample_size)
            .withColumn("weight", col("jobs") / count("*").over(index_window))
            .drop("lot", "draw")
        )
        return (
            PublishedTable(master.sparkSession, path, POWER_SAMPLE_LAYOUT)
            .publish(sample)
            .read()
        )


def sample_power_cdf(sample: DataFrame, max_dioptres: int = 12) -> DataFrame:
    """Compute the sample's empirical CDF of lens power per index, at each whole number of dioptres."""
    with_thresholds = sample.withColumn(
        "dioptres", explode(sequence(lit(1), lit(max_dioptres)))
    )
    return with_thresholds.groupBy("n_index", "dioptres", "jobs").agg(
        count("*").alias("sample_jobs"),
        (count_if(col("meridian") <= col("dioptres")) / count("*")).alias(
            "share_up_to"
        ),
    )


def approx_distinct_prescriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per run and lab, and use them to estimate the number of distinct prescriptions.

    Reads the jobs in ``master_jobs`` that have a lab and a complete prescription. Returns one row per lab
    (``scope`` "lab") and a total row (``scope`` "all"), with the exact ``jobs`` count and the estimated
    ``distinct_prescriptions``. Runs that already have sketches in ``output_dir`` are skipped.
    """
    path = output_dir or new_work_path(spark, "prescription-sketches")
    sketches = RunSummaries(
        spark, path, PRESCRIPTION_SKETCH_SCHEMA, sketch_prescriptions
    )
    sketches.update(read_table(spark, data_dir, "master_jobs"))
    return distinct_prescriptions(sketches.read())


def approx_point_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lab's ingestion delay, which determines how long buckets must stay open for late data.

    Reads ``production_points``. Returns each ``lab`` with its number of ``points`` and three observed delays in
    milliseconds: ``p50_ms``, ``p95_ms`` and ``p99_ms``. Delays can be negative if the lab's clock runs ahead.
    """
    return delay_quantiles(read_table(spark, data_dir, "production_points"))


def approx_frequent_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prescriptions worth keeping in stock: those that account for at least 0.1% of jobs.

    Reads the jobs in ``master_jobs`` that have a complete prescription; ``total_jobs`` is their count.
    ``estimated_jobs`` is exact, but is named that way because consumers only need an estimate.
    """
    return frequent_prescriptions(read_table(spark, data_dir, "master_jobs"))


def sampled_power_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sample of 2,000 jobs per index for interactive charts, and estimate the power distribution from it.

    Reads ``master_jobs``. For each ``n_index`` and threshold of 1 to 12 ``dioptres``, ``share_up_to`` is the
    fraction of ``sample_jobs`` at or below that power, and ``jobs`` is the population size.
    """
    master = read_table(spark, data_dir, "master_jobs")
    return sample_power_cdf(
        publish_power_sample(master, output_dir or new_work_path(spark, "power-sample"))
    )


def _prescription_values() -> list[Column]:
    """Return the four prescription fields as columns. Adding zero normalises -0.0 to 0.0."""
    sph, cyl, addition = (
        (col(f"prescription.{name}") + 0.0).alias(name)
        for name in ("sph", "cyl", "addition")
    )
    return [sph, cyl, col("prescription.axis").alias("axis"), addition]
