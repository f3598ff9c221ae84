"""Distributions of lens power and refractive index, computed from aggregated views rather than individual jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pi, sqrt, struct, when

from lensmill.functions.optics import STANDARD_INDEXES
from lensmill.operators.counts import (
    INDEX_KEY,
    POWER_KEY,
    count_by_index,
    count_by_power,
    align_counts_by_key,
    sum_by,
)
from lensmill.operators.messages import keyed_messages
from lensmill.operators.ranking import with_running_sum, share_of_group
from lensmill.sources.tables import read_table


def power_distribution(power_view: DataFrame) -> DataFrame:
    """For each index and meridian, compute its share and cumulative share of the index and its share of the meridian."""
    counts = sum_by(power_view, ["n_index", "meridian"], "count")
    return with_running_sum(
        counts, "count", within=["n_index"], order=["meridian"]
    ).select(
        *counts.columns,
        (col("count") / col("of_group")).alias("share"),
        (col("up_to_here") / col("of_group")).alias("cumulative_share"),
        share_of_group("count", "meridian").alias("share_of_meridian"),
    )


def index_mix(power_view: DataFrame) -> DataFrame:
    """Compute each lab's job count per standard index and its exact median and 95th-percentile power.

    Percentiles are derived from the lab's power histogram, which avoids sorting individual jobs.
    """
    histogram = with_running_sum(
        power_view, "count", within=["lab"], order=["meridian"]
    )

    def count_jobs_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("up_to_here") * 100 >= col("of_group") * percent, col("meridian"))
        )

    n_index = col("n_index")
    return histogram.groupBy("lab").agg(
        F.sum("count").alias("jobs"),
        *(
            count_jobs_if(n_index == index).alias(f"n_{float(index) * 100:.0f}")
            for index in STANDARD_INDEXES
        ),
        count_jobs_if(~n_index.isin(*STANDARD_INDEXES)).alias("n_other"),
        percentile(50).alias("median_meridian"),
        percentile(95).alias("p95_meridian"),
    )


def index_mix_drift(batch_view: DataFrame, realtime_view: DataFrame) -> DataFrame:
    """Measure drift between the live and historical index distributions of each lab present in both views.

    ``drift`` is the total variation distance: the fraction of live jobs that would need a different
    index for the distributions to match. ``noise`` is the expected drift, under the normal approximation,
    between two samples of these sizes drawn from the same distribution.
    """
    counts = align_counts_by_key(
        INDEX_KEY, history_jobs=batch_view, live_jobs=realtime_view
    )
    shares = counts.withColumn(
        "jobs", col("history_jobs") + col("live_jobs")
    ).withColumns(
        {
            "pooled": share_of_group("jobs", "lab"),
            "gain": share_of_group("live_jobs", "lab")
            - share_of_group("history_jobs", "lab"),
        }
    )
    pooled_share = col("pooled")
    share_delta = col("gain")
    history_jobs = F.sum("history_jobs")
    live_jobs = F.sum("live_jobs")
    stddev_sum = F.sum(sqrt(pooled_share * (1 - pooled_share)))
    return (
        shares.filter(share_delta.isNotNull())
        .groupBy("lab")
        .agg(
            history_jobs.alias("history_jobs"),
            live_jobs.alias("live_jobs"),
            (F.sum(F.abs(share_delta)) / 2).alias("drift"),
            (stddev_sum * sqrt((1 / history_jobs + 1 / live_jobs) / (2 * pi()))).alias(
                "noise"
            ),
            F.max(when(share_delta > 0, struct(share_delta, "n_index")))[
                "n_index"
            ].alias("rising_index"),
        )
    )


def power_distribution_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power distribution within each index across historical jobs and live messages.

    Reads ``master_jobs`` and ``job_messages``. Each ``n_index`` and ``meridian`` has its ``count``, its
    ``share`` of the index, the ``cumulative_share`` of the index up to that power, and its
    ``share_of_meridian``, which shows how often that material is chosen for that power.
    """
    history_counts = count_by_power(read_table(spark, data_dir, "master_jobs"))
    live_counts = (
        keyed_messages(read_table(spark, data_dir, "job_messages"))
        .groupBy(*POWER_KEY)
        .count()
    )
    return power_distribution(history_counts.unionByName(live_counts))


def lab_index_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labs by job count per index and by median and 95th-percentile lens power.

    Reads ``master_jobs``. Each ``lab`` has its count of valid ``jobs``, split into ``n_150`` to ``n_174`` for the
    standard indexes and ``n_other`` for any other value, plus its ``median_meridian`` and ``p95_meridian``.
    """
    return index_mix(count_by_power(read_table(spark, data_dir, "master_jobs")))


def lab_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each lab's live material usage has drifted from its history.

    Compares ``job_messages`` with ``master_jobs``. A ``drift`` of several times the ``noise`` suggests that
    a lab has run out of a lens blank or changed its rules; ``rising_index`` is the index it uses instead.
    """
    history_counts = count_by_index(read_table(spark, data_dir, "master_jobs"))
    live_counts = (
        keyed_messages(read_table(spark, data_dir, "job_messages"))
        .groupBy(*INDEX_KEY)
        .count()
    )
    return index_mix_drift(history_counts, live_counts)
