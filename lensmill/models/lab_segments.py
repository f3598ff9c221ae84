"""Cluster labs into segments with similar lens power distributions."""

from __future__ import annotations

from itertools import compress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    element_at,
    lit,
    ntile,
    sqrt,
)

from lensmill.functions.optics import STANDARD_INDEXES, index_band
from lensmill.models.kmeans import (
    fit_kmeans,
    cluster_means,
    nearest_centre,
    squared_distances,
)
from lensmill.operators.counts import valid_jobs_with_keys
from lensmill.operators.evaluation import checkpoint_to_storage
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable, TableVersion
from lensmill.sources.tables import read_table

SEGMENTS = "segments"

# A lab's profile: its share of jobs in each power band, from lowest to highest power.
PROFILE_COLUMNS = tuple(
    f"band_{number}" for number in range(1, len(STANDARD_INDEXES) + 1)
)

_STRONG_BANDS = STANDARD_INDEXES[-2:]
_LABS_LAYOUT = TableLayout("lab string, jobs bigint, segment int, distance double")
_MEAN_PROFILES_LAYOUT = TableLayout(
    "segment int, labs bigint, "
    + ", ".join(f"{name} double" for name in PROFILE_COLUMNS)
)


def build_lab_profiles(master: DataFrame, min_jobs: int = 20) -> DataFrame:
    """Compute ``PROFILE_COLUMNS`` and the high-power lens share for each lab with at least ``min_jobs`` valid jobs."""
    band, job_count = col("band"), count("*")
    shares = (
        (count_if(band == index) / job_count).alias(name)
        for name, index in zip(PROFILE_COLUMNS, STANDARD_INDEXES)
    )
    return (
        valid_jobs_with_keys(master)
        .withColumn("band", index_band(col("meridian")))
        .groupBy("lab")
        .agg(
            job_count.alias("jobs"),
            *shares,
            (count_if(band.isin(*_STRONG_BANDS)) / job_count).alias("strong"),
        )
        .filter(col("jobs") >= min_jobs)
    )


def publish_segments(
    profiles: DataFrame, path: str, num_segments: int = 4, max_iter: int = 20
) -> TableVersion:
    """Publish each lab's segment and distance from the segment mean, plus the mean profiles as ``SEGMENTS``.

    k-means is initialised from equal-sized buckets of labs ordered by their share of high-power lenses, so no
    random seed is needed. No iteration can worsen the fit, so the segments are at least as good as those buckets.
    """
    labs = checkpoint_to_storage(profiles).withColumn("weight", lit(1))
    init_segment = ntile(num_segments).over(Window.orderBy("strong", "lab"))
    init_centres = [
        mean
        for _, (mean, _) in sorted(
            cluster_means(labs, PROFILE_COLUMNS, init_segment).items()
        )
    ]
    result = fit_kmeans(labs, PROFILE_COLUMNS, init_centres, max_iter, tolerance=1e-9)
    # Drop empty clusters so that they don't get a segment number.
    centres, means = (
        list(compress(values, result.weights))
        for values in (result.centres, result.means)
    )
    assigned = labs.withColumn("segment", nearest_centre(PROFILE_COLUMNS, centres))
    distance = sqrt(
        element_at(squared_distances(PROFILE_COLUMNS, means), col("segment"))
    )
    mean_profiles = assigned.groupBy("segment").agg(
        count("*").alias("labs"), *(avg(name).alias(name) for name in PROFILE_COLUMNS)
    )
    table = PublishedTable(
        profiles.sparkSession, path, _LABS_LAYOUT, segments=_MEAN_PROFILES_LAYOUT
    )
    return table.publish(
        assigned.select("lab", "jobs", "segment", distance.alias("distance")),
        segments=mean_profiles,
    )


def lab_mix_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster labs into four segments by their historical lens power distribution.

    Labs in the same ``segment`` can be stocked alike. Every ``lab`` with at least twenty valid ``jobs`` in
    ``master_jobs`` is assigned a segment. A large ``distance`` from the segment mean indicates a poor fit.
    """
    profiles = build_lab_profiles(read_table(spark, data_dir, "master_jobs"))
    return publish_segments(
        profiles, output_dir or new_work_path(spark, "lab-segments")
    ).read()
