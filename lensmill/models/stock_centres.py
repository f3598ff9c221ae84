"""Cluster jobs by sphere and cylinder power to plan which lens blanks to stock."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, struct

from lensmill.models.kmeans import Centre, fit_kmeans
from lensmill.operators.evaluation import checkpoint_to_storage
from lensmill.sources.tables import read_table

# (sphere, cylinder) in dioptres: high- and low-power minus and plus lenses, each with high and low cylinder.
INITIAL_CENTRES = tuple(product((-6.0, -2.0, 2.0, 6.0), (-3.0, -0.5)))

# Powers beyond this magnitude are data entry errors that would skew the cluster means.
MAX_PLAUSIBLE_POWER = 20

_FEATURE_COLUMNS = ("sph", "cyl")


def fit_power_centres(
    master: DataFrame, start: Sequence[Centre] = INITIAL_CENTRES, max_iter: int = 20
) -> DataFrame:
    """Cluster jobs by power. Scans the history once, then iterates over distinct pairs weighted by job count."""
    valid_sph, valid_cyl = (
        col(name).between(-MAX_PLAUSIBLE_POWER, MAX_PLAUSIBLE_POWER)
        for name in _FEATURE_COLUMNS
    )
    pairs = (
        master.select("prescription.*")
        .filter(valid_sph & valid_cyl)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(count("*").alias("weight"))
    )
    result = fit_kmeans(checkpoint_to_storage(pairs), _FEATURE_COLUMNS, start, max_iter)
    rows = [
        struct(
            lit(centre_no).alias("centre_no"),
            *(lit(coord).alias(name) for name, coord in zip(_FEATURE_COLUMNS, mean)),
            lit(job_count).cast("bigint").alias("jobs"),
        )
        for centre_no, (mean, job_count) in enumerate(
            zip(result.means, result.weights), start=1
        )
    ]
    return master.sparkSession.tvf.inline(array(*rows))


def stock_power_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight representative sphere and cylinder pairs and the number of historical jobs nearest to each.

    Runs up to twenty k-means iterations over ``master_jobs``, starting from ``INITIAL_CENTRES``. Each
    ``centre_no`` has the ``sph`` and ``cyl`` of a lens blank suited to the ``jobs`` in its cluster.
    """
    return fit_power_centres(read_table(spark, data_dir, "master_jobs"))
