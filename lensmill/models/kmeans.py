"""Weighted k-means with caller-supplied initial centres, which ``pyspark.ml`` doesn't support.

Each iteration runs one aggregation over the points and collects only the k centres to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, expr

Centre = tuple[float, ...]


@dataclass(frozen=True)
class Clustering:
    """Result of the final iteration: the ``centres`` used to assign points, and each cluster's mean and weight."""

    centres: list[Centre]
    means: list[Centre]
    weights: list[int]


def squared_distances(feature_cols: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return an array column of the squared Euclidean distances from a row to each centre."""
    distance_exprs = (
        " + ".join(
            f"({name} - {coord!r}D) * ({name} - {coord!r}D)"
            for name, coord in zip(feature_cols, centre)
        )
        for centre in centres
    )
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def nearest_centre(feature_cols: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the 1-based index of a row's nearest centre, breaking ties by the lowest index."""
    distances = squared_distances(feature_cols, centres)
    return array_position(distances, array_min(distances)).cast("int")


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    init_centres: Sequence[Centre],
    max_iter: int,
    tolerance: float = 0.0,
) -> Clustering:
    """Run Lloyd's algorithm on materialised ``points`` with a ``weight`` column.

    An empty cluster keeps its previous centre. Stops early once no centre moves by more than
    ``tolerance``; a tolerance of 0 gives the same result as running all iterations.
    """
    result = Clustering(list(init_centres), list(init_centres), [0] * len(init_centres))
    for _ in range(max_iter):
        centres = result.means
        cluster_stats = cluster_means(
            points, feature_cols, nearest_centre(feature_cols, centres)
        )
        updated = [
            cluster_stats.get(cluster_id, (centre, 0))
            for cluster_id, centre in enumerate(centres, start=1)
        ]
        result = Clustering(
            centres, [mean for mean, _ in updated], [weight for _, weight in updated]
        )
        if all(
            math.dist(centre, mean) <= tolerance
            for centre, mean in zip(centres, result.means)
        ):
            break
    return result


def cluster_means(
    points: DataFrame, feature_cols: Sequence[str], cluster_col: Column
) -> dict[int, tuple[Centre, int]]:
    """Return each cluster's weighted mean and total weight, keyed by the ID that ``cluster_col`` assigns."""
    mean_exprs = ", ".join(
        f"sum({name} * weight) / sum(weight)" for name in feature_cols
    )
    assigned = points.withColumn("number", cluster_col)
    clusters = assigned.groupBy("number").agg(
        expr(f"array({mean_exprs})"), F.sum("weight")
    )
    return {
        cluster_id: (tuple(mean), weight)
        for cluster_id, mean, weight in clusters.collect()
    }
