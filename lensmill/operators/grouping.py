"""Aggregate by high-cardinality keys, keeping partition size bounded as the table grows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

ROWS_PER_TASK = 500_000

# Up to this many partitions, Spark streams shuffle output straight to disk; above it, each map task buffers its
# rows. Partitions may grow to a few times their target size to stay within this limit.
_STREAMED_WIDTH = 200
_MAX_STRETCH = 4

# A key is hot if sampling estimates that it has about a tenth of a task's rows or more.
_SAMPLES_PER_TASK = 200
_HOT_KEY_SAMPLE_THRESHOLD = 20


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)`` for keys that are nearly unique.

    A plain ``groupBy`` makes each map task buffer its whole input without reducing the shuffle. Instead,
    repartition by key first, choosing the partition count from the row count. Only hot keys, of which there
    can be just a few, are partially aggregated before the shuffle, so that they don't skew a partition.
    """
    num_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    if num_partitions <= 1:
        return rows.groupBy(*keys).agg(*aggregates)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        min(num_partitions, _STREAMED_WIDTH),
        math.ceil(num_partitions / _MAX_STRETCH),
    )
    key_hash = xxhash64(*keys)
    sample_counts = (
        rows.sample(_SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0).groupBy(key_hash).count()
    )
    hot_hashes = [
        value
        for value, _ in sample_counts.filter(
            col("count") >= _HOT_KEY_SAMPLE_THRESHOLD
        ).collect()
    ]
    is_hot_key = key_hash.isin(hot_hashes) if hot_hashes else lit(False)
    cold_agg_df = (
        rows.filter(~is_hot_key)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return cold_agg_df.unionByName(
        rows.filter(is_hot_key).groupBy(*keys).agg(*aggregates)
    )
