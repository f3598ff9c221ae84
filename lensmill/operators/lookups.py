"""Choose the strategy for joining a lookup table to the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

BROADCAST_LIMIT_BYTES = 64 * 2**20


def with_join_hint(
    lookup_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Estimate a stored table's size and hint a broadcast join if it is small, or a sort-merge join otherwise.

    A broadcast join avoids shuffling the jobs. In a sort-merge join, adaptive query execution
    splits skewed partitions.
    """
    return (
        broadcast(lookup_df)
        if fits_broadcast(lookup_df, limit_bytes)
        else lookup_df.hint("merge")
    )


def fits_broadcast(
    lookup_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> bool:
    """Return whether a stored table is small enough to broadcast to every executor.

    Size is measured by serializing the rows as JSON. This tends to overestimate, whereas the
    compressed file size would greatly underestimate.
    """
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return size_bytes <= limit_bytes
