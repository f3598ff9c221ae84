"""Helpers that avoid recomputing expensive expressions and DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from lensmill.session import get_shared_folder


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters reference them.

    Catalyst pushes a predicate below a projection by inlining the projected expression, which would
    reparse a message for every field tested. Using a generator blocks that pushdown.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage for reuse by downstream steps.

    Unlike a cache, this survives executor loss, so every step sees the same rows and none repeats the scan.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()
