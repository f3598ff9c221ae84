"""Intermediate tables in shared storage, which truncate lineage and survive executor loss.

Aggregates are also materialized before being joined back to their source rows. Otherwise the join would run
in the same stage as the aggregation, where adaptive query execution can't split a skewed key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lensmill.session import new_work_path
from lensmill.sinks.folders import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are retained so lazy results can use them."""
    return _write_and_read_back(df, new_work_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` that writes to a temporary directory, which is deleted on exit."""
    folder = Location(spark, new_work_path(spark, purpose))
    table_ids = count()
    try:
        yield lambda df: _write_and_read_back(df, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.discard()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
