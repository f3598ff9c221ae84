"""Batch and streaming readers for recorded tables, stored as ``NAME.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lensmill.schemas import TABLE_SCHEMAS
from lensmill.sinks.folders import Location

# Process a backlog in micro-batches of roughly this size, to limit the work lost if the stream stops.
MAX_BYTES_PER_BATCH = 256 * 2**30

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a full table, reading its files in place."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a table's directory and its partitions."""
    reader = (
        file_stream_reader(spark, files_per_batch).schema(schema).options(**options)
    )
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches by file count if one is given, otherwise by size."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
