"""Runs NumPy code in Spark tasks on Arrow batch slices of bounded byte size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

import lensmill
from lensmill.llm.arrays import lengths_to_offsets
from lensmill.session import new_work_path
from lensmill.sinks.folders import Location

# Processing a slice uses tens of times its size in memory, so this limits a task to about 150 MB.
SLICE_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the library to the executors and apply ``func`` to each partition's Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size_col: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of rows holding up to ``max_bytes`` in column ``size_col``."""

    def process_partition(batches: Batches) -> Batches:
        return map(func, slices(batches, size_col, max_bytes))

    return map_batches(df, process_partition, schema)


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF. No other column is transferred out of the JVM."""
    ship_library(docs.sparkSession)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, max_bytes)]
            or [func(texts)]
        )

    return arrow_udf(process_texts, data_type)(col("text").cast("string"))


def slices(
    batches: Iterable[pa.RecordBatch], size_col: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that column ``size_col`` holds at most ``max_bytes``, or a single oversized value."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[size_col], max_bytes):
            yield batch[row_slice]


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each at most ``max_bytes`` or one oversized value."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per SparkContext, so it doesn't need to be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(lensmill.__file__).parent
        buffer = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            zip_location = Location(spark, f"{new_work_path(spark, 'library')}.zip")
            zip_location.write_bytes(buffer.getvalue())
            spark.sparkContext.addPyFile(zip_location.uri)
        _shipped_contexts.add(spark.sparkContext)
