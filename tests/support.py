"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lensmill.expected_sql import load_expected_sql
from lensmill.schemas import TABLE_SCHEMAS
from lensmill.sinks.folders import Location

NOON = datetime(2024, 4, 9, 12, tzinfo=timezone.utc)
NOON_MS = int(NOON.timestamp()) * 1000
NOON_NS = NOON_MS * 10**6

CRASH_MESSAGE = "made-up crash"


def noon_plus(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_job_payload(
    lab="Alba", index="1.6", sph=-3.0, cyl=-0.5, timestamp=NOON_MS, **overrides
) -> str:
    prescription = {
        "sph": sph,
        "cyl": cyl,
        "axis": overrides.pop("axis", 90),
        "add": overrides.pop("add", 1.25),
    }
    job = {
        "timestamp": timestamp,
        "lab_id": lab,
        "index": index,
        "prescription": prescription,
    }
    return json.dumps({**job, **overrides})


def make_raw_payload(lab="Alba", timestamp=NOON_MS, data="0x170102270003140111") -> str:
    return json.dumps({"timestamp": timestamp, "lab_id": lab, "data": data})


def make_record(
    offset: int, payload: str | None, seconds: float = 0, partition: int = 0, key=None
) -> tuple:
    return (offset, partition, "jobs", key, payload, noon_plus(seconds))


def make_master_job(
    lab="Alba",
    index="1.6",
    sph=-3.0,
    cyl=-0.5,
    ts_ms=NOON_MS,
    run="20240409_120000",
    axis=90,
    addition=1.25,
) -> tuple:
    return (lab, ts_ms, (sph, cyl, axis, addition), index, run)


def make_point(
    lab="Alba",
    ts_ns=NOON_NS,
    amount=1,
    received=0.0,
    index="1.6",
    series="total_production",
) -> tuple:
    return (lab, index, series, ts_ns, amount, noon_plus(received))


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is either a table name in ``TABLE_SCHEMAS`` or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(
    data_dir: Path, table_name: str, rows: Sequence[tuple], files: int = 1
) -> None:
    """Append Parquet files to a source table. Rows are split round-robin, so they arrive out of order when streamed."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    existing_count = len(list(table_dir.iterdir()))
    for i in range(files):
        file = table_dir / f"part-{existing_count + i:03d}.parquet"
        pq.write_table(make_arrow_table(table_name, rows[i::files]), file)


def evaluate_expression(
    spark: SparkSession,
    schema: str,
    values: Iterable,
    expression: Callable[..., Column],
) -> list:
    """Evaluate a column function on each value, or each tuple of values, and return the results."""
    df = make_df(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in values],
    )
    return [
        row[0]
        for row in df.select(expression(*(df[name] for name in df.columns))).collect()
    ]


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in sorted order, with timestamps converted to epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that the result's schema and rows match the query's reference SQL, run in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table)
        expected = connection.sql(load_expected_sql()[query_name]).to_arrow_table()
    assert_same_rows(
        result.toArrow() if isinstance(result, DataFrame) else result, expected
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and floating-point rounding error."""
    assert _column_types(actual) == _column_types(expected)
    differences = [
        pair
        for pair in zip(collect_sorted(actual), collect_sorted(expected))
        if not all(map(_values_equal, *pair))
    ]
    assert differences[:3] == []
    assert actual.num_rows == expected.num_rows


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_with_injected_crashes(run_job: Callable[[], object]) -> int:
    """Retry a job until it succeeds, letting each attempt commit one output and crash on the next commit.

    Every output is committed by a rename, so this injects a failure at each commit boundary.
    Returns the number of crashes.
    """
    original_rename = Location.rename
    for crash_count in range(100):
        allowed_renames = iter([True])

        def rename_once(source: Location, target: Location) -> None:
            if not next(allowed_renames, False):
                raise OSError(CRASH_MESSAGE)
            original_rename(source, target)

        try:
            with mock.patch.object(Location, "rename", rename_once):
                run_job()
            return crash_count
        except (OSError, StreamingQueryException) as error:
            if CRASH_MESSAGE not in str(error):
                raise
    raise AssertionError("The job makes no progress between crashes.")


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, with time units and list element names stripped from the types."""
    return [
        (field.name, re.sub(r"\[.*|(?<=list<)\w+: ", "", str(field.type)))
        for field in table.schema
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
