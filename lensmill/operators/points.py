"""Filter monitoring points and find the time range over which the store received them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from lensmill.functions.point_lines import PRODUCTION_SERIES
from lensmill.functions.times import NS_PER_HOUR, NS_PER_US

POINT_KEY = ("series", "lab_id", "n_index", "ts_ns")

_LEAST_NS, _GREATEST_NS = -(2**63), 2**63 - 1


def group_by_point_key(writes: DataFrame) -> GroupedData:
    """Group writes by ``POINT_KEY``. The timestamp goes first because it decides nearly every sort comparison."""
    return writes.groupBy(*reversed(POINT_KEY))


def is_complete_point() -> Column:
    """Return whether a write has all required fields (the index is optional). Never null."""
    return col("series").isNotNull() & _has_required_values()


def is_production_point() -> Column:
    """Return whether a write is a complete point in the production series. Never null."""
    return col("series").eqNullSafe(PRODUCTION_SERIES) & _has_required_values()


def as_production_points(
    df: DataFrame, lab_id: Column, ts_ns: Column, amount: Column
) -> DataFrame:
    """Project any DataFrame to the production point schema for downstream jobs that expect it."""
    series = lit(PRODUCTION_SERIES).alias("series")
    return df.select(
        series, lab_id.alias("lab_id"), ts_ns.alias("ts_ns"), amount.alias("amount")
    )


def production_points(points: DataFrame) -> DataFrame:
    """Filter to production points and rename ``lab_id`` to ``lab``. Duplicates are kept."""
    return points.filter(is_production_point()).withColumnRenamed("lab_id", "lab")


def filter_production_between(
    points: DataFrame, start_ns: int, end_ns: int
) -> DataFrame:
    """Filter production points to an inclusive time range, using literal bounds for Parquet predicate pushdown."""
    start_ns = max(start_ns, _LEAST_NS)
    end_ns = min(end_ns, _GREATEST_NS)
    in_range = (
        col("ts_ns").between(start_ns, end_ns) if start_ns <= end_ns else lit(False)
    )
    return production_points(points).filter(in_range)


@dataclass(frozen=True)
class ReceivedTimeRange:
    """Ingestion times of the store's earliest and latest writes, in epoch nanoseconds."""

    first_ns: int
    now_ns: int

    @classmethod
    def of(cls, points: DataFrame) -> ReceivedTimeRange:
        """Compute the range by scanning only ``received_at``. Uses the store's clock, as sender clocks are unreliable."""
        min_us, max_us = points.agg(
            *(unix_micros(agg_fn("received_at")) for agg_fn in (F.min, F.max))
        ).first()
        return cls((min_us or 0) * NS_PER_US, (max_us or 0) * NS_PER_US)

    def whole_hours(self) -> range:
        """Return the epoch hours that fall entirely within this range."""
        return range(-(-self.first_ns // NS_PER_HOUR), self.now_ns // NS_PER_HOUR)


def _has_required_values() -> Column:
    return (
        col("lab_id").isNotNull() & col("ts_ns").isNotNull() & col("amount").isNotNull()
    )
