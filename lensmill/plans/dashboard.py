"""Metrics for the production dashboard.

For a recorded table, "now" is the latest ingestion time, which requires scanning ``received_at``.
A live dashboard passes the wall-clock time instead, so it reads only the range it displays.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    when,
)

from lensmill.functions.times import HOUR, MINUTE, NS_PER_SECOND, floor_div
from lensmill.operators.counts import sum_by
from lensmill.operators.points import ReceivedTimeRange, filter_production_between
from lensmill.operators.ranking import share_of_group, with_rank
from lensmill.sources.tables import read_table

DASHBOARD_RANGE = 2 * HOUR
GRAPH_BUCKET = 10 * MINUTE

# The pie chart combines the labs under this share into one slice with this label.
SMALL_SHARE_THRESHOLD = Decimal("0.05")
OTHERS_LABEL = "Others"

# Selectable time ranges, in minutes: 5 and 15 minutes; 1, 6, 12 and 24 hours; 2, 7 and 30 days.
RANGE_MINUTES = (5, 15, 60, 360, 720, 1440, 2880, 10080, 43200)


def production_graph(
    points: DataFrame,
    now_ns: int,
    seconds: int = DASHBOARD_RANGE,
    bucket_seconds: int = GRAPH_BUCKET,
) -> DataFrame:
    """Sum production per time bucket over the last ``seconds`` for each lab with a point in that range.

    Empty buckets are null, so the graph shows a gap rather than a drop to zero. The nulls come from
    looking up every bucket in a per-lab map of totals, whose size is bounded by the number of buckets.
    """
    start_ns = now_ns - seconds * NS_PER_SECOND
    bucket_ns = bucket_seconds * NS_PER_SECOND
    bucket = floor_div(col("ts_ns"), bucket_ns).alias("bucket")
    totals = sum_by(
        filter_production_between(points, start_ns, now_ns), ["lab", bucket], "amount"
    )
    lab_series = totals.groupBy("lab").agg(
        map_from_entries(collect_list(struct("bucket", "amount"))).alias("totals")
    )
    all_buckets = sequence(
        *(lit(bound_ns // bucket_ns).cast("bigint") for bound_ns in (start_ns, now_ns))
    )
    return lab_series.withColumn("bucket", explode(all_buckets)).select(
        timestamp_seconds(col("bucket") * bucket_seconds).alias("bucket_start"),
        "lab",
        try_element_at("totals", "bucket").alias("production"),
    )


def lab_shares(
    points: DataFrame,
    now_ns: int,
    seconds: int = DASHBOARD_RANGE,
    small_share: Decimal = SMALL_SHARE_THRESHOLD,
) -> DataFrame:
    """Compute ``pie_slices`` for production over the last ``seconds``."""
    recent_points = filter_production_between(
        points, now_ns - seconds * NS_PER_SECOND, now_ns
    )
    return pie_slices(
        recent_points.groupBy("lab").agg(F.sum("amount").alias("production")),
        small_share,
    )


def pie_slices(
    lab_totals: DataFrame, small_share: Decimal = SMALL_SHARE_THRESHOLD
) -> DataFrame:
    """Build pie slices from each lab's ``production``, largest first. Return no rows unless the total is positive.

    Labs strictly below ``small_share`` form one slice; ``is_others`` distinguishes it from a lab of the same name.
    """
    production = F.sum("production")
    with_total_df = lab_totals.withColumn(
        "total", lab_totals.agg(production).scalar()
    ).filter(col("total") > 0)
    is_small = col("production") < col("total") * lit(small_share)
    slices = with_total_df.groupBy(
        when(is_small, OTHERS_LABEL).otherwise(col("lab")).alias("lab"),
        is_small.alias("is_others"),
    ).agg(production.alias("production"), (production / F.max("total")).alias("share"))
    return with_rank(slices, [], [desc("production"), "is_others", "lab"])


def shares_by_range(
    points: DataFrame, now_ns: int, range_minutes: Sequence[int] = RANGE_MINUTES
) -> DataFrame:
    """Compute each lab's production, share and rank for each trailing range, given in minutes.

    The ranges are nested, so each point is aggregated once, into the shortest range that contains it.
    Only those partial sums are rolled up into the longer ranges.
    """
    starts = {
        minutes: now_ns - minutes * MINUTE * NS_PER_SECOND
        for minutes in sorted(range_minutes)
    }
    shortest_range = coalesce(
        *(
            when(col("ts_ns") >= start_ns, minutes)
            for minutes, start_ns in starts.items()
        )
    )
    recent_points = filter_production_between(points, min(starts.values()), now_ns)
    totals = (
        sum_by(recent_points, ["lab", shortest_range.alias("shortest")], "amount")
        .withColumn("range_minutes", explode(lit(list(starts))))
        .filter(col("range_minutes") >= col("shortest"))
        .groupBy("range_minutes", "lab")
        .agg(F.sum("amount").alias("production"))
        .withColumn("share", share_of_group("production", "range_minutes"))
    )
    return with_rank(totals, ["range_minutes"], [desc("production"), "lab"])


def dashboard_production_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard graph: each lab's production in ten-minute buckets over the last two hours.

    Reads ``production_points``. Every ``lab`` that reported in that range has a row for each
    ``bucket_start``, with null ``production`` where it reported nothing. Points are bucketed by
    event time, however late they arrive.
    """
    points = read_table(spark, data_dir, "production_points")
    return production_graph(points, ReceivedTimeRange.of(points).now_ns)


def dashboard_lab_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard pie chart: each lab's share over the last two hours, with small labs combined.

    Reads ``production_points``. Each slice has a ``lab``, ``production``, ``share`` and legend position ``place``.
    Slices under five percent would be unreadable, so they are merged into one flagged ``is_others``.
    """
    points = read_table(spark, data_dir, "production_points")
    return lab_shares(points, ReceivedTimeRange.of(points).now_ns)


def lab_share_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lab's production, share and rank for every dashboard time range.

    Reads ``production_points``. There is a row for each ``range_minutes``, from five minutes to thirty
    days, and each ``lab`` that reported in it, so switching ranges does not require another scan.
    """
    points = read_table(spark, data_dir, "production_points")
    return shares_by_range(points, ReceivedTimeRange.of(points).now_ns)
