"""Upserts posted point lines into the time series with last-write-wins semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    split,
    struct,
    try_subtract,
    try_sum,
    unix_seconds,
    when,
)

from lensmill.functions.point_lines import (
    PRODUCTION_SERIES,
    parse_point_parts,
    split_point_line,
)
from lensmill.functions.times import DAY, NS_PER_SECOND, time_bucket_from_ns, floor_div
from lensmill.operators.counts import upsert_outcome
from lensmill.operators.evaluation import cached, with_columns_once
from lensmill.operators.points import POINT_KEY, group_by_point_key, is_complete_point
from lensmill.plans.dashboard import GRAPH_BUCKET
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.sliced import SlicedTable
from lensmill.sources.tables import read_table, stream_table
from lensmill.streaming.jobs import StreamJob

# Writes are stored as structs, so the field order determines which write takes precedence.
_LOGGED_FIELDS = ("received_at", "amount")
_POSTED_FIELDS = ("received_at", "post_id", "line_no", "amount")
_SERIES_SCHEMA = (
    "series string, lab_id string, n_index string, ts_ns bigint, "
    "logged struct<received_at: timestamp, amount: bigint>, "
    "posted struct<received_at: timestamp, post_id: bigint, line_no: int, amount: bigint>"
)
_TOTALS_SCHEMA = "bucket_start timestamp, lab string, points bigint, production bigint, change bigint"


def parse_posts(posts_df: DataFrame) -> DataFrame:
    """Parse post bodies into one row per non-empty line, with the point columns and an ``is_good`` validity flag."""
    exploded_lines = posexplode(split("body", "\n")).alias("line_no", "line")
    lines_df = posts_df.select("post_id", "received_at", exploded_lines).filter(
        col("line") != ""
    )
    split_df = with_columns_once(lines_df, parts=split_point_line(col("line")))
    parsed_df = split_df.withColumns(parse_point_parts(col("parts"))).drop("parts")
    return parsed_df.withColumn(
        "is_good", col("amount").isNotNull() & col("ts_ns").isNotNull()
    )


class PointSeries:
    """Stores the latest logged write and latest posted write for each point, partitioned by event day.

    A merge rewrites only the affected partitions. Writes are stored with their ordering fields, so
    merging is idempotent and independent of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.days = SlicedTable(spark, path, _SERIES_SCHEMA)

    def merge_log(self, writes_df: DataFrame) -> None:
        """Merge an append-only write log, processing only the days whose row count changed since the last merge."""
        complete_df = writes_df.filter(is_complete_point())
        day = _day_of_point().cast("string")
        previous_counts = self.days.contents().about.get("logged", {})
        row_counts = dict(complete_df.groupBy(day).count().collect())
        if changed_days := [
            partition
            for partition, count in row_counts.items()
            if previous_counts.get(partition) != count
        ]:
            points_df = complete_df.filter(day.isin(changed_days)).select(
                *POINT_KEY, struct(*_LOGGED_FIELDS).alias("logged")
            )
            self._merge(points_df, changed_days, logged=row_counts)

    def merge_posted(self, points_df: DataFrame, origin: str) -> None:
        """Merge points that each have a ``posted`` write. Does nothing if ``origin`` was the last one merged."""
        if self.days.contents().about.get("origin") == origin:
            return
        # The collect is bounded: 64-bit nanosecond timestamps span only about 200,000 days.
        if days := [
            str(day)
            for (day,) in points_df.select(_day_of_point()).distinct().collect()
        ]:
            self._merge(points_df.select(*POINT_KEY, "posted"), days, origin=origin)

    def read(self) -> DataFrame:
        """Return each point's ``amount`` and the upsert ``outcome`` of its posts."""
        outcome = upsert_outcome(
            was_stored=col("logged").isNotNull(), is_changed=col("posted").isNotNull()
        )
        return self.days.read().select(
            *POINT_KEY, _effective_amount().alias("amount"), outcome.alias("outcome")
        )

    def _merge(self, writes_df: DataFrame, days: list[str], **metadata_updates) -> None:
        combined_df = self.days.read(days).unionByName(
            writes_df, allowMissingColumns=True
        )
        latest_df = group_by_point_key(combined_df).agg(
            *(F.max(col_name).alias(col_name) for col_name in ("logged", "posted"))
        )
        self.days.replace(
            latest_df,
            _day_of_point(),
            {**self.days.contents().about, **metadata_updates},
        )


class SeriesTotals:
    """Production series totals per lab and bucket, recomputed for each rewritten daily partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.days = SlicedTable(spark, path, _TOTALS_SCHEMA)

    def refresh(self, series: PointSeries) -> None:
        snapshot = series.days.contents()
        processed_version = self.days.contents().about.get("edition", 0)
        if snapshot.edition == processed_version:
            return
        points_df = series.days.read(
            [
                day
                for day, version in snapshot.slices.items()
                if version > processed_version
            ],
            snapshot,
        )
        grouped = points_df.filter(col("series") == PRODUCTION_SERIES).groupBy(
            time_bucket_from_ns(col("ts_ns"), GRAPH_BUCKET).alias("bucket_start"),
            col("lab_id").alias("lab"),
        )
        production = try_sum(_effective_amount())
        logged_production = try_sum(coalesce("logged.amount", lit(0)))
        change = try_subtract(production, logged_production).alias("change")
        totals_df = grouped.agg(
            F.count("*").alias("points"), production.alias("production"), change
        )
        self.days.replace(
            totals_df,
            floor_div(unix_seconds("bucket_start"), DAY),
            {"edition": snapshot.edition},
        )


class PostedPoints(StreamJob):
    """Merges each micro-batch of posts into ``series`` (by default under ``path``) and refreshes ``totals`` if given.

    Invalid lines are quarantined; the remaining lines of the same post are still merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        series: PointSeries | None = None,
        totals: SeriesTotals | None = None,
    ):
        super().__init__(spark, path)
        self.series = series or PointSeries(spark, f"{path}/series")
        self._totals = totals
        self._quarantine = self.output(
            "quarantine", TableLayout("post_id bigint, line_no int, line string")
        )

    def transform(self, source: DataFrame) -> DataFrame:
        invalid_line = when(~col("is_good"), col("line")).alias("line")
        return parse_posts(source).select(
            *POINT_KEY, struct(*_POSTED_FIELDS).alias("posted"), "is_good", invalid_line
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            invalid_df = batch_df.filter(~col("is_good")).select(
                "posted.post_id", "posted.line_no", "line"
            )
            self._quarantine.append(invalid_df, batch_id)
            self.series.merge_posted(
                batch_df.filter("is_good"), origin=f"{self.stream_id}/{batch_id}"
            )
        if self._totals is not None:
            self._totals.refresh(self.series)

    def bad_lines(self) -> DataFrame:
        """Return the quarantined lines with their post ID and line number, deduplicated across repeated posts."""
        return self._quarantine.read().distinct()


def point_posts_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the posted point lines and upsert them into the stored time series.

    Each point in ``point_posts`` or ``production_points`` gets its latest ``amount``, with posted lines taking
    precedence over stored writes. ``outcome`` is the effect of the posts: "insert", "update" or "keep".
    """
    job = PostedPoints(spark, output_dir or new_work_path(spark, "series"))
    job.drain(stream_table(spark, data_dir, "point_posts"))
    job.series.merge_log(read_table(spark, data_dir, "production_points"))
    return job.series.read()


def posts_to_dashboard_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert posted point lines into the stored series and update the dashboard's ten-minute totals.

    The series is seeded from ``production_points``. A ``point_posts`` line that overwrites a point corrects
    the total instead of being double-counted. Returns ``points``, ``production`` and the ``change`` in
    production caused by the posts, per ``bucket_start`` and ``lab``.
    """
    root = output_dir or new_work_path(spark, "posted-totals")
    series = PointSeries(spark, f"{root}/series")
    totals = SeriesTotals(spark, f"{root}/totals")
    series.merge_log(read_table(spark, data_dir, "production_points"))
    PostedPoints(spark, f"{root}/stream", series, totals).drain(
        stream_table(spark, data_dir, "point_posts")
    )
    totals.refresh(series)
    return totals.days.read()


def _day_of_point() -> Column:
    return floor_div(col("ts_ns"), DAY * NS_PER_SECOND)


def _effective_amount() -> Column:
    return coalesce("posted.amount", "logged.amount")
