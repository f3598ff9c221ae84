"""Leaderboards of the labs that made the most lenses of each refractive index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, date_sub, lag, lit, md5, when

from lensmill.functions.times import is_valid_job_time, utc_day
from lensmill.operators.counts import INDEX_KEY, count_by_index
from lensmill.operators.ranking import (
    LEADERBOARD_SIZE,
    leaderboard_order,
    top_n_per_group,
    with_rank,
)
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sources.tables import read_table


class Leaderboards:
    """Stores one leaderboard per index. A refresh replaces all of them together.

    An index can be any string, including an empty or very long one, so the table is partitioned by its MD5 hash.
    """

    _LAYOUT = TableLayout(
        "n_index string, place bigint, lab string, count bigint, board string",
        partition_by=("board",),
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(spark, path, self._LAYOUT)

    def refresh(self, index_view: DataFrame, size: int = LEADERBOARD_SIZE) -> None:
        """Replace the leaderboards with the top ``size`` labs for each index."""
        leaderboards = top_n_per_group(
            index_view, ["n_index"], leaderboard_order("count"), size
        )
        self._table.publish(leaderboards.withColumn("board", md5("n_index")))

    def read(self, n_index: str | None = None) -> DataFrame:
        """Read all leaderboards, or only the partition for ``n_index`` if given."""
        leaderboards = self._table.read()
        if n_index is not None:
            leaderboards = leaderboards.filter(col("board") == md5(lit(n_index)))
        return leaderboards.drop("board")


def daily_rank_changes(master: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return leaderboards per UTC day with each lab's previous-day rank, even if it was outside the top ``size``."""
    timestamped_jobs = master.filter(is_valid_job_time(col("ts_ms")))
    daily_counts = count_by_index(
        timestamped_jobs, utc_day(col("ts_ms")).alias("job_day")
    )
    ranked = with_rank(daily_counts, ["job_day", "n_index"], leaderboard_order("count"))
    day_window = Window.partitionBy(*INDEX_KEY).orderBy("job_day")
    has_previous_day = lag("job_day").over(day_window) == date_sub("job_day", 1)
    return (
        ranked.withColumn(
            "previous_place", when(has_previous_day, lag("place").over(day_window))
        )
        .filter(col("place") <= size)
        .select("job_day", "n_index", "place", "lab", "count", "previous_place")
        .withColumn("places_gained", col("previous_place") - col("place"))
    )


def index_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 11 labs for each index over the full history.

    Reads ``master_jobs``. Within each ``n_index``, ``place`` ranks each ``lab`` by its ``count`` of
    valid jobs. Ties are broken by lab in descending order.
    """
    leaderboards = Leaderboards(
        spark, output_dir or new_work_path(spark, "leaderboards")
    )
    leaderboards.refresh(count_by_index(read_table(spark, data_dir, "master_jobs")))
    return leaderboards.read()


def leaderboard_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 11 labs per index and day, with their day-over-day rank changes.

    Reads ``master_jobs``; ``job_day`` is the UTC date of the job's event time. ``previous_place`` and
    ``places_gained`` are null if the lab made no lenses of that index on the previous day.
    """
    return daily_rank_changes(read_table(spark, data_dir, "master_jobs"))
