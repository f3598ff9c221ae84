"""Batch views fully recomputed from the master data, and reports derived from the power view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    desc,
    grouping_id,
    lit,
    sha2,
    struct,
    to_json,
)

from lensmill.operators.counts import POWER_KEY, count_by_index, count_by_power
from lensmill.operators.ranking import with_rank
from lensmill.schemas import INDEX_VIEW_SCHEMA, POWER_VIEW_SCHEMA
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sources.tables import read_table

POWER_DOCUMENTS_LAYOUT = TableLayout(
    "_id string, meridian double, index string, lab string, count bigint", "json"
)


def index_view_table(spark: SparkSession, path: str) -> PublishedTable:
    """Return the batch view table of job counts by index and lab."""
    return PublishedTable(spark, path, TableLayout(INDEX_VIEW_SCHEMA))


def power_view_table(spark: SparkSession, path: str) -> PublishedTable:
    """Return the batch view table of job counts by meridian, index and lab."""
    return PublishedTable(spark, path, TableLayout(POWER_VIEW_SCHEMA))


def publish_power_documents(power_view: DataFrame, path: str) -> None:
    """Replace the JSON document collection. ``_id`` is a hash of the key, so it is stable across versions."""
    documents = power_view.select(
        sha2(to_json(struct(*POWER_KEY)), 256).alias("_id"),
        "meridian",
        col("n_index").alias("index"),
        "lab",
        "count",
    )
    PublishedTable(power_view.sparkSession, path, POWER_DOCUMENTS_LAYOUT).publish(
        documents
    )


def read_power_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the published documents as a power view."""
    documents = PublishedTable(spark, path, POWER_DOCUMENTS_LAYOUT).read()
    return documents.drop("_id").withColumnRenamed("index", "n_index")


def top_keys_by_count(power_view: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` keys by count. Only those rows are moved to a single partition for ranking."""
    order = [desc("count"), *POWER_KEY]
    return with_rank(power_view.orderBy(*order).limit(top_n), [], order).select(
        "place", *POWER_KEY, "count"
    )


def roll_up(power_view: DataFrame) -> DataFrame:
    """Add subtotals by index and lab, subtotals by index and a grand total, labelled by ``view_level``."""
    # A zero-count row with null keys ensures the grand total exists even when the view is empty.
    zero_row = power_view.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("count")
    )
    level = array(*map(lit, ("power", "index_lab", "index", "all")))[
        bit_count(grouping_id())
    ]
    return (
        power_view.unionByName(zero_row, allowMissingColumns=True)
        .rollup("n_index", "lab", "meridian")
        .agg(level.alias("view_level"), F.sum("count").alias("count"))
        .select("view_level", *POWER_KEY, "count")
        .filter((col("count") > 0) | (col("view_level") == "all"))
    )


def batch_index_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute historical job counts by index and lab, and publish them as the index batch view.

    Returns the ``count`` of valid jobs for each ``n_index`` and ``lab`` in ``master_jobs``. Indexes are
    used as the labs recorded them; the ``master_index_repair`` job corrects them.
    """
    view = index_view_table(spark, output_dir or new_work_path(spark, "index-view"))
    return view.publish(
        count_by_index(read_table(spark, data_dir, "master_jobs"))
    ).read()


def power_view_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the historical power view as JSON documents for a document store, and read them back.

    Reads ``master_jobs``. Writes JSON Lines files with ``_id``, ``meridian``, ``index``, ``lab`` and
    ``count``, ready for bulk import. The returned DataFrame uses the power view schema.
    """
    path = output_dir or new_work_path(spark, "power-documents")
    publish_power_documents(
        count_by_power(read_table(spark, data_dir, "master_jobs")), path
    )
    return read_power_documents(spark, path)


def top_power_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent combinations of power, index and lab.

    Reads ``master_jobs``. Each row has its rank (``place``) and ``count``; ties are broken by ascending key.
    """
    return top_keys_by_count(count_by_power(read_table(spark, data_dir, "master_jobs")))


def power_view_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up historical counts at four levels, from individual powers to the grand total, in one scan.

    Reads ``master_jobs``. ``view_level`` is "power", "index_lab", "index" or "all", and rolled-up key
    columns are null. All levels derive from the same counts, so drill-down totals are always consistent.
    """
    return roll_up(count_by_power(read_table(spark, data_dir, "master_jobs")))
