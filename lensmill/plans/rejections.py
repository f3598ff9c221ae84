"""Reports rejected records by sender at each validation stage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lensmill.operators.messages import validate_jobs, enrich_raw, is_accepted
from lensmill.operators.ranking import share_of_group
from lensmill.sources.landing import data_file_lines
from lensmill.sources.tables import read_table


def count_rejections(**sources: DataFrame) -> DataFrame:
    """Count rejected records by source, lab and reason. Each source needs ``lab_id`` and ``status`` columns."""
    tagged_sources = (
        records.select(
            lit(name).alias("source_table"), col("lab_id").alias("lab"), "status"
        )
        for name, records in sources.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_sources)
        .groupBy("source_table", "lab", "status")
        .agg(count("*").alias("records"))
        .withColumn("share", share_of_group("records", "source_table", "lab"))
        .filter(~is_accepted())
        .withColumnRenamed("status", "reason")
    )


def rejections_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by lab and reason to identify which senders need to fix their data.

    For each ``source_table`` (``raw_messages``, ``job_messages`` or ``landing_lines``), ``lab`` and
    ``reason``, returns the number of ``records`` and their ``share`` of the lab's records in that source.
    The lab is null if it could not be parsed.
    """
    return count_rejections(
        raw_messages=enrich_raw(read_table(spark, data_dir, "raw_messages")),
        job_messages=validate_jobs(read_table(spark, data_dir, "job_messages")),
        landing_lines=validate_jobs(
            data_file_lines(read_table(spark, data_dir, "landing_lines")), "line_text"
        ),
    )
