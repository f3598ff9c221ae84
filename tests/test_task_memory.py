"""Tests that rows per task stay bounded in full-history jobs as the history grows."""

from __future__ import annotations

import math
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, spark_partition_id, when

from lensmill.operators import grouping
from lensmill.plans import master_upkeep
from lensmill.sources.tables import read_table
from tests.awkward_tables import edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_master_job,
    physical_plan,
    write_table,
)

TASK_ROWS = 500


@pytest.fixture
def small_tasks():
    with mock.patch.object(grouping, "ROWS_PER_TASK", TASK_ROWS):
        yield


def max_partition_weight(df: DataFrame, weight_col: str) -> int:
    return max(
        total for _, total in df.groupBy(spark_partition_id()).sum(weight_col).collect()
    )


@pytest.mark.parametrize("jobs", [2_000, 8_000])
def test_deduplication_bounds_partition_size_and_sorts_only_after_shuffle(
    spark, tmp_path, small_tasks, jobs
):
    write_table(
        tmp_path, "master_jobs", [make_master_job(ts_ms=ts_ms) for ts_ms in range(jobs)]
    )
    deduplicated_df = master_upkeep.deduplicate_jobs(
        read_table(spark, str(tmp_path), "master_jobs")
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", physical_plan(deduplicated_df), re.MULTILINE
    )
    assert plan_nodes.count("Exchange") == 1 and plan_nodes.index(
        "Exchange"
    ) < plan_nodes.index("Sort")
    assert max_partition_weight(deduplicated_df, "copies") < 1.3 * TASK_ROWS


def test_hot_key_is_aggregated_map_side(spark, small_tasks):
    skewed_df = spark.range(6_000).select(
        when(col("id") % 2 == 1, col("id")).alias("key")
    )
    counts_df = grouping.aggregate_high_cardinality(
        skewed_df, ["key"], count("*").alias("count")
    )
    assert physical_plan(counts_df).count("ENSURE_REQUIREMENTS") == 1
    assert dict(counts_df.collect()) == {None: 3_000} | dict.fromkeys(
        range(1, 6_000, 2), 1
    )
    assert counts_df.count() == 3_001


@pytest.mark.parametrize("broadcast", [True, False])
def test_dedup_report_matches_sql_when_history_spans_many_tasks(
    spark, tmp_path, small_tasks, broadcast
):
    jobs = [
        make_master_job(ts_ms=i % 700, run=f"run{i % 1_400 // 600}")
        for i in range(2_000)
    ]
    for sph in (0.0, -0.0, math.nan, -math.nan, None):
        jobs += [make_master_job(sph=sph, run=f"run{i % 3}") for i in range(300)]
        jobs += [make_master_job(sph=sph, ts_ms=1, run=f"run{i % 2}") for i in range(3)]
    for table_name, rows in [*edge_case_tables().items(), ("master_jobs", jobs)]:
        write_table(tmp_path, table_name, rows, files=3)
    with mock.patch.object(master_upkeep, "fits_broadcast", return_value=broadcast):
        report_df = master_upkeep.master_replay_dedup(spark, str(tmp_path))
    assert_matches_sql(report_df, "master_replay_dedup", str(tmp_path))
