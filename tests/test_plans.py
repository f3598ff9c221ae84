"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest

from lensmill.catalog import QUERIES
from lensmill.operators.counts import count_by_index
from lensmill.operators.lookups import with_join_hint
from lensmill.operators.messages import (
    accepted,
    decode_jobs,
    enrich_raw,
    keyed_messages,
)
from lensmill.operators.ranking import leaderboard_order, top_n_per_group
from lensmill.sources.tables import read_table
from tests.support import physical_plan, collect_sorted


def scan_details(plan: str, field: str) -> str:
    return " ".join(re.findall(rf"^{field}: .*", plan, re.MULTILINE))


def test_top_power_groups_prunes_columns_and_aggregates_before_single_shuffle(
    spark, generated_dir
):
    plan = physical_plan(QUERIES["top_power_groups"](spark, generated_dir))
    expected_schema = "struct<lab_id:string,prescription:struct<sph:double,cyl:double>,n_index:string>"
    assert scan_details(plan, "ReadSchema") == f"ReadSchema: {expected_schema}"
    assert (
        "partial_count" in plan
        and plan.count("hashpartitioning") == 1
        and "TakeOrderedAndProject" in plan
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        ("dashboard_production_graph", "ts_ns"),
        ("dashboard_lab_share", "ts_ns"),
        ("lab_share_ranges", "ts_ns"),
        ("jobs_points_reconcile", "ts_ms"),
        ("production_forecast", "ts_ms"),
    ],
)
def test_time_range_filters_are_pushed_down(spark, generated_dir, query, column):
    pushed_filters = scan_details(
        physical_plan(QUERIES[query](spark, generated_dir)), "PushedFilters"
    )
    assert (
        f"GreaterThanOrEqual({column}," in pushed_filters
        and f"LessThanOrEqual({column}," in pushed_filters
    )


@pytest.mark.parametrize("decode", [decode_jobs, keyed_messages, enrich_raw])
def test_message_is_parsed_once(spark, generated_dir, decode):
    decoded = accepted(decode(read_table(spark, generated_dir, "job_messages")))
    plan = physical_plan(decoded.filter("n_index <> ''"))
    # Only malformed or ambiguous payloads are parsed again; the OR short-circuits for the rest.
    fallback_parses = re.findall(r" OR [\w.(]*from_json\(", plan)
    assert plan.count("from_json(") - len(fallback_parses) == 1
    assert len(fallback_parses) == 3


def test_top_n_applies_partial_limit_before_shuffle(spark, generated_dir):
    counts = count_by_index(read_table(spark, generated_dir, "master_jobs"))
    top_n = top_n_per_group(counts, ["n_index"], leaderboard_order("count"), 11)
    assert "row_number(), 11, Partial" in physical_plan(top_n)


def test_lookup_is_broadcast_only_within_size_threshold(spark, generated_dir):
    jobs, labs = (
        read_table(spark, generated_dir, name) for name in ("master_jobs", "labs")
    )
    broadcast_df, shuffle_df = (
        jobs.join(with_join_hint(labs, threshold), "lab_id", "left")
        .groupBy("country")
        .count()
        for threshold in (10**6, 10**3)
    )
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffle_df)
    assert collect_sorted(broadcast_df) == collect_sorted(shuffle_df)
