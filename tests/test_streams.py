"""Tests for streaming jobs with late and out-of-order records, using hand-computed expected results."""

from __future__ import annotations

import os
from collections import Counter
from unittest import mock

import pytest

from lensmill.plans.views import power_view_table
from lensmill.schemas import POWER_VIEW_SCHEMA
from lensmill.sources.landing import LandingZone
from lensmill.sources.tables import stream_table
from lensmill.streaming.alternating import AlternatingViews
from lensmill.streaming.interval_landing import IntervalLanding, summarise_folders
from lensmill.streaming.intervals import IndexChangeLog, LiveLeaderboards
from lensmill.streaming.live_dashboard import PIE_PART, LiveDashboard
from lensmill.streaming.lookup import BatchViewLookup
from lensmill.streaming.monitoring import ProductionTotals
from lensmill.streaming.posts import PointSeries, PostedPoints, SeriesTotals
from lensmill.streaming.resends import ResendFilter
from lensmill.streaming.sessions import LabSessions
from tests.support import (
    NOON_MS,
    NOON_NS,
    noon_plus,
    make_df,
    make_job_payload,
    make_point,
    make_raw_payload,
    make_record,
    collect_sorted,
    write_table,
)

MINUTE_MS = 60_000
MINUTE_NS = MINUTE_MS * 10**6


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to a table and runs a streaming job until they are processed."""

    def append_and_process(job, table_name, rows):
        write_table(tmp_path, table_name, rows)
        job.drain(stream_table(spark, str(tmp_path), table_name))

    return append_and_process


def test_late_point_merges_two_sessions(spark, tmp_path, feed):
    job = LabSessions(spark, f"{tmp_path}/job")
    feed(
        job,
        "production_points",
        [make_point(), make_point(ts_ns=NOON_NS + 60 * MINUTE_NS)],
    )
    one_pm_ms = NOON_MS + 60 * MINUTE_MS
    separate_sessions = [
        ("Alba", NOON_MS, NOON_MS, 1, None),
        ("Alba", one_pm_ms, one_pm_ms, 1, 60 * MINUTE_MS),
    ]
    assert collect_sorted(job.read()) == separate_sessions
    feed(job, "production_points", [make_point(ts_ns=NOON_NS + 30 * MINUTE_NS)])
    assert collect_sorted(job.read()) == [("Alba", NOON_MS, one_pm_ms, 3, None)]


@pytest.mark.parametrize(("lateness", "production"), [(None, 2), ("1 day", 1)])
def test_future_timestamp_causes_dropped_points_only_with_watermark(
    spark, tmp_path, feed, lateness, production
):
    job = ProductionTotals(spark, f"{tmp_path}/job", lateness=lateness)
    feed(
        job, "production_points", [make_point(), make_point("Wrong clock", 2 * NOON_NS)]
    )
    feed(job, "production_points", [make_point()])
    assert (NOON_MS * 1000, "Alba", production) in collect_sorted(job.read())


def test_reads_new_file_with_old_modification_time(spark, tmp_path, feed):
    job = LabSessions(spark, f"{tmp_path}/job")
    feed(job, "production_points", [make_point(amount=2)])
    write_table(tmp_path, "production_points", [make_point(amount=3)])
    os.utime(max(tmp_path.glob("production_points.parquet/*")), (10**9, 10**9))
    feed(job, "production_points", [])
    assert job.read().first().production == 5


def test_reads_partition_column_from_directory_names(spark, tmp_path):
    job = LabSessions(spark, f"{tmp_path}/job")
    for lab in ("Alba", "007"):
        writer = make_df(
            spark, "production_points", [make_point(lab)]
        ).write.partitionBy("lab_id")
        writer.parquet(f"{tmp_path}/production_points.parquet", mode="append")
        job.drain(stream_table(spark, str(tmp_path), "production_points"))
    assert collect_sorted(job.read().select("lab", "production")) == [
        ("007", 1),
        ("Alba", 1),
    ]


def test_landing_splits_only_large_intervals_across_tasks(cluster_spark, tmp_path):
    burst_records = [make_record(offset, make_job_payload()) for offset in range(200)]
    write_table(
        tmp_path,
        "job_messages",
        burst_records
        + [make_record(200 + i, make_job_payload(), 120) for i in range(10)],
    )
    landing = LandingZone(cluster_spark, f"{tmp_path}/landing")
    with mock.patch("lensmill.streaming.interval_landing.LINES_PER_PIECE", 10):
        job = IntervalLanding(cluster_spark, f"{tmp_path}/job", landing)
        job.drain(stream_table(cluster_spark, str(tmp_path), "job_messages"))
    large_interval = "20240409_120200"
    small_interval = "20240409_120400"
    assert collect_sorted(summarise_folders(landing)) == [
        (large_interval, 200, 1),
        (small_interval, 10, 1),
    ]
    file_counts = Counter(path.split("/")[-3] for path in landing.read().inputFiles())
    assert file_counts[large_interval] >= 6 and file_counts[small_interval] == 1


def test_leaderboard_keeps_score_from_latest_interval(spark, tmp_path, feed):
    job = LiveLeaderboards(spark, f"{tmp_path}/job")
    offsets = iter(range(100))
    for seconds, job_count, expected_score in [
        (0, 3, 3),
        (120, 1, 1),
        (239, 1, 2),
        (119, 5, 2),
    ]:
        feed(
            job,
            "job_messages",
            [
                make_record(next(offsets), make_job_payload(), seconds)
                for _ in range(job_count)
            ],
        )
        assert job.boards().first().score == expected_score


def test_active_view_always_covers_last_two_cycles(spark, tmp_path, feed):
    job = AlternatingViews(spark, f"{tmp_path}/job")
    expected_by_hour = [
        [(1, 1, True), (2, 1, False)],
        [(1, 2, True), (2, 1, False)],
        [(1, 1, False), (2, 2, True)],
        [(1, 2, True), (2, 1, False)],
    ]
    for hour, expected in enumerate(expected_by_hour):
        feed(job, "job_messages", [make_record(hour, make_job_payload(), hour * 3600)])
        assert (
            collect_sorted(job.read().select("view_no", "count", "is_active"))
            == expected
        )
    feed(job, "job_messages", [make_record(9, None, 4 * 3600)])
    assert collect_sorted(job.read().select("view_no", "count", "is_active")) == [
        (2, 1, True)
    ]


def test_lookup_uses_newly_published_batch_view(spark, tmp_path, feed):
    view = power_view_table(spark, f"{tmp_path}/view")
    job = BatchViewLookup(spark, f"{tmp_path}/job", view)
    feed(job, "job_messages", [make_record(1, make_job_payload())])
    view.publish(make_df(spark, POWER_VIEW_SCHEMA, [(3.5, "1.6", "Alba", 40)]))
    feed(job, "job_messages", [make_record(2, make_job_payload())])
    results_df = job.results.read().select("msg_offset", "batch_count", "is_new")
    assert collect_sorted(results_df) == [(1, 0, True), (2, 40, False)]


def test_handles_duplicate_and_out_of_order_posts(spark, tmp_path, feed):
    job = PostedPoints(spark, f"{tmp_path}/job")
    job.series.merge_log(
        make_df(spark, "production_points", [make_point(amount=9), make_point("Bo")])
    )
    for post_id, amount in [(2, 5), (2, 5), (1, 7)]:
        body = f'total_production,lab_id="Alba",index="1.6" value={amount} {NOON_NS}\nnot a point'
        feed(job, "point_posts", [(post_id, noon_plus(-60), body)])
        assert collect_sorted(job.series.read().select("lab_id", "amount")) == [
            ("Alba", 5),
            ("Bo", 1),
        ]
    assert collect_sorted(job.bad_lines().select("post_id", "line")) == [
        (1, "not a point"),
        (2, "not a point"),
    ]


def test_deduplicator_state_stores_digests_instead_of_payloads(spark, tmp_path, feed):
    job = ResendFilter(spark, f"{tmp_path}/job")
    large_payload = make_job_payload(note="long " * 8000)
    for offsets in ([1, 2], [3]):
        feed(
            job,
            "job_messages",
            [make_record(offset, large_payload) for offset in offsets],
        )
    assert collect_sorted(job.counts()) == [("1.6", "Alba", 1, 2)]
    (state,) = (
        spark.read.format("statestore").load(f"{tmp_path}/job/checkpoint").collect()
    )
    assert ([len(key_field) for key_field in state.key], state.value) == ([32], (3,))


def test_post_lowers_total_and_rewrites_only_affected_day_partition(
    spark, tmp_path, feed
):
    series = PointSeries(spark, f"{tmp_path}/series")
    totals = SeriesTotals(spark, f"{tmp_path}/totals")
    log_df = make_df(
        spark,
        "production_points",
        [make_point(amount=9), make_point(ts_ns=NOON_NS - 1440 * MINUTE_NS)],
    )
    series.merge_log(log_df)
    totals.refresh(series)
    files_before = {*series.read().inputFiles(), *totals.days.read().inputFiles()}
    body = f'total_production,lab_id="Alba",index="1.6" value=2 {NOON_NS}'
    feed(
        PostedPoints(spark, f"{tmp_path}/job", series, totals),
        "point_posts",
        [(1, noon_plus(0), body)],
    )
    series.merge_log(log_df)
    assert [row[2:] for row in collect_sorted(totals.days.read())] == [
        (1, 1, 0),
        (1, 2, -7),
    ]
    files_after = {*series.read().inputFiles(), *totals.days.read().inputFiles()}
    assert len(files_before) == 4 and len(files_before & files_after) == 2


def test_late_record_rewrites_change_log_from_affected_hour_onward(
    spark, tmp_path, feed
):
    job = IndexChangeLog(spark, f"{tmp_path}/job")
    feed(
        job,
        "job_messages",
        [make_record(hour, make_job_payload(), hour * 3600) for hour in range(3)],
    )
    first_hour_file, *later_hour_files = sorted(job.log.read().inputFiles())
    feed(job, "job_messages", [make_record(9, make_job_payload(), 3600)])
    assert [row[3:] for row in collect_sorted(job.log.read())] == [
        (1, 1, True),
        (2, 3, False),
        (1, 4, False),
    ]
    assert set(job.log.read().inputFiles()) & {first_hour_file, *later_hour_files} == {
        first_hour_file
    }


def test_dashboard_refresh_shows_prior_arrivals_within_two_hour_event_time_window(
    spark, tmp_path, feed
):
    job = LiveDashboard(spark, f"{tmp_path}/job")
    expiring_payload = make_raw_payload("Bo", NOON_MS - 119 * MINUTE_MS)
    future_payload = make_raw_payload("Cis", NOON_MS + 2 * MINUTE_MS)
    payloads = [*[make_raw_payload()] * 20, expiring_payload, future_payload]
    feed(
        job,
        "raw_messages",
        [
            make_record(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )
    assert collect_sorted(job.figures.read(PIE_PART)) == [
        ("Alba", False, 20, 20 / 21, 1),
        ("Others", True, 1, 1 / 21, 2),
    ]
    assert [
        row[2] for row in collect_sorted(job.figures.read().filter("lab = 'Bo'"))
    ] == [1] + [None] * 12

    feed(job, "raw_messages", [make_record(99, "only moves the clock", 60)])
    history_rows = [
        ((ts_us // 1000 - NOON_MS) // MINUTE_MS, lab, job_count)
        for ts_us, lab, job_count, *_ in collect_sorted(job.history.read())
    ]
    assert history_rows == [
        (1, "Alba", 20),
        (1, "Bo", 1),
        (2, "Alba", 20),
        (2, "Cis", 1),
    ]
    assert job.quarantine.read().count() == 1
