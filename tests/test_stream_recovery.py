"""Test that streams match the single-run result despite out-of-order micro-batches and repeated crashes."""

from __future__ import annotations

import json
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json

from lensmill.catalog import QUERIES
from lensmill.operators.messages import WIRE_JOB_SCHEMA, keyed_messages
from lensmill.schemas import TABLE_SCHEMAS
from lensmill.sinks.folders import Location
from lensmill.sources.landing import LandingZone
from lensmill.sources.tables import read_table, stream_parquet, table_path
from lensmill.sources.topics import FolderTopic
from lensmill.streaming.alternating import AlternatingViews
from lensmill.streaming.delivery import DeliveryAudit, union_topics
from lensmill.streaming.enrichment import Enrichment
from lensmill.streaming.inspection import RecordDump, StreamPreview
from lensmill.streaming.interval_landing import IntervalLanding, summarise_folders
from lensmill.streaming.intervals import (
    IndexChangeLog,
    IntervalPowerCounts,
    LiveLeaderboards,
)
from lensmill.streaming.layers import Layers
from lensmill.streaming.live_dashboard import LiveDashboard
from lensmill.streaming.monitoring import (
    ClosingBuckets,
    ProductionTotals,
    RawMonitoring,
)
from lensmill.streaming.posts import PointSeries, PostedPoints, SeriesTotals
from lensmill.streaming.products import ProductCounts
from lensmill.streaming.resends import ResendFilter
from lensmill.streaming.sessions import LabSessions
from tests.support import (
    CRASH_MESSAGE,
    assert_matches_sql,
    collect_sorted,
    run_with_injected_crashes,
)


@pytest.fixture
def file_by_file(spark, awkward_dir):
    """Return a function that streams a table as three micro-batches."""
    return lambda name: stream_parquet(
        spark, table_path(awkward_dir, name), TABLE_SCHEMAS[name], files_per_batch=1
    )


@pytest.fixture
def after_crashes(spark, tmp_path):
    """Return a function that drains a source with a crash injected at every failure point.

    The function recreates the job after each crash and returns a job opened on the final state.
    """

    def run(job_class, source):
        assert (
            run_with_injected_crashes(
                lambda: job_class(spark, str(tmp_path)).drain(source)
            )
            >= 2
        )
        return job_class(spark, str(tmp_path))

    return run


@pytest.mark.parametrize(
    ("query", "table", "job_class", "result"),
    [
        (
            "interval_power_counts",
            "job_messages",
            IntervalPowerCounts,
            IntervalPowerCounts.ranked,
        ),
        (
            "running_index_counts",
            "job_messages",
            IndexChangeLog,
            lambda job: job.log.read(),
        ),
        (
            "live_dashboard_stream",
            "raw_messages",
            LiveDashboard,
            lambda job: job.history.read(),
        ),
        (
            "leaderboard_score_upsert",
            "job_messages",
            LiveLeaderboards,
            LiveLeaderboards.boards,
        ),
        (
            "speed_views_alternating",
            "job_messages",
            AlternatingViews,
            AlternatingViews.read,
        ),
        ("stream_preview", "job_messages", StreamPreview, StreamPreview.read),
        (
            "topic_record_dump",
            "raw_messages",
            RecordDump,
            lambda job: job.records.read(),
        ),
        (
            "stream_production_10m",
            "production_points",
            ProductionTotals,
            ProductionTotals.read,
        ),
        ("stream_lab_sessions", "production_points", LabSessions, LabSessions.read),
        ("stream_product_counts", "design_jobs", ProductCounts, ProductCounts.read),
    ],
)
def test_result_matches_sql_after_crashes(
    awkward_dir, file_by_file, after_crashes, query, table, job_class, result
):
    assert_matches_sql(
        result(after_crashes(job_class, file_by_file(table))), query, awkward_dir
    )


@pytest.mark.parametrize(
    ("query", "table", "job_class", "result"),
    [
        (
            "stream_production_10m",
            "production_points",
            ProductionTotals,
            ProductionTotals.read,
        ),
        ("stream_resend_dedup", "job_messages", ResendFilter, ResendFilter.counts),
        ("stream_lab_sessions", "production_points", LabSessions, LabSessions.read),
        (
            "speed_views_alternating",
            "job_messages",
            AlternatingViews,
            AlternatingViews.read,
        ),
    ],
)
def test_recovers_from_crash_between_write_and_checkpoint_commit(
    spark, awkward_dir, tmp_path, file_by_file, query, table, job_class, result
):
    failing_job = job_class(spark, str(tmp_path))
    write_batch = failing_job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise OSError(CRASH_MESSAGE)

    with mock.patch.object(failing_job, "write_batch", write_and_crash):
        with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
            failing_job.drain(file_by_file(table))
    resumed_job = job_class(spark, str(tmp_path))
    resumed_job.drain(file_by_file(table))
    assert_matches_sql(result(resumed_job), query, awkward_dir)


@pytest.mark.parametrize("query", ["stream_resend_dedup", "landing_handoff_stream"])
def test_tolerates_cache_eviction_between_writes(spark, awkward_dir, query):
    original_rename = Location.rename

    def commit_and_clear_cache(source, target):
        original_rename(source, target)
        spark.catalog.clearCache()

    with mock.patch.object(Location, "rename", commit_and_clear_cache):
        assert_matches_sql(QUERIES[query](spark, awkward_dir), query, awkward_dir)


def test_delivery_audit(awkward_dir, file_by_file, after_crashes):
    source = union_topics(file_by_file("raw_messages"), file_by_file("job_messages"))
    job = after_crashes(DeliveryAudit, source)
    assert_matches_sql(job.read(), "etl_delivery_audit", awkward_dir)


def test_posted_points(spark, awkward_dir, tmp_path, file_by_file, after_crashes):
    series = PointSeries(spark, f"{tmp_path}/series")
    totals = SeriesTotals(spark, f"{tmp_path}/totals")
    series.merge_log(read_table(spark, awkward_dir, "production_points"))
    after_crashes(
        lambda *args: PostedPoints(*args, series, totals), file_by_file("point_posts")
    )
    assert_matches_sql(series.read(), "point_posts_upsert", awkward_dir)
    assert_matches_sql(totals.days.read(), "posts_to_dashboard_run", awkward_dir)


def test_payloads_are_deduplicated_across_restarts(
    spark, awkward_dir, file_by_file, after_crashes
):
    job = after_crashes(ResendFilter, file_by_file("job_messages"))
    assert_matches_sql(job.counts(), "stream_resend_dedup", awkward_dir)
    valid_df = keyed_messages(read_table(spark, awkward_dir, "job_messages"))
    assert collect_sorted(job.jobs.read().select("payload")) == collect_sorted(
        valid_df.select("payload").distinct()
    )


def test_late_points_are_written_to_side_output_exactly_once(
    awkward_dir, file_by_file, after_crashes
):
    job = after_crashes(ClosingBuckets, file_by_file("production_points"))
    assert_matches_sql(job.read(), "stream_closed_buckets", awkward_dir)
    late_totals = job.late_points.read().agg(count("*"), F.sum("amount")).first()
    assert late_totals[0] > 0
    assert (
        late_totals
        == job.read().agg(F.sum("late_points"), F.sum("late_production")).first()
    )


def test_raw_monitoring_accounts_for_every_record(
    spark, awkward_dir, file_by_file, after_crashes
):
    job = after_crashes(RawMonitoring, file_by_file("raw_messages"))
    assert_matches_sql(job.read(), "raw_to_dashboard_run", awkward_dir)
    lines = [line for (line,) in collect_sorted(job.points.read())]
    assert len(lines) == job.read().agg(F.sum("production")).first()[0]
    assert {row.last_line for row in job.read().select("last_line").collect()} <= set(
        lines
    )
    records = read_table(spark, awkward_dir, "raw_messages")
    assert len(lines) + job.quarantine.read().count() == records.count()


def test_landed_lines_match_source_payload_json(
    spark, awkward_dir, file_by_file, tmp_path
):
    def drain():
        zone = LandingZone(spark, f"{tmp_path}/landing")
        IntervalLanding(spark, f"{tmp_path}/stream", zone).drain(
            file_by_file("job_messages")
        )

    def collect_normalised_json(df):
        return sorted(json.dumps(json.loads(text)) for (text,) in collect_sorted(df))

    run_with_injected_crashes(drain)
    landing = LandingZone(spark, f"{tmp_path}/landing")
    assert_matches_sql(summarise_folders(landing), "landing_dump_stream", awkward_dir)
    valid_df = keyed_messages(read_table(spark, awkward_dir, "job_messages"))
    assert collect_normalised_json(
        landing.read().select("line_text")
    ) == collect_normalised_json(valid_df.select("payload"))


def test_enrichment_and_speed_layer_recover_independently(
    spark, awkward_dir, file_by_file, tmp_path
):
    def make_enrichment():
        return Enrichment(
            spark, f"{tmp_path}/enrichment", FolderTopic(spark, f"{tmp_path}/jobs")
        )

    run_with_injected_crashes(
        lambda: make_enrichment().drain(file_by_file("raw_messages"))
    )
    topic = FolderTopic(spark, f"{tmp_path}/jobs", files_per_batch=2)
    run_with_injected_crashes(
        lambda: Layers(spark, str(tmp_path)).run_once(topic.stream(), batch=False)
    )

    total = Layers(spark, str(tmp_path)).serving.total.read()
    assert_matches_sql(
        total.drop("count_x", "count_y"), "raw_to_total_run", awkward_dir
    )
    jobs = [
        job
        for (job,) in topic.read()
        .select(from_json("payload", WIRE_JOB_SCHEMA))
        .collect()
    ]
    expected_lines = [
        (
            f'total_production,lab_id="{job.lab_id}",index="{job["index"]}" value=1 {job.timestamp * 10**6}',
        )
        for job in jobs
    ]
    assert collect_sorted(make_enrichment().points.read()) == sorted(expected_lines)
    records = read_table(spark, awkward_dir, "raw_messages")
    assert len(jobs) + make_enrichment().quarantine.read().count() == records.count()
