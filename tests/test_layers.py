"""Tests that jobs move from the real-time view to the batch view without loss or double counting."""

from __future__ import annotations

import logging
import shutil
import time
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from lensmill.plans.cleanup import Cleanup
from lensmill.plans.serving import ServingLayer
from lensmill.plans.views import power_view_table
from lensmill.schemas import POWER_VIEW_SCHEMA, TOPIC_RECORD_SCHEMA
from lensmill.sinks.realtime import Coverage, RealTimeView
from lensmill.sources.topics import FolderTopic
from lensmill.streaming.layers import Layers
from lensmill.streaming.live_dashboard import PIE_PART
from lensmill.streaming.progress import ProgressLog
from lensmill.streaming.service import Cadence, ProductionService
from tests.support import (
    CRASH_MESSAGE,
    make_df,
    make_job_payload,
    make_raw_payload,
    make_record,
    collect_sorted,
    run_with_injected_crashes,
)

KEY = (3.5, "1.6", "Alba")
FAST_CADENCE = Cadence(
    enrichment=0.1, speed=0.1, monitoring=0.1, batch=0.1, serving=0.1, compaction=0.1
)


class TopicProducer:
    """Publishes payloads to a topic."""

    def __init__(self, spark, path):
        self.spark = spark
        self.topic = FolderTopic(spark, str(path)).create()
        self.sent = 0

    def send(self, payloads, seconds=0):
        records = [
            make_record(self.sent + i, payload, seconds)
            for i, payload in enumerate(payloads)
        ]
        self.topic.publish(
            make_df(self.spark, TOPIC_RECORD_SCHEMA, records).coalesce(1),
            "sender",
            self.sent,
        )
        self.sent += len(records)
        return self.topic.stream()


@pytest.fixture
def sender(spark, tmp_path):
    return TopicProducer(spark, tmp_path / "topic")


@pytest.fixture
def layers(spark, tmp_path):
    return Layers(spark, str(tmp_path))


def served_counts(pipeline: Layers) -> list[tuple]:
    """Return the batch and real-time counts from the serving total."""
    return collect_sorted(pipeline.serving.total.read().select("count_x", "count_y"))


def wait_until(condition, seconds: float = 120) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_batch_run_moves_counts_to_batch_view_and_clears_files(layers, sender):
    layers.run_once(sender.send([make_job_payload()] * 3 + ["not a job"]), batch=False)
    assert served_counts(layers) == [(0, 3)]
    assert (layers.landing.read().count(), layers.speed.quarantine.read().count()) == (
        3,
        1,
    )

    layers.run_once(sender.send([make_job_payload()] * 2), speed=False)
    assert served_counts(layers) == [(3, 0)]
    assert layers.landing.data_files() == layers.speed.power_view.parts() == []
    assert layers.speed.index_view.parts() == []

    layers.run_once(sender.topic.stream(), batch=False, serving=False)
    assert served_counts(layers) == [(3, 0)]
    layers.hand_off()
    assert served_counts(layers) == [(3, 2)]
    assert collect_sorted(layers.index_serving.total.read()) == [
        ("1.6", "Alba", 3, 2, 5)
    ]


def test_realtime_views_exclude_batch_covered_counts_after_restart(
    spark, tmp_path, layers, sender
):
    layers.speed.drain(sender.send([make_job_payload()] * 3))
    Layers(spark, str(tmp_path)).run_once(sender.topic.stream())
    Layers(spark, str(tmp_path)).speed.drain(sender.send([make_job_payload()] * 2))
    speed_layer = Layers(spark, str(tmp_path)).speed
    assert len(speed_layer.index_view.parts()) == 2
    assert (
        collect_sorted(speed_layer.power_view.counts()),
        collect_sorted(speed_layer.index_view.counts()),
    ) == ([(*KEY, 2)], [(*KEY[1:], 2)])


def test_batch_cutoff_can_split_micro_batches_and_is_monotonic(layers, sender):
    for _ in range(2):
        for hour in range(3):
            sender.send([make_job_payload()], seconds=hour * 3600)
        layers.speed.drain(sender.topic.stream())
    layers.batch.run("20240409_130000")
    layers.hand_off()
    assert served_counts(layers) == [(2, 4)] and layers.landing.read().count() == 4

    layers.batch.take_in("20240409_140000")
    layers.speed.drain(sender.send([make_job_payload()], seconds=3600))
    layers.batch.run("20240409_130000")
    layers.hand_off()
    assert served_counts(layers) == [(5, 2)] and layers.master.read().count() == 5


def test_deleting_cleanup_candidates_preserves_totals(spark, tmp_path, layers, sender):
    for job_count in (3, 2):
        layers.speed.drain(sender.send([make_job_payload()] * job_count))
        Layers(spark, str(tmp_path)).batch.run()
    layers.speed.drain(sender.send([make_job_payload()]))
    restarted = Layers(spark, str(tmp_path))
    cleanup = Cleanup(spark, restarted.speed, restarted.batch, f"{tmp_path}/cleanup")
    assert collect_sorted(cleanup.run()) == collect_sorted(cleanup.run())
    removable_paths = [
        (kind, tmp_path / path) for kind, path in collect_sorted(cleanup.removable())
    ]
    assert [kind for kind, _ in removable_paths] == [
        "batch_view",
        *sorted(["landing", "realtime", "realtime_index"] * 2),
    ]
    for _, path in removable_paths:
        assert path.is_relative_to(tmp_path)
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    restarted.hand_off()
    cleanup.run()
    assert served_counts(restarted) == [(5, 1)] and cleanup.removable().isEmpty()
    restarted.run_once(sender.topic.stream())
    assert served_counts(restarted) == [(6, 0)]


def test_jobs_arriving_during_batch_run_stay_in_realtime_view(layers, sender):
    layers.speed.drain(sender.send([make_job_payload()] * 3))
    original_publish = layers.batch.view.publish

    def publish_after_more_jobs(*args, **kwargs):
        layers.speed.drain(sender.send([make_job_payload()] * 2))
        return original_publish(*args, **kwargs)

    with mock.patch.object(layers.batch.view, "publish", publish_after_more_jobs):
        layers.batch.run()
    layers.hand_off()
    assert served_counts(layers) == [(3, 2)]


def test_failed_batch_run_leaves_counts_in_realtime_view(layers, sender):
    layers.speed.drain(sender.send([make_job_payload()] * 3))
    with mock.patch.object(
        layers.batch.view, "publish", side_effect=OSError(CRASH_MESSAGE)
    ), pytest.raises(OSError):
        layers.batch.run()
    layers.hand_off()
    assert served_counts(layers) == [(0, 3)]
    for _ in range(2):
        layers.run_once(sender.topic.stream())
        assert served_counts(layers) == [(3, 0)] and len(layers.master.runs()) == 1


def test_total_is_correct_after_crash_at_any_point_in_batch_run(
    spark, tmp_path, layers, sender
):
    layers.speed.drain(sender.send([make_job_payload()] * 3))

    def check_total_and_run_batch():
        restarted = Layers(spark, str(tmp_path))
        if restarted.serving.total.current().number:
            assert sum(*served_counts(restarted)) == 3
        restarted.hand_off()
        restarted.batch.run()

    assert run_with_injected_crashes(check_total_and_run_batch) >= 4
    layers.hand_off()
    assert served_counts(layers) == [(3, 0)] and layers.master.read().count() == 3


def test_crash_after_clearing_landing_zone_loses_no_data(
    spark, tmp_path, layers, sender
):
    layers.speed.drain(sender.send([make_job_payload()] * 3))
    with mock.patch.object(
        layers.master, "read", side_effect=OSError(CRASH_MESSAGE)
    ), pytest.raises(OSError):
        layers.batch.run()
    assert layers.landing.data_files() == []
    assert collect_sorted(Layers(spark, str(tmp_path)).batch.run().read()) == [
        (*KEY, 3)
    ]


def test_external_landing_files_are_ingested_once_and_retained(tmp_path, layers):
    interval_dir = tmp_path / "landing" / "20240409_120000"
    interval_dir.mkdir(parents=True)
    for file_count, file_name in enumerate(["part-00000", "part-00001"], start=1):
        (interval_dir / file_name).write_text(
            f"{make_job_payload()}\n\n{make_job_payload()}\n"
        )
        assert collect_sorted(layers.batch.run().read()) == [(*KEY, 2 * file_count)]
    assert len(layers.landing.data_files()) == 2
    assert collect_sorted(layers.batch.intake.quarantine.read())[0] == (
        interval_dir.name,
        "part-00000",
        "",
        "malformed",
    )


def test_interval_without_valid_jobs_creates_no_landing_directory(
    tmp_path, layers, sender
):
    layers.speed.drain(sender.send([None]))
    assert list((tmp_path / "landing").glob("[!_.]*")) == []


def test_micro_batch_logs_input_accepted_and_rejected_counts(
    spark, layers, sender, caplog
):
    caplog.set_level(logging.INFO, "lensmill")
    listener = ProgressLog()
    spark.streams.addListener(listener)
    try:
        layers.speed.drain(sender.send([make_job_payload()] * 3 + ["not a job"]))
        wait_until(lambda: "micro-batch 0 read 4 rows" in caplog.text)
    finally:
        spark.streams.removeListener(listener)
    assert "accepted 3 and rejected 1" in caplog.text


def test_refresh_without_new_data_is_noop(layers, sender):
    layers.speed.drain(sender.send([make_job_payload()]))
    assert [layers.serving.refresh(), layers.serving.refresh()] == [True, False]


def test_known_keys_only_skips_refresh_when_either_view_is_empty(spark, tmp_path):
    batch_view = power_view_table(spark, f"{tmp_path}/view")
    realtime_view = RealTimeView.by_power(spark, str(tmp_path))
    serving = ServingLayer(
        spark, batch_view, realtime_view, f"{tmp_path}/total", known_keys_only=True
    )
    batch_view.publish(make_df(spark, POWER_VIEW_SCHEMA, [(*KEY, 5)]))
    assert not serving.refresh()
    realtime_view.append(
        make_df(
            spark, f"{POWER_VIEW_SCHEMA}, up_to string", [(*KEY, 2, "20240409_130000")]
        ),
        batch_id=0,
    )
    assert serving.refresh()
    batch_view.publish(make_df(spark, POWER_VIEW_SCHEMA, []))
    assert not serving.refresh()
    assert collect_sorted(serving.total.read()) == [(*KEY, 5, 2, 7)]


def test_service_recovers_from_batch_failure_and_resumes_after_stop(
    spark, tmp_path, sender
):
    service = ProductionService(spark, sender.topic.stream(), f"{tmp_path}/service")
    batch_layer = service.layers.batch
    failing_runs = [mock.Mock(side_effect=OSError(CRASH_MESSAGE))]
    original_run = batch_layer.run
    fail_once_patch = mock.patch.object(
        batch_layer,
        "run",
        lambda: (failing_runs.pop() if failing_runs else original_run)(),
    )
    with fail_once_patch, service.running(FAST_CADENCE):
        for batch_id in range(2):
            sender.send([make_raw_payload()] * 2 + ["not a job"])
            wait_until(
                lambda: Coverage.of(batch_layer.view.current()).speed_batch == batch_id
            )
        wait_until(
            lambda: all(
                "/compacted/" in file
                for file in service.layers.master.read().inputFiles()
            )
        )
    assert served_counts(service.layers) == [(4, 0)] and spark.streams.active == []

    resumed = ProductionService(
        spark, sender.send([make_raw_payload()]), f"{tmp_path}/service"
    )
    resumed.run_until_idle(
        Cadence(enrichment=0.1, speed=0.1, monitoring=0.1, batch=None)
    )
    assert served_counts(resumed.layers) == [(4, 1)]
    assert collect_sorted(resumed.layers.index_serving.total.read()) == [
        ("1.53", "Alba", 4, 1, 5)
    ]
    assert (
        resumed.monitoring.read().first().production
        == resumed.enrichment.points.read().count()
        == 5
    )
    assert [
        production
        for *_, production in collect_sorted(resumed.dashboard.figures.read())
    ] == [None] * 12 + [5]
    assert collect_sorted(resumed.dashboard.figures.read(PIE_PART)) == [
        ("Alba", False, 5, 1.0, 1)
    ]


def test_stream_failure_stops_service(spark, tmp_path, sender):
    service = ProductionService(
        spark, sender.send([make_raw_payload()]), f"{tmp_path}/service"
    )
    with mock.patch.object(
        service.enrichment, "write_batch", side_effect=OSError(CRASH_MESSAGE)
    ):
        with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
            service.run_forever(FAST_CADENCE)
    assert spark.streams.active == []


def test_journal_readers_ignore_files_missing_from_metadata_log(
    spark, tmp_path, sender
):
    service = ProductionService(
        spark, sender.send([make_raw_payload()]), f"{tmp_path}/service"
    )
    service.journal.drain(sender.topic.stream())
    (committed_file,) = (tmp_path / "service" / "journal" / "records").glob("*.parquet")
    shutil.copy(
        committed_file, committed_file.with_name("left-by-a-failed-task.parquet")
    )
    service.enrichment.drain(service.journal.stream())
    assert service.enrichment.points.read().count() == 1
