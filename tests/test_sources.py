"""Test topics, the landing zone, master data and the shared folder."""

from __future__ import annotations

import shutil
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, monotonically_increasing_id

from lensmill.schemas import TOPIC_RECORD_SCHEMA
from lensmill.session import SHARED_FOLDER_SETTING, get_shared_folder, new_work_path
from lensmill.sources.landing import LandingZone
from lensmill.sources.master import MasterData
from lensmill.sources.topics import (
    FolderTopic,
    deduplicate_by_origin,
    from_kafka_rows,
    open_topic,
    to_kafka_rows,
)
from lensmill.streaming.enrichment import Enrichment
from lensmill.streaming.inspection import RecordDump
from tests.support import (
    noon_plus,
    make_df,
    make_master_job,
    make_raw_payload,
    make_record,
    collect_sorted,
    run_with_injected_crashes,
)

LINE_SCHEMA = "dir_name string, line_text string"
parametrize_landing_methods = pytest.mark.parametrize(
    "land", [LandingZone.land, LandingZone.land_together]
)


def collect_lines(zone: LandingZone) -> list[tuple]:
    return collect_sorted(zone.read().select("dir_name", "file_name", "line_text"))


def test_work_paths_are_unique_and_under_configured_shared_folder(spark):
    first = new_work_path(spark, "job")
    second = new_work_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)


def test_kafka_uri_is_parsed_into_connector_options(spark):
    # Dummy brokers; no connection is made.
    topic = open_topic(
        spark,
        "kafka://one:9092,two:9092/raw?kafka.group.id=etl&startingOffsets=earliest",
    )
    client_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.group.id": "etl",
    }
    read_options = {
        "subscribe": "raw",
        "startingOffsets": "earliest",
        "minPartitions": "2",
    }
    assert topic.read_options() == {
        **client_options,
        **read_options,
        "maxOffsetsPerTrigger": "1000000000",
    }
    assert topic.write_options() == {**client_options, "topic": "raw"}


def test_kafka_rows_round_trip_through_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = from_kafka_rows(
        make_df(
            spark, schema, [(b"Alba", "é".encode(), "jobs", 3, 2**40, noon_plus(0))]
        )
    )
    expected = make_df(
        spark, TOPIC_RECORD_SCHEMA, [make_record(2**40, "é", partition=3, key="Alba")]
    )
    assert (records.dtypes, collect_sorted(records)) == (
        expected.dtypes,
        collect_sorted(expected),
    )
    assert to_kafka_rows(records, "stream").drop("headers").first().asDict() == {
        "key": "Alba",
        "value": "é",
    }


def test_relayed_kafka_topic_reads_from_earliest_offset_and_deduplicates_replays(
    spark, tmp_path
):
    options = open_topic(spark, "kafka://one:9092/jobs", is_relayed=True).read_options()
    assert (options["startingOffsets"], options["includeHeaders"]) == (
        "earliest",
        "true",
    )

    records = make_df(
        spark, TOPIC_RECORD_SCHEMA, [make_record(1, "job"), make_record(2, "job")]
    )
    dump = RecordDump(spark, f"{tmp_path}/dump")
    for partition, (stream_id, expected_count) in enumerate(
        [("first", 2), ("first", 2), ("second", 4)]
    ):
        metadata = {
            "topic": lit("jobs"),
            "partition": lit(partition),
            "offset": monotonically_increasing_id(),
        }
        kafka_df = to_kafka_rows(records, stream_id).withColumns(
            {**metadata, "timestamp": lit(noon_plus(partition))}
        )
        kafka_df.write.parquet(f"{tmp_path}/broker", mode="append")
        stream = spark.readStream.schema(kafka_df.schema).parquet(f"{tmp_path}/broker")
        dump.drain(from_kafka_rows(deduplicate_by_origin(stream)))
        assert dump.records.read().count() == expected_count


def test_topic_accepts_second_stream_and_rejects_stream_with_lost_checkpoint(
    spark, tmp_path
):
    raw = FolderTopic(spark, f"{tmp_path}/raw")
    jobs = FolderTopic(spark, f"{tmp_path}/jobs")
    raw.publish(
        make_df(spark, TOPIC_RECORD_SCHEMA, [make_record(1, make_raw_payload())]),
        "sender",
        0,
    )
    for name in ("first", "second"):
        Enrichment(spark, f"{tmp_path}/{name}", jobs).drain(raw.stream())
    assert jobs.read().count() == 2
    shutil.rmtree(tmp_path / "first" / "checkpoint")
    with pytest.raises(StreamingQueryException, match="new checkpoint"):
        Enrichment(spark, f"{tmp_path}/first", jobs).drain(raw.stream())


def test_folder_topic_readers_ignore_uncommitted_writes(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.publish(
        make_df(spark, TOPIC_RECORD_SCHEMA, [make_record(1, "published")]), "sender", 0
    )
    make_df(spark, TOPIC_RECORD_SCHEMA, [make_record(2, "unfinished")]).write.parquet(
        f"{tmp_path}/topic/_drafts/left"
    )
    dump = RecordDump(spark, f"{tmp_path}/dump")
    dump.drain(topic.stream())
    assert collect_sorted(dump.records.read()) == [
        (0, 1, "jobs:0:1: key=None value=published", 9)
    ]


def test_landing_zone_reads_all_data_files_and_ignores_others(spark, tmp_path):
    root = tmp_path / "zone with spaces+é"
    ignored_files = ("a/attempt.tmp", "a/Part-2", "_hidden/part-0")
    for name in ("a/part-0", "a/part-1", "b c/p+1", "b c/pieces/1", *ignored_files):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("line\n")
    expected_files = [
        ("a", "part-0"),
        ("a", "part-1"),
        ("b c", "p+1"),
        ("b c", "pieces"),
    ]
    assert collect_lines(LandingZone(spark, str(root))) == [
        (*file, "line") for file in expected_files
    ]


@parametrize_landing_methods
def test_replayed_micro_batch_is_skipped_even_after_cleanup(spark, tmp_path, land):
    zone = LandingZone(spark, str(tmp_path))
    land(zone, make_df(spark, LINE_SCHEMA, [("first", "job")]), "stream", 0)
    with zone.clearing():
        assert [(folder, line) for folder, _, line in collect_lines(zone)] == [
            ("first", "job")
        ]
    assert list(tmp_path.glob("[!_.]*")) == []
    land(
        LandingZone(spark, str(tmp_path)),
        make_df(spark, LINE_SCHEMA, [("again", "job")]),
        "stream",
        0,
    )
    assert zone.data_files() == []


@parametrize_landing_methods
@pytest.mark.parametrize("last_batch", [0, 7])
def test_landing_zone_rejects_stream_with_lost_checkpoint(
    spark, tmp_path, land, last_batch
):
    lines = make_df(spark, LINE_SCHEMA, [("first", "job")])
    land(LandingZone(spark, str(tmp_path)), lines, "old", last_batch)
    with pytest.raises(RuntimeError, match="new checkpoint"):
        land(LandingZone(spark, str(tmp_path)), lines, "new", 0)


def test_large_file_is_restored_in_chunks_and_read_as_one_file(spark, tmp_path):
    lines = [
        ("a", "part-0", line_no, f"\ufeffline {line_no}") for line_no in range(1, 41)
    ] + [("a", "part-1", 1, "")]
    zone = LandingZone(spark, str(tmp_path))
    with mock.patch("lensmill.sources.landing.LINES_PER_PIECE", 4):
        zone.restore(make_df(spark, "landing_lines", lines))
    assert len(zone.data_files()) == 11
    assert collect_lines(zone) == sorted(
        (folder, name, text) for folder, name, _, text in lines
    )


def test_cleanup_preserves_uningested_and_externally_written_files(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    lines = make_df(spark, LINE_SCHEMA, [("a", "job")])
    zone.land(lines, "stream", 0)
    (tmp_path / "a" / "part-foreign").write_text("job\n")
    with pytest.raises(OSError), zone.clearing():
        raise OSError("made-up failure of the intake")
    assert len(zone.data_files()) == 2
    with zone.clearing():
        zone.land(lines, "stream", 1)
    assert [name for _, name, _ in collect_lines(zone)] == [
        "part-000001",
        "part-foreign",
    ]


def test_restore_resumes_after_crash_and_adds_only_new_files(spark, tmp_path):
    files = [
        (folder, name, 1, "job") for name in ("part-0", "part-1") for folder in "cab"
    ]
    for file_count in (2, 6):
        lines = make_df(spark, "landing_lines", files[:file_count])
        assert (
            run_with_injected_crashes(
                lambda: LandingZone(spark, str(tmp_path)).restore(lines)
            )
            == 1
        )
        assert collect_lines(LandingZone(spark, str(tmp_path))) == collect_sorted(
            lines.drop("line_no")
        )


def test_master_data_append_is_idempotent_per_origin(spark, tmp_path):
    master = MasterData(spark, str(tmp_path))
    assert master.read().isEmpty()
    for origin in ("first", "second", "first"):
        master.append(make_df(spark, "master_jobs", [make_master_job(origin)]), origin)
    assert collect_sorted(master.read().select("lab_id", "run_dir")) == list(
        zip(("first", "second"), master.runs())
    )
