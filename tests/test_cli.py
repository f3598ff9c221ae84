"""Tests for the CLI, with each layer launched separately as an external scheduler would."""

from __future__ import annotations

import pytest

from lensmill.catalog import QUERIES
from lensmill.cli import main
from lensmill.streaming.intervals import IndexChangeLog
from lensmill.streaming.layers import Layers
from lensmill.streaming.monitoring import ProductionTotals
from lensmill.streaming.posts import PostedPoints, SeriesTotals
from tests.support import (
    NOON_NS,
    noon_plus,
    make_job_payload,
    make_master_job,
    make_point,
    make_raw_payload,
    make_record,
    collect_sorted,
    write_table,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> None:
    main(command.split())


def test_separate_commands_process_raw_messages_end_to_end(spark, tmp_path, capsys):
    batch_args = f"--landing {tmp_path}/landing --master {tmp_path}/master --view {tmp_path}/view"

    def ingest_and_serve(offset: int, run_batch: bool) -> list[tuple]:
        write_table(tmp_path, "raw_messages", [make_record(offset, make_raw_payload())])
        raw_path = f"{tmp_path}/raw_messages.parquet"
        run(
            f"enrich --source {raw_path} --jobs {tmp_path}/jobs --output {tmp_path}/etl --drain"
        )
        run(
            f"speed --source {tmp_path}/jobs --landing {tmp_path}/landing --output {tmp_path}/speed --drain"
        )
        if run_batch:
            run(f"batch {batch_args}")
        view_args = f"--view {tmp_path}/view --realtime {tmp_path}/speed"
        run(
            f"serve {view_args} --total {tmp_path}/total --by-index {tmp_path}/by_index"
        )
        return collect_sorted(Layers(spark, str(tmp_path)).serving.total.read())

    assert ingest_and_serve(1, run_batch=True) == [(2.5, "1.53", "Alba", 1, 0, 1)]
    assert ingest_and_serve(2, run_batch=False) == [(2.5, "1.53", "Alba", 1, 1, 2)]
    assert collect_sorted(Layers(spark, str(tmp_path)).index_serving.total.read()) == [
        ("1.53", "Alba", 1, 1, 2)
    ]

    run(f"cleanup {batch_args} --realtime {tmp_path}/speed")
    removable_paths = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert removable_paths.keys() == {"landing", "realtime", "realtime_index"}
    assert all(
        "=0/" in path and (tmp_path / path).exists()
        for path in removable_paths.values()
    )


def test_change_log_and_post_streams_publish_their_tables(spark, tmp_path):
    write_table(tmp_path, "job_messages", [make_record(1, make_job_payload())])
    write_table(
        tmp_path,
        "point_posts",
        [(1, noon_plus(0), f'total_production,lab_id="Alba" value=3 {NOON_NS}')],
    )
    posts_args = f"--source {tmp_path}/point_posts.parquet --drain"
    run(
        f"stream change-log --source {tmp_path}/job_messages.parquet --output {tmp_path}/log --drain"
    )
    run(f"stream posted-points {posts_args} --output {tmp_path}/points")
    run(
        f"posts {posts_args} --series {tmp_path}/series --totals {tmp_path}/totals --output {tmp_path}/posts"
    )
    assert IndexChangeLog(spark, f"{tmp_path}/log").log.read().first()["count"] == 1
    assert PostedPoints(spark, f"{tmp_path}/points").series.read().first().amount == 3
    assert SeriesTotals(spark, f"{tmp_path}/totals").days.read().first().production == 3


def test_layers_can_be_disabled(spark, tmp_path, capsys):
    write_table(tmp_path, "job_messages", [make_record(1, make_job_payload())])
    run(f"layers --source {tmp_path}/job_messages.parquet --root {tmp_path} --no-batch")
    assert collect_sorted(Layers(spark, str(tmp_path)).serving.total.read()) == [
        (3.5, "1.6", "Alba", 0, 1, 1)
    ]
    run(f"top --total {tmp_path}/total")
    assert "|1|3.5|1.6|Alba|1|" in capsys.readouterr().out.replace(" ", "")


def test_json_lines_archive_backfills_new_installation(spark, tmp_path):
    archive_dir = tmp_path / "archive" / "20240301_120000"
    archive_dir.mkdir(parents=True)
    (archive_dir / "part-00000").write_text(
        f"{make_job_payload()}\n{make_job_payload()}\n"
    )
    write_table(tmp_path, "job_messages", [make_record(1, make_job_payload())])
    run(
        f"batch --landing {tmp_path}/archive --master {tmp_path}/old --view {tmp_path}/old_view"
    )
    run(
        f"layers --source {tmp_path}/job_messages.parquet --root {tmp_path} --history {tmp_path}/old/runs"
    )
    assert collect_sorted(Layers(spark, str(tmp_path)).serving.total.read()) == [
        (3.5, "1.6", "Alba", 3, 0, 3)
    ]
    assert (archive_dir / "part-00000").exists()


def test_compact_prints_daily_summary(tmp_path, capsys):
    write_table(
        tmp_path,
        "master_jobs",
        [make_master_job(run=f"20240409_0{hour}0000") for hour in range(3)],
    )
    run(f"compact --master {tmp_path}/master --history {tmp_path}/master_jobs.parquet")
    assert "|20240409|3|3|1|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "command",
    [
        "stream production-totals --source {0}/production_points.parquet --output {0}/totals --drain",
        "query stream_production_10m --tables {0} --output {0}/totals",
    ],
)
def test_stream_resumes_from_checkpoint(spark, tmp_path, command):
    for amount in (2, 3):
        write_table(tmp_path, "production_points", [make_point(amount=amount)])
        run(command.format(tmp_path))
    assert ProductionTotals(spark, f"{tmp_path}/totals").read().first().production == 5


def test_dashboard_shows_recent_totals(tmp_path, capsys):
    stale_point = make_point("Cis", NOON_NS - 7201 * 10**9)
    write_table(
        tmp_path,
        "production_points",
        [
            make_point(amount=3),
            make_point("Bo"),
            stale_point,
            make_point(ts_ns=-(2**63)),
        ],
    )
    run(
        f"query stream_production_10m --tables {tmp_path} --output {tmp_path}/totals --rows 0"
    )
    run(f"dashboard --monitoring {tmp_path}/totals --now 2024-04-09T12:09:59+00:00")
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|Alba|false|3|0.75|1|" in output
        and "|Alba|3|" in output
        and "|Alba|NULL|" in output
    )
    assert "Cis" not in output


def test_console_stream_prints_first_records(tmp_path, capsys):
    reversed_records = [
        make_record(offset, f"text {offset:02d}") for offset in range(12, 0, -1)
    ]
    write_table(tmp_path, "job_messages", reversed_records)
    run(
        f"stream console --source {tmp_path}/job_messages.parquet --output {tmp_path}/tail --drain"
    )
    output = capsys.readouterr().out
    assert "text 01" in output and "text 10" in output and "text 11" not in output


def test_query_result_can_be_saved(spark, generated_dir, tmp_path):
    run(f"query top_power_groups --tables {generated_dir} --save {tmp_path}/top")
    assert spark.read.parquet(f"{tmp_path}/top").count() == 5


def test_list_prints_all_queries(capsys):
    run("list")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(QUERIES)


def test_describe_prints_input_tables_and_columns(capsys):
    run("describe serving_total_refresh")
    assert {"master_jobs", "job_messages", "count_x,"} <= set(
        capsys.readouterr().out.split()
    )


def test_query_without_sink_rejects_output_option(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"query top_power_groups --tables {tmp_path} --output {tmp_path}/top")
    assert "stores nothing" in capsys.readouterr().err
