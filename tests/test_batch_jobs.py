"""Tests for the side outputs and rerun behaviour of batch jobs."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import Decimal
from random import Random
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import avg, col, lit, trim

from lensmill.operators.counts import count_by_power
from lensmill.operators.fingerprints import CopyMismatchError
from lensmill.plans import (
    dashboard,
    distributions,
    exports,
    master_upkeep,
    older_jobs,
    topic_checks,
    views,
)
from lensmill.plans.leaderboards import Leaderboards
from lensmill.plans.view_history import IncrementalPowerView, PowerViewHistory
from lensmill.schemas import INDEX_VIEW_SCHEMA, POWER_VIEW_SCHEMA
from lensmill.sinks.folders import TableLayout
from lensmill.sources.master import MasterData
from lensmill.sources.tables import read_table, table_path
from tests.support import (
    NOON_NS,
    assert_matches_sql,
    make_df,
    make_job_payload,
    make_master_job,
    physical_plan,
    make_point,
    make_record,
    collect_sorted,
    run_with_injected_crashes,
)


@pytest.fixture
def master(spark, awkward_dir):
    return read_table(spark, awkward_dir, "master_jobs")


@pytest.fixture
def stored_master(spark, awkward_dir, tmp_path):
    return MasterData(
        spark, str(tmp_path), history=table_path(awkward_dir, "master_jobs")
    )


def corrupt_writes(corrupt):
    """Patch ``TableLayout.write`` to apply ``corrupt`` to every DataFrame before writing it."""
    original_write = TableLayout.write
    return mock.patch.object(
        TableLayout,
        "write",
        lambda layout, df, folder: original_write(layout, corrupt(df), folder),
    )


def multisets_equal(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_publish_replaces_all_previous_documents(spark, tmp_path):
    views.publish_power_documents(
        make_df(spark, POWER_VIEW_SCHEMA, [(1.0, "1.5", "Bo", 9)]), str(tmp_path)
    )
    views.publish_power_documents(
        make_df(spark, POWER_VIEW_SCHEMA, [(5.75, "1.56", "Alba", 145)]), str(tmp_path)
    )
    assert collect_sorted(views.read_power_documents(spark, str(tmp_path))) == [
        (5.75, "1.56", "Alba", 145)
    ]
    document = json.loads(
        "".join(file.read_text() for file in tmp_path.glob("version=2/*/*.json"))
    )
    assert document.pop("_id")
    assert document == {"meridian": 5.75, "index": "1.56", "lab": "Alba", "count": 145}


def test_leaderboards_break_ties_by_lab_descending_and_are_replaced(spark, tmp_path):
    leaderboards = Leaderboards(spark, str(tmp_path))
    leaderboards.refresh(make_df(spark, INDEX_VIEW_SCHEMA, [("1.74", "Gone", 1)]))
    scores = [
        ("1.5", "Alba", 20),
        ("1.5", "Bo", 10),
        ("1.5", "Cis", 40),
        ("1.5", "Dun", 10),
        ("", "Eik", 3),
    ]
    leaderboards.refresh(make_df(spark, INDEX_VIEW_SCHEMA, scores), size=3)
    expected = [("1.5", 1, "Cis", 40), ("1.5", 2, "Alba", 20), ("1.5", 3, "Dun", 10)]
    assert collect_sorted(leaderboards.read("1.5")) == expected
    assert collect_sorted(leaderboards.read("")) == [("", 1, "Eik", 3)]
    assert leaderboards.read().count() == 4


def test_view_as_of_run_matches_full_recompute(spark, tmp_path, master):
    history = PowerViewHistory(spark, str(tmp_path))
    history.update(master)
    for (run,) in collect_sorted(master.select("run_dir").distinct()):
        assert collect_sorted(history.as_of(run)) == collect_sorted(
            count_by_power(master.filter(col("run_dir") <= run))
        )


def test_view_history_supports_incremental_updates(
    spark, awkward_dir, tmp_path, master
):
    history = PowerViewHistory(spark, str(tmp_path))
    for run_filter in (
        "false",
        "run_dir > '20240409'",
        "run_dir = ''",
        "run_dir < '20240408'",
        "true",
        "true",
    ):
        history.update(master.filter(run_filter))
    assert_matches_sql(history.summary(), "batch_view_versions", awkward_dir)


def test_reapplied_file_counts_once_and_late_file_counts_toward_its_directory(
    spark, tmp_path
):
    key = (10.0, "1.6", "Alba")
    first = ("a", "p0", *key, 4)
    second = ("b", "p0", *key, 2)
    late = ("a", "p1", *key, 1)
    IncrementalPowerView(spark, str(tmp_path)).start_from(
        make_df(spark, POWER_VIEW_SCHEMA, [(1.0, "1.5", "Bo", 4)])
    )
    for files in ([first], [first, second], [second, late], [late]):
        counts = make_df(
            spark, f"dir_name string, file_name string, {POWER_VIEW_SCHEMA}", files
        )
        IncrementalPowerView(spark, str(tmp_path)).apply(counts)
    assert collect_sorted(IncrementalPowerView(spark, str(tmp_path)).read()) == [
        (1.0, "1.5", "Bo", 4, 0, 4, 0, "keep"),
        (10.0, "1.6", "Alba", 0, 7, 7, 2, "insert"),
    ]


def test_share_at_threshold_is_not_grouped_into_others(spark):
    amounts = {"Others": 90, "Alba": 5, "Bo": 4, "Cis": 1}
    points = make_df(
        spark,
        "production_points",
        [make_point(lab, amount=amount) for lab, amount in amounts.items()],
    )
    assert collect_sorted(dashboard.lab_shares(points, NOON_NS)) == [
        ("Alba", False, 5, 0.05, 2),
        ("Others", False, 90, 0.9, 1),
        ("Others", True, 5, 0.05, 3),
    ]
    assert (
        dashboard.lab_shares(points, NOON_NS, small_share=Decimal("0.01"))
        .filter("is_others")
        .isEmpty()
    )


def test_production_graph_distinguishes_missing_data_from_zero(spark):
    rows = [make_point(amount=0), make_point(ts_ns=NOON_NS - 600 * 10**9, amount=3)]
    points = make_df(spark, "production_points", rows)
    graph = dashboard.production_graph(points, NOON_NS, seconds=600, bucket_seconds=300)
    assert [production for *_, production in collect_sorted(graph)] == [3, None, 0]


def test_drift_is_fraction_of_live_jobs_that_changed_index(spark):
    history = [
        ("1.5", "Alba", 50),
        ("1.6", "Alba", 50),
        ("1.5", "Steady", 9),
        ("1.5", "Idle", 1),
    ]
    live = [
        ("1.5", "Alba", 2),
        ("1.6", "Alba", 2),
        ("1.67", "Alba", 4),
        ("1.5", "Steady", 1),
        ("", "New", 1),
    ]
    drift_df = distributions.index_mix_drift(
        make_df(spark, INDEX_VIEW_SCHEMA, history),
        make_df(spark, INDEX_VIEW_SCHEMA, live),
    )
    noise = pytest.approx(0.17417, abs=1e-5)
    assert collect_sorted(drift_df) == [
        ("Alba", 100, 8, 0.5, noise, "1.67"),
        ("Steady", 9, 1, 0.0, 0.0, None),
    ]


def test_noise_matches_mean_drift_for_unchanged_distribution(spark):
    rng = Random(10)

    def sample_view(jobs_per_lab: int):
        labs = [str(lab) for lab in range(400) for _ in range(jobs_per_lab)]
        counts = Counter(
            zip(rng.choices(["1.5", "1.6", "1.74"], [2, 7, 1], k=len(labs)), labs)
        )
        return make_df(
            spark, INDEX_VIEW_SCHEMA, [(*key, count) for key, count in counts.items()]
        )

    drift_df = distributions.index_mix_drift(sample_view(70), sample_view(50))
    drift, noise = drift_df.agg(avg("drift"), avg("noise")).first()
    assert drift == pytest.approx(noise, rel=0.1)


def test_compaction_is_lossless_and_idempotent(stored_master, master):
    stored_master.compact()
    compacted = stored_master.compact()
    assert multisets_equal(compacted.drop("run_day"), master)
    assert len(compacted.inputFiles()) == compacted.select("run_day").distinct().count()


def test_master_data_reads_compacted_copy_and_later_runs(spark, stored_master, master):
    stored_master.append(
        make_df(spark, "master_jobs", [make_master_job("Before")]), "first"
    )
    stored_master.compact()
    stored_master.append(
        make_df(spark, "master_jobs", [make_master_job("After")]), "second"
    )
    jobs = stored_master.read()
    assert collect_sorted(jobs.exceptAll(master).select("lab_id")) == [
        ("After",),
        ("Before",),
    ]
    assert jobs.count() == master.count() + 2
    assert all(
        "/compacted/" in file or "_second/" in file for file in jobs.inputFiles()
    )


def test_compaction_rewrites_only_changed_days_and_includes_late_runs(
    spark, stored_master, master
):
    def append_run(label: str) -> None:
        with mock.patch("lensmill.sources.master.folder_label_now", return_value=label):
            stored_master.append(
                make_df(spark, "master_jobs", [make_master_job()]), label[-6:]
            )

    append_run("20240409_130000")
    files_before = set(stored_master.compact().inputFiles())
    append_run("20240408_110000")
    assert stored_master.read().count() == master.count() + 2
    compacted = stored_master.compact()
    assert [
        file.split("/")[-2] for file in set(compacted.inputFiles()) ^ files_before
    ] == ["slice=20240408"] * 2
    assert compacted.count() == stored_master.read().count() == master.count() + 2


def test_history_is_still_read_after_compacting_without_it(
    spark, stored_master, master
):
    MasterData(spark, stored_master.path).compact()
    assert stored_master.read().count() == master.count()


def test_compacted_copy_with_missing_rows_is_not_published(tmp_path, stored_master):
    with corrupt_writes(lambda df: df.limit(5)), pytest.raises(CopyMismatchError):
        stored_master.compact()
    assert list(tmp_path.rglob("edition=*")) == []


def test_repair_updates_only_derivable_indexes(spark, master):
    repaired = master_upkeep.repair_indexes(master)
    assert multisets_equal(repaired.drop("n_index"), master.drop("n_index"))
    assert multisets_equal(master_upkeep.repair_indexes(repaired), repaired)
    jobs = [
        make_master_job(index="x"),
        make_master_job(None, "y"),
        make_master_job(index="z", sph=math.nan),
    ]
    indexes = master_upkeep.repair_indexes(make_df(spark, "master_jobs", jobs)).select(
        "n_index"
    )
    assert collect_sorted(indexes) == [("1.6",), ("y",), ("z",)]


def test_deduplication_keeps_each_timestamped_job_once_and_adds_no_rows(master):
    deduplicated = master_upkeep.deduplicate_jobs(master).drop("copies", "last_run")
    assert deduplicated.exceptAll(master).isEmpty()
    key_columns = ["lab_id", "ts_ms", "n_index", "prescription.*"]
    keys_before, keys_after = (
        df.dropna(subset="ts_ms").select(key_columns) for df in (master, deduplicated)
    )
    assert multisets_equal(keys_after, keys_before.distinct())
    assert physical_plan(deduplicated).count("hashpartitioning") == 1


@pytest.mark.parametrize("export_class", [exports.JsonExport, exports.PointBackfill])
def test_export_accounts_for_every_row_and_replaces_previous_export(
    spark, tmp_path, master, export_class
):
    export = export_class(spark, str(tmp_path))
    export.write(
        make_df(
            spark,
            "master_jobs",
            [make_master_job(run="earlier"), make_master_job(None)],
        )
    )
    export.write(master)
    assert 0 < export.set_aside().count() == master.count() - export.read().count()


def test_exported_lines_are_standard_json_in_wire_format(spark, tmp_path):
    job = make_master_job(ts_ms=5, addition=math.nan)
    exports.JsonExport(spark, str(tmp_path)).write(make_df(spark, "master_jobs", [job]))
    (file,) = tmp_path.glob("version=1/part=rows/run_dir=20240409_120000/*.json")
    prescription = {"sph": -3.0, "cyl": -0.5, "axis": 90}
    expected = {
        "timestamp": 5,
        "lab_id": "Alba",
        "index": "1.6",
        "prescription": prescription,
    }
    assert json.loads(file.read_text()) == expected


@pytest.mark.parametrize(("runs", "shuffled"), [(5, False), (131, True)])
def test_export_uses_concurrent_writers_for_few_runs_and_rebalances_for_many(
    spark, tmp_path, runs, shuffled
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.save
    writes = []

    def record_and_save(writer, path):
        writes.append((int(spark.conf.get(conf_key)), physical_plan(writer._df)))
        original_save(writer, path)

    jobs = [make_master_job(ts_ms=i, run=f"run{i % runs}") for i in range(600)]
    export = exports.JsonExport(spark, str(tmp_path))
    with mock.patch.object(DataFrameWriter, "save", record_and_save):
        export.write(make_df(spark, "master_jobs", jobs).coalesce(1))
    (max_json_writers, plan), (max_parquet_writers, _) = writes
    assert (max_json_writers > runs, "REBALANCE" in plan) == (not shuffled, shuffled)
    assert max_parquet_writers == int(spark.conf.get(conf_key)) == 0
    assert collect_sorted(export.read().select("ts_ms", "run_dir")) == [
        (job[1], job[-1]) for job in jobs
    ]


def test_copying_empty_input_does_not_create_target(spark, tmp_path):
    (tmp_path / "part-0").touch()
    assert exports.copy_text_files(
        spark, [f"{tmp_path}/part-0"], f"{tmp_path}/copy"
    ).isEmpty()
    assert not (tmp_path / "copy").exists()


def test_copy_with_modified_line_is_not_published(spark, tmp_path):
    (tmp_path / "part-0").write_text("kept\n padded \n")
    with corrupt_writes(lambda df: df.select(trim("value"))), pytest.raises(
        CopyMismatchError
    ):
        exports.copy_text_files(spark, [f"{tmp_path}/part-0"], f"{tmp_path}/copy")
    assert list(tmp_path.rglob("version=*")) == []


def test_decoding_publishes_typed_jobs_and_quarantines_malformed_records(
    spark, tmp_path
):
    records = make_df(
        spark,
        "job_messages",
        [make_record(1, make_job_payload(timestamp=5)), make_record(2, "not a job")],
    )
    version = topic_checks.publish_decoded(records, str(tmp_path))
    assert version.read().collect() == [
        (0, 1, "Alba", 5, (-3.0, -0.5, 90, 1.25), "1.6")
    ]
    assert collect_sorted(version.read(topic_checks.QUARANTINE_PART)) == [
        (0, 2, "not a job", "malformed")
    ]


def test_offset_audit_is_independent_of_block_size(spark):
    rng = Random(5)
    offsets = sorted(rng.sample(range(-50, 250), 200))
    arrival_seconds = [rng.randrange(1000) for _ in offsets]
    rows = [
        make_record(offset, None, seconds)
        for offset, seconds in zip(offsets, arrival_seconds)
    ]
    records = make_df(spark, "job_messages", rows)
    gap_count = sum(curr - prev > 1 for prev, curr in zip(offsets, offsets[1:]))
    max_interval_us = (
        max(curr - prev for prev, curr in zip(arrival_seconds, arrival_seconds[1:]))
        * 10**6
    )
    expected = [
        (
            "t",
            0,
            200,
            offsets[0],
            offsets[-1],
            gap_count,
            offsets[-1] - offsets[0] - 199,
            max_interval_us,
            1.0,
        )
    ]
    for block_bits in [(), (0,), (2, 5)]:
        audit = topic_checks.audit_offsets(
            records.withColumn("source_table", lit("t")), block_bits
        )
        assert collect_sorted(audit) == expected


def test_malformed_documents_are_quarantined_once(spark, tmp_path):
    # Synthetic test data, including malformed documents.
    documents = [(1, "[{}]"), (2, "[]"), (3, "[{"), (3, "[{"), (4, "{}"), (5, None)]
    version = older_jobs.normalise_documents(
        make_df(spark, "legacy_documents", documents), str(tmp_path)
    )
    assert collect_sorted(version.read(older_jobs.QUARANTINE_PART)) == [
        (3, "[{"),
        (4, "{}"),
        (5, None),
    ]
    assert collect_sorted(version.read().select("archive_id", "job_no", "designs")) == [
        (1, 1, 0)
    ]


def test_duplicate_json_key_uses_last_value_without_affecting_other_jobs(
    spark, tmp_path
):
    body = '[{"labid":"A"}, {"labid":"B", "prescription":{"sph":1, "sph":2}, "labid":"C"}, {"labid":"D", "labid":4}]'
    version = older_jobs.normalise_documents(
        make_df(spark, "legacy_documents", [(1, body)]), str(tmp_path)
    )
    jobs = collect_sorted(version.read().select("job_no", "lab_id", "sph"))
    assert jobs == [(1, "A", None), (2, "C", 2.0), (3, None, None)]


def test_product_key_collisions_are_reported_as_corrupted_and_merged(spark):
    designs = [
        ("Arc_S", "P"),
        ("Arc", "S_P"),
        ("Arc", "S_P"),
        ("", ""),
        ("Arc", None),
        None,
    ]
    audit = older_jobs.audit_product_keys(
        make_df(spark, "design_jobs", [(None, None, None, designs, None)])
    )
    assert collect_sorted(audit) == [
        ("", "", 1, "_", "", "", False, 1),
        ("Arc", "S_P", 2, "Arc_S_P", "Arc", "S", True, 3),
        ("Arc_S", "P", 1, "Arc_S_P", "Arc", "S", True, 3),
    ]


def test_backfill_is_idempotent_and_appends_only_new_rows(spark, awkward_dir, tmp_path):
    design_jobs = read_table(spark, awkward_dir, "design_jobs")
    master_data = MasterData(spark, str(tmp_path))
    run_with_injected_crashes(lambda: older_jobs.backfill(design_jobs, master_data))
    origin = older_jobs.backfill(design_jobs.repartition(5), master_data)
    quarantined = older_jobs.backfill_quarantine(spark, master_data, origin).read()
    assert (
        len(master_data.runs()) == 1
        and 0 < quarantined.count() == design_jobs.count() - master_data.read().count()
    )
    count_before = master_data.read().count()
    older_jobs.backfill(
        design_jobs.unionAll(design_jobs.filter("product_id = 7")), master_data
    )
    assert (
        len(master_data.runs()) == 2 and master_data.read().count() == count_before + 1
    )
