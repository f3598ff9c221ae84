"""Test that sinks write atomically and idempotently, and only delete data they wrote."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, raise_error

from lensmill.operators.counts import sum_by
from lensmill.sinks.batches import BatchLog, UpsertTable
from lensmill.sinks.folders import TableLayout, Location, drafting
from lensmill.sinks.published import PublishedTable
from lensmill.sinks.sliced import SlicedTable
from tests.support import CRASH_MESSAGE, make_df, collect_sorted

SCHEMA = "lab string, count bigint"
LAYOUT = TableLayout(SCHEMA)


def list_visible_names(folder) -> list[str]:
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith(("_", "."))
    )


def test_table_starts_empty_and_publish_replaces_snapshot(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), LAYOUT)
    assert table.read().columns == ["lab", "count"]
    assert (collect_sorted(table.read()), table.current().about()) == ([], {})
    table.publish(make_df(spark, SCHEMA, [("Alba", 1), ("Bo", 2)]))
    previous_snapshot = table.read()
    table.publish(make_df(spark, SCHEMA, [("Cis", 3)]), about={"covers": 7})
    reopened = PublishedTable(spark, str(tmp_path), LAYOUT).current()
    assert (collect_sorted(reopened.read()), reopened.about()) == (
        [("Cis", 3)],
        {"covers": 7},
    )
    assert collect_sorted(previous_snapshot) == [("Alba", 1), ("Bo", 2)]


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), LAYOUT, rejects=LAYOUT)
    table.publish(make_df(spark, SCHEMA, [("Alba", 1)]))
    failing_df = spark.range(1).select(
        raise_error(CRASH_MESSAGE).cast("string").alias("lab")
    )
    with pytest.raises(Exception, match=CRASH_MESSAGE):
        table.publish(make_df(spark, SCHEMA, [("Bo", 2)]), rejects=failing_df)
    assert collect_sorted(table.read()) == [("Alba", 1)]
    assert list((tmp_path / "_drafts").iterdir()) == []


def test_publisher_deletes_only_its_own_old_versions(spark, tmp_path):
    df = make_df(spark, SCHEMA, [("Alba", 1)])
    PublishedTable(spark, str(tmp_path), LAYOUT).publish(df)
    table = PublishedTable(spark, str(tmp_path), LAYOUT)
    for _ in range(5):
        table.publish(df)
    assert list_visible_names(tmp_path) == [
        f"version={version}" for version in (1, 4, 5, 6)
    ]


def test_staged_write_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "target").mkdir()
    (tmp_path / "target" / "kept").write_text("precious")
    target = Location(spark, f"{tmp_path}/target")
    with pytest.raises(OSError, match="second writer"), drafting(target) as staging_dir:
        (staging_dir / "new").write_text("other")
    assert list_visible_names(tmp_path / "target") == ["kept"]


def test_replayed_micro_batch_is_logged_once(spark, tmp_path):
    for batch_id in (0, 1, 1):
        BatchLog(spark, str(tmp_path), LAYOUT).append(
            make_df(spark, SCHEMA, [("Alba", batch_id)]), batch_id
        )
    log = BatchLog(spark, str(tmp_path), LAYOUT)
    assert collect_sorted(log.read()) == [("Alba", 0), ("Alba", 1)]
    assert collect_sorted(log.read(log.batch_ids(after=0))) == [("Alba", 1)]
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [
        ("Alba", 0, 0),
        ("Alba", 1, 1),
    ]


def test_log_drops_only_its_own_micro_batches(spark, tmp_path):
    df = make_df(spark, SCHEMA, [("Alba", 1)])
    BatchLog(spark, str(tmp_path), LAYOUT).append(df, 0)
    log = BatchLog(spark, str(tmp_path), LAYOUT)
    for batch_id in (0, 1, 2):
        log.append(df, batch_id)
    log.drop_through(1)
    assert log.batch_ids() == [0, 2]


def test_upserts_are_correct_across_compaction_replay_and_restart(spark, tmp_path):
    def open_table():
        return UpsertTable(
            spark,
            str(tmp_path),
            SCHEMA,
            lambda df: sum_by(df, ["lab"], "count"),
            fan_in=2,
        )

    table = open_table()
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6, 7, 8):
        if batch_id == 3:
            table = open_table()
        table.upsert(
            make_df(spark, SCHEMA, [("Alba", 2), ("Alba", 3), (f"Lab {batch_id}", 1)]),
            batch_id,
        )
        inserted = [(f"Lab {i}", 1) for i in range(batch_id + 1)]
        assert collect_sorted(table.read()) == [("Alba", 5 * (batch_id + 1)), *inserted]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batches=0-7",
        "batches=8-8",
    }
    assert "batches=4-4" not in list_visible_names(
        tmp_path
    ) and "batches=0-0" in list_visible_names(tmp_path)


def test_compaction_respects_level_limit(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, lambda df: df, fan_in=2, levels=1)
    for batch_id in range(4):
        table.upsert(make_df(spark, SCHEMA, [("Alba", batch_id)]), batch_id)
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batches=0-1",
        "batches=2-3",
    }


def test_sliced_table_overwrites_only_input_partitions_and_deletes_only_its_own_files(
    spark, tmp_path
):
    SlicedTable(spark, str(tmp_path), SCHEMA).replace(
        make_df(spark, SCHEMA, [("a%20", 0), ("b", 0)]), col("lab"), {}
    )
    table = SlicedTable(spark, str(tmp_path), SCHEMA)
    table.replace(
        make_df(spark, SCHEMA, [("b", 1), ("c", 1), ("d", 1)]), col("lab"), {}
    )
    for count in range(2, 7):
        table.replace(
            make_df(spark, SCHEMA, [("b", count)]),
            col("lab"),
            {"last": count},
            dropped=["d"],
        )
    assert collect_sorted(table.read()) == [
        ("a%20", 0),
        ("b", 6),
        ("c", 1),
    ] and table.contents().about == {"last": 6}
    assert collect_sorted(table.read(["c", "unknown"])) == [("c", 1)]
    assert list_visible_names(tmp_path) == [
        f"edition={version}" for version in (1, 2, 5, 6, 7)
    ]
    assert (
        len(list_visible_names(tmp_path / "edition=1")),
        list_visible_names(tmp_path / "edition=2"),
    ) == (2, ["slice=c"])
