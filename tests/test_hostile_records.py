"""Tests that no single record can fail a Spark job, whatever its field values. All values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pytest

from lensmill.catalog import QUERIES
from tests.support import (
    make_job_payload,
    make_master_job,
    make_raw_payload,
    make_record,
    write_table,
)

HOSTILE_VALUES = (
    *("[" * depth + "]" * depth for depth in (990, 50_000)),
    *('{"a":' * depth + "1" + "}" * depth for depth in (990, 50_000)),
    *("9" * digits for digits in (39, 400, 5_000)),
    "1e999999999",
    "-1e-999999999",
    "1.7976931348623157e308",
    "0." + "0" * 500 + "1",
    '{"a":1,"a":2}',
    r'"\ud800"',
    r'"\udc00x\ud800x"',
    r'"\u0000"',
    '"9999-12-31T23:59:59.' + "9" * 400 + '-18:00"',
    '"0000-01-01T00:00:00+18:00"',
    '"0x' + "f" * 1_000_000 + '"',
)

PLACEHOLDER = "slot"


def with_hostile_values(templates: Sequence[str]) -> list[str]:
    return [
        template.replace(json.dumps(PLACEHOLDER), value)
        for template in templates
        for value in HOSTILE_VALUES
    ]


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory) -> str:
    """Write tables with every hostile value in every field, followed by one valid job for lab "Good"."""
    job_fields = ("lab", "index", "sph", "timestamp", "axis", "add", "note")
    job_payloads = with_hostile_values(
        [make_job_payload(**{name: PLACEHOLDER}) for name in job_fields]
    )
    raw_payloads = with_hostile_values(
        [
            make_raw_payload(**{name: PLACEHOLDER})
            for name in ("lab", "timestamp", "data")
        ]
    )
    legacy_jobs = [
        {name: PLACEHOLDER}
        for name in ("timestamp", "labid", "lab", "index", "product_id", "design")
    ]
    legacy_jobs += [
        PLACEHOLDER,
        {"prescription": {"sph": PLACEHOLDER, "axis": PLACEHOLDER}},
    ]
    documents = with_hostile_values([json.dumps([job]) for job in legacy_jobs])

    tables_dir = tmp_path_factory.mktemp("hostile")
    write_table(
        tables_dir,
        "job_messages",
        [
            make_record(*args)
            for args in enumerate([*job_payloads, make_job_payload("Good")])
        ],
    )
    write_table(
        tables_dir,
        "raw_messages",
        [
            make_record(*args)
            for args in enumerate([*raw_payloads, make_raw_payload("Good")])
        ],
    )
    write_table(
        tables_dir,
        "legacy_documents",
        list(enumerate([*documents, '[{"labid": "Good"}]'])),
    )
    write_table(tables_dir, "master_jobs", [make_master_job()])
    write_table(tables_dir, "labs", [("Alba", None, None)])
    return str(tables_dir)


@pytest.mark.parametrize(
    ("query", "lab_column"),
    [
        ("message_decode_quarantine", "lab_id"),
        ("speed_layer_stream", "lab"),
        ("raw_to_total_run", "lab"),
        ("unusual_prescription_scores", "lab"),
        ("legacy_documents_normalise", "lab_id"),
    ],
)
def test_valid_job_is_processed_despite_hostile_records(
    spark, hostile_dir, query, lab_column
):
    labs = QUERIES[query](spark, hostile_dir).toArrow()[lab_column].to_pylist()
    assert labs.count("Good") == 1


def test_recovery_does_not_parse_hostile_values_as_powers(spark, hostile_dir):
    recovered_df = QUERIES["rejected_jobs_recovery"](spark, hostile_dir)
    assert {(job.lab_id, job.sph) for job in recovered_df.collect()} == {("Alba", -3.0)}


def test_schema_profile_fully_traverses_deeply_nested_values(spark, hostile_dir):
    paths = (
        QUERIES["payload_schema_profile"](spark, hostile_dir)
        .toArrow()["path"]
        .to_pylist()
    )
    assert "/note" + "/a" * 990 in paths
