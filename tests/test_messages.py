"""Tests for decoding, enriching and encoding messages, and aggregating them into views."""

from __future__ import annotations

import json
import math
from random import Random

import pytest
from pyspark.errors import PySparkException

from lensmill.functions.optics import index_band, job_meridian
from lensmill.operators.counts import (
    count_by_index,
    roll_up_to_index_view,
    merge_views,
    count_by_power,
)
from lensmill.operators.messages import (
    accepted,
    decode_jobs,
    enrich_raw,
    job_json,
    keyed_messages,
    rejected,
)
from lensmill.schemas import POWER_VIEW_SCHEMA
from tests.support import (
    NOON_MS,
    make_df,
    make_job_payload,
    make_raw_payload,
    make_record,
    collect_sorted,
)

# Seven sample jobs: (index, sphere, cylinder, hand-computed meridian).
SAMPLE = [
    ("1.6", 1.25, -5.0, 3.75),
    ("1.67", 7.25, -2.25, 7.25),
    ("1.6", -3.0, -1.25, 4.25),
    ("1.67", -5.75, -1.75, 7.5),
    ("1.74", 8.25, -3.75, 8.25),
    ("1.67", 5.0, -4.25, 5.0),
    ("1.67", 6.75, -7.0, 6.75),
]


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        "job_messages",
        [make_record(offset, payload) for offset, payload in enumerate(payloads)],
    )


def fuzzed_job_payloads(count: int) -> list[str]:
    """Fuzz valid job payloads by replacing up to three random substrings with JSON fragments."""
    rng = Random(9)
    fragments = [
        *"{}[]\",:\\' -.e01",
        "",
        "null",
        "true",
        "NaN",
        '"1.5"',
        "{}",
        "[]",
        "\n",
        ',"index":"0"',
    ]
    mixed_type_values = [5, 2.5, "5", None, [], {"sph": 1}]
    payloads = []
    for _ in range(count):
        overrides = {
            name: rng.choice(mixed_type_values) for name in ("axis", "add", "tray")
        }
        payload = make_job_payload(**overrides)
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(payload) + 1)
            payload = (
                payload[:start]
                + rng.choice(fragments)
                + payload[start + rng.randrange(7) :]
            )
        payloads.append(payload)
    return payloads


def decode_in_python(payload: str) -> tuple:
    """Return a message's status, lab, index and prescription using Python's JSON parser."""

    def get_typed_field(obj, name: str, *types: type):
        return (
            obj[name]
            if isinstance(obj, dict) and type(obj.get(name)) in types
            else None
        )

    try:
        # NaN and Infinity are not standard JSON; ``int`` raises ValueError on them.
        job = json.loads(payload, parse_constant=int)
    except ValueError:
        job = None
    lab = get_typed_field(job, "lab_id", str)
    index = get_typed_field(job, "index", str)
    prescription = get_typed_field(job, "prescription", dict)
    sph, cyl, addition = (
        get_typed_field(prescription, name, int, float)
        for name in ("sph", "cyl", "add")
    )
    rejection_checks = {
        "malformed": not isinstance(job, dict),
        "bad_lab": lab is None,
        "bad_index": index is None,
        "bad_prescription": not all(
            power is not None and math.isfinite(power) for power in (sph, cyl)
        ),
    }
    for status, is_rejected in rejection_checks.items():
        if is_rejected:
            return (status, None, None, None)
    return (
        "ok",
        lab,
        index,
        (sph, cyl, get_typed_field(prescription, "axis", int), addition),
    )


def test_decoding_fuzzed_messages_matches_reference_parser(spark):
    decoded_df = decode_jobs(make_messages_df(spark, fuzzed_job_payloads(20_000)))
    rows = decoded_df.select(
        "payload", "status", "lab_id", "n_index", "prescription"
    ).collect()
    assert [row for row in rows if row[1:] != decode_in_python(row.payload)] == []
    assert {row.status for row in rows} == {
        "ok",
        "malformed",
        "bad_lab",
        "bad_index",
        "bad_prescription",
    }


def test_sample_jobs_produce_expected_views(spark):
    labs = ("Alba", "Bo")
    messages_df = make_messages_df(
        spark, [make_job_payload(lab, *job[:3]) for lab in labs for job in SAMPLE * 2]
    )
    jobs_df = decode_jobs(messages_df)
    expected = sorted(
        (meridian, index, lab, 2) for lab in labs for index, _, _, meridian in SAMPLE
    )
    assert collect_sorted(count_by_power(jobs_df)) == expected
    assert (
        collect_sorted(
            keyed_messages(messages_df).groupBy("meridian", "n_index", "lab").count()
        )
        == expected
    )
    assert collect_sorted(count_by_index(jobs_df)) == collect_sorted(
        roll_up_to_index_view(count_by_power(jobs_df))
    )
    assert jobs_df.filter(index_band(job_meridian()) != jobs_df.n_index).isEmpty()


def test_rejected_job_has_first_matching_reason_and_original_payload(spark):
    # Synthetic invalid messages.
    reason_by_payload = {
        "{bad": "malformed",
        f"[{make_job_payload()}]": "malformed",
        make_job_payload(lab=442, index=1.6): "bad_lab",
        make_job_payload(index=1.6, sph="plano"): "bad_index",
        '{"lab_id": "Alba", "index": "1.6"}': "bad_prescription",
        make_job_payload(sph=1).replace('"sph": 1', '"sph": 1e999'): "bad_prescription",
    }
    decoded_df = decode_jobs(
        make_messages_df(spark, [*reason_by_payload, make_job_payload()])
    )
    assert {
        row.payload: row.reason for row in rejected(decoded_df).collect()
    } == reason_by_payload
    assert accepted(decoded_df).count() == 1


def test_strict_decoding_raises_on_invalid_job(spark):
    assert (
        decode_jobs(make_messages_df(spark, [make_job_payload()]), strict=True).count()
        == 1
    )
    with pytest.raises(PySparkException, match="bad_lab"):
        decode_jobs(
            make_messages_df(spark, [make_job_payload(), make_job_payload(lab=None)]),
            strict=True,
        ).count()


def test_invalid_raw_messages_are_rejected_with_reason(spark):
    reason_by_payload = {
        "42": "malformed",
        make_raw_payload(timestamp=-1): "bad_timestamp",
        make_raw_payload(timestamp=str(NOON_MS)): "bad_timestamp",
        make_raw_payload(lab="two\nlines"): "bad_lab",
        make_raw_payload(data="0x00"): "bad_data",
    }
    quarantined_df = rejected(enrich_raw(make_messages_df(spark, reason_by_payload)))
    assert {
        row.payload: row.reason for row in quarantined_df.collect()
    } == reason_by_payload


def test_enriched_job_serialises_to_wire_format(spark):
    enriched_df = enrich_raw(
        make_messages_df(spark, [make_raw_payload("Café", data="0x270001170003140111")])
    )
    assert json.loads(enriched_df.select(job_json()).first()[0]) == {
        "timestamp": NOON_MS,
        "lab_id": "Café",
        "index": "1.6",
        "prescription": {"sph": -2.75, "cyl": -1.25, "axis": 85, "add": 1.25},
    }


def test_merge_views_keeps_new_keys_unless_known_keys_only(spark):
    batch_df = make_df(
        spark, POWER_VIEW_SCHEMA, [(1.0, "1.5", "Alba", 5), (2.0, "1.53", "Alba", 1)]
    )
    realtime_df = make_df(
        spark, POWER_VIEW_SCHEMA, [(1.0, "1.5", "Alba", 2), (1.0, "1.5", "Bo", 4)]
    )
    known_key_rows = [(1.0, "1.5", "Alba", 5, 2, 7), (2.0, "1.53", "Alba", 1, 0, 1)]
    assert (
        collect_sorted(merge_views(batch_df, realtime_df, known_keys_only=True))
        == known_key_rows
    )
    assert collect_sorted(merge_views(batch_df, realtime_df)) == sorted(
        [*known_key_rows, (1.0, "1.5", "Bo", 0, 4, 4)]
    )
