"""Tests that jobs with only formatting errors are recovered exactly and others stay rejected. All errors are synthetic."""

from __future__ import annotations

from itertools import product

import pytest

from lensmill.streaming.recovery import rejected_jobs_recovery
from tests.support import (
    NOON_MS,
    make_job_payload,
    make_record,
    collect_sorted,
    write_table,
)

LABS = ("Alba", "Café", "")

# (index, sphere, cylinder); each index matches the band for the lens power.
LENSES = (("1.5", 0.0, -0.25), ("1.53", 1.25, 0.0), ("1.74", -10.75, -3.5))


def format_optician_power(power: float) -> str:
    return f"{power:+.2f}".replace(".", ",") if power else " Plano"


def malformed_job_payloads(lab: str, index: str, sph: float, cyl: float) -> list[str]:
    valid_payload = make_job_payload(lab, index, sph, cyl)
    return [
        valid_payload.replace('"', "'"),
        f"[{valid_payload}]",
        valid_payload.replace("lab_id", "labid"),
        make_job_payload(lab, float(index), sph, cyl),
        make_job_payload(lab, None, sph, cyl, timestamp="2024-04-09T14:00:00+02:00"),
        make_job_payload(
            lab,
            index,
            format_optician_power(sph),
            format_optician_power(cyl),
            axis="90",
            add="1,25",
        ),
    ]


@pytest.fixture
def recovered(spark, tmp_path):
    def run_recovery(payloads):
        write_table(tmp_path, "labs", [(lab, None, None) for lab in LABS])
        write_table(
            tmp_path,
            "job_messages",
            [make_record(*args) for args in enumerate(payloads)],
        )
        return collect_sorted(rejected_jobs_recovery(spark, str(tmp_path)))

    return run_recovery


def test_recovers_original_job_from_each_supported_format_error(recovered):
    jobs = [(lab, *lens) for lab, lens in product(LABS, LENSES)]
    cases = [
        (*job, payload) for job in jobs for payload in malformed_job_payloads(*job)
    ]
    assert recovered(payload for *_, payload in cases) == [
        (0, offset, NOON_MS, lab, index, sph, cyl, 90, 1.25)
        for offset, (lab, index, sph, cyl, _) in enumerate(cases)
    ]


def test_preserves_recorded_index_when_power_band_differs(recovered):
    assert recovered([make_job_payload(index=1.74)]) == [
        (0, 0, NOON_MS, "Alba", "1.74", -3.0, -0.5, 90, 1.25)
    ]


def test_normalises_decimal_comma_in_index(recovered):
    assert recovered([make_job_payload(index="1,67", sph="0,5")]) == [
        (0, 0, NOON_MS, "Alba", "1.67", 0.5, -0.5, 90, 1.25)
    ]


def test_skips_valid_and_unrecoverable_jobs(recovered):
    valid_payload = make_job_payload()
    payloads = [
        valid_payload,
        f"[{valid_payload},{valid_payload}]",
        *(valid_payload[:length] for length in range(len(valid_payload))),
        *(
            make_job_payload(sph=power)
            for power in (None, "", "strong", "NaN", "1,000,5", [1])
        ),
        *(
            make_job_payload(lab, index=1.6)
            for lab in (None, 442, "alba", "Unlicensed")
        ),
        *(
            make_job_payload(index=index, sph="0,5")
            for index in ("NaN", "Infinity", "thin")
        ),
        *(
            make_job_payload(index=1.6) + suffix
            for suffix in (valid_payload, " x", "]", ",1")
        ),
        *(None, "[]", "[null]", "42"),
    ]
    assert recovered(payloads) == []
