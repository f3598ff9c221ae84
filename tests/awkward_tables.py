"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import math
from itertools import cycle, product
from random import Random

from tests.support import (
    NOON_MS,
    NOON_NS,
    noon_plus,
    make_job_payload,
    make_master_job,
    make_point,
    make_raw_payload,
    make_record,
)

LAB_IDS = (
    "Alba",
    "alba",
    "Alba ",
    " ALBA",
    "",
    "Others",
    "Café",
    "Café",
    "CAFÉ",
    'Bo "Prime"',
    "O'Neil, East=1/2",
    "back\\slash",
    "two\nlines",
    "return\r",
    "～",
    "\U0001f453",
    "x" * 400,
)
INDEXES = ("1.5", "1.53", "1.6", "1.60", "1.67", "1,67", "1.74", "0", "", "../" * 100)
POWERS = (
    0.0,
    -0.0,
    0.125,
    0.1,
    1.0,
    1.25,
    -2.5,
    2.75,
    4.5,
    -4.75,
    8.0,
    8.25,
    -10.75,
    11.0,
    -600.0,
)
INVALID_POWERS = (None, math.nan, math.inf, -math.inf)
TIMESTAMPS_MS = (
    *(None, -1, 0, 1712664000, 10**12 - 1, 10**12, NOON_MS),
    *(9 * 10**12, 9 * 10**12 + 1, 2**63 - 1, -(2**63)),
)
TIMESTAMP_STRINGS = (
    "2024-03-14T06:03:04.650Z",
    "2024-03-14T06:03:04Z",
    "2024-03-14T06:04:00+05:30",
    "2024-03-10T02:30:00.123456-03:00",
    "1969-12-31T23:59:59.999Z",
    "2024-02-31T10:00:00.000Z",
    "2024-03-14T06:03:04",
    "2024-03-14",
    "1710396187868",
    "1710396187868\n",
    "0",
    "-5",
    "9000000000000",
    "9000000000001",
    "9" * 25,
    " 17",
    "",
    "n/a",
    None,
)
MALFORMED_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "42",
    "plain words",
    "[]",
    "{}",
    '"text"',
    "{'lab_id': 'Alba'}",
)

_SECOND_NS = 10**9


def edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "raw_messages": _records(_raw_payloads()),
        "job_messages": _records(_job_payloads()),
        "landing_lines": _landing_lines(),
        "master_jobs": _master_jobs(),
        "production_points": _points(),
        "point_posts": _posts(),
        "design_jobs": _design_jobs(),
        "legacy_documents": _documents(),
        "labs": [
            ("Alba", "ES", "Europe/Madrid"),
            ("ALBA", "PT", "Europe/Lisbon"),
            ("Café", "AU", "Australia/Sydney"),
            ("Others", None, "America/Los_Angeles"),
            ("", "unknown", "Nowhere/Unset"),
            ('Bo "Prime"', "IN", "+13:00"),
            ("back\\slash", "US", "PST"),
            ("～", "LR", "Africa/Monrovia"),
            ("Silent", "FR", None),
        ],
    }


def _corrupted_variants(text: str) -> list[str]:
    suffixes = (text, " x", f",{text}", "]", ',{"end_of_text":1}]} junk')
    return [
        text[:-1],
        text[:30],
        f"[{text}]",
        f'1],"values":[{text}',
        *(text + suffix for suffix in suffixes),
    ]


def _job_payloads() -> list[str | None]:
    valid_payload = make_job_payload()
    return [
        *(
            make_job_payload(*job, cyl=-0.25)
            for job in zip(LAB_IDS * 3, cycle(INDEXES), cycle(POWERS))
        ),
        *(make_job_payload(lab) for lab in LAB_IDS),
        *[valid_payload] * 14,
        f" {valid_payload}\t",
        json.dumps(json.loads(valid_payload), indent=1),
        *(
            make_job_payload(timestamp=ts)
            for ts in (*TIMESTAMP_STRINGS, *TIMESTAMPS_MS, 2**63, 1.5, 1e3, True, [1])
        ),
        *(
            make_job_payload(axis=value, add=value)
            for value in (None, "90", 90.0, 2**31, -5, True, {})
        ),
        *(
            make_job_payload(lab=value)
            for value in (None, 442, True, ["Alba"], {"name": "Alba"})
        ),
        *(make_job_payload(index=value) for value in (None, 1.6)),
        *(
            make_job_payload(sph=value)
            for value in (None, "plano", "1.5", "NaN", True, 3, 1e-7, 10**25)
        ),
        make_job_payload(cyl=None),
        make_job_payload(note="long " * 8000, tray={"lab_id": 7}),
        make_job_payload(end_of_text="x", fault=1, values=[]),
        valid_payload.replace("lab_id", "Lab_id"),
        '{"lab_id": "Alba", "index": "1.5", "prescription": [1, 2]}',
        *_corrupted_variants(valid_payload),
        *MALFORMED_PAYLOADS,
    ]


def _raw_payloads() -> list[str | None]:
    rng = Random(1)
    return [
        *(
            make_raw_payload(
                lab, NOON_MS + rng.randrange(10**6), f"0x{rng.randbytes(9).hex()}"
            )
            for lab in LAB_IDS * 4
        ),
        *[make_raw_payload()] * 3,
        *(
            make_raw_payload(timestamp=ts)
            for ts in (*TIMESTAMPS_MS, 2**63, 1.0, str(NOON_MS), TIMESTAMP_STRINGS[0])
        ),
        *(make_raw_payload(lab=value) for value in (None, 156)),
        *(
            make_raw_payload("Others", data=data)
            for data in (
                None,
                7,
                "",
                "0x" + "a" * 17,
                f"0x{'aB' * 9}c",
                "0X" + "0" * 18,
                "0x" + "0" * 18,
            )
        ),
        *(
            make_raw_payload("alba", data="0x" + "f" * 18 + suffix)
            for suffix in ("g", "\n", "0" * 64_000)
        ),
        *_corrupted_variants(make_raw_payload()),
        *MALFORMED_PAYLOADS,
    ]


def _records(payloads: list[str | None]) -> list[tuple]:
    """Build records arriving at or near interval and hour boundaries, with non-contiguous offsets spanning blocks."""
    arrival_seconds = cycle(
        (
            -1,
            0,
            0,
            119.999999,
            120,
            3599.999999,
            3600,
            3601,
            7199,
            7200,
            7320,
            7321,
            10800,
        )
    )
    offsets = {0: 2**21 - 9, 1: 2**42 - 5, 2: 0}
    rng = Random(2)
    records = [make_record(5, None, partition=7)]
    for payload, seconds in zip(payloads, arrival_seconds):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice((1, 1, 1, 1, 2, 50))
        key = rng.choice((None, "", "Alba"))
        records.append(
            make_record(offsets[partition], payload, seconds, partition, key)
        )
    return records


def _landing_lines() -> list[tuple]:
    dir_names = ("20240409_124801", "20240409_125002", "_odd folder/..", "")
    file_names = (
        "part-00000",
        "part-00001",
        "p+%41 é*.gz",
        "Part-00002",
        "attempt-00000.tmp",
    )
    lines = [text for text in _job_payloads() if text is not None] + [
        "a\r\nb",
        "c\r",
        "\nd",
        "e\x00 f",
    ]
    lines = [
        "\ufeffopens a file",
        f"\ufeff{make_job_payload()}",
        *lines,
        "\ufeffdoesn't",
    ]
    files = cycle(product(dir_names, file_names))
    return [(*next(files), line_number, line) for line_number, line in enumerate(lines)]


def _master_jobs() -> list[tuple]:
    rng = Random(3)
    runs = (
        "20240407_060000",
        "20240408_060000",
        "20240408_180000",
        "20240409_120000",
        "007",
        "",
        "a/b c.é",
    )
    random_jobs = [
        make_master_job(
            rng.choice(LAB_IDS),
            rng.choice(INDEXES[:3] if i % 4 else INDEXES),
            rng.choice(POWERS),
            rng.choice(POWERS[:8]),
            NOON_MS - rng.randrange(110) * 3_600_000 - rng.choice((0, 1)),
            rng.choice(runs),
        )
        for i in range(900)
    ]
    duplicate_jobs = [
        make_master_job(sph=sph, run=run)
        for sph, run in product((0.0, -0.0, math.nan, math.nan), runs[:3])
    ]
    return [
        *random_jobs,
        *random_jobs[:20],
        *duplicate_jobs,
        *(
            make_master_job(sph=sph, cyl=cyl)
            for sph, cyl in product((*INVALID_POWERS, 1.0), repeat=2)
        ),
        *(
            make_master_job(addition=addition)
            for addition in (*INVALID_POWERS, -0.25, 0.3, 3.75, 4.0)
        ),
        *(make_master_job(axis=axis) for axis in (None, -1, 0, 180, 181)),
        *(
            make_master_job(lab, ts_ms=ts_ms)
            for lab, ts_ms in product(("Others", "～"), TIMESTAMPS_MS * 2)
        ),
        *(
            make_master_job(ts_ms=ts_ms)
            for ts_ms in (1711839599999, 1711839600000, 1711922399999, 1711922400000)
        ),
        make_master_job(lab=None),
        make_master_job(index=None),
        make_master_job("No index", index=None),
        make_master_job(sph=None, cyl=None, axis=None, addition=None),
        ("Alba", NOON_MS, None, "1.6", runs[0]),
        (None, None, None, None, "20240101_000000"),
    ]


def _points() -> list[tuple]:
    rng = Random(4)
    hourly_points = [
        make_point(
            lab,
            NOON_NS - hour * 3600 * _SECOND_NS,
            rng.choice((0, 1, 3, 4, 12)),
            received=-hour * 3600,
        )
        for lab, hour in product(LAB_IDS[:3], range(1, 110))
        if rng.random() < 0.8
    ]
    boundary_points = [
        make_point("Others", NOON_NS - seconds * _SECOND_NS + delta_ns, 9)
        for seconds, delta_ns in product(
            (0, 300, 600, 7200, 7800, 8400, 30 * 86400), (-1, 0, 1)
        )
    ]
    session_gap_points = [
        make_point("Pausing", NOON_NS - ms * 10**6, received=-5)
        for ms in (0, 1_800_000, 3_600_001, 5_400_000)
    ]
    point_versions = [
        make_point("Rewritten", NOON_NS - 5, *version)
        for version in ((7, -9), (2, -3), (1, -3))
    ]
    return [
        *hourly_points,
        *boundary_points,
        *session_gap_points,
        *point_versions * 2,
        *(
            make_point(lab, NOON_NS - 7, index=index)
            for lab, index in product(LAB_IDS, (None, ""))
        ),
        *(
            make_point("Wild clock", ts_ns)
            for ts_ns in (-1, 0, -(10**18), 2**63 - 1, -(2**63))
        ),
        make_point("Idle", NOON_NS - 50 * 86400 * _SECOND_NS, 0),
        make_point("Corrected", NOON_NS - 9, -2),
        make_point(lab=None),
        make_point(ts_ns=None),
        make_point(amount=None),
        make_point(series=None),
        make_point(series="trial_production", received=-110 * 3600),
    ]


def _posts() -> list[tuple]:
    def make_line(
        tags='lab_id="Alba",index="1.6"',
        value="1",
        ts_ns=NOON_NS,
        series="total_production",
    ) -> str:
        return f"{series},{tags} value={value} {ts_ns}"

    bodies = [
        "\n".join(
            [
                make_line(value="5"),
                make_line(value="4"),
                "",
                "cut off",
                make_line(ts_ns=-1),
            ]
        ),
        make_line(value="3"),
        make_line('lab_id="Rewritten",index="1.6"', "0", NOON_NS - 5),
        "\n".join(
            [
                make_line('lab_id="Alba"', "8", NOON_NS - 7),
                make_line('lab_id="Alba",index=""', "-007", NOON_NS - 7),
            ]
        ),
        "\n".join(
            make_line(f'lab_id="{lab}"') for lab in (*LAB_IDS, "a value=1 2", "$1")
        ),
        "\n".join(
            make_line(series=series) for series in ("", "a b", 'odd"series', "a,b")
        ),
        "\n".join(
            [
                make_line(value="one"),
                make_line(value="1.0"),
                make_line(value=2**63),
                make_line(ts_ns=2**63),
                make_line(ts_ns=""),
            ]
        ),
        "\n".join([make_line() + "\r", make_line() + " ", make_line(ts_ns=-(2**63))])
        + "\n",
        "",
        None,
    ]
    return [
        (99, noon_plus(-100), make_line(value="9")),
        *((post_id, noon_plus(-50), body) for post_id, body in enumerate(bodies)),
    ]


def _design_jobs() -> list[tuple]:
    designs = (
        [("Arc", "P")],
        [("Arc_S", "P"), ("Arc", "S_P"), ("Arc", "S_P")],
        [None, ("Arc", None), (None, "P"), ("", "")],
        [(f"Line {i}", "S") for i in range(14)],
        [],
        None,
    )
    labs = (
        [("Alba", "ES"), ("Bo", "FR")],
        [("Alba", None)],
        [(None, "")],
        [None, ("Bo", "FR")],
        [],
        None,
        [("", "es")],
    )
    prescriptions = cycle(
        (*((sph, -0.25, 5, 0.0) for sph in (*POWERS, *INVALID_POWERS)), None)
    )
    jobs = [
        (ts, i or None, next(prescriptions), design, labs[i % len(labs)])
        for i, (ts, design) in enumerate(product(TIMESTAMP_STRINGS, designs))
    ]
    return jobs + jobs[:5]


def _documents() -> list[tuple]:
    prescription = {"sph": -14, "cyl": 0.25, "axis": 88, "Add": 1}
    job_with_lists = {
        "product_id": 2,
        "prescription": prescription,
        "design": [{"name": "Arc"}, None],
        "lab": [{"name": "Bo"}],
    }
    edge_case_lists = (None, [], [None], {"name": "Bo"}, "Bo", [{"name": 7}])
    edge_case_numbers = ("2", 2.5, True, 2**40)
    job_with_labid = {
        "timestamp": NOON_MS,
        "prescription": prescription,
        "index": 1.5,
        "labid": "Alba",
    }
    documents = [
        [
            {**job_with_lists, "timestamp": ts}
            for ts in (*TIMESTAMP_STRINGS, -7, 1.5, 2**63)
        ],
        [None, job_with_labid, 5, "text", [job_with_labid], {}, job_with_lists],
        [
            {**job_with_labid, "index": index}
            for index in (1.6, 2, 2.0, 10, 0, -1.5, "1.5", None, 1.6700000000000002)
        ],
        [{**job_with_lists, "labid": lab} for lab in (*LAB_IDS, None, 7)],
        [
            {**job_with_lists, "lab": value, "design": value}
            for value in edge_case_lists
        ],
        [
            {
                **job_with_lists,
                "product_id": value,
                "prescription": dict.fromkeys(prescription, value),
            }
            for value in edge_case_numbers
        ],
        [{**job_with_labid, "prescription": value} for value in (None, [], {"add": 1})],
        [],
        job_with_labid,
    ]
    valid_json = json.dumps([job_with_labid])
    edge_case_bodies = [
        '[{"index": 1.60}, {"index": 15e-1}]',
        valid_json[:-1],
        valid_json + "x",
        None,
        "",
    ]
    edge_case_bodies += [
        valid_json + ',{"end_of_text":0}',
        '[{}, {"note": 1, "note": {"a": 1, "a": 2}}, "{}"]',
    ]
    bodies = [*map(json.dumps, documents), *edge_case_bodies]
    rows = list(enumerate(bodies))
    return rows + rows[::3]
