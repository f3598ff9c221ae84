"""Test the payload schema profile against a reference built on Python's JSON parser."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from lensmill.plans.payload_profile import TOPICS, payload_schema_profile
from lensmill.sources.tables import read_table
from tests.support import make_record, collect_sorted, write_table

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def members(obj: dict, parent_path: str = ""):
    for key, child in obj.items():
        path = f"{parent_path}/{key.replace('~', '~0').replace('/', '~1')}"
        yield path, JSON_TYPE_NAMES.get(type(child), "number")
        if isinstance(child, dict):
            yield from members(child, path)


def try_parse_json(payload: str | None):
    try:
        # NaN and Infinity are not standard JSON, so use ``int`` to reject them.
        return json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None


def profile_in_python(spark, data_dir: str) -> list[tuple]:
    rows = []
    for table in TOPICS:
        records = collect_sorted(
            read_table(spark, data_dir, table).select("arrived_at", "payload")
        )
        objects = [
            (arrived_at, try_parse_json(payload))
            for arrived_at, payload in records
            if isinstance(try_parse_json(payload), dict)
        ]
        arrivals_by_field = defaultdict(list)
        for arrived_at, obj in objects:
            for field in members(obj):
                arrivals_by_field[field].append(arrived_at)
        rows += [
            (
                table,
                *field,
                len(times),
                len(times) / len(objects),
                min(times),
                max(times),
            )
            for field, times in arrivals_by_field.items()
        ]
    return sorted(rows)


@pytest.fixture
def odd_keys_dir(spark, tmp_path) -> str:
    payloads = [
        r'{"a/b": {"~": {"": null}}, "A": "7", "a ": [{"inside": 1}], "\u0061": 7, "é\"": "{}", "q": "\\"}',
        '{"a": {"gone": 1}, "a": {"b": true, "b": "true", "c": -1e999}, "z": 1, "z": null}',
        """{"'": "'", "n": {"x": NaN}}""",
        """{"'": "'", "n": {}}""",
    ]
    for table in TOPICS:
        write_table(
            tmp_path,
            table,
            [make_record(i, payload, i) for i, payload in enumerate(payloads)],
        )
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["generated_dir", "awkward_dir", "odd_keys_dir"])
def test_profile_matches_python_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted(payload_schema_profile(spark, data_dir)) == profile_in_python(
        spark, data_dir
    )
