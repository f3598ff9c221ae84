"""Test running sums over groups that span multiple partitions against a Python reference."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql.functions import desc, lit

from lensmill.operators.ranking import with_running_sum
from tests.support import make_df, collect_sorted

SCHEMA = "lab string, meridian double, count bigint"


@pytest.fixture(scope="module")
def counts() -> list[tuple]:
    """Return skewed counts: one large lab with continuous powers, and small labs with ties and extreme values."""
    rng = Random(11)
    large_lab_rows = [
        ("Bo", rng.random() * 20, rng.randrange(1, 5)) for _ in range(600)
    ]
    small_lab_rows = [
        (lab, meridian, 2)
        for lab in ("", "Cis")
        for meridian in (0.0, 1.0, 1.0, math.inf)
    ]
    return [*small_lab_rows, *large_lab_rows, ("Dun", 3.0, 2**40)]


def test_running_sums_accumulate_across_range_partitions(wide_spark, counts):
    def count_jobs(lab_id: str, max_meridian: float = math.inf) -> int:
        return sum(
            count
            for lab, meridian, count in counts
            if lab == lab_id and meridian <= max_meridian
        )

    actual = with_running_sum(
        make_df(wide_spark, SCHEMA, counts), "count", within=["lab"], order=["meridian"]
    )
    expected = [
        (lab, meridian, count, count_jobs(lab, meridian), count_jobs(lab))
        for lab, meridian, count in counts
    ]
    assert collect_sorted(actual) == sorted(expected)


def test_running_count_ranks_rows_in_descending_order(wide_spark, counts):
    large_lab_rows = sorted(
        (row for row in counts if row[0] == "Bo"), key=lambda row: (-row[2], row[1])
    )
    actual = with_running_sum(
        make_df(wide_spark, SCHEMA, counts),
        lit(1),
        ["lab"],
        [desc("count"), "meridian"],
    )
    expected = [
        (*row, rank, len(large_lab_rows))
        for rank, row in enumerate(large_lab_rows, start=1)
    ]
    assert collect_sorted(actual.filter("lab = 'Bo'")) == sorted(expected)
