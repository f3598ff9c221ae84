"""Tests comparing approximate aggregates with exact values computed in plain Python."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from lensmill.plans import estimates
from tests.support import NOON_MS, make_df, make_master_job, make_point, collect_sorted


@pytest.fixture(scope="module")
def jobs() -> list[tuple]:
    """Generate skewed jobs across three runs: one dominant, one small and one tiny (lab, index) group."""
    rng = Random(6)
    group_sizes = {("Alba", "1.6"): 60_000, ("Bo", "1.5"): 2_000, ("", ""): 3}
    return [
        make_master_job(
            lab,
            index,
            sph=int(rng.gauss(0, 12)) / 4,
            cyl=-rng.randrange(12) / 4,
            axis=rng.randrange(0, 180, 5),
            run=rng.choice("abc"),
        )
        for (lab, index), size in group_sizes.items()
        for _ in range(size)
    ]


@pytest.fixture(scope="module")
def master(spark, jobs):
    null_job = (None, None, None, None, "a")
    invalid_jobs = [
        make_master_job(sph=math.nan),
        make_master_job(cyl=None),
        make_master_job(None),
        null_job,
    ]
    return make_df(spark, "master_jobs", jobs + invalid_jobs)


def test_small_sketches_approximate_distinct_prescription_counts(master, jobs):
    sketches_df = estimates.sketch_prescriptions(master)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 10_000
    rows = estimates.distinct_prescriptions(sketches_df).collect()
    expected_scopes = {("lab", "Alba"), ("lab", "Bo"), ("lab", ""), ("all", None)}
    assert {(row.scope, row.lab) for row in rows} == expected_scopes
    for row in rows:
        prescriptions = [job[2] for job in jobs if row.lab in (None, job[0])]
        assert row.jobs == len(prescriptions)
        assert row.distinct_prescriptions == pytest.approx(
            len(set(prescriptions)), rel=0.04
        )


def test_signed_zeros_count_as_same_prescription(spark):
    plano_jobs = [
        make_master_job(sph=zero, cyl=zero, addition=zero) for zero in (0.0, -0.0)
    ]
    plano_df = make_df(spark, "master_jobs", plano_jobs)
    estimates_df = estimates.distinct_prescriptions(
        estimates.sketch_prescriptions(plano_df)
    )
    assert collect_sorted(estimates_df) == [("all", None, 2, 1), ("lab", "Alba", 2, 1)]
    assert (
        repr(collect_sorted(estimates.frequent_prescriptions(plano_df)))
        == "[(0.0, 0.0, 90, 0.0, 2, 2)]"
    )


def test_empty_input_returns_overall_estimate(spark, empty_dir):
    assert collect_sorted(
        estimates.approx_distinct_prescriptions(spark, empty_dir)
    ) == [("all", None, 0, 0)]


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = Random(7)
    delays = {
        "Alba": sorted(int(rng.lognormvariate(8, 2)) - 500 for _ in range(80_000)),
        "Bo": [-(6 * 10**11), 5, 5, NOON_MS + 1],
        "Cis": [7],
    }
    points = [
        make_point(lab, (NOON_MS - delay) * 10**6 + 999_999)
        for lab in delays
        for delay in delays[lab]
    ]
    rng.shuffle(points)
    points_df = make_df(spark, "production_points", [*points, make_point(ts_ns=None)])
    rows = collect_sorted(estimates.delay_quantiles(points_df))
    assert [row[:2] for row in rows] == [
        (lab, len(values)) for lab, values in delays.items()
    ]
    for lab, count, *quantiles in rows:
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays[lab], quantile) + 1
            max_rank = bisect_right(delays[lab], quantile)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_stratified_samples_are_uniform_and_weighted_by_index(master, jobs, tmp_path):
    # Sort by power so that sampling only the first rows would be heavily biased.
    sample_df = estimates.publish_power_sample(
        master.orderBy("prescription.sph"), str(tmp_path)
    )
    weights = dict(sample_df.groupBy("n_index").sum("weight").collect())
    assert weights == pytest.approx({"1.6": 60_000, "1.5": 2_000, "": 3})
    cdf_rows = estimates.sample_power_cdf(sample_df).collect()
    assert len(cdf_rows) == 3 * 12
    for row in cdf_rows:
        prescriptions = [
            prescription
            for _, _, prescription, index, _ in jobs
            if index == row.n_index
        ]
        powers = [max(abs(sph), abs(sph + cyl)) for sph, cyl, *_ in prescriptions]
        exact_cdf = sum(power <= row.dioptres for power in powers) / len(powers)
        assert (row.jobs, row.sample_jobs) == (len(powers), min(len(powers), 2_000))
        assert row.share_up_to == pytest.approx(
            exact_cdf, abs=0.04 if len(powers) > 2_000 else 1e-12
        )
