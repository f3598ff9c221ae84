"""Test models against brute-force references, simple baselines and held-out data."""

from __future__ import annotations

import math
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from lensmill.models import (
    forecast,
    index_choice,
    lab_segments,
    stock_centres,
    unusual_jobs,
)
from lensmill.operators.counts import valid_jobs_with_keys
from lensmill.operators.messages import accepted, decode_jobs, job_json
from lensmill.sources.tables import read_table, table_path
from tests.support import NOON_MS, make_df, make_master_job, collect_sorted

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


@pytest.fixture(params=["generated_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def history(spark, data_dir: str) -> pd.DataFrame:
    jobs = (
        read_table(spark, data_dir, "master_jobs")
        .select("*", "prescription.*")
        .drop("prescription")
    )
    jobs_pdf = jobs.toArrow().to_pandas()
    return jobs_pdf.assign(
        meridian=np.maximum(jobs_pdf.sph.abs(), (jobs_pdf.sph + jobs_pdf.cyl).abs())
    )


def filter_valid_jobs(jobs: pd.DataFrame) -> pd.DataFrame:
    return jobs[jobs.lab_id.notna() & jobs.n_index.notna() & np.isfinite(jobs.meridian)]


def test_power_centres_match_brute_force_k_means(spark, data_dir):
    jobs = history(spark, data_dir)
    pairs = jobs[jobs.sph.between(-20, 20) & jobs.cyl.between(-20, 20)][
        ["sph", "cyl"]
    ].to_numpy()
    centres = np.array(
        [
            (-6, -3),
            (-6, -0.5),
            (-2, -3),
            (-2, -0.5),
            (2, -3),
            (2, -0.5),
            (6, -3),
            (6, -0.5),
        ]
    )
    for _ in range(20):
        nearest = ((pairs[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for cluster_id in set(nearest):
            centres[cluster_id] = pairs[nearest == cluster_id].mean(axis=0)
    expected = np.column_stack(
        [range(1, 9), centres, np.bincount(nearest, minlength=8)]
    )
    actual = collect_sorted(stock_centres.stock_power_centres(spark, data_dir))
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_ties_use_lowest_cluster_id_and_empty_clusters_keep_their_centres(spark):
    jobs = make_df(
        spark,
        "master_jobs",
        [make_master_job(sph=0.0, cyl=0.0), make_master_job(sph=20.25)],
    )
    centres = stock_centres.fit_power_centres(jobs, start=[(-1.0, 0.0), (1.0, 0.0)])
    assert collect_sorted(centres) == [(1, 0.0, 0.0, 1), (2, 1.0, 0.0, 0)]


def test_segments_fit_at_least_as_well_as_quartile_baseline(spark, data_dir, tmp_path):
    jobs = filter_valid_jobs(history(spark, data_dir))
    counts = pd.crosstab(
        jobs.lab_id, pd.cut(jobs.meridian, [-1, 1, 2.5, 4.5, 8, math.inf], labels=False)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    master = read_table(spark, data_dir, "master_jobs")
    version = lab_segments.publish_segments(
        lab_segments.build_lab_profiles(master), str(tmp_path)
    )
    labs = version.read().toPandas().set_index("lab").sort_index()
    assert list(labs.jobs.items()) == list(counts.sum(axis=1).items())
    means = profiles.groupby(labs.segment).mean()
    np.testing.assert_allclose(
        [row[2:] for row in collect_sorted(version.read(lab_segments.SEGMENTS))], means
    )
    distances = np.linalg.norm(
        profiles.to_numpy() - means.loc[labs.segment].to_numpy(), axis=1
    )
    np.testing.assert_allclose(labs.distance, distances, atol=1e-12)

    sorted_profiles = profiles.to_numpy()[
        np.argsort((profiles[3] + profiles[4]).to_numpy(), kind="stable")
    ]
    baseline_sse = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(sorted_profiles, 4)
    )
    assert (labs.distance**2).sum() <= baseline_sse + 1e-12


def test_labs_with_equal_profiles_share_a_segment(spark, tmp_path):
    jobs = [
        make_master_job(lab, sph=9.0 if lab == "E" else 0.5) for lab in "ABCDE" * 20
    ]
    jobs += [make_master_job("Small")] * 19
    profiles = lab_segments.build_lab_profiles(make_df(spark, "master_jobs", jobs))
    labs = collect_sorted(lab_segments.publish_segments(profiles, str(tmp_path)).read())
    assert labs == [*((lab, 20, 1, 0.0) for lab in "ABCD"), ("E", 20, 2, 0.0)]


def test_index_choice_beats_per_power_mode_baseline_on_latest_runs(
    spark, generated_dir
):
    jobs = history(spark, generated_dir)
    runs = sorted(jobs.run_dir.unique())
    is_test = jobs.run_dir.isin(runs[-math.ceil(len(runs) / 5) :])
    training = filter_valid_jobs(jobs[~is_test])
    test = filter_valid_jobs(jobs[is_test])
    mode_by_power = training.groupby("meridian").n_index.agg(
        lambda indexes: indexes.mode().min()
    )
    baseline_accuracy = (test.meridian.map(mode_by_power) == test.n_index).mean()

    result = index_choice.index_choice_model(spark, generated_dir).toPandas()
    assert (
        result.jobs.sum() == len(test)
        and not result.duplicated(["lab", "sph", "cyl", "n_index"]).any()
    )
    assert set(result.predicted_index) <= set(training.n_index)
    assert (
        result.jobs[result.predicted_index == result.n_index].sum() / len(test)
        > baseline_accuracy + 0.05
    )


def test_index_choice_falls_back_from_lab_to_power_to_band(spark, tmp_path):
    choices = [("Alba", "1.5", 1.0)] * 5 + [("Early", "1.53", 1.0)] * 2
    choices += [("Slip", "0", 1.0), ("Alba", "1.7", 9.0)]
    training = make_df(
        spark, "master_jobs", [make_master_job(*choice, cyl=0.0) for choice in choices]
    )
    index_choice.IndexChoiceModel(spark, str(tmp_path)).fit(training)
    expected = [
        ("Early", 1.0, 0.0, "1.53"),
        ("New", -1.0, 0.0, "1.5"),
        ("New", 3.0, 0.0, "1.5"),
        ("New", 12.0, 0.0, "1.7"),
        ("Slip", 1.0, 0.0, "1.5"),
    ]
    lenses = make_df(spark, "lab string, sph double, cyl double", expected)
    assert (
        collect_sorted(
            index_choice.IndexChoiceModel(spark, str(tmp_path)).predict(lenses)
        )
        == expected
    )


def test_split_holds_out_latest_fifth_of_runs_even_without_valid_jobs(spark):
    rows = [
        make_master_job(None if run == "f" else "Alba", run=run) for run in "abcdef"
    ]
    jobs = make_df(spark, "master_jobs", rows)
    training, test = (
        collect_sorted(split.select("run_dir"))
        for split in index_choice.split_by_run(jobs)
    )
    assert (training, test) == ([*zip("abcd")], [*zip("ef")])


def test_forecast_beats_hourly_mean_baseline(spark, generated_dir):
    first_hour = (forecast.TARGET_DAY - date(1970, 1, 1)).days * 24
    jobs = history(spark, generated_dir).dropna(subset=["lab_id", "ts_ms"])
    jobs = jobs.assign(hour=(jobs.ts_ms // HOUR_MS).astype(int) - first_hour)
    training = jobs[jobs.hour.between(-21 * 24, -1)]
    grid = pd.MultiIndex.from_product([sorted(training.lab_id.unique()), range(24)])
    baseline = (
        training.groupby(["lab_id", training.hour % 24])
        .size()
        .reindex(grid, fill_value=0)
        .to_numpy()
        / 21
    )
    actual = (
        jobs.groupby(["lab_id", "hour"]).size().reindex(grid, fill_value=0).to_numpy()
    )

    result = collect_sorted(forecast.production_forecast(spark, generated_dir))
    expected = [
        (lab, (first_hour + hour) * HOUR_MS * 1000, count)
        for (lab, hour), count in zip(grid, actual)
    ]
    assert [row[:3] for row in result] == expected
    predicted = np.array([row[3] for row in result])
    assert (predicted >= 0).all() and ((predicted - actual) ** 2).sum() < (
        (baseline - actual) ** 2
    ).sum()


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    lag_days = [lag for lag in range(1, 22) for _ in range(1 if lag % 7 else 8)]
    seasonal_rows = [make_master_job(ts_ms=NOON_MS - lag * DAY_MS) for lag in lag_days]
    out_of_window_rows = [
        make_master_job(lab, ts_ms=NOON_MS + day * DAY_MS)
        for lab in ("Alba", "Bo")
        for day in (-22, 0, 1)
    ]
    invalid_rows = [
        make_master_job(None, ts_ms=NOON_MS - DAY_MS),
        make_master_job(ts_ms=None),
    ]
    master = make_df(
        spark, "master_jobs", seasonal_rows + out_of_window_rows + invalid_rows
    )
    result = collect_sorted(forecast.forecast_day(master, date(2024, 4, 9)))
    assert [row[2] for row in result] == pytest.approx([0] * 12 + [8] + [0] * 11)


def test_entry_errors_score_above_held_out_jobs(spark, generated_dir, tmp_path):
    training, test = index_choice.split_by_run(
        read_table(spark, generated_dir, "master_jobs")
    )
    model = unusual_jobs.PrescriptionAnomalyModel(spark, str(tmp_path))
    model.fit(training)
    assert model.score(valid_jobs_with_keys(test)).toPandas().is_unusual.mean() < 0.03

    # Synthetic entry errors: a dropped decimal point, a cylinder with the wrong sign, an extra digit in the axis.
    clean_jobs = test.where(
        "prescription.sph <= -1 AND prescription.cyl <= -3 AND prescription.axis >= 20"
    )
    for feature, factor in [("sph", -100), ("cyl", -1), ("axis", 10)]:
        corrupted_col = col("prescription").withField(
            feature, col(f"prescription.{feature}") * factor
        )
        scores = model.score(
            valid_jobs_with_keys(clean_jobs.withColumn("prescription", corrupted_col))
        ).toPandas()
        assert len(scores) > 20 and (scores.rarest_trait == feature).mean() > 0.5
        assert (
            scores.score.mean()
            > model.score(valid_jobs_with_keys(clean_jobs)).toPandas().score.mean() + 2
        )


def test_anomaly_query_flags_most_entry_errors_with_few_false_positives(
    spark, generated_dir, tmp_path
):
    records = read_table(spark, generated_dir, "job_messages")
    jobs = accepted(decode_jobs(records))
    # Synthetic entry errors in a separate topic partition: the sphere value is missing its decimal point.
    corrupted_col = col("prescription").withField("sph", col("prescription.sph") * 100)
    corrupted_jobs = jobs.where("abs(prescription.sph) >= 1").withColumns(
        {"prescription": corrupted_col, "partition_id": lit(-1)}
    )
    all_records = (
        jobs.unionByName(corrupted_jobs)
        .withColumn("payload", job_json())
        .select(*records.columns)
    )
    all_records.write.parquet(table_path(str(tmp_path), "job_messages"))
    (tmp_path / "master_jobs.parquet").symlink_to(
        table_path(generated_dir, "master_jobs")
    )
    scores = unusual_jobs.unusual_prescription_scores(spark, str(tmp_path)).toPandas()
    anomaly_rates = scores.groupby(scores.partition_id < 0).is_unusual.mean()
    assert anomaly_rates[True] > 0.85 and anomaly_rates[False] < 0.03


def test_anomalies_are_scored_per_lab(spark, tmp_path):
    rng = Random(8)
    high_power = make_master_job("Strong", "1.74", -12.0)
    low_power = make_master_job("Mild", "1.5", -0.5)
    model = unusual_jobs.PrescriptionAnomalyModel(spark, str(tmp_path))
    model.fit(
        make_df(
            spark, "master_jobs", rng.choices([high_power, low_power], [1, 30], k=6_000)
        )
    )
    new_jobs = [
        *(make_master_job(lab, "1.74", -12.0) for lab in ("Mild", "Strong", "Unknown")),
        make_master_job("Wild", "", 1e300, -1e300, axis=None, addition=math.nan),
    ]
    scores = model.score(valid_jobs_with_keys(make_df(spark, "master_jobs", new_jobs)))
    expected = [("Mild", True), ("Strong", False), ("Unknown", False), ("Wild", True)]
    assert collect_sorted(scores.select("lab", "is_unusual")) == expected
    assert all(
        0 <= score < math.inf for (score,) in collect_sorted(scores.select("score"))
    )
