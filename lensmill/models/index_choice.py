"""Learns which refractive index a lab chooses for a prescription."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from lensmill.functions.optics import index_band, max_power_meridian
from lensmill.operators.counts import valid_jobs_with_keys, count_by_power, sum_by
from lensmill.operators.evaluation import cached
from lensmill.operators.lookups import with_join_hint
from lensmill.operators.ranking import top_n_per_group
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sources.tables import read_table

TEST_FRACTION = Fraction(1, 5)


class IndexChoiceModel:
    """Predicts the most frequent index among the most similar training jobs.

    The index depends on the power, but some labs switch to a thinner material at lower powers. The model
    therefore looks up the lab and power first, then falls back to all labs for that power, then to the
    power band. The rules are count-based, so they train in one scan and are interpretable and deterministic.
    """

    def __init__(self, spark: SparkSession, path: str):
        lab_rules_layout = TableLayout("lab string, meridian double, lab_choice string")
        power_rules_layout = TableLayout("meridian double, power_choice string")
        self._rules = PublishedTable(
            spark, path, lab_rules_layout, power_rules=power_rules_layout
        )

    def fit(self, jobs: DataFrame, min_support: int = 2) -> None:
        """Fit and publish the rules. A lab-specific rule needs ``min_support`` jobs, as a single job may be an error.

        There are only five bands, so their rules are collected to the driver and stored in the table metadata.
        """
        with cached(count_by_power(jobs)) as counts:
            lab_rules = _most_frequent_index(counts, ["lab", "meridian"]).filter(
                col("count") >= min_support
            )
            power_rules = _most_frequent_index(counts, ["meridian"])
            bands = _most_frequent_index(
                counts.withColumn("band", index_band(col("meridian"))), ["band"]
            ).collect()
            fallback_rule = min(
                bands, key=lambda band: (-band["count"], band["n_index"]), default=None
            )
            self._rules.publish(
                lab_rules.select("lab", "meridian", col("n_index").alias("lab_choice")),
                power_rules=power_rules.select(
                    "meridian", col("n_index").alias("power_choice")
                ),
                about={
                    "band_choices": {band["band"]: band["n_index"] for band in bands},
                    "last_resort": fallback_rule and fallback_rule["n_index"],
                },
            )

    def predict(self, lenses: DataFrame) -> DataFrame:
        """Apply the published rules to add ``predicted_index`` to rows with ``lab``, ``sph`` and ``cyl``."""
        rules = self._rules.current()
        metadata = rules.about()
        band = index_band(col("meridian"))
        band_predictions = (
            when(band == name, choice)
            for name, choice in metadata["band_choices"].items()
        )
        prediction = coalesce(
            "lab_choice",
            "power_choice",
            *band_predictions,
            lit(metadata["last_resort"]),
        )
        return (
            lenses.withColumn("meridian", max_power_meridian(col("sph"), col("cyl")))
            .join(with_join_hint(rules.read()), ["lab", "meridian"], "left")
            .join(with_join_hint(rules.read("power_rules")), "meridian", "left")
            .select(*lenses.columns, prediction.alias("predicted_index"))
        )


def split_by_run(
    master: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split jobs into training and test sets, holding out the latest ``test_fraction`` of runs."""
    with cached(master.select("run_dir").distinct()) as runs:
        test_runs = runs.orderBy(desc("run_dir")).limit(
            math.ceil(runs.count() * test_fraction)
        )
        first_test_run = test_runs.agg(F.min("run_dir")).first()[0]
    is_test = col("run_dir") >= lit(first_test_run)
    return master.filter(~is_test), master.filter(is_test)


def index_choice_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the index choice model on the older runs and return its predictions for the latest runs.

    The latest fifth of the runs in ``master_jobs`` is held out. Returns the ``jobs`` count and the saved model's
    ``predicted_index`` for each ``lab``, ``sph``, ``cyl`` and actual ``n_index`` in those runs.
    """
    train_df, test_df = split_by_run(read_table(spark, data_dir, "master_jobs"))
    model = IndexChoiceModel(spark, output_dir or new_work_path(spark, "index-choice"))
    model.fit(train_df)
    grouped_jobs = valid_jobs_with_keys(test_df).groupBy(
        "lab", "prescription.sph", "prescription.cyl", "n_index"
    )
    return model.predict(grouped_jobs.agg(count("*").alias("jobs")))


def _most_frequent_index(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's most frequent index and its count, breaking ties by the lowest index."""
    index_counts = sum_by(counts, [*group_cols, "n_index"], "count")
    return top_n_per_group(
        index_counts, group_cols, [desc("count"), "n_index"], size=1
    ).drop("place")
