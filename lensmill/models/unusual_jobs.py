"""Score incoming jobs by how anomalous they are for their lab, to catch data entry errors before a lens is cut."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    struct,
    when,
)

from lensmill.functions.optics import (
    STANDARD_INDEXES,
    index_band,
    is_finite,
    is_off_grid,
)
from lensmill.operators.counts import valid_jobs_with_keys, with_view_keys
from lensmill.operators.evaluation import cached
from lensmill.operators.lookups import with_join_hint
from lensmill.operators.messages import POSITION_COLUMNS, accepted, decode_jobs
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import PublishedTable
from lensmill.sources.tables import read_table, stream_table
from lensmill.streaming.jobs import StreamJob

# Number of histogram bins per feature. Each bin has a cell index, numbered consecutively across all features.
FEATURE_BINS = {
    "sph": 44,
    "cyl": 46,
    "axis": 16,
    "addition": 12,
    "step": 2,
    "material": 30,
}

# Prior strength: each lab's histogram is smoothed with this many pseudo-counts from the global distribution.
PRIOR_JOBS = 50

# A job is flagged if the probability of any of its features in its lab is below this threshold.
ANOMALY_THRESHOLD = 0.001


class PrescriptionAnomalyModel:
    """Detects anomalies using per-lab histograms of sphere, cylinder, axis, addition, power step and material.

    Each lab's model is one row with at most one count per cell, regardless of history size. Small labs
    are scored mostly against the global histograms, and unseen labs fall back to them entirely.
    """

    _LAYOUT = TableLayout("lab string, lab_jobs bigint, seen map<int, bigint>")

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(spark, path, self._LAYOUT)

    def fit(self, jobs: DataFrame) -> None:
        """Compute the histograms in one scan and publish them."""
        cells = valid_jobs_with_keys(jobs).select(
            "lab", explode(array(*_feature_cells().values())).alias("cell")
        )
        with cached(cells.groupBy("lab", "cell").count()) as counts:
            global_counts = dict(counts.groupBy("cell").sum("count").collect())
            lab_histograms = counts.groupBy("lab").agg(
                (F.sum("count") / len(FEATURE_BINS)).cast("bigint").alias("lab_jobs"),
                map_from_entries(collect_list(struct("cell", "count"))).alias("seen"),
            )
            self._table.publish(
                lab_histograms,
                about={"common_chances": _smoothed_probabilities(global_counts)},
            )

    def score(self, jobs: DataFrame) -> DataFrame:
        """Add ``score`` (surprisal in bits), ``rarest_trait`` and ``is_unusual`` to jobs that have view keys."""
        model = self._table.current()
        global_probs = from_json(
            lit(str(model.about()["common_chances"])), "array<double>"
        )
        probs = {
            f"chance_of_{name}": _lab_probability(cell, global_probs)
            for name, cell in _feature_cells().items()
        }
        rarest_feature = least(
            *(
                struct(col(prob_col).alias("chance"), lit(name).alias("trait"))
                for name, prob_col in zip(FEATURE_BINS, probs)
            )
        )
        return (
            jobs.join(with_join_hint(model.read()), "lab", "left")
            .withColumns(probs)
            .select(
                *jobs.columns,
                (-reduce(add, map(log2, probs))).alias("score"),
                rarest_feature["trait"].alias("rarest_trait"),
                (rarest_feature["chance"] < ANOMALY_THRESHOLD).alias("is_unusual"),
            )
        )


class JobScoring(StreamJob):
    """Scores every valid job in a stream, using the latest published model for each micro-batch."""

    _LAYOUT = TableLayout(
        "partition_id bigint, msg_offset bigint, lab string, n_index string, sph double, cyl double, "
        "axis int, addition double, score double, rarest_trait string, is_unusual boolean"
    )

    def __init__(self, spark: SparkSession, path: str, model: PrescriptionAnomalyModel):
        super().__init__(spark, path)
        self.scores = self.output("scores", self._LAYOUT)
        self._model = model

    def transform(self, source: DataFrame) -> DataFrame:
        jobs = with_view_keys(accepted(decode_jobs(source)))
        return jobs.select(
            *POSITION_COLUMNS, "lab", "n_index", "prescription", "meridian"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self._model.score(batch_df).select(
            *POSITION_COLUMNS,
            "lab",
            "n_index",
            "prescription.*",
            "score",
            "rarest_trait",
            "is_unusual",
        )
        self.scores.append(scored_df, batch_id)


def unusual_prescription_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the anomaly model on each lab's prescription history and score the stream of enriched messages.

    Returns every valid record in ``job_messages`` with its partition, offset, values and ``score``. The rarer
    the job is for its lab in ``master_jobs``, the higher the score. Jobs flagged ``is_unusual`` should be
    reviewed before the lens is cut, starting with the feature named in ``rarest_trait``.
    """
    root = output_dir or new_work_path(spark, "unusual-jobs")
    model = PrescriptionAnomalyModel(spark, f"{root}/model")
    model.fit(read_table(spark, data_dir, "master_jobs"))
    job = JobScoring(spark, f"{root}/stream", model)
    job.drain(stream_table(spark, data_dir, "job_messages"))
    return job.scores.read()


def _feature_cells() -> dict[str, Column]:
    """Return the cell index expression for each feature of a job that has view keys."""
    sph, cyl, axis, addition = (
        col(f"prescription.{name}") for name in ("sph", "cyl", "axis", "addition")
    )
    indexes = lit(list(STANDARD_INDEXES))
    expected_position = array_position(indexes, index_band(col("meridian")))
    actual_position = array_position(indexes, col("n_index"))
    bins = {
        "sph": _bin(sph, -21, 1, FEATURE_BINS["sph"]),
        "cyl": _bin(-cyl, -11, 0.5, FEATURE_BINS["cyl"]),
        "axis": _bin(axis.cast("double"), -15, 15, FEATURE_BINS["axis"]),
        "addition": _bin(addition, -0.5, 0.5, FEATURE_BINS["addition"]),
        "step": is_off_grid(sph) | is_off_grid(cyl),
        "material": actual_position * len(STANDARD_INDEXES) + expected_position - 1,
    }
    cell_offsets = accumulate(FEATURE_BINS.values(), initial=0)
    return {
        feature: bins[feature].cast("int") + offset
        for feature, offset in zip(FEATURE_BINS, cell_offsets)
    }


def _bin(value: Column, start: float, width: float, num_bins: int) -> Column:
    """Return the bin index: 0 for null or non-finite values, otherwise clamped to ``[1, num_bins - 1]``."""
    position = least(greatest((value - start) / width, lit(0.0)), lit(num_bins - 2.0))
    return when(is_finite(value), floor(position) + 1).otherwise(0)


def _lab_probability(cell: Column, global_probs: Column) -> Column:
    """Return a cell's probability for the lab, smoothed with ``PRIOR_JOBS`` pseudo-counts."""
    cell_count, lab_total = (
        coalesce(count, lit(0)) for count in (col("seen")[cell], col("lab_jobs"))
    )
    return (cell_count + PRIOR_JOBS * global_probs[cell]) / (lab_total + PRIOR_JOBS)


def _smoothed_probabilities(counts: dict[int, int]) -> list[float]:
    """Return each cell's probability across all labs, with Laplace smoothing to avoid zero probabilities."""
    total_jobs = sum(counts.values()) // len(FEATURE_BINS)
    num_bins_by_cell = [
        num_bins for num_bins in FEATURE_BINS.values() for _ in range(num_bins)
    ]
    return [
        (counts.get(cell, 0) + 1) / (total_jobs + num_bins)
        for cell, num_bins in enumerate(num_bins_by_cell)
    ]
