"""Repairs enriched messages that were rejected only for formatting errors, so they can be replayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    get,
    lit,
    lower,
    nullif,
    replace,
    trim,
    when,
)

from lensmill.functions.json_values import parse_single_value
from lensmill.functions.optics import (
    index_band,
    is_finite,
    is_valid_job,
    job_meridian,
    prescription,
)
from lensmill.functions.times import iso_to_ms
from lensmill.operators.evaluation import with_columns_once
from lensmill.operators.lookups import with_join_hint
from lensmill.operators.messages import (
    POSITION_COLUMNS,
    decode_jobs,
    decode_keys,
    job_json,
    rejected,
)
from lensmill.session import new_work_path
from lensmill.sources.tables import read_table, stream_table
from lensmill.sources.topics import FolderTopic, Topic
from lensmill.streaming.jobs import StreamJob

RECOVERED_TOPIC = "recovered_jobs"

# Opticians' notation for zero power.
PLANO_ALIASES = ("plano", "pl")

# Spark reads any JSON value as a string, accepts single quotes, and parses a single object as a one-element array.
_LENIENT_JOBS_SCHEMA = (
    "array<struct<timestamp: string, lab_id: string, labid: string, index: string, "
    "prescription: struct<sph: string, cyl: string, axis: string, add: string>>>"
)


def repair_jobs(records_df: DataFrame) -> DataFrame:
    """Parse payloads leniently and return the records containing exactly one valid job, with that job's columns.

    Tolerates single quotes, an enclosing array, the legacy key ``labid``, numbers encoded as strings and
    vice versa, decimal commas, and a missing or empty index, which defaults to the index band for the power.
    Powers are never imputed, existing indexes are never overwritten, and trailing content is rejected.
    """
    jobs = col("jobs")
    is_single_value = parse_single_value(col("payload"), lenient=True).isNotNull()
    parsed_df = with_columns_once(
        records_df,
        jobs=when(is_single_value, from_json("payload", _LENIENT_JOBS_SCHEMA)),
    )
    job = when(array_size(jobs) == 1, get(jobs, 0))
    raw_prescription = job["prescription"]
    sph, cyl, addition = (
        _parse_dioptres(raw_prescription[name]) for name in ("sph", "cyl", "add")
    )
    typed_df = with_columns_once(
        parsed_df,
        ts_ms=coalesce(
            job["timestamp"].try_cast("bigint"), iso_to_ms(job["timestamp"])
        ),
        lab_id=coalesce(job["lab_id"], job["labid"]),
        n_index=nullif(_normalise_decimal_separator(job["index"]), lit("")),
        prescription=prescription(
            sph, cyl, raw_prescription["axis"].try_cast("int"), addition
        ),
    )
    repaired_df = typed_df.withColumn(
        "n_index", coalesce("n_index", index_band(job_meridian()))
    )
    return repaired_df.filter(
        is_valid_job() & is_finite(col("n_index").try_cast("double"))
    ).drop("jobs")


class Recovery(StreamJob):
    """Repairs jobs rejected by the speed layer where possible and republishes them in the wire format.

    Lenient parsing accepts any value as a lab ID, so only jobs from the registered ``labs`` are published.
    """

    def __init__(
        self, spark: SparkSession, path: str, labs: DataFrame, recovered_topic: Topic
    ):
        super().__init__(spark, path)
        self._lab_ids = labs.select("lab_id")
        self._recovered_topic = recovered_topic

    def transform(self, source: DataFrame) -> DataFrame:
        return repair_jobs(
            rejected(
                decode_keys(source),
                keep=(*POSITION_COLUMNS, "msg_key", "payload", "arrived_at"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        jobs_df = batch_df.join(with_join_hint(self._lab_ids), "lab_id", "left_semi")
        topic = lit(RECOVERED_TOPIC).alias("topic")
        records_df = jobs_df.select(
            *POSITION_COLUMNS,
            topic,
            "msg_key",
            job_json().alias("payload"),
            "arrived_at",
        )
        self._recovered_topic.publish(records_df, self.stream_id, batch_id)


def rejected_jobs_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the enriched messages, then repair and republish the rejected jobs that are recoverable.

    These lenses were produced but are missing from every view. Each job is returned as the speed layer would
    decode it, with its partition and offset in ``job_messages``. Only jobs whose lab is in ``labs`` are accepted.
    """
    root = output_dir or new_work_path(spark, "recovery")
    topic = FolderTopic(spark, f"{root}/jobs")
    job = Recovery(spark, root, read_table(spark, data_dir, "labs"), topic)
    job.drain(stream_table(spark, data_dir, "job_messages"))
    return decode_jobs(topic.read()).select(
        *POSITION_COLUMNS, "ts_ms", "lab_id", "n_index", "prescription.*"
    )


def _parse_dioptres(text: Column) -> Column:
    """Parse a lens power from a string, accepting a plus sign, a decimal comma or a plano alias for zero."""
    number = _normalise_decimal_separator(text).try_cast("double")
    return when(lower(trim(text)).isin(*PLANO_ALIASES), 0.0).otherwise(number)


def _normalise_decimal_separator(text: Column) -> Column:
    return replace(text, lit(","), lit("."))
