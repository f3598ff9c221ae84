"""Decodes, checks and encodes job messages. The same functions serve streams and tables.

A bad message never fails a job: it gets a ``status`` that says what is wrong, and
``accepted`` and ``rejected`` part the records by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    struct,
    to_json,
    when,
)

from lensmill.functions.job_data import JOB_DATA_PATTERN, prescription_from_data
from lensmill.functions.json_values import parse_json_object, variant_epoch_ms
from lensmill.functions.optics import (
    index_band,
    is_finite,
    job_meridian,
    max_power_meridian,
    prescription,
)
from lensmill.functions.point_lines import is_single_line
from lensmill.functions.times import is_valid_job_time
from lensmill.operators.evaluation import with_columns_once

STATUS_OK = "ok"
POSITION_COLUMNS = ("partition_id", "msg_offset")

# An enriched job as it is written in JSON.
_WIRE_POWERS_SCHEMA = "struct<sph: double, cyl: double>"
_WIRE_PRESCRIPTION_SCHEMA = "struct<sph: double, cyl: double, axis: int, add: double>"
WIRE_JOB_SCHEMA = f"timestamp bigint, lab_id string, index string, prescription {_WIRE_PRESCRIPTION_SCHEMA}"


def decode_jobs(
    records: DataFrame, text: str = "payload", *, strict: bool = False
) -> DataFrame:
    """Add ``status`` and the typed job (``ts_ms``, ``lab_id``, ``n_index``, ``prescription``).

    The job's columns are null unless the status is ``OK``. Time, axis and addition are optional
    and become null on their own when unreadable. With ``strict`` a bad message raises instead.
    """
    checked = _parse_jobs(
        records, text, timestamp="variant", prescription=_WIRE_PRESCRIPTION_SCHEMA
    )
    if strict:
        checked = checked.filter(
            assert_true(is_accepted(), concat_ws(": ", "status", text)).isNull()
        )
    values = (
        col(f"message.prescription.{name}") for name in ("sph", "cyl", "axis", "add")
    )
    typed = {
        "ts_ms": variant_epoch_ms(col("message.timestamp")),
        "lab_id": col("message.lab_id"),
        "n_index": col("message.index"),
        "prescription": prescription(*values),
    }
    return checked.select(*records.columns, "status", *_null_unless_accepted(typed))


def decode_keys(records: DataFrame, text: str = "payload") -> DataFrame:
    """Like ``decode_jobs``, but add only the views' keys: ``meridian``, ``n_index`` and ``lab``."""
    checked = _parse_jobs(records, text, prescription=_WIRE_POWERS_SCHEMA)
    keys = {
        "meridian": max_power_meridian(
            col("message.prescription.sph"), col("message.prescription.cyl")
        ),
        "n_index": col("message.index"),
        "lab": col("message.lab_id"),
    }
    return checked.select(*records.columns, "status", *_null_unless_accepted(keys))


def validate_jobs(records: DataFrame, text: str = "payload") -> DataFrame:
    """Add only ``status`` and ``lab_id``, which here names the sender of a bad message too if it can."""
    checked = _parse_jobs(records, text, prescription=_WIRE_POWERS_SCHEMA)
    return checked.select(*records.columns, "status", "message.lab_id")


def keyed_messages(records: DataFrame, text: str = "payload") -> DataFrame:
    """The records that hold a valid job, with its view keys."""
    return accepted(decode_keys(records, text))


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Add what raw and enriched messages share, ``ts_ms`` and ``lab_id``; each is null if unreadable."""
    return _parse_envelopes(records).drop("message")


def decode_raw(records: DataFrame) -> DataFrame:
    """Add ``ts_ms``, ``lab_id`` and a ``status`` that is ``OK`` if a point line can be written."""
    return (
        _parse_envelopes(records)
        .withColumn("status", _raw_message_status())
        .drop("message")
    )


def enrich_raw(records: DataFrame) -> DataFrame:
    """Decode raw messages and give each accepted one the prescription in its data and the index to suit."""
    data = col("message.data")
    status = _raw_message_status(bad_data=data.isNull() | ~data.rlike(JOB_DATA_PATTERN))
    checked = with_columns_once(_parse_envelopes(records, data="string"), status=status)
    enriched = with_columns_once(
        checked, prescription=when(is_accepted(), prescription_from_data(data))
    )
    return enriched.withColumn("n_index", index_band(job_meridian())).drop("message")


def is_accepted() -> Column:
    return col("status") == STATUS_OK


def accepted(decoded: DataFrame) -> DataFrame:
    """The records that passed every check."""
    return decoded.filter(is_accepted())


def rejected(
    decoded: DataFrame, keep: tuple[str, ...] = (*POSITION_COLUMNS, "payload")
) -> DataFrame:
    """The records for the quarantine: where each came from, its text and the ``reason``."""
    return decoded.filter(~is_accepted()).select(*keep, col("status").alias("reason"))


def wire_fields() -> list[Column]:
    """A typed job as the fields of ``WIRE_JOB``. JSON has no NaN or infinity, so such an addition is null."""
    addition = col("prescription.addition")
    values = struct(
        "prescription.sph",
        "prescription.cyl",
        "prescription.axis",
        when(is_finite(addition), addition).alias("add"),
    )
    return [
        col("ts_ms").alias("timestamp"),
        col("lab_id"),
        col("n_index").alias("index"),
        values.alias("prescription"),
    ]


def job_json() -> Column:
    """A typed job as JSON text on one line."""
    return to_json(struct(*wire_fields()))


def to_single_line_json(payload: Column) -> Column:
    """Valid JSON text with the same value on one line; a raw line break in it can only be spacing."""
    return replace(replace(payload, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def _parse_jobs(records: DataFrame, text: str, **further_fields: str) -> DataFrame:
    """Add an enriched job's lab, index and further fields as ``message``, and the ``status`` that follows."""
    message = parse_json_object(
        col(text), lab_id="string", index="string", **further_fields
    )
    sph = col("message.prescription.sph")
    cyl = col("message.prescription.cyl")
    status = _first_failed_check(
        malformed=col("message").isNull(),
        bad_lab=col("message.lab_id").isNull(),
        bad_index=col("message.index").isNull(),
        bad_prescription=~(is_finite(sph) & is_finite(cyl)),
    )
    return with_columns_once(records, message=message).withColumn("status", status)


def _parse_envelopes(records: DataFrame, **further_fields: str) -> DataFrame:
    message = parse_json_object(
        col("payload"), timestamp="bigint", lab_id="string", **further_fields
    )
    return with_columns_once(records, message=message).withColumns(
        {"ts_ms": col("message.timestamp"), "lab_id": col("message.lab_id")}
    )


def _raw_message_status(**further_faults: Column) -> Column:
    return _first_failed_check(
        malformed=col("message").isNull(),
        bad_timestamp=~is_valid_job_time(col("ts_ms")),
        bad_lab=~is_single_line(col("lab_id")),
        **further_faults,
    )


def _null_unless_accepted(columns: dict[str, Column]) -> list[Column]:
    is_ok = is_accepted()
    return [when(is_ok, column).alias(name) for name, column in columns.items()]


def _first_failed_check(**faults: Column) -> Column:
    """The name of the first condition that holds, or ``OK``."""
    return coalesce(
        *(when(holds, name) for name, holds in faults.items()), lit(STATUS_OK)
    )
