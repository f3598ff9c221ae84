"""Time helpers that use exact integer epoch arithmetic, so results are independent of the session time zone."""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MS_PER_SECOND = 1_000
US_PER_SECOND = 1_000_000
NS_PER_SECOND = 1_000_000_000
NS_PER_MS = 1_000_000
NS_PER_US = 1_000
MS_PER_HOUR = HOUR * MS_PER_SECOND
NS_PER_HOUR = HOUR * NS_PER_SECOND

# Maximum valid job timestamp (year 2255); it still fits in 64 bits when converted to nanoseconds.
LATEST_JOB_MS = 9_000_000_000_000

# Length of one job stream interval, in seconds.
STREAM_INTERVAL = 120

_DIGITS = r"^[0-9]+\z"
_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_MINUTES_WITHOUT_SECONDS = r"(T\d\d:\d\d)(?!:)"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def time_bucket_from_ns(ts_ns: Column, seconds: int) -> Column:
    """Return the start timestamp of the epoch-aligned bucket containing the given epoch nanoseconds."""
    return timestamp_seconds(floor_div(ts_ns, seconds * NS_PER_SECOND) * seconds)


def time_bucket(instant: Column, seconds: int | Column) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned bucket."""
    micros = unix_micros(instant)
    return timestamp_micros(
        micros - pmod(micros, lit(seconds).cast("bigint") * US_PER_SECOND)
    )


def add_seconds(instant: Column, seconds: int | Column) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by local clock changes such as DST."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("bigint") * US_PER_SECOND
    )


def is_valid_job_time(ts_ms: Column) -> Column:
    """Check whether epoch milliseconds are between 0 and ``LATEST_JOB_MS`` inclusive. Never returns null."""
    return ts_ms.isNotNull() & ts_ms.between(0, LATEST_JOB_MS)


def ms_to_ns(ts_ms: Column) -> Column:
    """Convert epoch milliseconds to nanoseconds with integer multiplication, since a double would lose precision."""
    return ts_ms * NS_PER_MS


def utc_day(ts_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(ts_ms, DAY * MS_PER_SECOND).cast("int"))


def local_day(ts_ms: Column, zone: Column) -> Column:
    """Convert epoch milliseconds to a date in the named time zone."""
    return utc_day(unix_millis(from_utc_timestamp(timestamp_millis(ts_ms), zone)))


def folder_label(instant: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` in UTC, as used for landing and run directory names."""
    ts_ms = unix_millis(instant)
    day_seconds = pmod(floor_div(ts_ms, MS_PER_SECOND), lit(DAY))
    yyyymmdd = translate(utc_day(ts_ms).cast("string"), "-", "")
    hhmmss = (
        floor(day_seconds / HOUR) * 10_000
        + floor(day_seconds % HOUR / MINUTE) * 100
        + day_seconds % MINUTE
    )
    return concat(yyyymmdd, lit("_"), lpad(hhmmss.cast("string"), 6, "0"))


def period_label(instant: Column, seconds: int) -> Column:
    """Return the ``folder_label`` for the end of the epoch-aligned period containing a timestamp."""
    return folder_label(add_seconds(time_bucket(instant, seconds), seconds))


def label_to_timestamp(label: Column) -> Column:
    """Parse a ``folder_label`` string into a timestamp. Return null for malformed input."""
    return try_to_timestamp(concat(label, lit("Z")), lit("yyyyMMdd_HHmmssX"))


def folder_label_at(epoch_seconds: float) -> str:
    """Format epoch seconds in the same way as ``folder_label``."""
    return f"{datetime.fromtimestamp(epoch_seconds, timezone.utc):%Y%m%d_%H%M%S}"


def folder_label_now() -> str:
    return folder_label_at(time.time())


def parse_epoch_ms(text: Column) -> Column:
    """Parse a digit-only string as epoch milliseconds. Return null for other input or on 64-bit overflow."""
    return when(text.rlike(_DIGITS), text.try_cast("bigint"))


def iso_to_ms(text: Column) -> Column:
    """Convert an ISO-8601 timestamp with ``Z`` or an offset to epoch milliseconds. Return null if invalid."""
    with_seconds = regexp_replace(text, _MINUTES_WITHOUT_SECONDS, "$1:00")
    return when(
        text.rlike(_ISO_INSTANT), unix_millis(with_seconds.try_cast("timestamp"))
    )
