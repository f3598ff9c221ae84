"""Line protocol for monitoring points: ``SERIES,lab_id="LAB",index="INDEX" value=AMOUNT NANOSECONDS``.

The index tag is optional. Values are not escaped, so they cannot contain line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)

from lensmill.functions.times import ms_to_ns

PRODUCTION_SERIES = "total_production"

_POINT_LINE = (
    r'^([^, ]+),lab_id="([^"]*)"(,index="([^"]*)")? value=(-?[0-9]+) (-?[0-9]+)\z'
)


def is_single_line(tag: Column) -> Column:
    """Check that a tag value is non-null and contains no CR or LF. Never returns null."""
    return tag.isNotNull() & ~tag.contains("\n") & ~tag.contains("\r")


def point_line(ts_ms: Column, lab_id: Column, n_index: Column | None = None) -> Column:
    """Format the line protocol record for one produced lens, with an index tag if ``n_index`` is given."""
    tags = [lit(f'{PRODUCTION_SERIES},lab_id="'), lab_id]
    if n_index is not None:
        tags += [lit('",index="'), n_index]
    return concat(*tags, lit('" value=1 '), ms_to_ns(ts_ms).cast("string"))


def extract_timestamp_ns(line: Column) -> Column:
    """Extract the trailing nanosecond timestamp from a line, regardless of its tag values."""
    return substring_index(line, " ", -1).try_cast("bigint")


def split_point_line(line: Column) -> Column:
    """Split a line for ``parse_point_parts`` using a single regex match. A malformed line yields one element."""
    return split(regexp_replace(line, _POINT_LINE, "$1\n$2\n$3\n$4\n$5\n$6"), "\n")


def parse_point_parts(parts: Column) -> dict[str, Column]:
    """Parse a split line into typed columns. The line is valid if ``amount`` and ``ts_ns`` are both non-null."""
    series, lab_id, index_tag, n_index, amount, ts_ns = (
        get(parts, i) for i in range(6)
    )
    return {
        "series": series,
        "lab_id": lab_id,
        "n_index": when(index_tag != "", n_index),
        "ts_ns": ts_ns.try_cast("bigint"),
        "amount": amount.try_cast("bigint"),
    }
