"""Column expressions for arrays of spans. A span has a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    struct,
    transform,
    zip_with,
)

from lensmill.functions.binding import let


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values``. ``combine`` must be associative with identity 0.

    Appending to an array copies it, so this uses log n passes with a doubling stride instead.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(array_size(initial) + 1))), initial, scan_step
        )

    return let(values.cast("array<int>"), scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""

    def build_spans(starts: Column, max_ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(max_ends, i - 1), lit(True))
        )
        new_ends = F.filter(
            max_ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            new_starts,
            new_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def merge(sorted_spans: Column) -> Column:
        running_max = running(sorted_spans["end"], greatest)
        return let(
            sorted_spans["start"],
            lambda starts: let(
                running_max, lambda max_ends: build_spans(starts, max_ends)
            ),
        )

    return let(spans, merge)


def replace_spans(parts: Column, spans: Column, replacement: str) -> Column:
    """Concatenate an array of strings, substituting ``replacement`` for each span. Spans must already be merged."""

    def join_gaps(items: Column, bounds: Column) -> Column:
        starts = concat(array(lit(0)), bounds["end"])
        ends = concat(bounds["start"], array(array_size(items)))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: array_join(F.slice(items, start + 1, end - start), ""),
        )
        return array_join(gaps, replacement)

    return let(parts, lambda items: let(spans, lambda bounds: join_gaps(items, bounds)))
