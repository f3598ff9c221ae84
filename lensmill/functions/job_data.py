"""Decode a prescription from the ``data`` bytes of a raw job.

The bytes are hex-encoded with a ``0x`` prefix. The first nine bytes encode the prescription:

=====  ==================================================
0-2    sphere: whole dioptres, sign, quarters
3-5    cylinder: same layout, always in minus form
6-7    addition: whole dioptres, quarters
8      axis, in five-degree steps
=====  ==================================================
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, expr, substring

from lensmill.functions.optics import prescription

JOB_DATA_PATTERN = r"^0x[0-9A-Fa-f]{18,}\z"

# Each byte maps to a level from 0 to 100. Every threshold the level reaches adds one whole dioptre.
LEVELS = 101
POWER_THRESHOLDS = (6, 23, 39, 54, 68, 78, 86, 91, 96, 98)
ADDITION_THRESHOLDS = (20, 47, 77)

# Axes are 0, 5, ... 85 degrees.
AXIS_STEP = 5
AXIS_POSITIONS = 18


def bucketize_byte(byte: Column, thresholds: Sequence[int]) -> Column:
    """Count the ascending ``thresholds`` at or below the byte's level, using one lookup in a constant array."""
    buckets = ", ".join(str(bisect_right(thresholds, level)) for level in range(LEVELS))
    return expr(f"array({buckets})")[byte % LEVELS]


def apply_parity_sign(value: Column, byte: Column) -> Column:
    """Negate ``value`` if the byte is even; return it unchanged if the byte is odd."""
    return value * (byte % 2 * 2 - 1)


def decode_quarter_dioptres(byte: Column) -> Column:
    """Decode a byte as 0, 0.25, 0.5 or 0.75 dioptres."""
    return byte % 4 / 4


def to_minus_cylinder(power: Column) -> Column:
    """Return the cylinder power as a non-positive value, never -0.0."""
    return 0.0 - F.abs(power)


def decode_axis(byte: Column) -> Column:
    """Decode a byte as an axis in degrees."""
    return byte % AXIS_POSITIONS * AXIS_STEP


def prescription_from_data(data: Column) -> Column:
    """Decode a hex string matching ``JOB_DATA_PATTERN`` into a prescription struct."""
    byte_cols = [
        conv(substring(data, 3 + 2 * i, 2), 16, 10).cast("int") for i in range(9)
    ]

    def decode_power(whole: Column, sign: Column, fraction: Column) -> Column:
        return apply_parity_sign(
            bucketize_byte(whole, POWER_THRESHOLDS), sign
        ) + decode_quarter_dioptres(fraction)

    return prescription(
        sph=decode_power(*byte_cols[0:3]),
        cyl=to_minus_cylinder(decode_power(*byte_cols[3:6])),
        axis=decode_axis(byte_cols[8]),
        addition=bucketize_byte(byte_cols[6], ADDITION_THRESHOLDS)
        + decode_quarter_dioptres(byte_cols[7]),
    )
