"""Optical calculations and validity checks for prescriptions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnan, rint, struct, when

# Refractive index of the lens material by power, as (inclusive upper bound in dioptres, index).
INDEX_BANDS = (
    (1.0, "1.5"),
    (2.5, "1.53"),
    (4.5, "1.6"),
    (8.0, "1.67"),
    (math.inf, "1.74"),
)
STANDARD_INDEXES = tuple(index for _, index in INDEX_BANDS)
NO_INDEX = "0"

# Step size of prescribed powers, in dioptres.
POWER_STEP = 0.25


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null; supports Parquet predicate pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_off_grid(power: Column) -> Column:
    """Check whether a finite power is not a multiple of ``POWER_STEP``. False for NaN and infinity."""
    steps = power / POWER_STEP
    return steps != rint(steps)


def max_power_meridian(sph: Column, cyl: Column) -> Column:
    """Return the larger absolute power of the two principal meridians, or null if either input is null."""
    cross_power = sph + cyl
    return when(cross_power.isNotNull(), greatest(F.abs(sph), F.abs(cross_power)))


def index_band(power: Column) -> Column:
    """Map a power to its refractive index. Return ``NO_INDEX`` for NaN and null for null."""
    band = when(isnan(power), NO_INDEX)
    for max_power, index in INDEX_BANDS:
        band = band.when(power <= max_power, index)
    return band


def prescription(sph: Column, cyl: Column, axis: Column, addition: Column) -> Column:
    """Build the typed prescription struct."""
    return struct(
        sph.alias("sph"),
        cyl.alias("cyl"),
        axis.alias("axis"),
        addition.alias("addition"),
    )


def job_meridian() -> Column:
    """Return the absolute power of the strongest meridian in the ``prescription`` column."""
    return max_power_meridian(col("prescription.sph"), col("prescription.cyl"))


def has_finite_power() -> Column:
    """Check whether a row's ``prescription`` has a finite sphere and cylinder."""
    return is_finite(col("prescription.sph")) & is_finite(col("prescription.cyl"))


def has_complete_prescription() -> Column:
    """Check whether a row's ``prescription`` has a finite sphere, cylinder and addition, and a non-null axis."""
    return (
        has_finite_power()
        & is_finite(col("prescription.addition"))
        & col("prescription.axis").isNotNull()
    )


def is_valid_job() -> Column:
    """Check whether a typed job has all the views' grouping keys: a lab, an index and a finite power."""
    return col("lab_id").isNotNull() & col("n_index").isNotNull() & has_finite_power()
