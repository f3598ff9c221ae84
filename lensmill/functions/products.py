"""Build and split lens product keys, which concatenate a design name and a design type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, split, struct

KEY_SEPARATOR = "_"


def product_key(design_name: Column, design_type: Column) -> Column:
    """Return ``name_type``, or null if either part is null. For display only: both parts may contain the separator."""
    return concat(design_name, lit(KEY_SEPARATOR), design_type)


def split_product_key(key: Column) -> Column:
    """Return the first two parts of a key as a struct, for counts stored with only the concatenated key.

    This is lossy when the name or type contains the separator, which is why jobs group by both columns.
    """
    parts = split(key, KEY_SEPARATOR)
    return struct(
        get(parts, 0).alias("design_name"), get(parts, 1).alias("design_type")
    )
