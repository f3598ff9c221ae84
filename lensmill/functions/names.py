"""Encode arbitrary strings as safe file or directory names, and decode them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
    when,
)

_EMPTY_NAME = "+-"


def to_file_name(text: Column) -> Column:
    """Percent-encode characters that are special to file systems, globs or Spark's file listing.

    Letters, digits, ``-`` and non-leading ``_`` are kept, so ``20240409_124801`` and ``part-00000`` are unchanged.
    """
    name = url_encode(text)
    for char, escaped in (("+", "%20"), (".", "%2E"), ("*", "%2A")):
        name = replace(name, lit(char), lit(escaped))
    return when(text == "", _EMPTY_NAME).otherwise(regexp_replace(name, "^_", "%5F"))


def from_file_name(name: Column) -> Column:
    """Decode a name produced by ``to_file_name``."""
    return when(name == _EMPTY_NAME, "").otherwise(url_decode(name))
