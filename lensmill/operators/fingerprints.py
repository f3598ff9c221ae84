"""Table content fingerprints that are independent of row order and file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, xxhash64


class CopyMismatchError(RuntimeError):
    """Raised when a copy does not match its source. The copy is not published."""


def fingerprint(df: DataFrame) -> str:
    """Return the row count and the sum of row hashes as a string that is safe in a directory name."""
    row_hash = xxhash64(*df.columns).cast("decimal(38, 0)")
    row_count, hash_sum = df.agg(count("*"), coalesce(F.sum(row_hash), lit(0))).first()
    return f"{row_count}x{int(hash_sum) % 2**64:016x}"
