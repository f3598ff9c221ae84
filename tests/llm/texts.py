"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOC_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "score label words start size count data hash root node home spans window shard n_tokens secrets kept "
    "total copies row text_hash language share dimensions lang_pred"
).split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering a null id, a duplicate row, and null, empty, blank, non-BMP and very long texts."""
    duplicate_row = (6, "said twice, in two equal rows")
    texts = [None, "", " \t\n", "𝒳 é\0 😀", random_text(0, 60_000)]
    return [
        (None, "nobody's text"),
        *enumerate(texts, start=1),
        duplicate_row,
        duplicate_row,
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOC_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' columns."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def sql_result(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(query).to_arrow_table()
