"""Corpus table readers and shared helpers for document ids, folds and training samples."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from lensmill.operators.evaluation import cached
from lensmill.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a public tokenizer file, by default in ``$TOKENIZER_DIR``.

    The file must be available at the same path on the executors.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the greatest ``text`` for each id.

    Checks for duplicates first, to avoid shuffling the texts when the ids are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    sort_key = struct(
        coalesce(col("text").cast("string"), lit("")), to_json(struct("*"))
    )
    return (
        docs.groupBy("doc_id")
        .agg(max_by(struct("*"), sort_key).alias("kept"))
        .select("kept.*")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the row count and total text bytes of a classifier's training sample."""

    max_rows: int = 20_000
    max_bytes: int = 16 * 2**20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect untruncated texts and their 0/1 labels in a deterministic pseudo-random order, up to ``limits``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are dropped, and duplicate rows
    count once. Only the sampled ids are broadcast, so the corpus is scanned once and never shuffled.
    """
    valid_labels = (
        labels.select("doc_id", (col("label").cast("int") > 0).alias("label"))
        .dropna()
        .distinct()
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(
        limits.max_rows
    )
    examples = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    candidates = examples.select(
        xxhash64("doc_id", "text", "label").alias("draw"), "text", "label"
    ).distinct()
    with cached(candidates):
        sizes = (
            candidates.select("draw", octet_length("text"))
            .orderBy("draw")
            .limit(limits.max_rows)
            .collect()
        )
        selected_keys, remaining_bytes = [], limits.max_bytes
        for sample_key, size in sizes:
            if size <= remaining_bytes:
                selected_keys.append(sample_key)
                remaining_bytes -= size
        keys_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_keys, pa.int64())})
        )
        sample = (
            candidates.join(broadcast(keys_df), "draw", "left_semi")
            .toArrow()
            .sort_by("draw")
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(
        np.float64
    )
