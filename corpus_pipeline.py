"""Prepare raw documents as packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except
the last preserves the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lensmill.llm.corpus import read_corpus, vocabulary_path
from lensmill.llm.decontamination import drop_contaminated
from lensmill.llm.near_duplicates import drop_near_duplicates
from lensmill.llm.packing import pack_sequences
from lensmill.llm.quality import train_quality_model
from lensmill.llm.queries import TOKENIZER, read_training_labels
from lensmill.llm.scratch import scratch_tables, materialize
from lensmill.llm.secret_scan import PLACEHOLDER, SecretScanner
from lensmill.llm.tokens import with_token_counts


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop documents scoring below 0.5.

    Rows are scored on text only, with null treated as empty. If there are no labels, all rows are kept.
    """
    training_docs = read_corpus(spark, sf_dir, "documents")
    return train_quality_model(
        training_docs, read_training_labels(spark, sf_dir, "quality")
    ).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (five-word shingles, similarity threshold 0.8), keeping the lowest id per cluster.

    Documents with no words are all kept. Null ids are dropped, and duplicate ids resolve to the maximum text.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark. Nulls and duplicates are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted rows. No rows are dropped."""
    redacted = SecretScanner().redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = when(col("text").contains(PLACEHOLDER), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens plus an EOS token into training sequences. Null text yields only the EOS token."""
    return pack_sequences(with_token_counts(docs, vocabulary_path(TOKENIZER)))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", redact_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    with scratch_tables(spark, "pipeline") as write_scratch:
        for _, stage in cleaning_stages[:-1]:
            docs = write_scratch(stage(spark, docs, sf_dir))
        # The packed sequences reference the cleaned documents, so these must outlive the scratch tables.
        docs = materialize(
            cleaning_stages[-1][1](spark, docs, sf_dir), "clean-documents"
        )
    return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
