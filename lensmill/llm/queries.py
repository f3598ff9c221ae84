"""Queries that run each corpus operator on a full table. Each takes a Spark session and a data directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from lensmill.llm.corpus import in_fold, read_corpus, vocabulary_path
from lensmill.llm.decontamination import find_contamination
from lensmill.llm.language import train_language_model
from lensmill.llm.minhash import SimilarityConfig
from lensmill.llm.near_duplicates import find_near_duplicate_groups
from lensmill.llm.neighbours import build_index, search_index
from lensmill.llm.packing import pack_sequences
from lensmill.llm.quality import QUALITY_THRESHOLD, train_quality_model
from lensmill.llm.repeats import remove_repeats
from lensmill.llm.secret_scan import ENTROPY_KIND, KNOWN_PATTERNS, SecretScanner
from lensmill.llm.token_files import read_token_files, write_token_files
from lensmill.llm.tokens import with_token_counts
from lensmill.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from lensmill.session import new_work_path

TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1

# DuckDB reference SQL for two of the queries, independent of the Spark implementation.
NEAR_DUPLICATE_CLASSES_SQL = (
    files(__package__) / "sql/near_duplicate_classes.sql"
).read_text("utf-8")
BENCHMARK_CONTAMINATION_SQL = (
    files(__package__) / "sql/benchmark_contamination.sql"
).read_text("utf-8")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read one column of ``labels`` as ``label``, excluding the held-out third of the documents."""
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter(~_is_held_out()).select(
        "doc_id", col(label_column).alias("label")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at threshold 0.7, and held-out flag."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(docs), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction at threshold 0.5, and held-out flag."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(model.score(docs), QUALITY_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte passages; return per-document counts and a hash of the remaining text."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (0.8 similarity, four-word shingles) and whether it is kept."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 512 to 8,192 tokens and return the placements."""
    docs = read_corpus(spark, data_dir, "documents")
    return pack_sequences(with_token_counts(docs, vocabulary_path(TOKENIZER)))


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files and list their contents, with a checksum of each document's token ids."""
    token_dir = output_dir or f"{new_work_path(spark, 'token-files')}/tokens"
    write_token_files(
        read_corpus(spark, data_dir, "documents"),
        token_dir,
        vocabulary_path(TOKENIZER),
        END_ID,
    )
    tokenized_docs = read_token_files(spark, token_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    contamination = find_contamination(
        *(read_corpus(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    n_matched = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        col("n_words").cast("bigint"),
        n_matched.alias("n_hit"),
        _size("item_ids").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding itself."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0).select(
        col("vec_id").alias("query_id"), "embedding"
    )
    return search_index(build_index(vectors), queries)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    model = train_language_model(
        docs.filter(~is_held_out), vocabulary_path(PIECE_VOCABULARY)
    )
    return model.predict(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the known-pattern matches.

    Spans cover the whole match, so an assignment's span starts at its keyword.
    """

    def count_secrets(kind: str) -> Column:
        return _size(F.filter("secrets", lambda x: x["kind"] == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    scanned = SecretScanner(whole_matches=True).scan(
        read_corpus(spark, data_dir, "documents")
    )
    return scanned.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in KNOWN_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda x: x["kind"] != ENTROPY_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _is_held_out() -> Column:
    return in_fold(1, 3)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def _size(column: str | Column) -> Column:
    return size(column).cast("bigint")
