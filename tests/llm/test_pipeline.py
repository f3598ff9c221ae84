"""Per-stage and end-to-end tests for the corpus cleaning pipeline."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql.functions import length

import corpus_pipeline
from lensmill.llm.corpus import read_corpus
from lensmill.llm.scratch import scratch_tables, materialize
from tests.llm.texts import make_docs_df, edge_case_rows
from tests.support import make_df, collect_sorted


def run_pipeline_stages(spark, docs, data_dir) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, generated_dir, documents
):
    high_quality_docs = documents.join(
        read_corpus(spark, generated_dir, "labels").filter("quality = 1"), "doc_id"
    )
    samples = (
        high_quality_docs.filter("n_chars BETWEEN 1500 AND 3000")
        .orderBy("doc_id")
        .take(4)
    )
    # Reversing the word order preserves the vocabulary but avoids matching passages in other tables.
    a, b, c, d = (
        " ".join(word for word in row.text.split()[::-1] if word.isalpha())
        for row in samples
    )
    benchmark_text = read_corpus(spark, generated_dir, "benchmark").first().text
    # The password is a fake test value.
    texts = [
        a,
        b,
        "BUY!! NOW!! " * 90,
        a,
        f"{b} the end",
        f"{c} {benchmark_text}",
        f"{d} password=hunter2hunter2",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    results = run_pipeline_stages(
        spark, make_df(spark, documents.schema.toDDL(), rows), generated_dir
    )
    remaining_ids = [
        {doc_id for (doc_id,) in collect_sorted(result.select("doc_id"))}
        for result in results
    ]
    assert remaining_ids == [
        {0, 1, 3, 4, 5, 6},
        {0, 1, 5, 6},
        {0, 1, 6},
        {0, 1, 6},
        {0, 1, 6},
    ]
    redacted = f"{d} password=<SECRET>"
    assert collect_sorted(results[3]) == [
        *rows[:2],
        (6, redacted, "en", "web", len(redacted)),
    ]


def test_every_stage_handles_edge_case_rows(spark, generated_dir):
    docs = make_docs_df(spark, edge_case_rows()).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    results = {
        name: stage(spark, docs, generated_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    input_rows = collect_sorted(docs)
    assert set(collect_sorted(results["quality"])) <= set(input_rows)
    assert collect_sorted(results["near_duplicates"]) == input_rows[1:-1]
    assert (
        collect_sorted(results["decontamination"])
        == collect_sorted(results["secrets"])
        == input_rows
    )
    assert (
        collect_sorted(results["packing"].filter("doc_id < 4").select("n_tokens"))
        == [(1,)] * 3
    )


def test_empty_input(spark, generated_dir, documents):
    assert [
        result.count()
        for result in run_pipeline_stages(spark, documents.limit(0), generated_dir)
    ] == [0] * 5


def test_full_pipeline_deduplicates_and_retains_most_documents(
    spark, generated_dir, documents
):
    packed = corpus_pipeline.run(spark, generated_dir).filter("token_start = 0")
    texts = collect_sorted(documents.join(packed, "doc_id").select("text"))
    assert len(texts) == len(set(texts)) and 0.7 < len(texts) / documents.count() < 0.85


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_tables(spark, "test") as store:
        path = Path(store(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.parents[1].exists()
