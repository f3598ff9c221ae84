"""Tests for near-duplicate clustering, checked against an all-pairs comparison, and for connected components."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lensmill.llm.components import connected_components
from lensmill.llm.minhash import ShingleSets, SimilarityConfig
from lensmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lensmill.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes
from lensmill.llm.scratch import scratch_tables
from tests.llm.texts import make_docs_df, edge_case_rows, random_text, sql_result
from tests.support import assert_same_rows, make_df, collect_sorted


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_clusters(rows, shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size)
        for doc_id, text in rows
        if doc_id is not None
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(cluster))
        for doc_id, cluster in clusters.items()
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_bytes", [2**22, 12_000])
def test_finds_loosely_connected_clusters_regardless_of_block_size(
    wide_spark, block_bytes
):
    rng = random.Random(0)
    texts = [
        apply_random_edits(random_text(seed, 120), rng.randint(1, 4), rng)
        for seed in [1] * 150 + list(range(2, 40)) * 3
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = find_near_duplicate_groups(
        make_docs_df(wide_spark, rows), SimilarityConfig(4), block_bytes
    )
    expected = brute_force_clusters(rows, 4)
    assert collect_sorted(clusters_df) == expected
    assert 100 < len({cluster_id for *_, cluster_id in expected}) < len(rows) - 50


def test_similarity_threshold_short_texts_casing_and_edge_cases(spark):
    words_a = random_text(1, 104).split()
    words_b = random_text(2, 104).split()
    texts = [
        words_a,
        words_a[:84],
        words_b,
        words_b[:83],
        ["Two", "WORDS"],
        ["two\x0b", "words"],
        ["words", "two"],
    ]
    texts += [["É"], ["é"], ["a"] * 5, ["a"] * 9, ["a"] * 4, ["a a"]]
    rows = [(10 + i, " ".join(text)) for i, text in enumerate(texts)] + edge_case_rows()
    actual = collect_sorted(find_near_duplicate_groups(make_docs_df(spark, rows)))
    assert actual == brute_force_clusters(rows, 5)
    assert [
        (doc_id, cluster_id) for doc_id, _, cluster_id in actual if doc_id != cluster_id
    ] == [(11, 10), (15, 14), (20, 19)]


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = make_docs_df(
        spark,
        [
            (3, random_text(1, 200)),
            (2, f"{random_text(1, 200)} more"),
            (4, None),
            (5, None),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and collect_sorted(
        deduplicated_df
    ) == collect_sorted(docs_df.filter("doc_id <> 3").distinct())
    assert drop_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_minhash_match_counts_follow_binomial_distribution():
    """The match threshold is derived from a binomial tail, so both the mean and variance must be binomial."""
    word_lists = [random_text(seed, 100).split() for seed in range(2_000)]
    shingle_sets = [
        ShingleSets.of(pa.array([" ".join(words[:n]) for words in word_lists]), 1 + 20)
        for n in (100, 84)
    ]
    matches = (shingle_sets[0].signatures(128) == shingle_sets[1].signatures(128)).sum(
        axis=1
    )
    assert matches.mean() == pytest.approx(
        102.4, abs=0.4
    ) and matches.var() == pytest.approx(20.5, rel=0.12)
    assert matches.min() >= SimilarityConfig().min_matches


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(20)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    with scratch_tables(spark, "test") as store:
        roots = collect_sorted(
            connected_components(
                make_df(spark, "node bigint, root bigint", edges), store
            )
        )
    assert roots == [
        *((n, 0) for n in [*range(1, 20), 50]),
        (81, 80),
        *((n, 100) for n in range(101, 164)),
    ]


def test_query_matches_sql_on_generated_documents(spark, generated_dir):
    expected = sql_result(NEAR_DUPLICATE_CLASSES_SQL, generated_dir)
    assert_same_rows(near_duplicate_classes(spark, generated_dir).toArrow(), expected)
    assert 0.8 < np.mean(expected["kept"].to_pylist()) < 0.95
