"""Tests for nearest-neighbour search, checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from lensmill.llm.corpus import read_corpus
from lensmill.llm.hnsw import NO_NODE, HnswGraph
from lensmill.llm.neighbours import HnswConfig, build_index, search_index
from lensmill.llm.queries import nearest_neighbours
from tests.llm.texts import make_docs_df
from tests.support import collect_sorted

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids, k: int = 10
) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        query = np.array(vectors[query_id])
        candidates = (
            item
            for item in vectors.items()
            if item[0] != query_id and len(item[1]) == len(query)
        )
        nearest = sorted(
            (np.sqrt(np.square(query - vector).sum()), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_hnsw_recall_on_dispersed_and_clustered_vectors(spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 48))[
        rng.integers(0, 30, 3_100)
    ] + spread * rng.normal(size=(3_100, 48))
    queries, vectors = vectors[:100], vectors[100:]
    graph = HnswGraph.build(vectors, degree=16, beam=64)
    exact_neighbours = [
        np.argsort(np.square(vectors - query).sum(axis=1))[:10] for query in queries
    ]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(exact_neighbours, graph.search(queries, 64))
            ]
        )
        > 0.95
    )
    assert [layer.shape for layer in graph.layers()] == [
        (3_000, 32),
        (187, 16),
        (11, 16),
    ]
    for layer in graph.layers():
        for node, slots in enumerate(layer):
            neighbours = slots[slots != NO_NODE]
            assert (
                neighbours.max() < len(layer)
                and len({node, *neighbours}) == len(neighbours) + 1
            )


def test_merges_results_across_shards_and_blocks(wide_spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(0)
            .normal(size=(3_000, 24))
            .astype(np.float32)
            .tolist()
        )
    )
    vectors_df = make_docs_df(wide_spark, vectors.items(), VECTOR_SCHEMA)
    index_df = build_index(vectors_df, HnswConfig(shard_rows=800))
    assert (
        sorted(sum((ids for (ids,) in collect_sorted(index_df.select("ids"))), []))
        == list(vectors)
        and index_df.count() == 4
    )
    queries_df = vectors_df.filter("vec_id % 60 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    actual = collect_sorted(search_index(index_df, queries_df, beam=32, block_rows=20))
    expected = brute_force_neighbours(vectors, range(0, 3_000, 60))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(q, v, s) for q, _, v, s in actual} & {(q, v, s) for q, _, v, s in expected}
    ) > 0.95 * len(expected)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_vectors = {vec_id: [1.0, 2.0] for vec_id in range(100, 400)}
    valid_vectors |= {
        1: [3.0, 2.0],
        2: [-1.0, 2.0],
        3: [2.0**100, 1.0],
        4: [1.0, 0.0, 0.0],
        5: [0.0, 1.0, 0.0],
        6: [9.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 2.0],
    ]
    embeddings = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 2.0]),
        (1, valid_vectors[1]),
    ]
    embeddings = make_docs_df(spark, embeddings, VECTOR_SCHEMA)
    queries_df = embeddings.filter("vec_id IS NULL OR vec_id < 102").withColumnRenamed(
        "vec_id", "query_id"
    )
    index_df = build_index(embeddings, HnswConfig(shard_rows=100))
    assert collect_sorted(search_index(index_df, queries_df)) == brute_force_neighbours(
        valid_vectors, [*range(1, 7), 100, 101]
    )
    assert search_index(index_df, queries_df.limit(0)).count() == 0
    assert search_index(build_index(embeddings.limit(0)), queries_df).count() == 0


def test_query_matches_brute_force_on_generated_vectors(spark, generated_dir):
    vectors = dict(
        read_corpus(spark, generated_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    neighbours_df = nearest_neighbours(spark, generated_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted(neighbours_df) == brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
