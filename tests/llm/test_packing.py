"""Tests for best-fit packing: hand-computed cases, a reference implementation, and exactly-once token placement."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lensmill.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from lensmill.llm.queries import packed_sequences
from lensmill.llm.tokens import with_token_counts
from tests.llm.texts import make_docs_df

COSTS = {4: 5, 8: 9, 16: 20}


def naive_best_fit(sizes, costs):
    def greedy_load(pending_sizes, capacity):
        load = 0
        for size in pending_sizes:
            load += size * (load + size <= capacity)
        return load

    bins, free_space = [], []
    for i, size in enumerate(sizes):
        if all(free < size for free in free_space):
            candidates = [capacity for capacity in sorted(costs) if capacity >= size]
            free_space.append(
                min(
                    candidates,
                    key=lambda capacity: costs[capacity]
                    / greedy_load(sizes[i:], capacity),
                )
            )
        bins.append(
            min(
                (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
            )[1]
        )
        free_space[bins[-1]] -= size
    return bins


def assert_valid_packing(packed_rows, costs) -> float:
    """Assert that no sequence has gaps, overlaps or excess capacity, and return the overall utilization."""
    capacities = []
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.position))
    for _, chunks in groupby(sorted_rows, lambda row: row.sequence_id):
        chunks = list(chunks)
        *positions, load = accumulate((row.n_tokens for row in chunks), initial=0)
        assert [row.position for row in chunks] == positions
        assert {row.capacity for row in chunks} == {
            min(capacity for capacity in costs if capacity >= load)
        }
        capacities.append(chunks[0].capacity)
    return sum(row.n_tokens for row in packed_rows) / sum(capacities)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([5, 5, 5], ([0, 0, 0], [0, 5, 10], [16])),
        ([5, 5, 3, 3], ([0, 1, 0, 1], [0, 0, 5, 5], [8, 8])),
        ([12, 7, 1], ([0, 1, 1], [0, 0, 7], [16, 8])),
        ([], ([], [], [])),
    ],
)
def test_new_bin_capacity_depends_on_pending_items(sizes, expected):
    assert pack_best_fit(sizes, COSTS) == expected


def test_bin_shrinks_when_planned_items_go_to_other_bins():
    assert pack_best_fit([13, 4, 3], COSTS) == ([0, 1, 0], [0, 0, 13], [16, 4])


@given(st.lists(st.integers(1, 16), max_size=40))
def test_bin_assignment_matches_linear_search(sizes):
    sizes.sort(reverse=True)
    assert pack_best_fit(sizes, COSTS)[0] == naive_best_fit(sizes, COSTS)


def test_edge_case_tokens_are_packed_once_regardless_of_partitioning(spark):
    rows = (
        [(doc_id, doc_id % 19) for doc_id in range(200)]
        + [(None, 3), (500, None), (501, 35)]
        + [(7, 7)] * 90
    )
    docs = (
        make_docs_df(spark, rows, "doc_id bigint, n bigint")
        .drop("n_tokens")
        .withColumnRenamed("n", "n_tokens")
    )
    packed_rows = pack_sequences(docs, COSTS, chunks_per_shard=60).collect()
    chunks = [
        (i, start, min(16, total - start))
        for i, total in rows
        for start in range(0, total or 0, 16)
    ]
    assert Counter(row[:3] for row in packed_rows) == Counter(chunks)
    assert assert_valid_packing(packed_rows, COSTS) > 0.85
    assert max(Counter(row.sequence_id >> 32 for row in packed_rows).values()) < 90
    assert Counter(pack_sequences(docs.repartition(5), COSTS, 60).collect()) == Counter(
        packed_rows
    )
    assert pack_sequences(docs.limit(0), COSTS).count() == 0


def test_generated_documents_pack_with_little_padding(
    spark, generated_dir, documents, tokenizer_file
):
    packed_rows = packed_sequences(spark, generated_dir).collect()
    token_counts = Counter()
    for row in packed_rows:
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == dict(
        with_token_counts(documents, tokenizer_file)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert (
        assert_valid_packing(packed_rows, SEQUENCE_COSTS) > 0.99
        and len({row.capacity for row in packed_rows}) > 3
    )
