"""Tests for suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lensmill.llm.queries import repeated_passages
from lensmill.llm.repeats import RepeatSearchConfig, remove_repeats
from lensmill.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.texts import make_docs_df, edge_case_rows, random_text
from tests.support import collect_sorted

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abab" * 9]), max_size=60
).map(b"".join)


def brute_force_repeats(rows, min_length: int) -> dict[int, tuple]:
    """Return the byte length, duplicate spans and retained bytes for each document id."""
    texts, seen, result = {}, set(), {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, b""), (text or "").encode())
    for doc_id, data in sorted(texts.items()):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained,
        )
    return result


def collect_cleaned_docs(docs, config=RepeatSearchConfig()) -> dict[int, tuple]:
    rows = remove_repeats(docs, config).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    }


@settings(deadline=None)
@given(REPETITIVE_BYTES | st.binary(max_size=400), st.integers(1, 100))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected_lcp


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sets(st.integers(0, 6), min_size=1)),
        min_size=1,
        max_size=20,
    )
)
def test_merge_drops_only_windows_seen_in_earlier_runs(runs):
    runs = sorted(runs, key=lambda run: run[0])
    windows = [
        (run_id, group, byte)
        for run_id, (group, run_bytes) in enumerate(runs)
        for byte in sorted(run_bytes)
    ]
    run_ids, _, data = np.array(windows).T
    groups = np.array([group for group, _ in runs])
    dropped, last_run = merge_runs(
        data.astype(np.uint8), np.arange(len(data)), run_ids, groups, 1
    )
    keys = [window[1:] for window in windows]
    assert sorted(dropped) == [i for i, key in enumerate(keys) if key in keys[:i]]
    assert data[last_run].tolist() == sorted(
        {byte for group, byte in keys if group == groups[-1]}
    )


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(
            min_length=12, part_windows=50, shard_bytes=300, route_windows=20
        ),
        RepeatSearchConfig(
            min_length=100, part_windows=333, shard_bytes=2_000, route_windows=150
        ),
    ],
)
def test_small_shards_and_split_anchors_match_brute_force(wide_spark, search):
    rng = random.Random(1)
    passages = [random_text(seed, rng.randint(1, 40), "abé") for seed in range(25)] + [
        "a" * 130,
        "xy" * 70,
    ]
    rows = [
        (doc_id, "".join(rng.choices(passages, k=rng.randint(0, 8))))
        for doc_id in range(-20, 100)
    ]
    rng.shuffle(rows)
    assert collect_cleaned_docs(
        make_docs_df(wide_spark, rows), search
    ) == brute_force_repeats(rows, search.min_length)


def test_route_spanning_many_merge_slices_matches_brute_force(spark):
    line = random_text(1, 30)[:95]
    rows = [
        (doc_id, f"{random_text(doc_id % 9_000, 3)}{line}{random_text(doc_id % 7, 3)}")
        for doc_id in range(12_000)
    ]
    config = RepeatSearchConfig(shard_bytes=20_000, route_windows=10**9)
    assert collect_cleaned_docs(
        make_docs_df(spark, rows), config
    ) == brute_force_repeats(rows, 100)


def test_boundaries_and_edge_case_rows(spark):
    text = random_text(1, 60)
    rows = [
        (20, text[:150]),
        (21, f"#{text[:99]}#"),
        (22, f"#{text[10:110]}#"),
        (23, text[:60]),
        (24, text[60:]),
    ]
    rows += [(25, "z" * 101), (26, text), (26, "~ the greater text"), *edge_case_rows()]
    result = collect_cleaned_docs(make_docs_df(spark, rows))
    assert result == brute_force_repeats(rows, 100)
    assert {doc_id: spans for doc_id, (_, spans, _) in result.items() if spans} == {
        22: [(1, 101)],
        25: [(1, 101)],
    }


def test_empty_input(spark):
    assert collect_cleaned_docs(make_docs_df(spark, [])) == {}


def test_query_matches_brute_force_on_generated_documents(
    spark, generated_dir, documents
):
    expected = brute_force_repeats(documents.select("doc_id", "text").collect(), 100)
    assert collect_sorted(repeated_passages(spark, generated_dir)) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (size, spans, retained) in expected.items()
    ]
