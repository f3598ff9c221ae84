"""Tests for benchmark decontamination, checked against brute-force and SQL reference implementations."""

from __future__ import annotations

import random
import re

import pytest

from lensmill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from lensmill.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.llm.texts import make_docs_df, edge_case_rows, sql_result
from tests.support import assert_same_rows, make_df, physical_plan, collect_sorted

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "What is the capital of the land north of Spain and Andorra?"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text: str | None, items, ngram_size: int) -> tuple:
    doc_words, item_ids = split_words(text), set()
    match_mask = bytearray(len(doc_words))
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        for ngram in {
            item_words[start : start + ngram_size]
            for start in range(max(len(item_words) - ngram_size + 1, 1))
        }:
            for start in (
                start
                for start in range(len(doc_words))
                if doc_words[start : start + len(ngram)] == ngram
            ):
                match_mask[start : start + len(ngram)] = b"x" * len(ngram)
                item_ids.add(item_id)
    return (
        len(doc_words),
        [match.span() for match in re.finditer(b"x+", match_mask)],
        sorted(item_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_matches_brute_force_with_and_without_broadcast_join(spark, broadcast_bytes):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        words = (
            rng.choice(["a", "B", "b", "É", "é", "7", "K", "K"]) for _ in range(n_words)
        )
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    items = [
        (item_id, make_text(n_words))
        for item_id, n_words in enumerate([2, 3, 4, 5, 30, 30])
    ]
    items += [
        items[-1],
        (10, items[-1][1]),
        (None, "equal rows"),
        (11, None),
        (12, "?!"),
        (13, "😀"),
    ]
    rows = [(10 + i, make_text(i)) for i in range(120)] + edge_case_rows()
    contamination_df = find_contamination(
        make_docs_df(spark, rows),
        make_df(spark, ITEM_SCHEMA, items),
        4,
        broadcast_bytes,
    )
    plan, actual = physical_plan(contamination_df), contamination_df.collect()
    assert len(actual) == len(set(rows))
    actual = {
        row.doc_id: (row.n_words, list(map(tuple, row.spans)), row.item_ids)
        for row in actual
    }
    assert actual == {
        doc_id: brute_force_contamination(text, items, 4) for doc_id, text in rows
    }
    assert ("BroadcastHashJoin" in plan) == (broadcast_bytes > 0) and not re.search(
        "Python|Pandas|InArrow", plan
    )


@pytest.mark.parametrize("shortest", [1, 6])
def test_distinguishes_items_of_different_lengths_with_shared_prefix(spark, shortest):
    question_words = QUESTION.split()
    items = [
        (size, " ".join(question_words[:size]))
        for size in range(shortest, len(question_words) + 1)
    ]
    prefixes = [
        " ".join(question_words[:size]) for size in range(len(question_words) + 1)
    ]
    rows = list(
        enumerate(
            template.format(text)
            for text in prefixes
            for template in ("{}", "so {}", "{} then", "{0} {0}")
        )
    )
    contamination_rows = find_contamination(
        make_docs_df(spark, rows), make_df(spark, ITEM_SCHEMA, items)
    ).collect()
    actual = {
        row.doc_id: (row.n_words, list(map(tuple, row.spans)), row.item_ids)
        for row in contamination_rows
    }
    assert actual == {
        doc_id: brute_force_contamination(text, items, 10) for doc_id, text in rows
    }


def test_removes_contaminated_documents_or_spans(spark):
    contaminated_text = f"  Quiz: {QUESTION.upper()} Paris, 😀."
    rows = [
        (20, contaminated_text),
        (None, QUESTION),
        (21, "what is the capital of the land north of France"),
    ]
    docs_df = make_docs_df(
        spark, [*rows, (20, "clean, under the same id"), *edge_case_rows()]
    )
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, QUESTION)])
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    redacted_df = remove_contaminated_spans(docs_df, benchmark_df)
    clean_rows = [
        row
        for row in collect_sorted(docs_df)
        if row[1] not in (contaminated_text, QUESTION)
    ]
    assert (
        filtered_df.dtypes == redacted_df.dtypes == docs_df.dtypes
        and collect_sorted(filtered_df) == clean_rows
    )
    assert [
        row[:2] for row in collect_sorted(redacted_df) if row not in clean_rows
    ] == [(None, ""), (20, "  Quiz: Paris, 😀.")]
    assert redacted_df.count() == docs_df.count()


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), make_df(spark, ITEM_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )
    contamination_df = find_contamination(
        make_docs_df(spark, [(1, QUESTION)]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_sorted(contamination_df.drop("text_hash")) == [(1, 12, [], [])]


def test_query_matches_sql_on_generated_documents(spark, generated_dir):
    expected = sql_result(BENCHMARK_CONTAMINATION_SQL, generated_dir)
    assert_same_rows(benchmark_contamination(spark, generated_dir).toArrow(), expected)
    assert set(expected["contaminated"].to_pylist()) == {False, True}
