"""Tests for secret scanning against Python regular expressions and brute-force window entropy.

All keys, tokens and passwords here are fake test values.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit, size

from lensmill.llm.queries import secret_findings
from lensmill.llm.secret_scan import SecretScanner, max_window_entropy
from tests.llm.texts import make_docs_df, edge_case_rows
from tests.support import evaluate_expression, physical_plan, collect_sorted

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
RANDOM_KEY = "q8Zr2LmX0vTb7KcW4nYh9JdS"


def known_secrets(text: str | None, whole_matches: bool = False) -> list[tuple]:
    findings = [
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, kind, end) for start, _, kind, end in sorted(findings)]


def scan_texts(spark, texts, scanner=SecretScanner()) -> list[list[tuple]]:
    return [
        list(map(tuple, findings))
        for findings in evaluate_expression(
            spark, "text string", texts, scanner.secrets
        )
    ]


def test_known_patterns_match_python_regex(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "Api_Key",
        "SECRET",
        "paſsword",
        "toKen",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += [
        "AKIA",
        "AKIA" + "Q7" * 4,
        "Q7" * 3,
        "0a1b2c3d" * 2,
        "f",
        "x.y",
        "token=",
        "passwd = '",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [
        "token=secret: abcdefghij",
        "a" * 31,
        "a" * 32,
        "AKIA" + "B" * 11,
        "AKIA" + "B" * 12,
        None,
    ]
    texts += ["😀 token=abcdefgh " * 5_000]
    expected = list(map(known_secrets, texts))
    assert scan_texts(spark, texts, SecretScanner(classes=())) == expected
    assert (
        min(Counter(kind for findings in expected for _, kind, _ in findings).values())
        > 5
    )


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(string.ascii_letters[: rng.randint(1, 40)], k=k))
        for k in range(1, 90)
    ]
    expected = [
        max(entropy(text[i : i + 12]) for i in range(max(len(text) - 11, 1)))
        for text in texts
    ]
    assert evaluate_expression(
        spark, "text string", texts, lambda x: max_window_entropy(x, lit(12))
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_of_each_character_class(spark, alphabet):
    rng = random.Random(0)
    findings = scan_texts(
        spark, [f"é😀 {''.join(rng.choices(alphabet, k=32))}." for _ in range(200)]
    )
    assert findings.count([(3, "entropy", 35)]) >= 196


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    assert scan_texts(spark, ["A" * 200 + RANDOM_KEY + "A" * 200]) == [
        [(0, "entropy", 424)]
    ]


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft packMyBoxWithFiveDozenLiquorJugs MAXIMUM_NUMBER_OF_QUICK_JOBS",
        "3f2b8c1e-9a4d-4e7f-b6a0-5c8d2e1f7a94 31415926535897932384626 ababababab1212121212ab",
        "com/blog/2024/05/how-quickly-daft-zebras-vex abcdefghijklmnopqrstuvwxyz0123456789",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert scan_texts(spark, benign_texts) == [[]] * 4
    assert all(scan_texts(spark, benign_texts, SecretScanner(allow_list=())))
    custom_scanner = SecretScanner(allow_list=["^q8Zr"])
    assert scan_texts(spark, [RANDOM_KEY, f"token: {RANDOM_KEY}"], custom_scanner) == [
        [],
        [(7, "assign", 31)],
    ]


def test_redaction_merges_overlapping_secrets_and_preserves_edge_case_rows(spark):
    text = f"😀 token='{'9c' * 20}' and {RANDOM_KEY}"
    docs = make_docs_df(spark, [*edge_case_rows(), (9, text)])
    redacted = SecretScanner().redact(docs)
    *clean_rows, redacted_row = collect_sorted(redacted)
    assert redacted.dtypes == docs.dtypes and clean_rows == collect_sorted(docs)[:-1]
    assert redacted_row[1] == "😀 token='<SECRET>' and <SECRET>"
    assert SecretScanner().scan(docs).where(size("secrets") == 0).count() == len(
        clean_rows
    )
    assert SecretScanner().redact(make_docs_df(spark, [])).count() == 0


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ("😀 Api_Key: 'abcdefgh'", (1, 0, 0), "assign:2:20"),
        (f'token = "{"a" * 32}"', (1, 0, 1), "assign:0:41,hex:9:41"),
        (f"secret=AKIA{'B' * 12}", (1, 1, 0), "assign:0:23,access:7:23"),
        ("password = abcdefg", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    make_docs_df(spark, list(enumerate(text for text, *_ in cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(secret_findings(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


def test_query_matches_reference_on_generated_documents(
    spark, generated_dir, documents
):
    result = secret_findings(spark, generated_dir)
    assert not re.search("Exchange|Python|Pandas|Arrow", physical_plan(result))
    for row, (doc_id, text) in zip(
        collect_sorted(result),
        collect_sorted(documents.select("doc_id", "text")),
        strict=True,
    ):
        spans = [
            f"{kind}:{start}:{end}"
            for start, kind, end in known_secrets(text, whole_matches=True)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        assert row[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row[5].split(",")
            if span and not span.startswith("entropy")
        ] == spans
