"""Tests for the quality and toxicity classifiers: held-out accuracy, label leakage and edge cases."""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lensmill.llm.corpus import SampleLimits, collect_labelled_sample, read_corpus
from lensmill.llm.logistic import sigmoid
from lensmill.llm.quality import (
    FtrlOptimizer,
    NgramHasher,
    QualityModel,
    train_quality_model,
)
from lensmill.llm.queries import quality_scores, toxicity_scores, read_training_labels
from lensmill.llm.toxicity import train_toxicity_model
from tests.llm.texts import make_docs_df, edge_case_rows, random_text
from tests.support import make_df, physical_plan, collect_sorted

LABEL_SCHEMA = "doc_id bigint, label int"
parametrize_trainers = pytest.mark.parametrize(
    "train", [train_quality_model, train_toxicity_model]
)

# Made-up insults for the test.
INSULTS = ("grumblewick", "snarfling", "blorptwit")


def toxic_text(seed: int) -> str:
    return " ".join(
        f"{random_text(1000 * seed + part, 20)} {INSULTS[(seed + part) % 3]}"
        for part in range(3)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (i, toxic_text(i) if i % 4 == 0 else random_text(i, 60)) for i in range(1, 241)
    ]
    return make_docs_df(spark, rows), make_df(
        spark, LABEL_SCHEMA, [(i, int(i % 4 == 0)) for i, _ in rows]
    )


def test_quality_accuracy_on_held_out_documents(spark, generated_dir):
    scored_df = quality_scores(spark, generated_dir).join(
        read_corpus(spark, generated_dir, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    """Use the larger dataset because most toxic words are rare."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_corpus(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.005


def test_training_labels_exclude_held_out_documents(spark, generated_dir):
    training_ids = [
        row.doc_id
        for row in read_training_labels(spark, generated_dir, "toxic").collect()
    ]
    assert {zlib.crc32(str(doc_id).encode()) % 3 for doc_id in training_ids} == {0, 2}


def test_detects_insults_in_uppercase_and_at_end_of_long_text(examples):
    model = train_toxicity_model(*examples)
    texts = [
        toxic_text(999).upper(),
        f"{random_text(998, 1_000)} {toxic_text(997)}",
        random_text(996, 20_000),
        "",
    ]
    assert (model.probabilities(pa.array(texts)) >= 0.7).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_learns_rare_insult_variant_without_flagging_harmless_lookalikes(spark):
    """Three documents are enough to learn a word only if it shares a stem with a known insult."""
    rare_insult = "snarflétte"
    harmless_word = "snarflingale"
    toxic_texts = [toxic_text(i) for i in range(60)] + [
        f"{random_text(i, 60)} {rare_insult} {rare_insult}" for i in range(60, 63)
    ]
    clean_texts = [
        f"{random_text(i, 60)} {harmless_word if i % 30 == 0 else ''}"
        for i in range(63, 400)
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(i, int(i < len(toxic_texts))) for i in range(400)]
    )
    model = train_toxicity_model(
        make_docs_df(spark, list(enumerate(toxic_texts + clean_texts))), labels_df
    )
    texts = [
        f"{random_text(999, 50)}{f' {word},' * 3}"
        for word in (rare_insult, rare_insult.upper(), harmless_word, "snarflingtons")
    ]
    assert (model.probabilities(pa.array(texts)) >= 0.7).tolist() == [
        True,
        True,
        False,
        False,
    ]


@parametrize_trainers
def test_scores_edge_case_rows_without_shuffle(spark, examples, train):
    model = train(*examples)
    scores = collect_sorted(
        model.score(make_docs_df(spark, edge_case_rows())).select("doc_id", "score")
    )
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in edge_case_rows()
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert scores[1][1] == scores[2][1] and scores[-1] == scores[-2]
    assert model.score(make_docs_df(spark, [])).count() == 0
    assert "Exchange" not in physical_plan(
        model.score(make_df(spark, "text string", [("a",)]))
    )


@parametrize_trainers
def test_training_handles_edge_case_rows_and_empty_input(spark, train):
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(None, 1), (1, 0), (2, 1), (3, None), (4, 0), (5, 1), (6, 0), (6, 0), (9, 1)],
    )
    assert (
        0
        < train(make_docs_df(spark, edge_case_rows()), labels_df).probabilities(
            pa.array(["text"])
        )[0]
        < 1
    )
    untrained_model = train(make_docs_df(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert untrained_model.probabilities(pa.array(["text", None])).tolist() == [
        0.5,
        0.5,
    ]


def test_sample_respects_limits_and_is_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    texts, targets = collect_labelled_sample(
        docs_df, labels_df, SampleLimits(max_rows=50)
    )
    assert len(texts) == 50 and [
        INSULTS[0] in text for text in texts.to_pylist()
    ] == list(targets)
    assert (
        collect_labelled_sample(
            docs_df.repartition(7), labels_df, SampleLimits(max_rows=50)
        )[0]
        == texts
    )
    byte_limited_texts, _ = collect_labelled_sample(
        docs_df, labels_df, SampleLimits(max_bytes=2_000)
    )
    assert 1_500 < sum(map(len, byte_limited_texts.to_pylist())) <= 2_000


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0.6, l2=0.1, epochs=2)
    vectors = [(rng.choice(30, 3, replace=False), rng.random(3)) for _ in range(40)]
    labels = rng.integers(0, 2, 40)
    z = [0.0] * 30
    n = [0.0] * 30

    def compute_weight(i):
        if abs(z[i]) <= optimizer.l1:
            return 0.0
        return -(z[i] - math.copysign(optimizer.l1, z[i])) / (
            (optimizer.beta + n[i] ** 0.5) / optimizer.alpha + optimizer.l2
        )

    for (buckets, values), label in list(zip(vectors, labels)) * 2:
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(buckets, values)))
            )
            - label
        )
        for i, x in zip(buckets, values):
            z[i] += error * x - (
                (n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5
            ) / optimizer.alpha * compute_weight(i)
            n[i] += (error * x) ** 2
    weights = optimizer.fit(vectors, labels, 30)
    assert weights == pytest.approx([compute_weight(i) for i in range(30)])
    assert 0 < np.count_nonzero(weights) < 30


def test_quality_score_is_sigmoid_of_dot_product_with_training_features():
    hasher = NgramHasher(max_order=3, bits=8)
    model = QualityModel(
        hasher, np.random.default_rng(0).normal(size=257).astype(np.float32)
    )
    texts = pa.array([text for _, text in edge_case_rows()] + ["one", "Two two two!"])
    expected = [
        sigmoid(model.weights[buckets] @ values)
        for buckets, values in hasher.vectors(texts)
    ]
    assert model.probabilities(texts) == pytest.approx(expected, abs=1e-5)
