"""Tests for language identification, checked against brute-force segmentation and held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lensmill.llm.corpus import vocabulary_path
from lensmill.llm.language import train_language_model
from lensmill.llm.lattice import MAX_UNIT_BYTES, Lattice, load_pieces
from lensmill.llm.queries import PIECE_VOCABULARY, language_predictions
from tests.llm.texts import DOC_SCHEMA, make_docs_df, edge_case_rows, random_text
from tests.support import collect_sorted

LABELLED_DOC_SCHEMA = f"{DOC_SCHEMA}, lang string"
WORDS = [b"a", b"there", "größer".encode(), b"nation", "日本".encode()]


@pytest.fixture(scope="module")
def vocabulary_file():
    return vocabulary_path(PIECE_VOCABULARY)


def segmentations(text: bytes, piece_to_id: dict[bytes, int]) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = (
        text[:end] for end in range(1, len(text) + 1) if text[:end] in piece_to_id
    )
    return [
        [piece_to_id[prefix], *tail]
        for prefix in prefixes
        for tail in segmentations(text[len(prefix) :], piece_to_id)
    ]


def test_lattice_sums_over_all_segmentations(vocabulary_file):
    pieces = load_pieces(vocabulary_file)
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces.spellings)}
    piece_probs = np.random.default_rng(0).random((pieces.size, 2))
    paths_per_word = [segmentations(b" " + word, piece_to_id) for word in WORDS]
    likelihoods = np.array(
        [
            sum(piece_probs[path].prod(axis=0) for path in paths)
            for paths in paths_per_word
        ]
    )
    lattice = Lattice.of(pa.array(WORDS), pieces)
    assert len(paths_per_word[1]) > 10 and lattice.log_likelihoods(
        piece_probs
    ) == pytest.approx(np.log(likelihoods))

    expected_counts = Counter()
    for paths, likelihood in zip(paths_per_word, likelihoods[:, 0]):
        for path in paths:
            for piece_id in path:
                expected_counts[piece_id] += piece_probs[path, 0].prod() / likelihood
    actual_counts = np.bincount(
        lattice.pieces, lattice.posteriors(piece_probs[lattice.pieces, 0])
    )
    assert {
        piece_id: actual_counts[piece_id] for piece_id in np.flatnonzero(actual_counts)
    } == pytest.approx(expected_counts)


def test_long_word_of_rare_pieces_does_not_underflow(vocabulary_file):
    pieces = load_pieces(vocabulary_file)
    length = 100 * MAX_UNIT_BYTES
    min_probs = np.full((pieces.size, 1), 0.01 / pieces.size)
    log_likelihoods = Lattice.of(pa.array([b"\1" * length]), pieces).log_likelihoods(
        min_probs
    )
    assert log_likelihoods[0, 0] == pytest.approx(
        (length + 1) * math.log(min_probs[0, 0])
    )


def test_language_accuracy_on_held_out_documents(spark, generated_dir, documents):
    rows = (
        language_predictions(spark, generated_dir).join(documents, "doc_id").collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == documents.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97


def test_handles_edge_case_rows(spark, vocabulary_file):
    examples = [
        (1, random_text(1, 300), "xx"),
        (2, random_text(2, 300, "wxyzéq"), "yy"),
        (3, "no label", None),
    ]
    examples += [(None, "abc", "xx"), (4, None, "zz"), (5, "", "yy"), (5, "", "yy")]
    model = train_language_model(
        make_docs_df(spark, examples, LABELLED_DOC_SCHEMA), vocabulary_file
    )
    assert model.languages == ("xx", "yy")
    mixed_language_text = (
        f"{random_text(3, 100)} {random_text(4, 900, 'wxyzéq').upper()}"
    )
    predictions_df = model.predict(
        make_docs_df(
            spark, [*edge_case_rows(), (7, "12 + 30"), (8, mixed_language_text)]
        )
    )
    rows = collect_sorted(predictions_df.select("doc_id", "lang_pred", "score"))
    assert [(doc_id, score) for doc_id, lang, score in rows if lang == "und"] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (7, 0),
    ]
    assert len(rows) == 10 and rows[5] == (5, "xx", 1) and rows[-1] == (8, "yy", 1)
    assert model.predict(make_docs_df(spark, [])).count() == 0


def test_predicts_first_language_on_tie_and_und_when_untrained(spark, vocabulary_file):
    def train_and_predict(examples):
        model = train_language_model(
            make_docs_df(spark, examples, LABELLED_DOC_SCHEMA),
            vocabulary_file,
            iterations=1,
        )
        return collect_sorted(
            model.predict(make_docs_df(spark, [(1, "word")])).select(
                "lang_pred", "score"
            )
        )

    assert train_and_predict([(1, "same text", "b"), (2, "same text", "a")]) == [
        ("a", 0.5)
    ]
    assert train_and_predict([]) == [("und", 0)]
