"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lensmill.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    is_run_start,
    row_hashes,
    offsets_to_row_indices,
    row_sums,
)
from lensmill.llm.corpus import SampleLimits, collect_labelled_sample
from lensmill.llm.logistic import sigmoid
from lensmill.llm.tasks import slice_by_bytes, apply_text_udf
from lensmill.llm.words import TokenizedTexts, ngram_hashes

QUALITY_THRESHOLD = 0.5

# Added to the word count so that a single word can't dominate the score of a very short text.
_SMOOTHING_WORDS = 16

# Word shapes use "a" for a run of lowercase or non-ASCII characters, "A" for uppercase and "0" for digits.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPE_OF_BYTE[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPE_OF_BYTE[list(string.digits.encode())] = ord("0")

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher for word and word-shape n-grams, with counts normalised by the text's word count.

    Shapes generalise to unseen words: ``Hello,`` becomes ``Aa,``. A word that repeats the previous word gets
    a special shape.
    """

    max_order: int = 2
    bits: int = 20

    def buckets(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a ragged array of each text's hash buckets for every n-gram type and order."""
        for token_hashes in (words.hashes(), _shape_hashes(words)):
            for order in range(1, self.max_order + 1):
                hashes, offsets = ngram_hashes(token_hashes, words.offsets, order)
                yield (hashes >> (64 - self.bits)).astype(np.int32), offsets

    def vectors(self, texts: pa.Array) -> Iterator[SparseVector]:
        """Yield a sparse feature vector for each text. The last index, ``2 ** bits``, is the intercept."""
        for batch_slice in slice_by_bytes(texts):
            words = TokenizedTexts.of(texts[batch_slice])
            ngram_buckets = list(self.buckets(words))
            for row, n_words in enumerate(words.counts):
                row_buckets = np.concatenate(
                    [
                        ids[offsets[row] : offsets[row + 1]]
                        for ids, offsets in ngram_buckets
                    ]
                )
                buckets, counts = np.unique(row_buckets, return_counts=True)
                values = np.append(counts / (n_words + _SMOOTHING_WORDS), 1)
                yield np.append(buckets, np.int32(1 << self.bits)), values.astype(
                    np.float32
                )


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader with per-coordinate learning rates; ``l1`` keeps the weights sparse."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.001
    epochs: int = 4

    def fit(
        self, vectors: list[SparseVector], labels: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Run one online update per example in each epoch and return the weights."""
        z, n = np.zeros(n_features), np.zeros(n_features)
        for _ in range(self.epochs):
            for (buckets, values), label in zip(vectors, labels):
                active_z, active_n = z[buckets], n[buckets]
                weights = self._weights(active_z, active_n)
                gradient = (sigmoid((weights * values).sum()) - label) * values
                new_n = active_n + gradient**2
                z[buckets] = (
                    active_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(active_n)) / self.alpha * weights
                )
                n[buckets] = new_n
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hash bucket plus an intercept: 4 MB by default, regardless of corpus size."""

    hasher: NgramHasher
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, replacing any existing column of that name.

        Only ``text`` is read, without truncation. A null or empty text is scored from the intercept alone.
        Duplicate rows get the same score, and no shuffle is needed.
        """
        return docs.withColumn("score", self._score_column(docs))

    def accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self._score_column(docs) >= threshold)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts using sparse dot products."""
        words = TokenizedTexts.of(texts)
        ngram_buckets = self.hasher.buckets(words)
        weight_sums = sum(
            row_sums(self.weights[ids].astype(np.float64), offsets)
            for ids, offsets in ngram_buckets
        )
        return sigmoid(
            weight_sums / (words.counts + _SMOOTHING_WORDS) + self.weights[-1]
        )

    def _score_column(self, docs: DataFrame) -> Column:
        return apply_text_udf(
            docs, lambda texts: pa.array(self.probabilities(texts)), "double"
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    hasher: NgramHasher = NgramHasher(),
    optimiser: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train on a sample of the labelled documents, limited by ``bound``. A ``label`` of 1 means high quality.

    The result doesn't depend on the input partitioning. With no training examples, every text scores 0.5.
    """
    texts, targets = collect_labelled_sample(docs, labels, bound)
    weights = optimiser.fit(
        list(hasher.vectors(texts)), targets, (1 << hasher.bits) + 1
    )
    return QualityModel(hasher, weights.astype(np.float32))


def _shape_hashes(words: TokenizedTexts) -> np.ndarray:
    data, offsets = flatten_bytes(words.vocabulary)
    shapes = _SHAPE_OF_BYTE[data]
    run_start_mask = is_run_start(shapes, offsets_to_row_indices(offsets))
    hashes = mix64(
        row_hashes(shapes[run_start_mask], lengths_to_offsets(run_start_mask)[offsets])
    )[words.codes]
    hashes[~is_run_start(words.codes, offsets_to_row_indices(words.offsets))] = 0
    return hashes
