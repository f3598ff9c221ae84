"""Language identification with unigram models, marginalised over segmentations.

Each language assigns a probability to every piece of a shared public vocabulary. A word's probability is the
sum, over all its segmentations, of the product of the piece probabilities, computed with the forward algorithm.
Pieces never span whitespace, so a text's probability is the product of its word probabilities. The piece
probabilities are learned by expectation-maximisation (EM) from per-language word counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lensmill.llm.arrays import offsets_to_row_indices, row_sums
from lensmill.llm.lattice import Lattice, load_pieces
from lensmill.llm.scratch import scratch_tables
from lensmill.llm.tasks import SLICE_BYTES, map_slices, apply_text_udf
from lensmill.llm.words import TokenizedTexts

UNDETERMINED = "und"

# The model takes about 100 KB per language and is sent to every task.
MAX_LANGUAGES = 1_000

# Fraction of each language's probability mass that is spread uniformly, so that no piece has zero probability.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with ``probabilities[piece, language]`` over ``vocabulary_file`` and a prior per language."""

    vocabulary_file: str
    languages: tuple[str, ...]
    probabilities: np.ndarray
    log_priors: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, replacing any columns with those names.

        Reads only ``text``, without truncation. Text that is null or has no letters gets ``und`` with score 0,
        as does all text if the model has no languages. Ties go to the first language by name.
        Duplicate rows get the same prediction, and no shuffle is needed.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        slice_bytes = SLICE_BYTES * 4 // max(len(self.languages), 4)
        prediction = apply_text_udf(
            docs, self._most_likely, "struct<lang: string, score: double>", slice_bytes
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text under each language."""
        words = _split_lowercase_words(texts)
        lattice = Lattice.of(words.vocabulary, load_pieces(self.vocabulary_file))
        return row_sums(
            lattice.log_likelihoods(self.probabilities)[words.codes], words.offsets
        )

    def _most_likely(self, texts: pa.Array) -> pa.Array:
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = pc.if_else(
            has_letter,
            pa.array(self.languages).take(log_joint.argmax(axis=1)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [predictions, pc.if_else(has_letter, posterior, 0.0)], ["lang", "score"]
        )


def train_language_model(
    docs: DataFrame,
    vocabulary_file: str,
    docs_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null in either.

    Languages with more than ``docs_per_language`` documents are downsampled to about that many, using a hash
    of id and text. Word counts and expected counts are aggregated in Spark; only one count per language and
    piece is collected. ``vocabulary_file`` is a SentencePiece model.
    """
    labelled = docs.select(
        "doc_id", col("text").cast("string"), col("lang").cast("string")
    )
    labelled = labelled.dropna(subset=["text", "lang"])
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages = tuple(doc_counts)
    n_pieces = load_pieces(vocabulary_file).size
    probabilities = np.full((n_pieces, len(languages)), 1 / n_pieces, np.float32)
    if languages:
        fractions = [
            (name, index, docs_per_language / doc_counts[name])
            for index, name in enumerate(languages)
        ]
        fractions = array(*(struct(*map(lit, row)) for row in fractions))
        fractions_df = docs.sparkSession.range(1).select(
            inline(fractions).alias("lang", "language", "share")
        )
        uniform_hash = pmod(xxhash64("doc_id", "text"), lit(2**40)) / 2**40
        sample = labelled.join(broadcast(fractions_df), "lang").filter(
            uniform_hash < col("share")
        )
        with scratch_tables(docs.sparkSession, "language-words") as store:
            word_counts = store(
                _aggregate_word_counts(sample.select("language", "text"))
            )
            for _ in range(iterations):
                probabilities = _run_em_step(
                    word_counts, vocabulary_file, probabilities
                )
    priors = np.array(list(doc_counts.values()), np.float64)
    return LanguageModel(
        vocabulary_file, languages, probabilities, np.log(priors / max(priors.sum(), 1))
    )


def _aggregate_word_counts(docs: DataFrame) -> DataFrame:
    counts = map_slices(docs, _count_words, "language int, word binary, n bigint")
    return counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = _split_lowercase_words(batch["text"])
    languages = (
        batch["language"]
        .to_numpy()
        .astype(np.int64)[offsets_to_row_indices(words.offsets)]
    )
    packed_keys, counts = np.unique(languages << 32 | words.codes, return_counts=True)
    language = (packed_keys >> 32).astype(np.int32)
    word = words.vocabulary.take(packed_keys & 0xFFFFFFFF)
    return pa.record_batch({"language": language, "word": word, "n": counts})


def _run_em_step(
    word_counts: DataFrame, vocabulary_file: str, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration and return the updated, smoothed piece probabilities."""
    e_step = partial(_compute_expected_counts, vocabulary_file, probabilities)
    partial_counts = map_slices(
        word_counts, e_step, "cell bigint, n double", "word", SLICE_BYTES // 4
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    return ((1 - _SMOOTHING) * frequencies + _SMOOTHING / len(counts)).astype(
        np.float32
    )


def _compute_expected_counts(
    vocabulary_file: str, probabilities: np.ndarray, batch: pa.RecordBatch
) -> pa.RecordBatch:
    lattice = Lattice.of(batch["word"], load_pieces(vocabulary_file))
    word_indices = lattice.word_of_edge()
    cells = (
        lattice.pieces * probabilities.shape[1]
        + batch["language"].to_numpy()[word_indices]
    )
    expected_counts = (
        lattice.posteriors(probabilities.ravel()[cells])
        * batch["n"].to_numpy()[word_indices]
    )
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return pa.record_batch(
        {
            "cell": unique_cells.astype(np.int64),
            "n": np.bincount(inverse, expected_counts),
        }
    )


def _split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.utf8_lower(texts))
