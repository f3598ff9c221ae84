"""A toxicity classifier based on compression distance.

One zstandard dictionary is trained on ordinary text and one on toxic text, and each window of a text is
compressed with both. A window is a hit if its length with the toxic dictionary and its gain over the
ordinary one both meet calibrated thresholds. Logistic regression converts a text's hits into a score.

A toxic word saves only a few bytes, so the design removes sources of noise between the two lengths.
Each window is a single word between two delimiters. The toxic dictionary is trained only on marker words,
which distinguish toxic documents, and is appended to the ordinary dictionary. The ordinary dictionary is
extended with benign words that resemble the markers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from lensmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    is_run_start,
    offsets_to_row_indices,
    row_sums,
)
from lensmill.llm.corpus import SampleLimits, collect_labelled_sample
from lensmill.llm.logistic import fit_logistic, sigmoid
from lensmill.llm.tasks import SLICE_BYTES, apply_text_udf
from lensmill.llm.words import TokenizedTexts, ngram_hashes

TOXICITY_THRESHOLD = 0.7

# Threshold search grids, strictest first: bytes saved, and bytes in excess of the best-compressed window.
_GAIN_GRID = (3, 2, 1)
_EXCESS_GRID = range(6)

# Words that share a prefix of this many bytes are treated as having the same stem.
_STEM_BYTES = 4

# Shorter than the minimum match length, so it only compresses as part of a match that reaches the end of the word.
_DELIMITER = b" | "

# Added to each text's word count so that a single window can't give a short text an extreme hit rate.
_SMOOTHING_WORDS = 50

# zstandard leaves very short inputs uncompressed and doesn't search for matches in an input's last bytes.
_PADDING = bytes(24)

# A byte that never occurs in a window.
_FILLER = b"\xff"

# Lookup table that maps every non-alphanumeric ASCII character to a space.
_SEPARATORS_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries trained on ordinary text and on toxic text."""

    ordinary: bytes
    toxic: bytes

    def lengths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the compressed length of each word's window with the ordinary and toxic dictionaries."""
        # The filler keeps the ordinary content at the same offset in both, so back-references to it cost the same.
        compress_ordinary = _create_compressor(
            self.ordinary + _FILLER * len(self.toxic)
        ).compress
        compress_toxic = _create_compressor(self.ordinary + self.toxic).compress
        windows = [
            b"".join((_DELIMITER, word, _DELIMITER, _PADDING))
            for word in words.to_pylist()
        ]
        return tuple(
            np.fromiter(map(len, map(fn, windows)), np.int64)
            for fn in (compress_ordinary, compress_toxic)
        )


@dataclass(frozen=True)
class HitThresholds:
    """A window is a hit if the toxic dictionary yields at most ``length`` bytes and saves at least ``gain``."""

    gain: int
    length: int

    def hits(
        self, ordinary_lengths: np.ndarray, toxic_lengths: np.ndarray
    ) -> np.ndarray:
        return (ordinary_lengths - toxic_lengths >= self.gain) & (
            toxic_lengths <= self.length
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: compression dictionaries, hit thresholds and logistic regression weights."""

    dictionaries: CompressionDictionaries
    thresholds: HitThresholds
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1, for every row.

        Reads only ``text``, without truncation. A null or empty text scores the same as a text with no hits.
        Duplicate rows get identical scores, and no shuffle is required.
        """
        score = apply_text_udf(
            docs,
            lambda texts: pa.array(self.probabilities(texts)),
            "double",
            2 * SLICE_BYTES,
        )
        return docs.withColumn("score", score)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts, compressing each distinct window only once."""
        words = _split_normalized_words(texts)
        features = _build_hit_features(
            words, self.thresholds.hits(*self.dictionaries.lengths(words.vocabulary))
        )
        return sigmoid((features * self.weights).sum(axis=1))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    dictionary_bytes: int = 2**15,
) -> ToxicityModel:
    """Fit a model on a sample of the documents that have a ``label`` (1 is toxic), limited by ``bound``.

    Selects the strictest thresholds whose loss is close to the minimum. If no word distinguishes the toxic
    examples, every text scores roughly the toxic base rate. With no examples, every text scores 0.5.
    """
    texts, targets = collect_labelled_sample(docs, labels, bound)
    words = _split_normalized_words(texts)
    dictionaries = _train_dictionaries(words, targets > 0, dictionary_bytes)
    lengths = dictionaries.lengths(words.vocabulary)
    min_length = int(min(lengths[1][lengths[1] < lengths[0]], default=0))
    grid = (
        HitThresholds(gain, min_length + excess)
        for excess in _EXCESS_GRID
        for gain in _GAIN_GRID
    )
    fits = {
        params: fit_logistic(_build_hit_features(words, params.hits(*lengths)), targets)
        for params in grid
    }
    # Allow for multiple comparisons: the best of many fits leads by about this much through chance alone.
    loss_cutoff = min(loss for _, loss in fits.values()) + np.log(len(fits))
    best_params = next(
        params for params, (_, loss) in fits.items() if loss <= loss_cutoff
    )
    return ToxicityModel(dictionaries, best_params, fits[best_params][0])


def _train_dictionaries(
    words: TokenizedTexts, is_toxic: np.ndarray, size: int
) -> CompressionDictionaries:
    """Train both dictionaries to at most ``size`` bytes, plus up to ``size`` more for rare words training skips."""
    in_toxic_text = np.repeat(is_toxic, words.counts)
    is_marker = _find_toxic_markers(words, is_toxic)
    ordinary = _train_zstd_dictionary(
        words, ~in_toxic_text & ~is_marker[words.codes], size
    )
    toxic = _train_zstd_dictionary(words, in_toxic_text & is_marker[words.codes], size)
    toxic += _build_word_list(
        words, np.bincount(words.codes, minlength=len(is_marker)) * is_marker, size
    )
    occurrences = np.bincount(words.codes[~in_toxic_text], minlength=len(is_marker))
    gains = np.subtract(
        *CompressionDictionaries(ordinary, toxic).lengths(words.vocabulary)
    )
    return CompressionDictionaries(
        ordinary + _build_word_list(words, gains * occurrences * ~is_marker, size),
        toxic,
    )


def _build_word_list(words: TokenizedTexts, scores: np.ndarray, size: int) -> bytes:
    """Join the distinct words with positive ``scores``, highest first, and truncate to ``size`` bytes."""
    return _join_words(
        words.vocabulary.take(np.argsort(-scores, kind="stable")[: np.sum(scores > 0)])
    )[:size]


def _train_zstd_dictionary(
    words: TokenizedTexts, word_mask: np.ndarray, size: int
) -> bytes:
    """Train a dictionary of up to ``size`` bytes on the selected words, or use them verbatim if there are too few."""
    texts = zip(
        *(np.split(values, words.offsets[1:-1]) for values in (words.codes, word_mask))
    )
    samples = [
        _join_words(words.vocabulary.take(codes[mask]))
        for codes, mask in texts
        if mask.any()
    ]
    content = b"".join(samples)
    if len(content) <= size or len(samples) < 16:
        return content[:size]
    return zstandard.train_dictionary(
        size, samples, k=32, d=6, split_point=1.0
    ).as_bytes()


def _find_toxic_markers(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Return a vocabulary mask of the words that are significantly overrepresented in toxic documents.

    The test is repeated on toxic documents that contain no marker yet, which finds the rarer words of
    underrepresented languages, and then on the few words that share a marker's stem. Documents are weighted by
    novelty, so duplicates of a toxic document, which also share its benign words, count roughly once.
    """
    vocab_size = len(words.vocabulary)
    novelty = _novelty_weights(words)
    pairs = np.sort(offsets_to_row_indices(words.offsets) << 32 | words.codes)
    doc_indices, codes = np.divmod(pairs[is_run_start(pairs)], 1 << 32)
    doc_freq = np.bincount(codes, novelty[doc_indices], vocab_size)
    ordinary_freq = (
        np.bincount(codes, (novelty * ~is_toxic)[doc_indices], vocab_size) + 1e-9
    )

    def is_significant(weights: np.ndarray, num_tests: np.ndarray | int) -> np.ndarray:
        """Run a likelihood-ratio test on the weighted toxic documents, corrected for multiple comparisons."""
        toxic_freq = np.bincount(codes, weights[doc_indices], vocab_size) + 1e-9
        rate = toxic_freq / (toxic_freq + ordinary_freq)
        prior = 1 / (1 + novelty[~is_toxic].sum() / weights.sum())
        log_ratio = toxic_freq * np.log(rate / prior) + ordinary_freq * np.log(
            (1 - rate) / (1 - prior)
        )
        return (rate > (2 + prior) / 3) & (log_ratio > np.log(num_tests + 1))

    freq_rank = vocab_size - np.searchsorted(np.sort(doc_freq), doc_freq - 0.5)
    is_marker = np.zeros(vocab_size, bool)
    residual_weights = novelty * is_toxic
    while (
        residual_weights.any()
        and not is_toxic.all()
        and (found := is_significant(residual_weights, freq_rank)).any()
    ):
        is_marker |= found
        residual_weights[doc_indices[found[codes]]] = 0
    if is_marker.any():
        stems = (
            pc.binary_slice(words.vocabulary, 0, _STEM_BYTES)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_variant = np.isin(stems, stems[is_marker]) & (doc_freq > 1.5)
        is_marker |= is_variant & is_significant(novelty * is_toxic, is_variant.sum())
    return is_marker


def _novelty_weights(words: TokenizedTexts) -> np.ndarray:
    """Return a weight per text: about 1 for a unique text and 1/n for each of n duplicates."""
    ngrams, offsets = ngram_hashes(words.hashes(), words.offsets, 4)
    _, codes, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    return (row_sums(1 / counts[codes], offsets) + 1e-3) / (np.diff(offsets) + 1e-3)


def _build_hit_features(words: TokenizedTexts, is_hit: np.ndarray) -> np.ndarray:
    """Build each text's features: intercept, log1p of the hit count and square root of the smoothed hit percentage."""
    hit_counts = row_sums(is_hit[words.codes].astype(np.int64), words.offsets)
    hit_percent = 100 * hit_counts / (words.counts + _SMOOTHING_WORDS)
    return np.column_stack(
        (np.ones(len(hit_counts)), np.log1p(hit_counts), np.sqrt(hit_percent))
    )


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = flatten_bytes(pc.utf8_lower(texts.fill_null("")))
    return TokenizedTexts.of(
        to_binary_array(_SEPARATORS_TO_SPACE[data], offsets).view(pa.string())
    )


def _join_words(words: pa.Array) -> bytes:
    return _DELIMITER.join([b"", *words.to_pylist(), b""])


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a raw-content dictionary compressor. Entropy tables would make literals cheaper and reduce match gains."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=6,
        window_log=20,
        hash_log=18,
        chain_log=19,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _FILLER * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
