"""Split a batch of texts into dictionary-encoded words, so per-word values are computed once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lensmill.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_hashes,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace (space and code points 9 to 13). Null texts have no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        words = parts.flatten()
        # Leading or trailing whitespace produces an empty string.
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(
            encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return row_hashes(*flatten_bytes(self.vocabulary))[self.codes]


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each row. A non-empty row shorter than ``n`` counts as a single n-gram."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    ngrams = np.empty(counts.sum(), np.uint64)
    ngram_offsets = lengths_to_offsets(counts)
    # At the start of each iteration, ``rolling_hashes[i]`` covers the ``step`` values starting at index i.
    rolling_hashes = hashes
    for step in range(1, n):
        ends_at_step = lengths == step
        ngrams[ngram_offsets[:-1][ends_at_step]] = rolling_hashes[
            offsets[:-1][ends_at_step]
        ]
        rolling_hashes = mix64(rolling_hashes[:-1]) + hashes[step:]
    is_long = lengths >= n
    ngrams[np.repeat(is_long, counts)] = rolling_hashes[
        concat_ranges(offsets[:-1][is_long], counts[is_long])
    ]
    return mix64(ngrams), ngram_offsets
