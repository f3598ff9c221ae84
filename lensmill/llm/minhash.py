"""Shingle sets, MinHash signatures, and an inverted-index similarity join within one block of documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lensmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from lensmill.llm.words import TokenizedTexts, ngram_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A pair is a candidate if its signatures agree in at least ``min_matches`` of their ``coordinates``. The false
    negative rate is below ``miss_rate`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.coordinates > 0
        ):
            raise ValueError(
                "percent must be from 1 to 100, and shingles and signatures can't be empty."
            )

    @cached_property
    def min_matches(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, as a ragged array of 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets after lowercasing A to Z and splitting on ASCII whitespace.

        A text with fewer than ``shingle_words`` words becomes a single shingle.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        shingles, offsets = ngram_hashes(words.hashes(), words.offsets, shingle_words)
        for start, end in zip(offsets[:-1], offsets[1:]):
            shingles[start:end].sort()
        distinct = is_run_start(shingles, offsets_to_row_indices(offsets))
        return cls(shingles[distinct], lengths_to_offsets(distinct)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to detect identical sets."""
        return np.column_stack(
            [
                row_sums(hashes, self.offsets)
                for hashes in (self.hashes, mix64(self.hashes))
            ]
        )

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature of length ``n_permutations``; all zeros for an empty set."""
        non_empty = np.flatnonzero(self.sizes)
        signatures = np.zeros((n_permutations, len(self.sizes)), np.uint64)
        starts = self.offsets[non_empty]
        permuted = np.empty_like(self.hashes)
        for min_hashes, multiplier in zip(
            signatures, mix64(np.arange(n_permutations)) | 1
        ):
            min_hashes[non_empty] = np.minimum.reduceat(
                np.multiply(self.hashes, multiplier, out=permuted), starts
            )
        return signatures.T


def cluster_block(
    sets: ShingleSets,
    cluster_ids: np.ndarray,
    sides: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Merge the clusters of similar non-empty sets and return the updated ``cluster_ids``.

    Pairs already in the same cluster are skipped, so a group of n duplicates costs about n comparisons.
    Pairs with the same non-zero ``sides`` value are skipped too. A merged cluster takes the smallest id.
    """
    cluster_ids = cluster_ids.copy()
    sizes = sets.sizes
    signatures = np.ascontiguousarray(sets.signatures(config.coordinates))
    shingle_ids = pa.array(sets.hashes).dictionary_encode().indices.to_numpy()
    in_probe = np.zeros(len(shingle_ids), np.int32)
    for probe, candidates in _find_prefix_candidates(signatures, config.min_matches):
        min_sizes = np.minimum(sizes[candidates], sizes[probe])
        max_sizes = np.maximum(sizes[candidates], sizes[probe])
        eligible = (cluster_ids[candidates] != cluster_ids[probe]) & (
            sides[candidates] * sides[probe] <= 0
        )
        candidates = candidates[
            eligible & (100 * min_sizes >= config.percent * max_sizes)
        ]
        # Prefix filtering skipped the long posting lists, so compute full match counts for these candidates only.
        n_matches = np.count_nonzero(
            signatures[candidates] == signatures[probe], axis=1
        )
        candidates = candidates[
            np.argsort(-n_matches, kind="stable")[
                : np.sum(n_matches >= config.min_matches)
            ]
        ]
        probe_shingles = shingle_ids[sets.offsets[probe] : sets.offsets[probe + 1]]
        in_probe[probe_shingles], batch_size = 1, 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            is_shared = in_probe[
                shingle_ids[concat_ranges(sets.offsets[batch], sizes[batch])]
            ]
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            near_duplicates = batch[
                100 * overlap
                >= config.percent * (sizes[batch] + sizes[probe] - overlap)
            ]
            if len(near_duplicates):
                ids_to_merge = cluster_ids[np.append(near_duplicates, probe)]
                cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
                candidates = candidates[cluster_ids[candidates] != cluster_ids[probe]]
            batch_size *= 8
        in_probe[probe_shingles] = 0
    return cluster_ids


def _find_prefix_candidates(
    signatures: np.ndarray, min_matches: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the earlier rows that may match it in at least ``min_matches`` signature coordinates.

    Rows are indexed by (coordinate, value), and the posting lists are ordered shortest first. Two rows with
    enough matches must share one of their first ``n_permutations - min_matches + 1`` lists, so only those
    lists are merged (prefix filtering). An earlier row is pruned if its collisions plus its remaining lists
    after the last collision total less than ``min_matches`` (positional filtering).
    """
    n_rows, n_permutations = signatures.shape
    prefix_length = n_permutations - min_matches + 1
    posting_keys = mix64(signatures) + np.arange(n_permutations, dtype=np.uint64)
    _, list_ids, list_sizes = np.unique(
        posting_keys.ravel(), return_inverse=True, return_counts=True
    )
    ranks = np.argsort(np.argsort(list_sizes, kind="stable"))
    prefixes = np.sort(ranks[list_ids].reshape(n_rows, n_permutations), axis=1)[
        :, :prefix_length
    ].ravel()
    posting_order = np.argsort(prefixes, kind="stable")
    posting_rows, posting_positions = np.divmod(posting_order, prefix_length)
    list_starts = np.searchsorted(prefixes[posting_order], prefixes).reshape(
        n_rows, prefix_length
    )
    n_earlier = np.argsort(posting_order).reshape(n_rows, prefix_length) - list_starts
    for row in np.flatnonzero(n_earlier.any(axis=1)):
        posting_indices = concat_ranges(list_starts[row], n_earlier[row])
        colliding_rows = posting_rows[posting_indices]
        collisions = np.bincount(colliding_rows)
        last_position = np.zeros(colliding_rows.max() + 1, np.int64)
        last_position[colliding_rows] = posting_positions[posting_indices]
        max_matches = collisions + (n_permutations - 1 - last_position)
        yield row, np.flatnonzero((collisions > 0) & (max_matches >= min_matches))
