"""Subword segmentation lattices, with the forward and forward-backward algorithms."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from lensmill.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

# Longer words are split into consecutive units so that products of probabilities don't underflow a double.
MAX_UNIT_BYTES = 40


@dataclass(frozen=True)
class PieceTrie:
    """A byte-level trie of vocabulary pieces. Node 0 is the root; in ``children``, 0 means no child."""

    spellings: tuple[bytes, ...]
    children: np.ndarray
    piece_at: np.ndarray

    @property
    def size(self) -> int:
        return len(self.spellings)


@lru_cache(maxsize=2)
def load_pieces(vocabulary_file: str) -> PieceTrie:
    """Build a trie of a SentencePiece model's lowercased pieces and all single bytes. A space marks a word start."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = {model.id_to_piece(i).replace("▁", " ").lower().encode() for i in ids}
    pieces = sorted(pieces | {bytes([byte]) for byte in range(256)})
    prefixes = sorted(
        {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
    )
    node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
    children = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
    for prefix in prefixes[1:]:
        children[node_by_prefix[prefix[:-1]], prefix[-1]] = node_by_prefix[prefix]
    piece_at = np.full(len(prefixes), -1, np.int32)
    piece_at[[node_by_prefix[piece] for piece in pieces]] = np.arange(len(pieces))
    return PieceTrie(tuple(pieces), children, piece_at)


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per piece match.

    A unit is a word or a chunk of a long word. Edges are grouped into ``steps`` by their offset within the unit
    and their length, so each step is vectorised across all words and no two of its edges share a node.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    steps: list[slice]
    unit_nodes: np.ndarray
    word_units: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: PieceTrie) -> Lattice:
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        lengths = np.diff(offsets) + 1
        positions = (concat_ranges(0, lengths) % MAX_UNIT_BYTES).astype(np.int16)
        unit_offsets = np.append(np.flatnonzero(positions == 0), len(data))
        unit_indices = offsets_to_row_indices(unit_offsets).astype(np.int32)
        starts, sizes, pieces = _find_piece_matches(
            data, unit_offsets[1:][unit_indices], vocabulary
        )
        step_keys = positions[starts] * np.int16(MAX_UNIT_BYTES) + sizes
        order = np.argsort(step_keys, kind="stable")
        bounds = np.append(np.flatnonzero(is_run_start(step_keys[order])), len(order))
        sources = (starts + unit_indices[starts])[order]
        return cls(
            sources=sources,
            targets=sources + sizes[order],
            pieces=pieces[order],
            steps=[slice(*pair) for pair in pairwise(bounds)],
            unit_nodes=unit_offsets + np.arange(len(unit_offsets)),
            word_units=lengths_to_offsets(-(-lengths // MAX_UNIT_BYTES)),
        )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of piece probabilities (forward algorithm)."""
        forward = np.zeros((self.unit_nodes[-1], probabilities.shape[1]))
        forward[self.unit_nodes[:-1]] = 1
        for step in self.steps:
            incoming_mass = forward.take(self.sources[step], 0) * probabilities.take(
                self.pieces[step], 0
            )
            forward[self.targets[step]] = (
                forward.take(self.targets[step], 0) + incoming_mass
            )
        return row_sums(np.log(forward[self.unit_nodes[1:] - 1]), self.word_units)

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability, given one weight per edge (forward-backward algorithm)."""
        forward = np.zeros(self.unit_nodes[-1])
        backward = np.zeros(self.unit_nodes[-1])
        forward[self.unit_nodes[:-1]] = backward[self.unit_nodes[1:] - 1] = 1
        for step in self.steps:
            forward[self.targets[step]] += forward[self.sources[step]] * weights[step]
        for step in reversed(self.steps):
            backward[self.sources[step]] += backward[self.targets[step]] * weights[step]
        totals = np.repeat(backward[self.unit_nodes[:-1]], np.diff(self.unit_nodes))
        return (forward / totals)[self.sources] * weights * backward[self.targets]

    def word_of_edge(self) -> np.ndarray:
        return offsets_to_row_indices(self.unit_nodes[self.word_units])[self.sources]


def _find_piece_matches(
    data: np.ndarray, unit_ends: np.ndarray, vocabulary: PieceTrie
) -> tuple[np.ndarray, ...]:
    """Return the start, length and piece id of every match that ends at or before ``unit_ends[start]``.

    The trie traversal is vectorised across all start offsets.
    """
    starts = np.arange(len(data), dtype=np.int32)
    nodes = np.zeros(len(data), np.int32)
    matches = []
    for size in range(1, MAX_UNIT_BYTES + 1):
        nodes = vocabulary.children[nodes, data[starts + (size - 1)]]
        pieces = vocabulary.piece_at[nodes]
        match_indices = np.flatnonzero(pieces >= 0)
        matches.append(
            (
                starts[match_indices],
                np.full(len(match_indices), size, np.int16),
                pieces[match_indices],
            )
        )
        active_indices = np.flatnonzero(
            (nodes > 0) & (starts + size < unit_ends[starts])
        )
        starts = starts[active_indices]
        nodes = nodes[active_indices]
    return tuple(np.concatenate(column) for column in zip(*matches))
