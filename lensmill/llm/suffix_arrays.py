"""Builds per-shard suffix and longest common prefix (LCP) arrays, and merges sorted runs across shards."""

from __future__ import annotations

import numpy as np

from lensmill.llm.arrays import is_run_start, sliding_uint64

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
MAX_SHARD_BYTES = _POSITION_MASK

_LANE_BYTES = 32

# Big-endian, so that bytewise order matches numeric order.
_LABEL_DTYPE = np.dtype(">u4")


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes sharing their first ``depth`` bytes form a group, ranked by its first slot. Each pass sorts the
    groups that still have multiple members by the rank ``depth`` bytes ahead, which doubles the depth.
    Fully sorted groups are skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard may hold {MAX_SHARD_BYTES} bytes at most.")
    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    slots = starts = np.arange(size, dtype=np.int32)
    keys, depth = _pack_prefixes(data)
    while len(slots):
        keys = keys << _POSITION_BITS | starts
        keys.sort()
        suffix_array[slots] = starts = (keys & _POSITION_MASK).astype(np.int32)
        is_group_start = is_run_start(keys >> _POSITION_BITS)
        ranks[starts] = groups = np.maximum.accumulate(slots * is_group_start) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots, starts = slots[unsorted], starts[unsorted]
        keys = (
            groups[unsorted].astype(np.int64) << _POSITION_BITS | ranks[starts + depth]
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    Uses Kasai's algorithm: in text order the LCP decreases by at most one per suffix, so each comparison
    resumes from there. The text is split into lanes that are processed in lockstep for vectorization.
    """
    size, words = len(data), sliding_uint64(data)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    lcp = np.zeros(size, np.int32)
    for step in range(min(_LANE_BYTES, size)):
        starts = np.arange(step, size, _LANE_BYTES)
        prev_starts = predecessors[starts]
        max_lengths = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lengths = (
            np.clip(lcp[starts - 1] - 1, 0, max_lengths)
            if step
            else np.zeros_like(max_lengths)
        )
        active = np.flatnonzero(lengths < max_lengths)
        while len(active):
            matched = lengths[active]
            difference = (
                words[starts[active] + matched] ^ words[prev_starts[active] + matched]
            )
            equal_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
            lengths[active] = matched = matched + equal_bytes
            active = active[(equal_bytes == 8) & (matched < max_lengths[active])]
        lcp[starts] = np.minimum(lengths, max_lengths)
    return lcp[suffix_array]


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    run_ids: np.ndarray,
    group_keys: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's sorted runs and find the windows that also occur in an earlier run of the group.

    Window ``i`` is the ``length`` bytes at ``starts[i]`` and belongs to run ``run_ids[i]``. Run ``r`` belongs to
    ``group_keys[r]``, and a group's runs must be contiguous. Adjacent runs are merged pairwise: each window of
    the right run is inserted into the left run by binary search, or dropped if already present. Returns the
    indices of the duplicate windows and of the windows in the last group's merged run.
    """
    is_group_start = is_run_start(group_keys)
    group_starts = np.flatnonzero(is_group_start)
    group_idx = (np.cumsum(is_group_start) - 1)[run_ids]
    first_run = group_starts[group_idx]
    n_runs = np.diff(np.append(group_starts, len(group_keys)))[group_idx]
    windows = np.arange(len(starts))
    duplicates = [run_ids[:0]]
    width = 1
    last_run = windows[group_idx == len(group_starts) - 1]
    padded = np.concatenate((np.zeros(_LABEL_DTYPE.itemsize, np.uint8), data))
    strings = np.ndarray(
        len(data) - length + 1, f"S{_LABEL_DTYPE.itemsize + length}", padded, strides=1
    )
    while len(windows := windows[n_runs[windows] > width]):
        pair_ids, is_right = np.divmod(
            (run_ids[windows] - first_run[windows]) // width, 2
        )
        pair_ids = pair_ids + first_run[windows]
        is_right = is_right > 0
        left = windows[~is_right]
        right = windows[is_right]
        left_keys = _prefix_with_labels(strings[starts[left]], pair_ids[~is_right])
        right_keys = _prefix_with_labels(strings[starts[right]], pair_ids[is_right])
        positions = np.searchsorted(left_keys, right_keys)
        is_duplicate = _are_equal(left_keys.take(positions, mode="clip"), right_keys)
        duplicates.append(right[is_duplicate])
        windows = np.insert(left, positions[~is_duplicate], right[~is_duplicate])
        if n_runs[-1] > width:
            last_run = windows[group_idx[windows] == group_idx[-1]]
        width *= 2
    return np.concatenate(duplicates), last_run


def _pack_prefixes(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a sort key. Return the keys and prefix length; 0 marks end of data."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    bits = max(int(codes[-1]).bit_length(), 1)
    depth = 2 * _POSITION_BITS // bits
    symbols = np.append(codes.astype(np.int16)[data], np.zeros(depth, np.int16))
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys <<= bits
        keys |= symbols[offset : offset + len(data)]
    return keys, depth


def _prefix_with_labels(strings: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Overwrite the bytes before each window with its label, so that a single search covers all pairs of runs."""
    np.ndarray(len(strings), _LABEL_DTYPE, strings, strides=strings.itemsize)[:] = (
        labels
    )
    return strings


def _are_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compare byte strings as integers, which is three times as fast in NumPy."""
    dtype = f"u{np.gcd(left.itemsize, 8)}"
    return (left.view(dtype) == right.view(dtype)).reshape(len(left), -1).all(axis=1)
