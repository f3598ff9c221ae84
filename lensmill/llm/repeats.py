"""Exact substring deduplication with suffix arrays: removes every passage that occurs earlier in the corpus.

A window is ``min_length`` consecutive bytes of one document. The algorithm has three stages.

1. Assign each window an anchor (minimizer): the minimum hash of its short substrings. Equal windows have
   equal anchors. A stretch is a sequence of consecutive windows sharing an anchor, about ``min_length / 3``
   of them. A stretch with a unique anchor cannot contain a duplicate and is filtered out.
2. Build a suffix array over the remaining stretches in each shard. The longest common prefix (LCP) array
   identifies duplicate windows within the shard. The other windows are emitted as one sorted run per stretch.
3. Shuffle the runs by anchor and merge them by binary search to find duplicate windows across shards.

Runs are only compared with potential matches, so the cost scales with corpus size rather than with the number
of shard pairs. Hashes are only used for routing; duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
)

from lensmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
    sliding_uint64,
)
from lensmill.llm.corpus import select_id_and_text, deduplicate_by_id
from lensmill.llm.scratch import Store, scratch_tables, materialize
from lensmill.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from lensmill.llm.tasks import Batches, map_batches, map_slices, slices

_STRETCH_SCHEMA = "anchor bigint, doc_id bigint, start int, windows int"
_SPAN_SCHEMA = "doc_id bigint, start int, end int"
# A sorted run lists the offsets of its windows in ``data``. A row with null offsets is a duplicate span.
_RUN_SCHEMA = f"{_SPAN_SCHEMA}, route bigint, data binary, offsets binary"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

# Hashing makes many passes over its input, so use slices that fit in the CPU cache.
_HASH_BATCH_BYTES = 2**16
_MERGE_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class RepeatSearchConfig:
    """``min_length`` is the minimum duplicate length. Other fields bound task memory and never affect results.

    Long texts are split into overlapping parts of ``part_windows`` windows, and a shard holds ``shard_bytes``
    of parts. An anchor with more than ``route_windows`` windows is salted with a hash of the full window.
    """

    min_length: int = 100
    part_windows: int = 2**16
    shard_bytes: int = 3 * 2**19
    route_windows: int = 2**16

    def __post_init__(self):
        if not 1 <= self.min_length <= 256:
            raise ValueError(
                "min_length must be from 1 to 256, as an offset in a run is stored in one byte."
            )
        if max(self.shard_bytes, self.part_windows + self.min_length) > MAX_SHARD_BYTES:
            raise ValueError(
                f"A shard or part may hold {MAX_SHARD_BYTES} bytes at most."
            )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (end-exclusive) and the ``kept`` bytes per document.

    A byte of the UTF-8 text is removed if a window covering it also occurs earlier: in a document with a lower
    id, or earlier in the same document, even if the occurrences overlap. Windows are matched against the
    original input and never cross documents. ``kept`` may be split inside a multi-byte character.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the maximum text, and
    other columns are ignored.
    """
    texts = deduplicate_by_id(select_id_and_text(docs)).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    with scratch_tables(docs.sparkSession, "repeats") as store:
        parts = _split_into_parts(texts, search)
        candidates = parts.join(
            _find_shared_stretches(parts, search, store), ["doc_id", "part_start"]
        )
        shard_results = store(
            map_slices(
                candidates,
                partial(_sort_shard, search),
                _RUN_SCHEMA,
                "data",
                search.shard_bytes,
            )
        )
        runs = shard_results.filter(col("route").isNotNull()).drop("end")
        partitioned_runs = runs.repartition("route").sortWithinPartitions(
            "route", "doc_id", "start"
        )
        cross_shard_spans = map_batches(
            partitioned_runs, partial(_merge_shards, search.min_length), _SPAN_SCHEMA
        )
        spans = (
            shard_results.filter(col("route").isNull())
            .select(*cross_shard_spans.columns)
            .unionAll(cross_shard_spans)
        )
        spans_by_doc = spans.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        spans_by_doc = materialize(spans_by_doc, "repeated-spans")
    return map_slices(
        texts.join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        _CLEANED_SCHEMA,
        "data",
    )


def _split_into_parts(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Split texts into overlapping parts so that each window is fully contained in exactly one part."""
    last_window = octet_length("data") - search.min_length
    starts = explode(sequence(lit(0), last_window, lit(search.part_windows))).alias(
        "part_start"
    )
    part = substring(
        "data", col("part_start") + 1, search.part_windows + search.min_length - 1
    )
    return texts.filter(last_window >= 0).select("*", starts).withColumn("data", part)


def _find_shared_stretches(
    parts: DataFrame, search: RepeatSearchConfig, store: Store
) -> DataFrame:
    """Return each part's ``stretches`` with a non-unique anchor, including their salt bucket count (``routes``)."""
    with scratch_tables(parts.sparkSession, "anchors") as store_temp:
        find_stretches = partial(_find_stretches, search.min_length)
        stretches = store_temp(
            map_slices(
                parts, find_stretches, _STRETCH_SCHEMA, "data", _HASH_BATCH_BYTES
            )
        )
        n_routes = ceil(F.sum("windows") / search.route_windows).alias("routes")
        shared_anchors = (
            stretches.groupBy("anchor")
            .agg(count("*").alias("n"), n_routes)
            .filter("n > 1")
        )
        part_start = (col("start") - col("start") % search.part_windows).alias(
            "part_start"
        )
        sorted_stretches = sort_array(
            collect_list(struct("start", "windows", "anchor", "routes"))
        )
        shared_stretches = stretches.join(
            store_temp(shared_anchors.drop("n")), "anchor"
        )
        return store(
            shared_stretches.groupBy("doc_id", part_start).agg(
                sorted_stretches.alias("stretches")
            )
        )


def _find_stretches(length: int, parts: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per stretch of windows sharing a minimizer position, breaking ties by leftmost position."""
    data, offsets = flatten_bytes(parts["data"])
    anchor_bytes = min(32, 1 << (max(length // 3, 1).bit_length() - 1))
    hashes = _substring_hashes(data, anchor_bytes)
    pos_mask = np.uint64(MAX_SHARD_BYTES)
    min_keys = hashes & ~pos_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    width = length - anchor_bytes + 1
    while span < width:
        step = min(span, width - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    windows = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    stretch_offsets = np.flatnonzero(is_run_start(min_keys[windows]))
    starts = windows[stretch_offsets]
    part_idx = np.searchsorted(offsets, starts, "right") - 1
    columns = {
        "anchor": hashes[min_keys[starts] & pos_mask].view(np.int64),
        "doc_id": parts["doc_id"].take(part_idx),
        "start": (
            starts - offsets[part_idx] + parts["part_start"].to_numpy()[part_idx]
        ).astype(np.int32),
        "windows": np.diff(stretch_offsets, append=len(windows)).astype(np.int32),
    }
    return pa.record_batch(columns)


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes by combining the hashes of its halves."""
    span = min(size, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - span + 1] << np.uint64(64 - 8 * span)
    )
    while span < size:
        step = min(span, size - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span = span + step
    return hashes


def _sort_shard(search: RepeatSearchConfig, parts: pa.RecordBatch) -> pa.RecordBatch:
    """Return the duplicate spans within a shard, plus its remaining windows as sorted runs."""
    length = search.min_length
    parts = parts.sort_by([("doc_id", "ascending"), ("part_start", "ascending")])
    data, part_offsets = flatten_bytes(parts["data"])
    stretches = parts["stretches"].flatten()
    part_idx = parts["stretches"].value_parent_indices().to_numpy()
    starts, sizes, anchors, n_routes = (
        column.to_numpy() for column in stretches.flatten()
    )
    doc_ids = parts["doc_id"].to_numpy()[part_idx]

    # The shard holds the bytes covered by the stretches in corpus order, so a lower offset is an earlier occurrence.
    data_starts = (
        starts - parts["part_start"].to_numpy()[part_idx] + part_offsets[part_idx]
    )
    is_covered = _span_mask(data_starts, data_starts + sizes + length - 1, len(data))
    shard = data[is_covered]
    shard_starts = np.cumsum(is_covered, dtype=np.int32)[data_starts] - 1
    stretch_at = np.full(len(shard), -1, np.int32)
    stretch_at[concat_ranges(shard_starts, sizes)] = np.repeat(
        np.arange(len(sizes), dtype=np.int32), sizes
    )
    text_shift = starts - shard_starts

    distinct, duplicates = _split_first_and_duplicate_windows(
        shard, stretch_at >= 0, length
    )
    spans = _windows_to_spans(
        doc_ids[stretch_at[duplicates]],
        duplicates + text_shift[stretch_at[duplicates]],
        length,
    )

    stretch_idx = stretch_at[distinct]
    routes = anchors[stretch_idx]
    if len(skewed := np.flatnonzero(n_routes[stretch_idx] > 1)):
        routes[skewed] += (
            _substring_hashes(shard, length)[distinct[skewed]].view(np.int64)
            % n_routes[stretch_idx[skewed]]
        )
    run_order = _stable_order(stretch_idx, routes, skewed)
    distinct = distinct[run_order]
    stretch_idx = stretch_idx[run_order]
    routes = routes[run_order]
    run_offsets = np.append(
        np.flatnonzero(is_run_start(stretch_idx, routes)), len(distinct)
    )
    run_starts = run_offsets[:-1]
    low = np.minimum.reduceat(distinct, run_starts)
    high = np.maximum.reduceat(distinct, run_starts) + length
    runs = {
        "doc_id": doc_ids[stretch_idx[run_starts]],
        "start": low + text_shift[stretch_idx[run_starts]],
        "end": high + text_shift[stretch_idx[run_starts]],
        "route": routes[run_starts],
        "data": to_binary_array(
            shard[concat_ranges(low, high - low)], lengths_to_offsets(high - low)
        ),
        "offsets": to_binary_array(
            (distinct - np.repeat(low, np.diff(run_offsets))).astype(np.uint8),
            run_offsets,
        ),
    }
    combined = pa.concat_tables(
        [pa.table(runs), pa.table(spans)], promote_options="default"
    )
    return combined.combine_chunks().to_batches()[0]


def _split_first_and_duplicate_windows(
    shard: np.ndarray, is_window: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard offsets of each window's first occurrence, in lexicographic order, and of the duplicates."""
    suffix_array = build_suffix_array(shard)
    group_ids = np.cumsum(
        build_lcp_array(shard, suffix_array, length) < length, dtype=np.int32
    )
    window_mask = is_window[suffix_array]
    windows = suffix_array[window_mask]
    group_starts = np.flatnonzero(is_run_start(group_ids[window_mask]))
    first_occurrences = np.minimum.reduceat(windows, group_starts)
    is_duplicate = is_window.copy()
    is_duplicate[first_occurrences] = False
    return first_occurrences, np.flatnonzero(is_duplicate)


def _stable_order(
    stretch_idx: np.ndarray, routes: np.ndarray, skewed: np.ndarray
) -> np.ndarray:
    """Return the indices that stably sort windows by stretch and route."""
    indices = np.arange(len(stretch_idx))
    indices[skewed] = skewed[np.argsort(routes[skewed], kind="stable")]
    return indices[
        np.sort(stretch_idx[indices].astype(np.int64) << 32 | np.arange(len(indices)))
        & 0xFFFFFFFF
    ]


def _merge_shards(length: int, batches: Batches) -> Batches:
    """Yield spans of windows that also occur in an earlier run. Runs must be sorted by route and corpus order.

    A route may continue in the next slice, so its distinct windows are carried over.
    """
    carried = np.zeros((0, length), np.uint8)
    carried_route = np.zeros(0, np.int64)
    for batch in slices(batches, "data", _MERGE_BATCH_BYTES):
        data, data_offsets = flatten_bytes(batch["data"])
        window_offsets, run_offsets = flatten_bytes(batch["offsets"])
        run_idx = offsets_to_row_indices(run_offsets)
        starts = np.concatenate(
            (
                len(data) + length * np.arange(len(carried)),
                data_offsets[run_idx] + window_offsets,
            )
        )
        run_ids = np.concatenate(
            (np.zeros(len(carried), np.int64), run_idx + len(carried_route))
        )
        routes = np.concatenate((carried_route, batch["route"].to_numpy()))
        data = np.concatenate((data, carried.ravel()))
        duplicates, last_run = merge_runs(data, starts, run_ids, routes, length)
        duplicates = np.sort(starts[duplicates])
        run_idx = np.searchsorted(data_offsets, duplicates, "right") - 1
        text_starts = (
            duplicates - data_offsets[run_idx] + batch["start"].to_numpy()[run_idx]
        )
        yield _windows_to_spans(
            batch["doc_id"].to_numpy()[run_idx], text_starts, length
        )
        carried = sliding_window_view(data, length)[starts[last_run]]
        carried_route = routes[-1:]


def _windows_to_spans(
    doc_ids: np.ndarray, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Merge windows that start at consecutive byte offsets into spans."""
    first_idx = np.flatnonzero(is_run_start(doc_ids, starts - np.arange(len(starts))))
    ends = starts[first_idx] + np.diff(first_idx, append=len(starts)) + length - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids[first_idx],
            "start": starts[first_idx].astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    data, offsets = flatten_bytes(docs["data"])
    doc_idx = docs["spans"].value_parent_indices().to_numpy()
    starts, ends = (
        column.to_numpy() + offsets[doc_idx]
        for column in docs["spans"].flatten().flatten()
    )
    order = np.argsort(starts)
    doc_idx, starts, max_ends = (
        doc_idx[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    is_span_start = is_run_start(doc_idx) | (starts > np.roll(max_ends, 1))
    doc_idx, starts, ends = (
        doc_idx[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    columns = {
        "doc_id": docs["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": to_list_array(spans, span_offsets),
        "kept": to_binary_array(
            data[~_span_mask(starts, ends, len(data))], kept_offsets
        ),
    }
    return pa.record_batch(columns)


def _span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside spans. Starts and ends must both be sorted ascending."""
    starts = np.maximum(starts, np.append(0, ends)[:-1])
    bounds = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))
