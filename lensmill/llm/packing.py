"""Pack documents into training sequences of several allowed lengths using best-fit decreasing."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from math import ceil
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lensmill.llm.scratch import materialize
from lensmill.llm.tasks import ship_library

# Training cost per sequence length, in tokens: fixed overhead, a linear term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 32 + length + length**2 / 32_768 for length in (512, 1024, 2048, 4096, 8192)
}

CHUNKS_PER_SHARD = 20_000

_PLACEMENT_SCHEMA = "doc_id bigint, token_start bigint, n_tokens bigint, sequence_id bigint, capacity bigint, position bigint"


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign every token to exactly one sequence, given documents with ``doc_id`` and ``n_tokens``.

    ``costs`` maps each allowed length to its cost. Only documents that exceed the maximum length are split, into
    maximum-length chunks and a remainder. Each output row maps ``n_tokens`` tokens of a document, starting at
    ``token_start``, to ``position`` in the sequence ``sequence_id``, whose length is ``capacity``.

    Chunks are hash-partitioned into shards of about ``chunks_per_shard``, which are packed independently. Chunks
    of equal size are ordered by id, so the result doesn't depend on the input partitioning. Rows with a null or
    zero token count are dropped. Rows with a null id are packed normally, duplicate rows are packed once per
    occurrence, and other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    max_length = max(costs)
    total_tokens = col("n_tokens").cast("bigint")
    doc_sizes = docs.select(col("doc_id").cast("bigint"), total_tokens.alias("total"))
    # Collapse duplicate rows into a count, then number the copies so that they also spread across shards.
    rows = materialize(
        doc_sizes.groupBy("doc_id", "total").agg(count("*").alias("copies")), "lengths"
    ).filter("total > 0")
    n_chunks = (
        rows.agg(F.sum(F.ceil(col("total") / max_length) * col("copies"))).first()[0]
        or 1
    )
    chunk_starts = explode(sequence(lit(0), col("total") - 1, lit(max_length))).alias(
        "token_start"
    )
    chunks = rows.select("*", chunk_starts).select(
        "*", explode(sequence(lit(1), "copies")).alias("copy")
    )
    shard_id = pmod(
        xxhash64("doc_id", "total", "token_start", "copy"),
        lit(ceil(n_chunks / chunks_per_shard)),
    )
    chunk_size = least(col("total") - col("token_start"), lit(max_length))
    chunks = chunks.select(
        "doc_id", "token_start", chunk_size.alias("n_tokens"), shard_id.alias("shard")
    )
    ship_library(docs.sparkSession)
    pack = partial(_pack_shard, dict(costs))
    return chunks.groupBy("shard").applyInArrow(
        lambda shard_chunks: pack(shard_chunks), _PLACEMENT_SCHEMA
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items sorted by descending size. Return each item's bin and position, and each bin's capacity.

    Each item goes into the open bin, of any capacity, that leaves the least free space; ties go to the oldest.
    If none fits, a new bin is opened with the capacity that has the lowest cost per token when filled from the
    remaining items. Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    prefix_sums = [0, *accumulate(sizes)]
    open_bins: list[tuple[int, int]] = []
    bin_ids, positions, loads = [], [], []
    for index, size in enumerate(sizes):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            candidates = (capacity for capacity in sorted(costs) if capacity >= size)
            free_space = min(
                candidates,
                key=lambda capacity: costs[capacity]
                / _estimate_greedy_fill(sizes, prefix_sums, index, capacity),
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    return (
        bin_ids,
        positions,
        [
            next(capacity for capacity in capacities_by_cost if capacity >= load)
            for load in loads
        ],
    )


def _estimate_greedy_fill(
    sizes: Sequence[int], prefix_sums: Sequence[int], index: int, capacity: int
) -> int:
    """Return the load of a new bin filled greedily with the largest items that fit, starting at ``index``."""
    free_space = capacity
    while (index := bisect_left(sizes, -free_space, lo=index, key=neg)) < len(sizes):
        end = bisect_right(prefix_sums, prefix_sums[index] + free_space) - 1
        free_space = free_space - (prefix_sums[end] - prefix_sums[index])
        index = end
    return capacity - free_space


def _pack_shard(costs: Mapping[int, float], chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by(
        [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
    )
    bin_ids, positions, capacities = map(
        np.array, pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    placement_columns = {
        "sequence_id": chunks["shard"][0].as_py() << 32 | bin_ids,
        "capacity": capacities[bin_ids],
        "position": positions,
    }
    return pa.table(
        {name: chunks[name] for name in ("doc_id", "token_start", "n_tokens")}
        | placement_columns
    )
