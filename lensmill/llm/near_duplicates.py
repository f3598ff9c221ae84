"""Near-duplicate document detection using an inverted index on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Index the representatives by each (coordinate, value) pair of their signature and apply prefix filtering.
   Two signatures with enough matches must share a posting list in their prefixes (their shortest lists), so
   long lists caused by boilerplate are never joined, and documents with enough unique values are pruned.
3. Assign posting lists with the same minimum document id to one bucket (the ``home`` column). Each document
   is shuffled with its text once per bucket. ``cluster_block`` then merges the lists, counts collisions and
   verifies candidate pairs on the full shingle sets. It returns one edge per document rather than all pairs.
4. Compute the connected components of the edges to get the groups.

A bucket that is too large for one task is split into blocks. It is first partitioned with two independent
salts, which connects a large cluster of near-duplicates in linear time. Only documents that remain outside
the largest component then need to be compared with all other blocks in the bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lensmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
)
from lensmill.llm.components import connected_components
from lensmill.llm.corpus import select_id_and_text, deduplicate_by_id
from lensmill.llm.minhash import ShingleSets, SimilarityConfig, cluster_block
from lensmill.llm.scratch import Store, scratch_tables, materialize
from lensmill.llm.tasks import Batches, map_batches, map_slices
from lensmill.operators.lookups import with_join_hint

BLOCK_BYTES = 4 * 2**20

# Per-document overhead for the signature and postings, added to the text size when sizing blocks.
_BYTES_PER_DOCUMENT = 1024

_SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its group).

    A text that is null or has no words forms its own group. Rows with a null id are dropped, duplicate ids
    keep the maximum text, and other columns are ignored. A task holds about twice ``block_bytes`` of text,
    or two texts if they are longer; this setting does not affect the result.
    """
    return _compute_groups(
        deduplicate_by_id(select_id_and_text(docs)), similarity, block_bytes
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with its columns unchanged."""
    docs = deduplicate_by_id(docs)
    groups = _compute_groups(select_id_and_text(docs), similarity, BLOCK_BYTES)
    duplicates = with_join_hint(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_groups(
    texts: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    with scratch_tables(texts.sparkSession, "near-duplicates") as store:
        signatures = store(
            map_slices(
                texts, partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
            )
        )
        agg_exprs = F.min("doc_id").alias("doc_id"), min_by(
            "signature", "doc_id"
        ).alias("signature")
        representatives = store(
            signatures.filter("n_shingles > 0").groupBy("digest").agg(*agg_exprs)
        )
        # Most documents have no candidate bucket, so their text does not need to be shuffled.
        candidates = texts.join(
            with_join_hint(
                _assign_candidate_buckets(representatives, similarity, store)
            ),
            "doc_id",
        )
        candidates = store(
            candidates.withColumn("bytes", octet_length("text") + _BYTES_PER_DOCUMENT)
        )
        roots = _find_components(candidates, similarity, block_bytes, store)
        nodes = representatives.select("digest", col("doc_id").alias("node"))
        digest_roots = nodes.join(roots, "node", "left").select(
            "digest", coalesce("root", "node").alias("root")
        )
        component_id = coalesce("root", "doc_id").alias("component_id")
        groups = signatures.join(digest_roots, "digest", "left").select(
            "doc_id", "n_shingles", component_id
        )
        return materialize(groups, "near-duplicate-groups")


def _compute_signatures(
    similarity: SimilarityConfig, docs: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = ShingleSets.of(docs["text"], similarity.shingle_words)
    row_offsets = np.arange(len(docs) + 1)
    signatures = shingle_sets.signatures(similarity.coordinates).ravel().view(np.int64)
    columns = {
        "doc_id": docs["doc_id"],
        "n_shingles": shingle_sets.sizes,
        "digest": to_binary_array(
            shingle_sets.digests().ravel().view(np.uint8), 16 * row_offsets
        ),
        "signature": to_list_array(signatures, similarity.coordinates * row_offsets),
    }
    return pa.record_batch(columns)


def _assign_candidate_buckets(
    representatives: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return candidates with their buckets (``homes``): the minimum id of each shared posting list in the prefix."""
    coordinates = representatives.select("doc_id", posexplode("signature"))
    postings = coordinates.select("doc_id", xxhash64("pos", "col").alias("list_id"))
    list_stats = postings.groupBy("list_id").agg(
        count("*").alias("length"), F.min("doc_id").alias("home")
    )
    sorted_lists = sort_array(collect_list(struct("length", "list_id", "home"))).alias(
        "lists"
    )
    shared_lists = (
        postings.join(store(list_stats.filter("length > 1")), "list_id")
        .groupBy("doc_id")
        .agg(sorted_lists)
    )
    # Singleton posting lists come first in a document's prefix, leaving this many slots for shared lists.
    prefix_slots = size("lists") - similarity.min_matches + 1
    buckets = array_distinct(F.slice(col("lists.home"), 1, prefix_slots))
    return store(
        shared_lists.filter(prefix_slots > 0).select("doc_id", buckets.alias("homes"))
    )


def _find_components(
    candidates: DataFrame, similarity: SimilarityConfig, block_bytes: int, store: Store
) -> DataFrame:
    """Compute connected components over the near-duplicate edges between documents that share a bucket."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        rows = (
            tiles.select("tile", "side", "doc_id", "root", "text")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return map_batches(
            rows,
            partial(_find_tile_edges, similarity, block_bytes),
            "node bigint, root bigint",
        )

    members = candidates.withColumn("home", explode("homes"))
    bucket_sizes = members.groupBy("home").agg(
        ceil(F.sum("bytes") / block_bytes).alias("blocks")
    )
    oversized = with_join_hint(store(bucket_sizes.filter("blocks > 1")))
    salted = members.join(oversized, "home", "left").fillna({"blocks": 1})
    salted = salted.withColumn(
        "cut", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    tiles = {
        "tile": xxhash64("home", "cut", _block_id("blocks", "cut")),
        "side": lit(0),
        "root": col("doc_id"),
    }
    roots = connected_components(find_edges(salted.withColumns(tiles)), store)
    if not oversized.count():
        return roots
    tiles = _build_remaining_tiles(
        members.join(oversized, "home").select("home", "doc_id", "bytes"),
        roots,
        block_bytes,
        store,
    )
    return connected_components(
        find_edges(tiles.join(candidates, "doc_id")).unionByName(roots), store
    )


def _build_remaining_tiles(
    members: DataFrame, roots: DataFrame, block_bytes: int, store: Store
) -> DataFrame:
    """Pair each block outside a bucket's largest component (``crowd``) with every block in that bucket."""
    members = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = store(members.withColumn("root", coalesce("root", "doc_id")))
    component_sizes = members.groupBy("home", "root").agg(F.sum("bytes").alias("bytes"))
    bucket_stats = component_sizes.groupBy("home").agg(
        F.max(struct("bytes", "root"))["root"].alias("crowd"),
        ceil(F.max("bytes") / block_bytes).alias("inside"),
        ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("outside"),
    )
    # Blocks outside the largest component are numbered first.
    in_largest = col("root") == col("crowd")
    n_outside = col("outside")
    block = when(in_largest, n_outside + _block_id("inside")).otherwise(
        _block_id("outside")
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, n_outside).otherwise(n_outside + col("inside")) - 1
    )
    paired = members.join(store(bucket_stats.filter(n_outside > 0)), "home")
    paired = paired.select(
        "home",
        "doc_id",
        "root",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile = xxhash64(
        "home", least("block", "partner"), greatest("block", "partner")
    ).alias("tile")
    side = signum(col("block") - col("partner")).cast("int").alias("side")
    return paired.select(tile, side, "doc_id", "root")


def _block_id(block_count_column: str, *salt_columns: str) -> Column:
    return pmod(xxhash64("doc_id", "home", *salt_columns), col(block_count_column))


def _find_tile_edges(
    similarity: SimilarityConfig, block_bytes: int, batches: Batches
) -> Batches:
    """Yield an edge from each component merged within a tile to the minimum root of the merged components."""
    for tiles in _rebatch_by_tile(batches, block_bytes // 8):
        _, unique_indices = np.unique(tiles["doc_id"].to_numpy(), return_index=True)
        docs = tiles.take(unique_indices)
        is_single_tile = tiles["tile"][0] == tiles["tile"][-1]
        sides = (
            docs["side"].to_numpy() if is_single_tile else np.zeros(len(docs), np.int32)
        )
        old_roots = docs["root"].to_numpy()
        shingle_sets = ShingleSets.of(docs["text"], similarity.shingle_words)
        new_roots = cluster_block(shingle_sets, old_roots, sides, similarity)
        nodes, indices = np.unique(old_roots, return_index=True)
        yield pa.record_batch({"node": nodes, "root": new_roots[indices]}).filter(
            pa.array(nodes != new_roots[indices])
        )


def _rebatch_by_tile(batches: Batches, target_bytes: int) -> Batches:
    """Rebatch rows sorted by tile, giving each large tile its own batch and combining small tiles."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(is_run_start(rows["tile"].to_numpy())), len(rows)
        )
        offsets = lengths_to_offsets(_weights(rows["text"]))[bounds]
        start = 0
        while (
            end := max(
                start + 1, np.searchsorted(offsets, offsets[start] + target_bytes) - 1
            )
        ) < len(bounds) - 1:
            yield rows[bounds[start] : bounds[end]]
            start = end
        pending = [rows[bounds[start] :]]
    yield from (rows for rows in pending if len(rows))


def _weights(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_DOCUMENT
