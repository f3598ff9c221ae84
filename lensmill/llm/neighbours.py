"""Approximate nearest neighbours by Euclidean distance: an HNSW graph per shard, with the results merged."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from lensmill.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from lensmill.llm.hnsw import NO_NODE, HnswGraph
from lensmill.llm.scratch import materialize
from lensmill.llm.tasks import ship_library
from lensmill.operators.ranking import top_n_per_group

# Identical vectors share a node; the ids of node n are ``ids[id_offsets[n]:id_offsets[n + 1]]``, sorted ascending.
_SHARD_SCHEMA = (
    "dimensions int, shard bigint, degree int, "
    "vectors array<double>, links array<int>, ids array<bigint>, id_offsets array<bigint>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class HnswConfig:
    """A shard has about ``shard_rows`` vectors. ``degree`` and ``build_beam`` are HNSW's M and efConstruction."""

    shard_rows: int = 4096
    degree: int = 16
    build_beam: int = 64

    def __post_init__(self):
        if self.degree < 2:
            raise ValueError("The degree must be 2 or more.")


def build_index(vectors: DataFrame, settings: HnswConfig = HnswConfig()) -> DataFrame:
    """Build and materialize an index over ``vec_id`` and ``embedding``, with one row per shard.

    A row is dropped if its id or vector is null, or the vector is empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated, and other columns are ignored. Rows are hash-partitioned by
    id and vector, so a very common vector does not cause skew.
    """
    rows = _partition_vectors(
        _filter_valid_vectors(vectors, "vec_id"), "vec_id", settings.shard_rows, "shard"
    )
    ship_library(vectors.sparkSession)
    build = partial(_build_shard, settings)
    return materialize(
        rows.groupBy("dimensions", "shard").applyInArrow(
            lambda x: build(x), _SHARD_SCHEMA
        ),
        "vector-index",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 10,
    beam: int = 128,
    skip_own_id: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours for each ``query_id`` and ``embedding``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact distance in double precision. Ties are
    broken by the smaller id. Queries are filtered as in ``build_index`` and compared only with vectors of the
    same dimension. An id with multiple vectors is scored by the nearest one. Each block of about
    ``block_rows`` queries searches each shard's graph in a separate task.
    """
    query_blocks = _partition_vectors(
        _filter_valid_vectors(queries, "query_id"), "query_id", block_rows, "block"
    )
    query_blocks = materialize(query_blocks, "vector-queries")

    def replicate_rows(
        rows: DataFrame, other: DataFrame, partition_column: str
    ) -> DataFrame:
        max_ids = other.groupBy("dimensions").agg(
            F.max(partition_column).alias(partition_column)
        )
        return rows.join(max_ids, "dimensions").withColumn(
            partition_column, explode(sequence(lit(0), partition_column))
        )

    group_keys = ["dimensions", "shard", "block"]
    graphs, query_vectors = replicate_rows(
        index, query_blocks, "block"
    ), replicate_rows(query_blocks, index, "shard")
    query_vectors = query_vectors.select(
        [col(name).alias(name) for name in query_vectors.columns]
    )
    ship_library(index.sparkSession)
    search = partial(_search_shard, count, max(beam, count + 1), skip_own_id)
    candidates = graphs.groupBy(*group_keys).cogroup(query_vectors.groupBy(*group_keys))
    candidates = candidates.applyInArrow(
        lambda x, y: search(x, y), "query_id bigint, vec_id bigint, score double"
    )
    min_distances = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_n_per_group(min_distances, ["query_id"], ["score", "vec_id"], count)
    return top_k.select(
        "query_id", col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    rows = rows.select(
        col(id_column).cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_rows = rows.filter(
        col(id_column).isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_rows.distinct().withColumn("dimensions", size("embedding"))


def _partition_vectors(
    rows: DataFrame, id_column: str, target_rows: int, partition_column: str
) -> DataFrame:
    """Hash-partition the vectors of each dimension into numbered partitions of about ``target_rows`` rows."""
    partition_counts = rows.groupBy("dimensions").agg(
        ceil(F.count("*") / target_rows).alias(partition_column)
    )
    partition_id = pmod(xxhash64(id_column, "embedding"), col(partition_column))
    # Safe to broadcast: there is one row per vector length, and n lengths need at least n * n / 2 input values.
    return rows.join(broadcast(partition_counts), "dimensions").withColumn(
        partition_column, partition_id
    )


def _build_shard(settings: HnswConfig, rows: pa.Table) -> pa.Table:
    vectors, nodes = np.unique(_to_embedding_matrix(rows), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    nodes = np.argsort(permutation)[nodes.ravel()]
    ids = rows["vec_id"].to_numpy()
    arrays = {
        "vectors": vectors.ravel(),
        "links": HnswGraph.build(vectors, settings.degree, settings.build_beam).links,
        "ids": ids[np.lexsort((ids, nodes))],
        "id_offsets": lengths_to_offsets(np.bincount(nodes)),
    }
    key_columns = {name: rows[name][:1] for name in ("dimensions", "shard")}
    list_columns = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in arrays.items()
    }
    return pa.table(
        {
            **key_columns,
            "degree": pa.array([settings.degree], pa.int32()),
            **list_columns,
        }
    )


def _search_shard(
    count: int, beam: int, skip_own_id: bool, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    if not len(shard) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    vectors, links, ids, id_offsets = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "links", "ids", "id_offsets")
    )
    query_vectors = _to_embedding_matrix(queries)
    graph = HnswGraph(
        vectors.reshape(-1, query_vectors.shape[1]), links, shard["degree"][0].as_py()
    )
    # Only a node's smallest ``count`` ids can be in the result; keep one extra in case the query's id is skipped.
    n_ids = np.minimum(np.diff(id_offsets), count + 1)
    results = []
    for query_id, query, nodes in zip(
        queries["query_id"].to_numpy(), query_vectors, graph.search(query_vectors, beam)
    ):
        nodes = nodes[nodes != NO_NODE]
        distances = np.repeat(
            np.sqrt(np.square(graph.vectors[nodes] - query).sum(axis=1)), n_ids[nodes]
        )
        vec_ids = ids[concat_ranges(id_offsets[nodes], n_ids[nodes])]
        order = np.lexsort((vec_ids, distances))
        order = order[np.sort(np.unique(vec_ids[order], return_index=True)[1])]
        top_k = (order[vec_ids[order] != query_id] if skip_own_id else order)[:count]
        results.append(
            (np.full(len(top_k), query_id), vec_ids[top_k], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
