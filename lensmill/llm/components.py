"""Connected components of an edge table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lensmill.llm.scratch import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its connected component.

    ``edges`` holds undirected edges in the columns ``node`` and ``root``. A node's parent is its smallest neighbour.
    Each iteration points a node at its grandparent and moves its other edges up to the parents, until only stars
    remain; the number of iterations is polylogarithmic (Liu and Tarjan, "Simple Concurrent Labeling Algorithms
    for Connected Components", 2019). The edges of a high-degree node are aggregated before the shuffle and split
    in the joins.
    """
    edges = store(_orient_edges(edges, col("node"), col("root")))
    while not _is_star_forest(edges):
        parents = store(edges.groupBy("node").agg(F.min("root").alias("parent")))
        root_parents = parents.select(
            col("node").alias("root"), col("parent").alias("above")
        )
        edges_with_parents = edges.join(parents, "node").join(
            root_parents, "root", "left"
        )
        new_source = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = store(
            _orient_edges(edges_with_parents, new_source, coalesce("above", "root"))
        )
    return edges


def _orient_edges(df: DataFrame, source: Column, target: Column) -> DataFrame:
    """Direct each edge from its larger id to its smaller id, dropping self-loops and duplicates."""
    edges = df.select(
        greatest(source, target).alias("node"), least(source, target).alias("root")
    )
    return edges.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").count() == 0
