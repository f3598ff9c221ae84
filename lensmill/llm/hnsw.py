"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018), in flat arrays.

Inserts and searches are batched: each traversal step is one numpy operation over the whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lensmill.llm.arrays import is_run_start, concat_ranges

NO_NODE = -1

_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. The base layer holds all vectors, and each higher one the first ``1 / degree`` of the one below.

    ``links`` concatenates the layers' adjacency lists. A node has ``2 * degree`` slots in the base layer and
    ``degree`` in the others; unused slots hold ``NO_NODE``. Node 0 is the entry point.
    """

    vectors: np.ndarray
    links: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Insert vectors in the given order, which must be random because it determines each node's top layer."""
        n_slots = sum(
            size * width for size, width in _layer_shapes(len(vectors), degree)
        )
        graph = cls(vectors, np.full(n_slots, NO_NODE, np.int32), degree)
        n_inserted = 1
        while n_inserted < len(vectors):
            new_nodes = np.arange(
                n_inserted,
                min(
                    len(vectors),
                    n_inserted + min(_SEARCH_BATCH_SIZE, n_inserted // 4 + 1),
                ),
            )
            graph._insert(new_nodes, beam)
            n_inserted += len(new_nodes)
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return a view of ``links`` for each layer, base layer first, with one row per node."""
        shapes = _layer_shapes(len(self.vectors), self.degree)
        parts = np.split(
            self.links, np.cumsum([size * width for size, width in shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first and padded with ``NO_NODE``."""
        neighbours = np.empty((len(queries), beam), np.int32)
        base_layer, *upper_layers = self.layers()
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(upper_layers):
                entry_points, _ = self._walk(layer, batch, entry_points, self.degree)
            neighbours[start : start + len(batch)], _ = self._walk(
                base_layer, batch, entry_points, beam
            )
        return neighbours

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        queries = self.vectors[new_nodes]
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers()):
            nodes = new_nodes[new_nodes < len(layer)]
            entry_points, _ = self._walk(
                layer,
                queries,
                entry_points,
                beam if len(nodes) else _EXPANSIONS_PER_STEP,
            )
            if len(nodes):
                # Nodes in the same batch aren't reachable through the graph yet, so compare them directly.
                distances = _pairwise_squared_distances(self.vectors[nodes][None])[0]
                distances[np.triu_indices(len(nodes))] = np.inf
                batch_neighbours, _ = _select_k_nearest(
                    np.where(np.isinf(distances), NO_NODE, nodes),
                    distances,
                    self.degree,
                )
                neighbours = self._diverse(
                    nodes,
                    np.hstack((entry_points[: len(nodes)], batch_neighbours)),
                    beam,
                    self.degree,
                )
                layer[nodes, : self.degree] = neighbours
                self._link_back(layer, nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links from ``neighbours`` to the new nodes, pruning any adjacency list that overflows."""
        rows, columns = np.nonzero(neighbours != NO_NODE)
        sources = neighbours[rows, columns]
        targets = new_nodes[rows]
        width = layer.shape[1]
        order = np.lexsort(
            (self._distances(self.vectors[sources], targets[:, None])[:, 0], sources)
        )
        sources, targets = sources[order], targets[order]
        starts = np.flatnonzero(is_run_start(sources))
        nodes = sources[starts]
        counts = np.minimum(np.diff(starts, append=len(sources)), width)
        links = np.hstack(
            (layer[nodes], np.full((len(nodes), counts.max()), NO_NODE, np.int32))
        )
        degrees = np.count_nonzero(links != NO_NODE, axis=1)
        links[
            np.repeat(np.arange(len(nodes)), counts), concat_ranges(degrees, counts)
        ] = targets[concat_ranges(starts, counts)]
        overflows = degrees + counts > width
        links[overflows, :width] = self._diverse(
            nodes[overflows], links[overflows], links.shape[1], width
        )
        layer[nodes] = links[:, :width]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_candidates: int, width: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping candidates closer to a selected neighbour than to the node."""
        queries = self.vectors[nodes]
        candidates, distances = _select_k_nearest(
            candidates, self._distances(queries, candidates), max_candidates
        )
        pair_distances = _pairwise_squared_distances(
            self.vectors[candidates] - queries[:, None]
        )
        eligible = candidates != NO_NODE
        for column in range(candidates.shape[1]):
            later = slice(column + 1, None)
            eligible[:, later] &= ~eligible[:, [column]] | (
                pair_distances[:, column, later] >= distances[:, later]
            )
        return _select_k_nearest(
            np.where(eligible, candidates, NO_NODE),
            np.where(eligible, distances, np.inf),
            width,
        )[0]

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search on one layer, expanding the nearest nodes until the whole beam is expanded."""
        rows = np.arange(len(queries))
        # The extra column is a sentinel, indexed by NO_NODE (-1).
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[rows[:, None], entry_points] = visited[:, NO_NODE] = expanded[
            :, NO_NODE
        ] = True
        nodes, distances = _select_k_nearest(
            entry_points, self._distances(queries, entry_points), beam
        )
        while len(
            rows := rows[
                (in_frontier := ~expanded[rows[:, None], nodes[rows]]).any(axis=1)
            ]
        ):
            in_frontier = in_frontier[in_frontier.any(axis=1)]
            frontier_rank = np.cumsum(in_frontier, axis=1) * in_frontier
            candidates = np.full(
                (len(rows), _EXPANSIONS_PER_STEP, layer.shape[1]), NO_NODE, np.int32
            )
            for step in range(_EXPANSIONS_PER_STEP):
                frontier_rows, columns = np.nonzero(frontier_rank == step + 1)
                query_rows = rows[frontier_rows]
                expanded[query_rows, nodes[query_rows, columns]] = True
                neighbours = layer[nodes[query_rows, columns]]
                candidates[frontier_rows, step] = np.where(
                    visited[query_rows[:, None], neighbours], NO_NODE, neighbours
                )
                visited[query_rows[:, None], neighbours] = True
            candidates = candidates.reshape(len(rows), -1)
            merged_distances = np.hstack(
                (distances[rows], self._distances(queries[rows], candidates))
            )
            nodes[rows], distances[rows] = _select_k_nearest(
                np.hstack((nodes[rows], candidates)), merged_distances, beam
            )
        return nodes, distances

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each query to its row of nodes; infinite only for ``NO_NODE``."""
        is_node = nodes != NO_NODE
        deltas = self.vectors.take(nodes[is_node], axis=0)
        deltas -= np.repeat(queries, np.count_nonzero(is_node, axis=1), axis=0)
        distances = np.full(nodes.shape, np.inf)
        distances[is_node] = np.minimum(
            np.einsum("ij,ij->i", deltas, deltas), np.finfo(np.float64).max
        )
        return distances


def _layer_shapes(size: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(size, 2 * degree)]
    while (size := size // degree) > 1:
        shapes.append((size, degree))
    return shapes


def _select_k_nearest(
    nodes: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` nearest nodes and distances, padded to ``k`` columns with ``NO_NODE`` and infinity."""
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    nearest_nodes = np.full((len(nodes), k), NO_NODE, np.int32)
    nearest_distances = np.full((len(nodes), k), np.inf)
    nearest_nodes[:, : order.shape[1]] = np.take_along_axis(nodes, order, axis=1)
    nearest_distances[:, : order.shape[1]] = np.take_along_axis(
        distances, order, axis=1
    )
    return nearest_nodes, nearest_distances


def _pairwise_squared_distances(groups: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances between all pairs of vectors in each group."""
    dot_products = groups @ groups.transpose(0, 2, 1)
    squared_norms = np.diagonal(dot_products, axis1=1, axis2=2)
    return squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * dot_products
