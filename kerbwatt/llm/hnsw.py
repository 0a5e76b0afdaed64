"""An array-backed hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018).

Node IDs are assigned from the top layer down, so each layer holds a prefix of the nodes and is
stored as one matrix of neighbour IDs, padded with -1. Searches and insertions are batched, which
replaces pointer chasing with vectorised operations. The similarity metric is the inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NO_NODE = -1
_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 8


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. ``points`` has one row per node, and ``layers`` is ordered bottom to top."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Build a graph with ``links`` initial neighbours per node. Points must be in random order."""
        sizes = [len(points)]
        while sizes[-1] >= 2 * links:
            sizes.append(sizes[-1] // links)
        max_degrees = [2 * links] + [links] * (len(sizes) - 1)
        graph = cls(
            points,
            [np.full(shape, _NO_NODE, np.int32) for shape in zip(sizes, max_degrees)],
        )
        n_inserted = 1
        for level in reversed(range(len(sizes))):
            while n_inserted < sizes[level]:
                end = min(n_inserted + _BATCH_SIZE, 2 * n_inserted, sizes[level])
                graph._insert(np.arange(n_inserted, end), level, links, beam)
                n_inserted = end
        # Pruning can disconnect a node. Link each node to the next to keep them all reachable.
        ring = np.roll(np.arange(len(points), dtype=np.int32), -1)
        return cls(
            points, [np.column_stack([graph.layers[0], ring]), *graph.layers[1:]]
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first, padded with -1."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            results.append(self._explore(0, batch, self._descend(batch, 0), beam)[0])
        return np.concatenate(results)

    def _scores(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        valid_idx = np.flatnonzero(ids != _NO_NODE)
        pairs = queries.take(valid_idx // ids.shape[1], 0), self.points.take(
            ids.take(valid_idx), 0
        )
        scores = np.full(ids.size, -np.inf, self.points.dtype)
        scores[valid_idx] = np.einsum("ij,ij->i", *pairs)
        return scores.reshape(ids.shape)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point at ``level`` by greedy search through the layers above."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points, _ = self._explore(upper_level, queries, entry_points, 1)
        return entry_points

    def _explore(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search in one layer until each query has expanded its ``beam`` best nodes."""
        layer = self.layers[level]
        all_rows = np.arange(len(queries))[:, None]
        ids = np.full((len(queries), beam), _NO_NODE, np.int32)
        ids[:, : entry_points.shape[1]] = entry_points
        scores = self._scores(queries, ids)
        frontier = ids != _NO_NODE
        # Index -1 maps to the extra last column, so padding always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), np.int16)
        visited[all_rows, ids] = visited[:, _NO_NODE] = -1
        while len(active := np.flatnonzero(frontier.any(axis=1))):
            rows = active[:, None]
            selected = np.argsort(~frontier[active], axis=1, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ]
            neighbours = np.where(
                frontier[rows, selected, None], layer[ids[rows, selected]], _NO_NODE
            )
            neighbours = neighbours.reshape(len(active), -1)
            frontier[rows, selected] = False
            # Deduplicate nodes within a step: each occurrence writes its position; last write wins.
            row, column = np.nonzero(visited[rows, neighbours] == 0)
            visit_idx = active[row], neighbours[row, column]
            visited[visit_idx] = column + 1
            new_ids = np.full_like(neighbours, _NO_NODE)
            new_ids[row, column] = np.where(
                visited[visit_idx] == column + 1, visit_idx[1], _NO_NODE
            )

            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], new_ids)]
            )
            best = (
                np.arange(len(active))[:, None],
                np.argsort(-merged_scores, axis=1)[:, :beam],
            )
            frontier[active] = np.hstack([frontier[active], new_ids != _NO_NODE])[best]
            ids[active], scores[active] = (
                np.hstack([ids[active], new_ids])[best],
                merged_scores[best],
            )
        return ids, scores

    def _diverse(self, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours from sorted candidates. Prefer those closer to the node than to
        any already selected neighbour, then fill up with the nearest remaining candidates.
        """
        vectors = self.points[ids]
        rows = np.arange(len(ids))
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        eligible = ids != _NO_NODE
        selected = np.zeros(ids.shape, bool)
        for _ in range(k):
            nearest = eligible.argmax(axis=1)
            selected[rows, nearest] |= eligible[rows, nearest]
            eligible &= ~dominates[rows, nearest] & ~selected
        order = np.argsort(~selected, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(ids, order, 1)

    def _insert(self, nodes: np.ndarray, top_level: int, links: int, beam: int) -> None:
        vectors = self.points[nodes]
        # Nodes in the same batch are not yet reachable in the graph, so compare them directly.
        peers = np.where(nodes == nodes[:, None], _NO_NODE, nodes)
        peer_scores = np.where(peers == _NO_NODE, -np.inf, vectors @ vectors.T)
        entry_points = self._descend(vectors, top_level)
        for level in range(top_level, -1, -1):
            entry_points, scores = self._explore(level, vectors, entry_points, beam)
            candidates = np.hstack([entry_points, peers]), np.hstack(
                [scores, peer_scores]
            )
            neighbours = self._diverse(*_top_k(*candidates, beam), links)
            self.layers[level][nodes, : neighbours.shape[1]] = neighbours
            self._link_back(self.layers[level], nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links, then prune the neighbours of nodes that exceed the maximum degree."""
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        is_new = (targets != _NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_new)[np.argsort(targets[is_new], kind="stable")]
        unique_targets, starts, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        max_degree = layer.shape[1]
        degrees = (layer[unique_targets] != _NO_NODE).sum(axis=1)
        adjacency = np.full(
            (len(unique_targets), max_degree + counts.max(initial=0)),
            _NO_NODE,
            np.int32,
        )
        adjacency[:, :max_degree] = layer[unique_targets]
        rows = np.repeat(np.arange(len(unique_targets)), counts)
        adjacency[rows, (degrees - starts)[rows] + np.arange(len(order))] = sources[
            order
        ]
        layer[unique_targets] = adjacency[:, :max_degree]

        degrees += counts
        rows_to_prune = np.argsort(degrees)[np.count_nonzero(degrees <= max_degree) :]
        for start in range(0, len(rows_to_prune), _BATCH_SIZE):
            batch = rows_to_prune[start : start + _BATCH_SIZE]
            candidates = adjacency[batch, : degrees[batch[-1]]]
            scores = self._scores(self.points[unique_targets[batch]], candidates)
            nearest = _top_k(candidates, scores, 2 * max_degree)
            layer[unique_targets[batch]] = self._diverse(*nearest, max_degree)
