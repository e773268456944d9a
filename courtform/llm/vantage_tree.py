"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search by cosine similarity.

For unit vectors, Euclidean distance gives the same ranking as cosine similarity and satisfies the triangle inequality.
The tree is complete: node ``i`` has children ``2i + 1`` (the half closer to its vantage point) and ``2i + 2``.
"""

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 64

# Floating-point tolerances, so that pruning never discards a true neighbour or a tie.
_DISTANCE_SLACK, _COSINE_SLACK = 1e-6, 1e-12
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VantageTree:
    """A VP-tree with ``ids`` and ``vectors`` in leaf order. Each inner node has a vantage point index and a radius."""

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "VantageTree":
        """Build the tree by recursively splitting at the median distance. Duplicates are split like other points."""
        depth = max(0, (len(ids) - 1) // LEAF_SIZE).bit_length()
        unit_vectors = _l2_normalize(_rescale(vectors))
        order = np.argsort(ids, kind="stable")
        vantages = np.zeros((1 << depth) - 1, np.int64)
        radii = np.zeros((1 << depth) - 1)
        for node in range(len(radii)):
            start, stop = _node_range(node, len(ids))
            # The last point is the farthest from the parent's vantage point, so it gives the widest distance spread.
            vantages[node] = order[stop - 1]
            distances = _cosine_to_euclidean(
                unit_vectors[order[start:stop]] @ unit_vectors[vantages[node]]
            )
            distance_order = np.argsort(distances, kind="stable")
            order[start:stop] = order[start:stop][distance_order]
            radii[node] = distances[
                distance_order[_node_range(2 * node + 2, len(ids))[0] - start]
            ]
        return cls(ids[order], vectors[order], np.argsort(order)[vantages], radii)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's ``count`` nearest neighbours as flat arrays: query row, point id and cosine similarity.

        A branch is pruned if its triangle-inequality lower bound on the distance, multiplied by ``relaxation``,
        exceeds the distance to the query's current worst neighbour. The search is exact when ``relaxation`` is 1.
        """
        top_k = _TopK(self, query_ids, queries, count)
        query_nodes = np.zeros(len(queries), np.int64)
        for _ in range(len(self.radii).bit_length()):
            distances = _cosine_to_euclidean(
                np.einsum(
                    "ij,ij->i",
                    top_k.query_units,
                    top_k.units[self.vantages[query_nodes]],
                )
            )
            query_nodes = 2 * query_nodes + 1 + (distances > self.radii[query_nodes])
        for leaf in np.unique(query_nodes).tolist():
            top_k.visit(
                np.flatnonzero(query_nodes == leaf), *_node_range(leaf, len(self.ids))
            )

        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, rows, lower_bounds = stack.pop()
            can_improve = (
                lower_bounds - _DISTANCE_SLACK
            ) * relaxation <= _cosine_to_euclidean(top_k.scores[rows, -1])
            rows = rows[can_improve]
            lower_bounds = lower_bounds[can_improve]
            if node >= len(self.radii):
                top_k.visit(
                    rows[query_nodes[rows] != node], *_node_range(node, len(self.ids))
                )
            elif len(rows):
                margins = (
                    _cosine_to_euclidean(
                        top_k.query_units[rows] @ top_k.units[self.vantages[node]]
                    )
                    - self.radii[node]
                )
                stack.append((2 * node + 2, rows, np.maximum(lower_bounds, -margins)))
                stack.append((2 * node + 1, rows, np.maximum(lower_bounds, margins)))
        found = np.isfinite(top_k.scores)
        return np.nonzero(found)[0], top_k.ids[found], top_k.scores[found]


class _TopK:
    """The running top-k neighbours of each query, sorted by descending similarity, then ascending id."""

    def __init__(
        self, tree: VantageTree, query_ids: np.ndarray, queries: np.ndarray, count: int
    ):
        self._point_ids = tree.ids
        self._points = _rescale(tree.vectors)
        self._query_ids = query_ids
        self._queries = _rescale(queries)
        self.units, self.query_units = _l2_normalize(self._points), _l2_normalize(
            self._queries
        )
        self.ids = np.full((len(queries), count), _NO_ID)
        self.scores = np.full((len(queries), count), -np.inf)

    def visit(self, rows: np.ndarray, start: int, stop: int) -> None:
        """Update the top-k of the queries at ``rows`` with the points of one leaf.

        A matrix product prefilters the candidates. Its rounding depends on a point's position, so the final
        similarities are recomputed pair by pair to give identical vectors identical scores.
        """
        is_candidate = (
            self.query_units[rows] @ self.units[start:stop].T
            >= self.scores[rows, -1:] - _COSINE_SLACK
        )
        is_candidate &= self._query_ids[rows, None] != self._point_ids[start:stop]
        rows = rows[is_candidate.any(axis=1)]
        is_candidate = is_candidate[is_candidate.any(axis=1)]
        row_indices, point_indices = np.nonzero(is_candidate)
        queries = self._queries[rows[row_indices]]
        points = self._points[start + point_indices]
        candidate_scores = np.full(is_candidate.shape, -np.inf)
        candidate_scores[is_candidate] = (queries * points).sum(axis=1) / (
            _l2_norm(queries) * _l2_norm(points)
        )

        scores = np.hstack([self.scores[rows], candidate_scores])
        ids = np.hstack(
            [
                self.ids[rows],
                np.broadcast_to(self._point_ids[start:stop], is_candidate.shape),
            ]
        )
        order = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, order, 1
        ), np.take_along_axis(ids, order, 1)


def _node_range(node: int, num_points: int) -> tuple[int, int]:
    """Return the half-open index range of the points in a node's subtree."""
    depth = (node + 1).bit_length() - 1
    index_in_level = node + 1 - (1 << depth)
    return (
        num_points * index_in_level >> depth,
        num_points * (index_in_level + 1) >> depth,
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and prevents overflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _l2_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norm(vectors)[:, None]


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
