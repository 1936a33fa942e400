"""A vantage-point tree (Yianilos, 1993) for maximum inner product search over one shard of vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and lifted onto the unit sphere with an
extra coordinate (Bachrach et al., 2014). A normalized query lies on the sphere's equator, and the closer a lifted
vector is to it, the larger their inner product. Each node splits its vectors at the median distance from a vantage
point. By the triangle inequality, a subtree whose shell is far from the query has no close vector and can be pruned.

Queries traverse the tree as a batch, so scanning a leaf is one matrix product with all queries that have not pruned it.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from searchlens.llm.arrays import lengths_to_offsets, concat_ranges

LEAF_SIZE = 64

_NUM_VANTAGE_CANDIDATES = 8
_PAIRS_AT_ONCE = 2**19
_COMPONENTS_PER_BATCH = 2**18
# Rounding error bounds for a distance on the sphere, and for an inner product (per component and unit of length).
_DISTANCE_TOLERANCE = 1e-5
_PRODUCT_TOLERANCE = 1e-15


class Neighbours(NamedTuple):
    """Parallel arrays of query indices, vector ids and their inner products."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def _normalize_vectors(
    vectors: np.ndarray, axis: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors divided by their own norm (axis 1) or the maximum norm (None), and the divisors."""
    max_abs = np.abs(vectors).max(axis, keepdims=True).astype(np.float64)
    norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True).max(
        axis, keepdims=True
    )
    return vectors / max_abs / norms, (max_abs * norms).ravel()


def _products_to_distances(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))


def _node_slice(node: int, n_points: int) -> slice:
    """Return the slice of a node's points. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""
    level = node.bit_length() - 1
    position = node - (1 << level)
    return slice(position * n_points >> level, (position + 1) * n_points >> level)


class VantageTree(NamedTuple):
    """A tree of deduplicated ``points`` in leaf order. ``id_offsets`` delimits each point's sorted ``ids``.

    ``vantages`` holds the index of each internal node's vantage point. ``shells`` holds the minimum and maximum
    distance of each node's points from its parent's vantage point.
    """

    points: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> VantageTree:
        """Build a tree from finite, non-zero vectors. The result does not depend on input order."""
        rows = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        _, unique_indices, row_to_point = np.unique(
            rows, return_index=True, return_inverse=True
        )
        scaled, _ = _normalize_vectors(vectors[unique_indices], None)
        lifted = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        )
        n_leaves = 1 << ((len(lifted) - 1) // max(leaf_size, 2)).bit_length()
        order = np.arange(len(lifted))
        vantages = np.zeros(n_leaves, np.int64)
        shells = np.zeros((2 * n_leaves, 2))
        ordered_distances = np.zeros(len(lifted))
        for node in range(1, n_leaves):
            members = order[span := _node_slice(node, len(order))]
            candidates = members[
                np.linspace(0, len(members) - 1, _NUM_VANTAGE_CANDIDATES).astype(
                    np.int64
                )
            ]
            distances = _products_to_distances(lifted[candidates] @ lifted[members].T)
            best_candidate = distances.var(axis=1).argmax()
            distance_order = np.argsort(distances[best_candidate], kind="stable")
            vantages[node], order[span] = (
                candidates[best_candidate],
                members[distance_order],
            )
            ordered_distances[span] = distances[best_candidate, distance_order]
            for child in (2 * node, 2 * node + 1):
                shells[child] = ordered_distances[_node_slice(child, len(order))][
                    [0, -1]
                ]
        positions = np.argsort(order)
        row_positions = positions[row_to_point]
        id_lists = ids[np.lexsort((ids, row_positions))], lengths_to_offsets(
            np.bincount(row_positions)
        )
        return cls(
            vectors[unique_indices[order]], *id_lists, positions[vantages], shells
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> VantageTree:
        return cls(**np.load(io.BytesIO(data)))


class KnnSearch:
    """A batched tree search for each query's top ``k`` ids, excluding the query's own id.

    ``min_scores`` holds each query's k-th best score from earlier searches, or negative infinity. Lower-scoring results
    may be omitted. ``n_compared`` counts the (query, point) pairs evaluated.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._tree = tree
        self._own_ids = query_ids
        self._queries = queries.astype(np.float64)
        self._k = k
        (self._ball, radius), (self._directions, norms) = _normalize_vectors(
            tree.points, None
        ), _normalize_vectors(queries, 1)
        self._floors = np.where(
            np.isfinite(min_scores), min_scores / norms / radius, -np.inf
        )
        # Track k + 1 scores, since one point may be the query itself.
        self._best = np.full((len(queries), k + 1), -np.inf)
        self._shortlist: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._found = Neighbours(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        )
        self._n_shortlisted = self.n_compared = 0

    def run(self, relaxation: float) -> Neighbours:
        """Return the neighbours sorted by query, then descending score, then ascending id.

        A node is pruned if ``relaxation`` times the lower bound on its points' distance exceeds the distance of the
        query's current worst neighbour. A value of 1 gives an exact search.
        """
        n_leaves = len(self._tree.vantages)
        all_queries = np.arange(len(self._queries))
        initial_leaves = self._home_leaves()
        for leaf in np.unique(initial_leaves).tolist():
            self._scan(leaf, all_queries[initial_leaves == leaf])
        stack = [(1, all_queries, np.zeros(len(all_queries)))]
        while stack:
            node, queries, bounds = stack.pop()
            is_active = relaxation * (
                bounds - _DISTANCE_TOLERANCE
            ) <= _products_to_distances(self._floors[queries])
            queries = queries[is_active]
            bounds = bounds[is_active]
            if node >= n_leaves:
                self._scan(node, queries[initial_leaves[queries] != node])
            elif len(queries):
                distances = _products_to_distances(
                    self._directions[queries] @ self._ball[self._tree.vantages[node]]
                )
                for child in (2 * node + 1, 2 * node):
                    inner, outer = self._tree.shells[child]
                    stack.append(
                        (
                            child,
                            queries,
                            np.maximum.reduce(
                                [bounds, inner - distances, distances - outer]
                            ),
                        )
                    )
        self._settle()
        return self._found

    def _home_leaves(self) -> np.ndarray:
        """Return the leaf that each query falls into. Scanning it first gives a tight initial pruning bound."""
        nodes = np.ones(len(self._queries), np.int64)
        shells = self._tree.shells
        for _ in range(len(self._tree.vantages).bit_length() - 1):
            distances = _products_to_distances(
                (self._directions * self._ball[self._tree.vantages[nodes]]).sum(axis=1)
            )
            nodes = 2 * nodes + (
                2 * distances > shells[2 * nodes, 1] + shells[2 * nodes + 1, 0]
            )
        return nodes

    def _scan(self, leaf: int, queries: np.ndarray) -> None:
        points = self._ball[span := _node_slice(leaf, len(self._ball))]
        tolerance = (
            _PRODUCT_TOLERANCE
            * (points.shape[1] + 8)
            * np.abs(points).sum(axis=1).max()
        )
        products = self._directions[queries] @ points.T
        self.n_compared += products.size
        can_improve = products.max(axis=1) + tolerance >= self._floors[queries]
        queries = queries[can_improve]
        products = products[can_improve]
        best = np.partition(
            np.hstack([self._best[queries], products - tolerance]), len(points), axis=1
        )[:, len(points) :]
        self._best[queries], self._floors[queries] = best, np.maximum(
            self._floors[queries], best[:, 0]
        )
        rows, columns = np.nonzero(products >= self._floors[queries, None] - tolerance)
        self._shortlist.append(
            (queries[rows], span.start + columns, products[rows, columns] + tolerance)
        )
        self._n_shortlisted += len(rows)
        if self._n_shortlisted > _PAIRS_AT_ONCE:
            self._settle()

    def _exact_scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Sum inner products in component order, since a matrix product may round identical pairs differently."""
        scores = np.zeros(len(queries))
        batch_size = 1 + _COMPONENTS_PER_BATCH // self._queries.shape[1]
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                self._queries[queries[batch]] * self._tree.points[points[batch]]
            ).cumsum(axis=1)[:, -1]
        return scores + 0.0

    def _settle(self) -> None:
        """Rescore the shortlist with the original vectors and keep each query's top k ids."""
        if not self._shortlist:
            return
        queries, points, upper_bounds = map(np.concatenate, zip(*self._shortlist))
        self._shortlist, self._n_shortlisted = [], 0
        is_candidate = upper_bounds >= self._floors[queries]
        queries = queries[is_candidate]
        points = points[is_candidate]
        # Duplicate vectors have equal scores, so only their smallest ids can be in the top k.
        n_ids = np.minimum(np.diff(self._tree.id_offsets)[points], self._k + 1)
        ids = self._tree.ids[concat_ranges(self._tree.id_offsets[points], n_ids)]
        new_neighbours = (
            np.repeat(queries, n_ids),
            ids,
            np.repeat(self._exact_scores(queries, points), n_ids),
        )
        queries, ids, scores = map(np.concatenate, zip(self._found, new_neighbours))
        order = np.lexsort((ids, -scores, queries))
        order = order[ids[order] != self._own_ids[queries[order]]]
        order = order[concat_ranges(0, np.bincount(queries[order])) < self._k]
        self._found = Neighbours(queries[order], ids[order], scores[order])
