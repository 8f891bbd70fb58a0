"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search.

Indexed vectors are augmented with one coordinate so that they all have the same norm. Maximizing
the inner product is then equivalent to minimizing Euclidean distance (Bachrach et al., 2014), which
obeys the triangle inequality. Distances are only used for pruning; results are ranked by inner
product.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

PAGE_ENTRIES = 128

# Error bound, relative to the vector norms, for a distance derived from an inner product.
_DISTANCE_TOLERANCE = 1e-6


@dataclass
class Page:
    """A tree node. Leaves hold data vectors; internal nodes hold one routing vector per child."""

    rows: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: list[Page]


class TopKResults:
    """The running top ``k`` results per query, ordered by descending score, then ascending id."""

    def __init__(self, query_ids: np.ndarray, k: int, dtype: np.dtype):
        self._query_ids = query_ids
        self._vacant = np.iinfo(dtype).min + 1 if dtype.kind == "i" else -np.inf
        self.scores = np.full((len(query_ids), k), self._vacant, dtype)
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.products_computed = 0

    def filled(self, query_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a boolean mask of the occupied result slots."""
        return self.scores[query_indices] != self._vacant

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate ``ids`` into the top k of the given queries, excluding self-matches."""
        scores = np.where(
            self._query_ids[query_indices, None] == ids, self._vacant, scores
        )
        can_improve = (scores >= self.scores[query_indices, -1:]).any(axis=1)
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
        self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)


class MetricTree:
    """A bulk-loaded M-tree over the rows of ``vectors``, which must be int64 or float64."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_capacity: int = PAGE_ENTRIES
    ):
        self._ids, self._vectors = ids, vectors
        squared_norms = _squared_norms(vectors)
        self._squared_length = squared_norms.max()
        points = np.column_stack(
            [vectors, np.sqrt(self._squared_length - squared_norms)]
        )
        self._root = _bulk_load(
            points, np.arange(len(ids)), np.zeros(len(ids)), page_capacity
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopKResults:
        """Find each query's top ``k``, visiting pages by lower bound and pruning them per query."""
        top_k = TopKResults(query_ids, k, self._vectors.dtype)
        squared_norm_sums = _squared_norms(queries) + self._squared_length

        def to_distances(active: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norm_sums[active, None] - 2.0 * scores, 0)
            )

        def get_search_radii(active: np.ndarray) -> np.ndarray:
            kth_distances = to_distances(active, top_k.scores[active, -1:])[:, 0]
            margin = _DISTANCE_TOLERANCE * np.sqrt(squared_norm_sums[active])
            return np.where(top_k.filled(active)[:, -1], kth_distances + margin, np.inf)

        tiebreaker = count()
        zeros = np.zeros(len(queries))
        heap = [
            (0.0, next(tiebreaker), self._root, np.arange(len(queries)), zeros, zeros)
        ]
        while heap:
            _, _, page, active, query_distances, lower_bounds = heapq.heappop(heap)
            radii = get_search_radii(active)
            entry_bounds = (
                np.abs(query_distances[:, None] - page.parent_distances)
                - page.covering_radii
            )
            in_range = (entry_bounds <= radii[:, None]) & (lower_bounds <= radii)[
                :, None
            ]
            active, entries = active[in_range.any(axis=1)], np.flatnonzero(
                in_range.any(axis=0)
            )
            if not len(active):
                continue
            rows = page.rows[entries]
            scores = _inner_products(
                queries[active], self._vectors[rows], squared_norm_sums[active].max()
            )
            top_k.products_computed += scores.size
            if not page.children:
                top_k.offer(active, self._ids[rows], scores)
                continue
            for entry, entry_distances in zip(entries, to_distances(active, scores).T):
                child_bounds = entry_distances - page.covering_radii[entry]
                child_state = (
                    page.children[entry],
                    active,
                    entry_distances,
                    child_bounds,
                )
                heapq.heappush(
                    heap, (child_bounds.min(), next(tiebreaker), *child_state)
                )
        return top_k


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _inner_products(
    left: np.ndarray, right: np.ndarray, upper_bound: float
) -> np.ndarray:
    """Compute inner products, preferring float64: it is much faster, and exact for ints < 2**53."""
    if upper_bound >= 2**53:
        return left @ right.T
    return (left.astype(np.float64) @ right.astype(np.float64).T).astype(left.dtype)


def _bulk_load(
    points: np.ndarray,
    rows: np.ndarray,
    parent_distances: np.ndarray,
    page_capacity: int,
) -> Page:
    if len(rows) <= page_capacity:
        return Page(rows, parent_distances, np.zeros(len(rows)), [])
    clusters = [np.arange(len(rows))]
    while (
        len(clusters) ** 2 < page_capacity and max(map(len, clusters)) > page_capacity
    ):
        clusters = [
            cluster[split]
            for cluster in clusters
            for split in _split_points(points[rows[cluster]])
            if len(split)
        ]

    pivots, radii, children = [], [], []
    for cluster in clusters:
        members = points[rows[cluster]]
        pivot = _squared_norms(members - members.mean(axis=0)).argmin()
        pivot_distances = np.sqrt(_squared_norms(members - members[pivot]))
        pivots.append(cluster[pivot])
        radii.append(pivot_distances.max())
        children.append(
            _bulk_load(points, rows[cluster], pivot_distances, page_capacity)
        )
    return Page(rows[pivots], parent_distances[pivots], np.array(radii), children)


def _split_points(points: np.ndarray) -> list[np.ndarray]:
    """Project the points onto the axis between two distant points and split them in two.

    The split is at the widest gap that leaves at least a quarter of the points on each side.
    """
    axis_start = points[_squared_norms(points - points[0]).argmax()]
    axis_end = points[_squared_norms(points - axis_start).argmax()]
    projections = points @ (axis_end - axis_start)
    order = np.argsort(projections, kind="stable")
    quarter = len(points) // 4
    gaps = np.diff(projections[order][quarter : len(points) - quarter], append=-np.inf)
    return np.split(order, [quarter + 1 + gaps.argmax()])
