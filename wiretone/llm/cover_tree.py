"""A cover tree for top-k inner product search within score windows, over a bounded block of integer vectors.

Each vector is augmented with one component so that its norm equals the maximum norm. This places all vectors on a
sphere without changing their inner products with a query. A node's covering radius then becomes an angle, and the
query's angle to the node's centre, plus or minus that radius, bounds every score in the subtree. Bounds are used only
for pruning; all scores are exact.
"""

import heapq
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# All points in a level-i node are within BASE**i of its centre on the unit sphere.
BASE = 1.3
LEAF_SIZE = 64

# Stop splitting at this level so that rounding errors never determine which node a point belongs to.
_LOWEST_LEVEL = -40
_ANGLE_TOLERANCE = 1e-6
_VERIFY_BATCH_SIZE = 256

# Maps query indices and point indices to a boolean matrix of allowed pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
NODE_DTYPE = np.dtype(
    [(name, "<i4") for name in ("start", "end", "level", "first_child", "end_child")]
)


class CoverTree(NamedTuple):
    """An array-backed cover tree. Each node has points `order[start:end]` and children `nodes[first_child:end_child]`.

    A node's first point is its centre. The first child shares its parent's centre, and sibling centres are separated by
    more than the next level's radius.
    """

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray


def build_cover_tree(points: np.ndarray, leaf_points: int = LEAF_SIZE) -> CoverTree:
    """Build a cover tree over a non-empty array of points, splitting nodes larger than `leaf_points` where possible."""
    unit_points = lift_to_unit_sphere(points)
    order = np.arange(len(points), dtype=np.int32)
    node_ranges, nodes = [(0, len(points))], []
    for start, end in node_ranges:
        node_points = unit_points[order[start:end]]
        first_child = len(node_ranges)
        level = _covering_level(node_points)
        if end - start > leaf_points and level > _LOWEST_LEVEL:
            ball_ids = _assign_to_balls(node_points, BASE ** (level - 1))
            order[start:end] = order[start:end][np.argsort(ball_ids, kind="stable")]
            ends = (start + np.cumsum(np.bincount(ball_ids))).tolist()
            if len(ends) > 1:
                node_ranges += zip([start, *ends], ends)
        nodes.append((start, end, level, first_child, len(node_ranges)))
    return CoverTree(points, order, np.array(nodes, NODE_DTYPE))


def lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    """Divide the points by the maximum norm and append a component that gives each one unit norm."""
    norms = np.linalg.norm(points, axis=1)
    max_norm = norms.max() or 1
    return np.column_stack([points / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)])


def _covering_level(points: np.ndarray) -> int:
    radius = math.sqrt(max(2 - 2 * (points @ points[0]).min(), 0))
    return (
        math.ceil(math.log(radius, BASE))
        if radius > BASE**_LOWEST_LEVEL
        else _LOWEST_LEVEL
    )


def _assign_to_balls(points: np.ndarray, radius: float) -> np.ndarray:
    """Return a ball id for each point, greedily centring each new ball on the first unassigned point."""
    ball_ids = np.zeros(len(points), np.int64)
    is_unassigned = np.ones(len(points), bool)
    while is_unassigned[centre := is_unassigned.argmax()]:
        is_unassigned &= points @ points[centre] < 1 - radius**2 / 2
        ball_ids += is_unassigned
    return ball_ids


class WindowSearch:
    """Finds the top `count` points for each query and score window, breaking ties by lowest point index.

    `lows` and `highs` are inclusive bounds with one row per query and one column per window. All queries share a
    best-first traversal. Once a window has `count` results, its lower bound is raised to the lowest of their scores.
    A query visits a node only if the node's score bounds overlap one of its windows.
    """

    def __init__(
        self,
        tree: CoverTree,
        queries: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        count: int,
        may_pair: PairPredicate,
    ):
        self._tree = tree
        self._highs = highs
        self._may_pair = may_pair
        self._reach = (
            np.linalg.norm(queries, axis=1) * np.linalg.norm(tree.points, axis=1).max()
        )
        # float64 multiplication is much faster, and is exact as long as every sum stays within its safe integer range.
        exact_dtype = float if self._reach.max() < 2**52 else np.int64
        self._queries = queries.astype(exact_dtype)
        self._points = tree.points.astype(exact_dtype)
        self._scores = np.repeat(lows[:, :, None], count, axis=2)
        self._found = np.full(self._scores.shape, len(tree.points))

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, window index, point index and score of every hit."""
        all_query_ids = np.arange(len(self._queries))
        heap = [
            (0.0, 0, all_query_ids, *self._bounds(all_query_ids, self._tree.nodes[:1]))
        ]
        while heap:
            _, node_id, query_ids, lower, upper = heapq.heappop(heap)
            query_ids = query_ids[self._can_reach(query_ids, lower, upper)[:, 0]]
            if len(query_ids):
                for entry in self._enter(node_id, query_ids):
                    heapq.heappush(heap, entry)
        query_ids, window_ids, _ = hits = np.nonzero(self._found < len(self._points))
        return query_ids, window_ids, self._found[hits], self._scores[hits]

    def _enter(self, node_id: int, query_ids: np.ndarray) -> list[tuple]:
        """Score a node's leaf points or singleton children, and return heap entries for its other unpruned children."""
        order, nodes = self._tree.order, self._tree.nodes
        start, end, _, first_child, end_child = nodes[node_id].tolist()
        if first_child == end_child:
            self._verify(query_ids, order[start:end])
            return []
        children = nodes[first_child:end_child]
        is_singleton = children["end"] - children["start"] == 1
        self._verify(query_ids, order[children["start"][is_singleton]])
        lower, upper = self._bounds(query_ids, children[~is_singleton])
        child_ids = first_child + np.flatnonzero(~is_singleton)
        overlaps = self._can_reach(query_ids, lower, upper)
        return [
            (
                -high[mask].max(),
                child_id,
                query_ids[mask],
                low[mask, None],
                high[mask, None],
            )
            for child_id, mask, low, high in zip(
                child_ids.tolist(), overlaps.T, lower.T, upper.T
            )
            if mask.any()
        ]

    def _bounds(
        self, query_ids: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each query and node."""
        norm_products = self._reach[query_ids, None]
        centre_scores = (
            self._queries[query_ids] @ self._points[self._tree.order[nodes["start"]]].T
        )
        angles = np.arccos(np.clip(centre_scores / np.maximum(norm_products, 1), -1, 1))
        angular_radii = (
            2 * np.arcsin(np.minimum(BASE ** nodes["level"] / 2, 1)) + _ANGLE_TOLERANCE
        )
        lower = np.cos(np.minimum(angles + angular_radii, np.pi))
        upper = np.cos(np.maximum(angles - angular_radii, 0))
        return norm_products * (lower - _ANGLE_TOLERANCE), norm_products * (
            upper + _ANGLE_TOLERANCE
        )

    def _can_reach(
        self, query_ids: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        thresholds = self._scores[query_ids, :, -1:]
        highs = self._highs[query_ids, :, None]
        return (
            (thresholds <= highs)
            & (upper[:, None] >= thresholds)
            & (lower[:, None] <= highs)
        ).any(axis=1)

    def _verify(self, query_ids: np.ndarray, point_ids: np.ndarray) -> None:
        for start in range(0, len(point_ids), _VERIFY_BATCH_SIZE):
            batch = point_ids[start : start + _VERIFY_BATCH_SIZE]
            scores = (self._queries[query_ids] @ self._points[batch].T).astype(
                np.int64
            )[:, None]
            in_window = (scores >= self._scores[query_ids, :, -1:]) & (
                scores <= self._highs[query_ids, :, None]
            )
            rows, window_ids, cols = np.nonzero(
                in_window & self._may_pair(query_ids, batch)[:, None]
            )
            self._keep_best(
                query_ids[rows] * self._highs.shape[1] + window_ids,
                batch[cols],
                scores[rows, 0, cols],
            )

    def _keep_best(
        self, window_ids: np.ndarray, point_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        count = self._scores.shape[2]
        affected = np.unique(window_ids)
        best_ids = self._found.reshape(-1, count)
        best_scores = self._scores.reshape(-1, count)
        window_ids = np.concatenate([np.repeat(affected, count), window_ids])
        point_ids = np.append(best_ids[affected], point_ids)
        scores = np.append(best_scores[affected], scores)
        order = np.lexsort((point_ids, -scores, window_ids))
        top_k = order[
            np.searchsorted(window_ids[order], affected)[:, None] + np.arange(count)
        ]
        best_ids[affected], best_scores[affected] = point_ids[top_k], scores[top_k]
