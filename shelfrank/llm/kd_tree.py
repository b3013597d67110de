"""A fixed-depth kd-tree for low-dimensional points."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A kd-tree of the given ``depth``, split at the median of each node's highest-variance axis.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. The leaf regions
    partition the whole space, so points that were not used to build the tree also map to a leaf.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.leaves = 1 << depth
        self._depth = depth
        self._axis, self._cut = np.zeros(self.leaves, int), np.zeros(self.leaves)
        low = np.full((2 * self.leaves, points.shape[1]), -np.inf)
        high = -low
        points_by_node = {1: points}
        for node in range(1, self.leaves):
            if len(subset := points_by_node.pop(node)):
                self._axis[node] = subset.var(axis=0).argmax()
                self._cut[node] = np.median(subset[:, self._axis[node]])
            axis = self._axis[node]
            split = self._cut[node]
            left = 2 * node
            right = 2 * node + 1
            points_by_node[left], points_by_node[right] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = split
        self._low, self._high = low[self.leaves :], high[self.leaves :]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf that contains each point."""
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int32)
        for _ in range(self._depth):
            node = 2 * node + (points[rows, self._axis[node]] > self._cut[node])
        return node - self.leaves

    def gaps_to_leaves(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each leaf's region."""
        return np.square(np.clip(point, self._low, self._high) - point).sum(axis=1)


def depth_for_leaf_size(num_points: int, leaf_size: int) -> int:
    """Return the minimum tree depth that gives at most ``leaf_size`` points per leaf."""
    return (max(num_points - 1, 0) // leaf_size).bit_length()


class IncrementalNeighbourSearch:
    """Iterates over ``points`` in order of distance from a query, visiting leaves lazily."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._points = points
        self._tree = KdTree(points, depth_for_leaf_size(len(points), leaf_size))
        leaf_ids = self._tree.leaf_of(points)
        self._members = [
            np.flatnonzero(leaf_ids == leaf) for leaf in range(self._tree.leaves)
        ]

    def nearest_first(
        self, query: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield up to ``step`` row indices and a lower bound on later rows' squared distances.

        Leaves are visited nearest first, twice as many in each round. A point is emitted once no
        unvisited leaf is closer to the query than it is (Hjaltason and Samet, 1999).
        """
        leaf_dists = self._tree.gaps_to_leaves(query)
        unvisited = np.argsort(leaf_dists)
        rows, dists, num_leaves = unvisited[:0], np.empty(0), 1
        while len(unvisited):
            new_rows = np.concatenate(
                [self._members[leaf] for leaf in unvisited[:num_leaves]]
            )
            unvisited, num_leaves = unvisited[num_leaves:], 2 * num_leaves
            deltas = self._points[new_rows] - query
            rows = np.append(rows, new_rows)
            dists = np.append(dists, np.vecdot(deltas, deltas))
            frontier = leaf_dists[unvisited[0]] if len(unvisited) else np.inf
            ready = np.flatnonzero(dists <= frontier)
            ready = ready[np.argsort(dists[ready])]
            for start in range(0, max(len(ready), 1), step):
                remaining = ready[start + step :]
                yield rows[ready[start : start + step]], (
                    dists[remaining[0]] if len(remaining) else frontier
                )
            rows = rows[dists > frontier]
            dists = dists[dists > frontier]
