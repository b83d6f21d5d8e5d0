"""Balanced spatial partitioning with a k-d tree, and nearest-neighbour search within a region.

The tree is used at two levels: built from a sample to route points to tasks, and built within each
task to prune most of that task's points for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from flockwise.functions.kernels import estimate_squared_distances, iter_row_blocks
from flockwise.functions.metrics import SQUARED_EUCLIDEAN

MAX_AXES = 12
LEAF_ROWS = 192
QUERY_BATCH_SIZE = 16_384
MAX_PENDING_PAIRS = 200_000
# Tolerance for rounding error in the rotation, relative to the magnitudes involved.
ROTATION_TOLERANCE = 1e-9


@dataclass(frozen=True)
class RegionTree:
    """A k-d tree (Bentley, 1975) with median splits on principal axes. Node ``i`` has children ``2i`` and ``2i + 1``.

    ``lows`` and ``highs`` hold the bounds of each node's region along its split axis.
    """

    origin: np.ndarray
    rotation: np.ndarray
    depth: int
    axes: np.ndarray
    thresholds: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def __len__(self) -> int:
        return 1 << self.depth

    @classmethod
    def cut(cls, points: np.ndarray, min_regions: float) -> RegionTree:
        """Partition the points about evenly into ``min_regions`` regions, rounded up to a power of two."""
        origin = np.median(points, axis=0)
        centred = points - origin
        scaled = centred / (np.abs(centred).max() or 1.0)
        rotation = np.linalg.eigh(scaled.T @ scaled)[1][:, ::-1][:, :MAX_AXES].copy()
        depth = math.ceil(math.log2(max(min_regions, 1)))
        n_nodes = 1 << depth
        tree = cls(
            origin,
            rotation,
            depth,
            np.zeros(n_nodes, dtype=int),
            *np.zeros((3, n_nodes)),
        )
        unbounded = np.full(rotation.shape[1], np.inf)
        tree._split(1, tree.rotate(points), -unbounded, unbounded)
        return tree

    def _split(
        self, node: int, rotated: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        if node >= len(self):
            return
        axis = int(rotated.var(axis=0).argmax()) if len(rotated) else 0
        threshold = (
            np.median(rotated[:, axis])
            if len(rotated)
            else np.clip(0.0, low[axis], high[axis])
        )
        values_below = rotated[rotated[:, axis] < threshold, axis]
        if len(values_below) and not (rotated[:, axis] > threshold).any():
            threshold = values_below.max()
        self.axes[node], self.thresholds[node] = axis, threshold
        self.lows[node], self.highs[node] = low[axis], high[axis]
        is_above = rotated[:, axis] > threshold
        axis_mask = np.arange(len(low)) == axis
        self._split(
            2 * node, rotated[~is_above], low, np.where(axis_mask, threshold, high)
        )
        self._split(
            2 * node + 1, rotated[is_above], np.where(axis_mask, threshold, low), high
        )

    def rotate(self, points: np.ndarray) -> np.ndarray:
        """Project points onto the principal axes, summing term by term so results do not depend on batching."""
        rotated = np.zeros((self.rotation.shape[1], len(points)))
        for block in iter_row_blocks(len(points), 8 * len(rotated)):
            for weights, values in zip(
                self.rotation, np.ascontiguousarray((points[block] - self.origin).T)
            ):
                rotated[:, block] += weights[:, None] * values
        return rotated.T

    def home(self, rotated: np.ndarray) -> np.ndarray:
        """Return the region that contains each rotated point."""
        rows = np.arange(len(rotated))
        nodes = np.ones(len(rotated), dtype=np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                rotated[rows, self.axes[nodes]] > self.thresholds[nodes]
            )
        return nodes

    def others_within(
        self, rotated: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(row, region)`` pairs for the regions within each rotated point's radius, excluding its own."""
        sq_radii = np.square(
            radii + ROTATION_TOLERANCE * (radii + np.abs(rotated).sum(axis=1))
        )
        rows = np.arange(len(rotated))
        nodes = np.ones(len(rotated), dtype=np.int32)
        sq_dists = np.zeros(len(rotated))
        for _ in range(self.depth):
            values = rotated[rows, self.axes[nodes]]
            split_offsets = values - self.thresholds[nodes]
            bound_offsets = values - np.clip(
                values, self.lows[nodes], self.highs[nodes]
            )
            far_sq_dists = sq_dists + (
                np.square(split_offsets) - np.square(bound_offsets)
            )
            near_children = 2 * nodes + (split_offsets > 0)
            far_in_range = ~(far_sq_dists > sq_radii[rows])
            rows = np.concatenate([rows, rows[far_in_range]])
            nodes = np.concatenate([near_children, near_children[far_in_range] ^ 1])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[far_in_range]])
        return rows[len(rotated) :], nodes[len(rotated) :]


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``count`` nearest candidates for each query within a single task.

    Candidates are ranked by squared distance, rounded to ``decimals`` if given, and then by their
    row number. Regions farther than ``reach`` times a query's current radius are pruned.
    """

    count: int
    decimals: int | None
    reach: float

    def rank_values(self, sq_dists: np.ndarray) -> np.ndarray:
        """Convert squared distances to the sort keys used to rank neighbours."""
        return (
            sq_dists
            if self.decimals is None
            else np.floor(sq_dists * 10.0**self.decimals + 0.5)
        )

    def widened(self, sq_dists: np.ndarray) -> np.ndarray:
        """Return upper bounds on the squared distances that could tie with these after rounding."""
        return (
            sq_dists if self.decimals is None else sq_dists + 1.5 * 10.0**-self.decimals
        )

    def run(
        self, queries: np.ndarray, bounds: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(query row, candidate row, squared distance)`` matches, sorted by query and rank.

        ``bounds`` holds the squared distance for each query beyond which matches may be skipped.
        """
        tree = RegionTree.cut(candidates, len(candidates) / LEAF_ROWS)
        rows_by_leaf = dict(_group_indices_by_value(tree.home(tree.rotate(candidates))))
        rotated, bounds = tree.rotate(queries), bounds.copy()
        query_leaves = tree.home(rotated)

        def iter_leaf_queries(batch: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            """Yield ``(leaf, query rows)``, own leaves first so bounds tighten before other leaves are selected."""
            yield from (
                (leaf, batch[rows])
                for leaf, rows in _group_indices_by_value(query_leaves[batch])
            )
            batch_rows, other_leaves = tree.others_within(
                rotated[batch], self.reach * np.sqrt(self.widened(bounds[batch]))
            )
            yield from (
                (leaf, batch[batch_rows[rows]])
                for leaf, rows in _group_indices_by_value(other_leaves)
            )

        batch_results = []
        for batch in np.array_split(
            np.argsort(query_leaves), math.ceil(len(queries) / QUERY_BATCH_SIZE)
        ):
            pending = [np.empty((2, 0), dtype=int)]
            n_pending = 0
            for leaf, rows in iter_leaf_queries(batch):
                if leaf in rows_by_leaf:
                    pending.append(
                        self._close_pairs(
                            queries, rows, bounds, candidates, rows_by_leaf[leaf]
                        )
                    )
                    n_pending += pending[-1].shape[1]
                if n_pending > MAX_PENDING_PAIRS:
                    pending = [self._best(np.hstack(pending), queries, candidates)]
                    n_pending = 0
            batch_results.append(self._best(np.hstack(pending), queries, candidates))
        pairs = np.hstack(batch_results)
        query_idx, candidate_idx = pairs[:, np.argsort(pairs[0], kind="stable")]
        return (
            query_idx,
            candidate_idx,
            _pair_squared_distances(queries, query_idx, candidates, candidate_idx),
        )

    def _close_pairs(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        bounds: np.ndarray,
        candidates: np.ndarray,
        leaf_rows: np.ndarray,
    ) -> np.ndarray:
        """Return potential matches between the given query rows and one leaf. Tightens ``bounds`` in place."""
        estimates, error = estimate_squared_distances(
            queries[rows], candidates[leaf_rows]
        )
        in_range = ~(estimates.min(axis=1) > self.widened(bounds[rows]) + error)
        rows = rows[in_range]
        estimates = estimates[in_range]
        error = error[in_range]
        if len(leaf_rows) >= self.count:
            kth_estimate = np.partition(estimates, self.count - 1, axis=1)[
                :, self.count - 1
            ]
            bounds[rows] = np.fmin(bounds[rows], kth_estimate + error)
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(
                ~(estimates > (self.widened(bounds[rows]) + error)[:, None])
            ),
            len(leaf_rows),
        )
        return np.stack([rows[query_idx], leaf_rows[candidate_idx]])

    def _best(
        self, pairs: np.ndarray, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the top ``count`` pairs per query by exact distance, in rank order."""
        query_idx, candidate_idx = pairs
        order = np.lexsort(
            (
                candidate_idx,
                self.rank_values(
                    _pair_squared_distances(
                        queries, query_idx, candidates, candidate_idx
                    )
                ),
                query_idx,
            )
        )
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        return pairs[:, order[ranks < self.count]]


def _pair_squared_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    candidates: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    sq_dists = np.empty(len(query_idx))
    for block in iter_row_blocks(len(query_idx), 4 * queries.shape[1]):
        sq_dists[block] = SQUARED_EUCLIDEAN.between(
            queries[query_idx[block]], candidates[candidate_idx[block]]
        )
    return sq_dists


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
