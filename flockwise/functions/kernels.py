"""Nearest-centre search on one Arrow batch, for models too large to unroll into generated code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flockwise.functions.metrics import NEGATIVE_DOT, SQUARED_EUCLIDEAN, Metric

# Cells of the points-by-centres matrix processed per block: 2 MB, which fits in the CPU cache.
BLOCK_CELLS = 1 << 18


def to_matrix(list_column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    combined = (
        list_column.combine_chunks()
        if isinstance(list_column, pa.ChunkedArray)
        else list_column
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_by_fit(
    fit_column: pa.Array, coords: pa.ListArray
) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
    """Yield ``(fit id, row selector, points)`` for each fit in a batch."""
    fit_ids = fit_column.to_numpy()
    points = to_matrix(coords)
    distinct_ids = np.unique(fit_ids).tolist()
    for fit_id in distinct_ids:
        rows = fit_ids == fit_id if len(distinct_ids) > 1 else slice(None)
        yield fit_id, rows, points[rows]


def iter_row_blocks(n_rows: int, width: int) -> Iterator[slice]:
    """Yield slices that split ``n_rows`` into blocks of about ``BLOCK_CELLS / width`` rows."""
    step = max(1, BLOCK_CELLS // width)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def estimate_squared_distances(
    points: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate pairwise squared distances with one matrix product, and return them with per-point error bounds."""
    origin = candidates.mean(axis=0)
    left, right = points - origin, candidates - origin
    left_norms = _squared_norms(left)
    right_norms = _squared_norms(right)
    estimates = (
        np.column_stack([left, left_norms, np.ones(len(left))])
        @ np.column_stack([-2 * right, np.ones(len(right)), right_norms]).T
    )
    return estimates, _error_bound(left_norms, right_norms, points.shape[1])


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, metric: Metric, count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of and distances to each point's ``count`` nearest centres, nearest first.

    The result is exact, and ties are broken by lowest position.
    """
    positions = np.empty((len(points), count), dtype=np.int32)
    distances = np.empty((len(points), count))
    with np.errstate(over="ignore", invalid="ignore"):
        for block in iter_row_blocks(len(points), len(centres) + 4 * points.shape[1]):
            positions[block] = _nearest_positions(points[block], centres, metric, count)
            distances[block] = metric.between(
                points[block, None], centres[positions[block]]
            )
    return positions, distances


def sum_by_position(
    positions: np.ndarray, values: np.ndarray, count: int
) -> np.ndarray:
    """Sum the rows of ``values`` grouped by position, for positions 0 to ``count - 1``."""
    width = values.shape[1]
    flat_indices = positions.reshape(-1, 1) * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), count * width).reshape(
        count, width
    )


def _estimate_distances(
    points: np.ndarray, centres: np.ndarray, metric: Metric
) -> tuple[np.ndarray, np.ndarray | float]:
    if metric == SQUARED_EUCLIDEAN:
        return estimate_squared_distances(points, centres)
    if metric == NEGATIVE_DOT:
        return points @ -centres.T, _error_bound(
            _squared_norms(points), _squared_norms(centres), points.shape[1]
        )
    return metric.between(points[None], centres[:, None]).T, 0.0


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _error_bound(
    norms: np.ndarray, other_norms: np.ndarray, n_features: int
) -> np.ndarray:
    return 4 * (n_features + 4) * np.finfo(float).eps * (norms + other_norms.max())


def _nearest_positions(
    points: np.ndarray, centres: np.ndarray, metric: Metric, count: int
) -> np.ndarray:
    """Rank centres by estimated distance, falling back to exact distances where the order is ambiguous."""
    estimates, error = _estimate_distances(points, centres, metric)
    rows = np.arange(len(points))
    positions = np.empty((len(points), count + 1), dtype=np.int32)
    top_estimates = np.empty(positions.shape)
    for rank in range(count + 1):
        positions[:, rank] = estimates.argmin(axis=1)
        top_estimates[:, rank] = estimates[rows, positions[:, rank]]
        estimates[rows, positions[:, rank]] = np.inf
    is_ambiguous = ~(np.diff(top_estimates, axis=1).min(axis=1) > 2 * error)
    exact_distances = metric.between(points[is_ambiguous, None], centres[None])
    positions[is_ambiguous, :count] = exact_distances.argsort(axis=1, kind="stable")[
        :, :count
    ]
    return positions[:, :count]
