"""Escape poor local optima by relocating the most redundant centre (Kanungo et al., 2002).

Random initialisation can leave a cluster empty, or place two centres in one group while two other
groups share a centre. Further iterations cannot fix this. Both cases are detectable from the
per-cluster sums, so a good fit needs no extra scan.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, rand, struct

from flockwise.functions.columns import DISTANCE, POSITION, columns
from flockwise.functions.kernels import find_nearest_centres
from flockwise.functions.metrics import SQUARED_EUCLIDEAN
from flockwise.operators.lloyd import ClusterSums, FitResult, cluster_sums
from flockwise.operators.passes import fit_centres
from flockwise.operators.scans import assign_nearest_per_fit

# Unless a cluster is empty, only try a relocation that could save this fraction of the total cost.
MIN_POSSIBLE_GAIN = 0.2


def relocate_centres(
    points: DataFrame,
    fit: FitResult,
    sums: ClusterSums,
    max_iter: int,
    tol: float,
    seed: int,
) -> tuple[FitResult, ClusterSums]:
    """Move the most redundant centre into the highest-cost cluster and refit, repeating while the fit improves.

    ``sums`` must be the cluster sums of the cached ``points`` for ``fit``. Returns the best fit and its sums.
    """
    for attempt in range(len(fit.centres)):
        redundant_idx, merge_cost = _find_cheapest_merge(sums)
        max_cost_idx = int(sums.costs.argmax())
        should_relocate = (
            not sums.sizes.all()
            or sums.costs[max_cost_idx] - merge_cost
            > MIN_POSSIBLE_GAIN * sums.costs.sum()
        )
        if not should_relocate or sums.costs[max_cost_idx] == 0:
            break
        initial_coords = fit.centres.coords.copy()
        initial_coords[redundant_idx] = _sample_distant_member(
            points, fit, max_cost_idx, seed + attempt
        )
        candidate_fit = fit_centres(
            points, fit.centres.moved_to(initial_coords), max_iter, tol
        )
        candidate_sums = cluster_sums(points, candidate_fit.centres)
        if _fit_sort_key(candidate_sums) >= _fit_sort_key(sums):
            break
        fit, sums = candidate_fit, candidate_sums
    return fit, sums


def _find_cheapest_merge(sums: ClusterSums) -> tuple[int, float]:
    """Find the neighbouring clusters that are cheapest to merge. Return the smaller one's index and the merge cost."""
    coords = sums.means().coords
    sizes = sums.sizes.astype(float)
    positions, sq_distances = find_nearest_centres(
        coords, coords, SQUARED_EUCLIDEAN, count=2
    )
    neighbour_sizes = sizes[positions[:, 1]]
    merge_costs = np.where(
        sizes <= neighbour_sizes,
        sq_distances[:, 1]
        * sizes
        * neighbour_sizes
        / np.maximum(sizes + neighbour_sizes, 1),
        np.inf,
    )
    redundant_idx = int(np.lexsort((sizes, merge_costs))[0])
    return redundant_idx, float(merge_costs[redundant_idx])


def _sample_distant_member(
    points: DataFrame, fit: FitResult, position: int, seed: int
) -> tuple[float, ...]:
    """Sample one point from a cluster, with probability proportional to its squared distance from the centre."""
    members = assign_nearest_per_fit(points, {0: fit.centres}).filter(
        f"{POSITION} = {position} AND {DISTANCE} > 0"
    )
    sampling_key = -log(1 - rand(seed)) / col(DISTANCE)
    candidates = members.select(
        struct(sampling_key, *columns(fit.centres.features)).alias("entry")
    )
    return candidates.agg(F.min("entry")).collect()[0][0][1:]


def _fit_sort_key(sums: ClusterSums) -> tuple[int, float]:
    return int((sums.sizes == 0).sum()), float(sums.costs.sum())
