"""k-means|| initialisation: seeds many clusters in a few scans (Bahmani et al., "Scalable k-means++", 2012)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, log, rand

from flockwise.centres import Centres
from flockwise.errors import InvalidClusterCount
from flockwise.functions.columns import DISTANCE, columns
from flockwise.functions.kernels import find_nearest_centres, sum_by_position
from flockwise.functions.metrics import SQUARED_EUCLIDEAN
from flockwise.operators.lloyd import cluster_sums
from flockwise.operators.scans import assign_nearest_per_fit

DEFAULT_STEPS = 4
CANDIDATES_PER_CLUSTER = 2
REDUCTION_PASSES = 20
# The reduction restarts until it has placed this many centres in total. For small k, one misplaced centre is costly.
REDUCED_CENTRES = 60

Point = tuple[float, ...]


@dataclass(frozen=True)
class Candidates:
    """Distinct sampled points, each weighted by the number of input points that it represents.

    The number of candidates is set by the sampler and does not grow with the input size.
    """

    features: tuple[str, ...]
    coords: np.ndarray
    weights: np.ndarray

    def reduced_to(self, k: int, seed: int | None = None) -> Centres:
        """Cluster the candidates into ``k`` centres, or return all of them if there are fewer than ``k``."""
        rng = np.random.default_rng(seed or 0)
        k = min(k, len(self.coords))
        restarts = (
            self._refined(self._spread(k, rng))
            for _ in range(math.ceil(REDUCED_CENTRES / k))
        )
        return Centres.of(self.features, sorted(min(restarts, key=self.cost).tolist()))

    def cost(self, centres: np.ndarray) -> float:
        """Return the weighted sum of squared distances from the candidates to their nearest centres."""
        return float(
            self.weights
            @ find_nearest_centres(self.coords, centres, SQUARED_EUCLIDEAN)[1].ravel()
        )

    def _spread(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Select ``k`` candidates with greedy k-means++, keeping the lowest-cost of a few trials at each step."""
        selected = [rng.choice(len(self.coords), p=self.weights / self.weights.sum())]
        costs = SQUARED_EUCLIDEAN.between(self.coords, self.coords[selected[0]])
        while len(selected) < k:
            probabilities = self.weights * costs / (self.weights @ costs)
            trials = rng.choice(
                len(self.coords), size=2 + int(math.log(k)), p=probabilities
            )
            trial_costs = np.minimum(
                costs,
                SQUARED_EUCLIDEAN.between(self.coords[None], self.coords[trials, None]),
            )
            best = (trial_costs @ self.weights).argmin()
            selected.append(trials[best])
            costs = trial_costs[best]
        return self.coords[selected]

    def _refined(self, centres: np.ndarray) -> np.ndarray:
        """Refine the centres by running weighted k-means on the candidates."""
        weighted = np.column_stack([self.weights, self.coords * self.weights[:, None]])
        for _ in range(REDUCTION_PASSES):
            assignments, _ = find_nearest_centres(
                self.coords, centres, SQUARED_EUCLIDEAN
            )
            sums = sum_by_position(assignments, weighted, len(centres))
            prev_centres = centres
            centres = np.divide(
                sums[:, 1:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
            )
            if np.array_equal(prev_centres, centres):
                break
        return centres


def oversampled(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int | None = None,
    steps: int = DEFAULT_STEPS,
) -> Centres:
    """Return ``k`` initial centres for points from ``select_fit_points``, or one per distinct point if fewer."""
    return sample_candidates(points, features, k, seed, steps).reduced_to(k, seed)


def sample_candidates(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int | None = None,
    steps: int = DEFAULT_STEPS,
) -> Candidates:
    """Sample ``2k`` points per step, weighted by their squared distance to the nearest existing candidate.

    Each step is one scan and stores no per-point state. Sampling continues past ``steps`` while there are fewer
    than ``k`` candidates and points left to sample. A final scan counts the points nearest to each candidate.
    """
    rng = np.random.default_rng(seed or 0)
    candidates = _sample_weighted_points(points, features, lit(1.0), 1, rng)
    if not candidates:
        raise InvalidClusterCount("there are no usable points")
    for step in count():
        if step >= steps and len(candidates) >= k:
            break
        remaining_df = assign_nearest_per_fit(
            points, {0: Centres.of(features, candidates)}
        ).filter(col(DISTANCE) > 0)
        new_candidates = _sample_weighted_points(
            remaining_df, features, col(DISTANCE), CANDIDATES_PER_CLUSTER * k, rng
        )
        if not new_candidates:
            break
        candidates += new_candidates
    sizes = cluster_sums(points, Centres.of(features, candidates)).sizes
    return Candidates(
        tuple(features), np.array(candidates)[sizes > 0], sizes[sizes > 0].astype(float)
    )


def _sample_weighted_points(
    points: DataFrame,
    features: Sequence[str],
    weight: Column,
    n_samples: int,
    rng: np.random.Generator,
) -> list[Point]:
    """Return the distinct points in a weighted sample of ``n_samples`` rows, drawn without replacement.

    Takes the rows with the smallest exponential random keys (Efraimidis-Spirakis), which needs no total weight.
    """
    sampling_key = -log(1 - rand(int(rng.integers(1 << 62)))) / weight
    keyed_df = points.select(
        sampling_key.alias("time"), array(columns(features)).alias("coords")
    )
    sampled_rows = (
        keyed_df.orderBy("time")
        .limit(n_samples)
        .groupBy("coords")
        .min("time")
        .collect()
    )
    if any(min_key == 0 for _, min_key in sampled_rows):
        raise ValueError("the squared distances between the points overflow")
    return sorted(tuple(coords) for coords, _ in sampled_rows)
