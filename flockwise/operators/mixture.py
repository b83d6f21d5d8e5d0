"""Soft clustering with a full-covariance Gaussian mixture model, fitted by expectation-maximisation (EM).

The fit is initialised from k-means and, like k-means, runs one aggregation over the cached points per iteration.
That aggregation grows quadratically with the number of features, so it is intended for low-dimensional data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from flockwise.centres import Centres, check_k
from flockwise.functions.columns import CLUSTER, quoted
from flockwise.operators.features import (
    check_new_columns,
    select_fit_points,
    usable_rows,
)
from flockwise.operators.lloyd import cluster_sums
from flockwise.operators.passes import fit_centres
from flockwise.operators.scaling import Scaling
from flockwise.operators.scans import with_parameter_columns
from flockwise.operators.seeding import farthest_first, seeds_to_centres
from flockwise.runtime import working_set

INIT_MAX_ITER = 5
# Minimum variance of a component in any direction, relative to the within-cluster feature variance.
VARIANCE_FLOOR = 1e-9


@dataclass(frozen=True)
class Mixture:
    """Weights, means and covariance matrices of the components."""

    features: tuple[str, ...]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the usable rows with their ``memberships``, most likely ``cluster`` and ``log_density``."""
        check_new_columns(df, "memberships", CLUSTER, "log_density")
        components = range(len(self.weights))
        return _with_responsibilities(usable_rows(df, self.features), self).selectExpr(
            *map(quoted, df.columns),
            f"array({', '.join(f'__share{c}' for c in components)}) AS memberships",
            f"int(array_position(array({', '.join(f'__log{c}' for c in components)}), __top)) - 1 AS {CLUSTER}",
            "__log_density AS log_density",
        )

    def padded_to(self, k: int) -> Mixture:
        """Return an equivalent mixture with ``k`` components by splitting the highest-weight component evenly."""
        repeats = np.ones(len(self.weights), dtype=int)
        repeats[self.weights.argmax()] += k - len(repeats)
        params = (
            np.repeat(values, repeats, axis=0)
            for values in (self.weights / repeats, self.means, self.covariances)
        )
        return Mixture(self.features, *params)


def gaussian_mixture(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    max_iter: int = 200,
    tol: float = 1e-4,
) -> Mixture:
    """Fit ``k`` components, stopping when an iteration improves the mean log-likelihood by less than ``tol``.

    A component can collapse onto a duplicated point or a line, where the likelihood is unbounded. Such a
    fit is discarded, as is a fit worse than a single Gaussian. The fit is then retried with another
    initialisation, and after that with one component fewer. In that case the result is padded with
    duplicate components, so that it always has ``k``.
    """
    with working_set(select_fit_points(df, features, key), work_per_row=4) as (
        points,
        n_points,
    ):
        check_k(k, 1, n_points)
        scales = np.array(
            [stddev or 1.0 for stddev in Scaling.fit(points, features).deviations]
        )
        seeds = farthest_first(points, features, k)

        def init_mixture(n_components: int) -> Mixture:
            return _init_from_kmeans(
                points, seeds_to_centres(seeds[:n_components], features), scales
            )

        baseline, baseline_log_likelihood, _ = _run_em(
            points, init_mixture(1), scales, max_iter, tol
        )
        for kmeans_init in map(init_mixture, range(len(seeds), 1, -1)):
            # One outlier can inflate the overall standard deviation enough to make a valid component look collapsed.
            within_scales = np.minimum(
                scales, np.sqrt(kmeans_init.covariances[0].diagonal())
            )
            for initial in (kmeans_init, _init_nested_mixture(kmeans_init, scales)):
                mixture, log_likelihood, collapsed = _run_em(
                    points, initial, within_scales, max_iter, tol
                )
                if not collapsed and log_likelihood >= baseline_log_likelihood:
                    return mixture.padded_to(k)
    return baseline.padded_to(k)


def _init_nested_mixture(initial: Mixture, scales: np.ndarray) -> Mixture:
    """Initialise concentric components of increasing variance at the mean of the highest-weight component.

    The widest component absorbs all outliers, so that no outlier gets a component of its own.
    """
    k = len(initial.weights)
    dominant = initial.weights.argmax()
    variances = np.geomspace(initial.covariances[dominant].diagonal(), scales**2, k)
    return Mixture(
        initial.features,
        np.full(k, 1 / k),
        initial.means[[dominant] * k],
        np.array(list(map(np.diag, variances))),
    )


def _init_from_kmeans(points: DataFrame, seeds: Centres, scales: np.ndarray) -> Mixture:
    """Initialise spherical components with a shared variance at the centres of a short k-means fit."""
    sums = cluster_sums(points, fit_centres(points, seeds, INIT_MAX_ITER).centres)
    variances = np.maximum(
        sums.costs.sum() / sums.sizes.sum() / len(scales), VARIANCE_FLOOR * scales**2
    )
    weights = (sums.sizes + 1) / (sums.sizes + 1).sum()
    return Mixture(
        seeds.features,
        weights,
        sums.means().coords,
        np.array([np.diag(variances)] * len(seeds)),
    )


def _run_em(
    points: DataFrame, mixture: Mixture, scales: np.ndarray, max_iter: int, tol: float
) -> tuple[Mixture, float, bool]:
    """Return the fitted mixture, a lower bound on its mean log-likelihood, and whether a component collapsed."""
    log_likelihood = -math.inf
    for _ in range(max_iter):
        prev_log_likelihood = log_likelihood
        mixture, log_likelihood, collapsed = _step(points, mixture, scales)
        if collapsed or log_likelihood - prev_log_likelihood < tol:
            return mixture, log_likelihood, collapsed
    return mixture, log_likelihood, False


def _step(
    points: DataFrame, mixture: Mixture, scales: np.ndarray
) -> tuple[Mixture, float, bool]:
    """Run one EM iteration. Moments are centred on the current means to avoid catastrophic cancellation."""
    k, n_features = mixture.means.shape
    upper = np.triu_indices(n_features + 1)
    factors = [
        ["1", *[f"__gap{c}_{axis}" for axis in range(n_features)]] for c in range(k)
    ]
    sums_sql = ", ".join(
        f"sum(__share{c} * {factors[c][i]} * {factors[c][j]})"
        for c in range(k)
        for i, j in zip(*upper)
    )
    log_likelihood, flat_moments = (
        _with_responsibilities(points, mixture)
        .selectExpr("avg(__log_density)", f"array({sums_sql})")
        .collect()[0]
    )

    moments = np.zeros((k, n_features + 1, n_features + 1))
    moments[:, upper[0], upper[1]] = moments[:, upper[1], upper[0]] = np.reshape(
        flat_moments, (k, -1)
    )
    sizes = np.maximum(moments[:, 0, 0], np.finfo(float).eps)
    shifts = moments[:, 0, 1:] / sizes[:, None]
    covariances = (
        moments[:, 1:, 1:] / sizes[:, None, None]
        - shifts[:, :, None] * shifts[:, None, :]
    )

    scale_matrix = np.outer(scales, scales)
    eigvals, eigvecs = np.linalg.eigh(covariances / scale_matrix)
    regularised = (
        (eigvecs * np.maximum(eigvals, VARIANCE_FLOOR)[:, None, :])
        @ eigvecs.transpose(0, 2, 1)
        * scale_matrix
    )
    updated = Mixture(
        mixture.features, sizes / sizes.sum(), mixture.means + shifts, regularised
    )
    return updated, log_likelihood, bool(eigvals.min() < VARIANCE_FLOOR)


def _with_responsibilities(points: DataFrame, mixture: Mixture) -> DataFrame:
    """Add per-component columns for each point's deviations from the mean, weighted log-density and responsibility."""
    k, n_features = mixture.means.shape
    parameters = {}
    deviation_exprs = []
    log_density_exprs = []
    for c in range(k):
        precision = np.linalg.inv(mixture.covariances[c])
        log_determinant = np.linalg.slogdet(mixture.covariances[c]).logabsdet
        parameters[f"__peak{c}"] = (
            math.log(mixture.weights[c])
            - (log_determinant + n_features * math.log(math.tau)) / 2
        )
        terms = [f"__peak{c}"]
        for i, name in enumerate(mixture.features):
            parameters[f"__mean{c}_{i}"] = mixture.means[c, i]
            deviation_exprs.append(f"{quoted(name)} - __mean{c}_{i} AS __gap{c}_{i}")
            for j in range(i, n_features):
                parameters[f"__form{c}_{i}_{j}"] = -precision[i, j] / (
                    2 if i == j else 1
                )
                terms.append(f"__form{c}_{i}_{j} * __gap{c}_{i} * __gap{c}_{j}")
        log_density_exprs.append(f"{' + '.join(terms)} AS __log{c}")
    return (
        with_parameter_columns(points, list(parameters), {0: list(parameters.values())})
        .selectExpr("*", *deviation_exprs)
        .selectExpr("*", *log_density_exprs)
        .selectExpr(
            "*",
            f"greatest(double('-inf'), {', '.join(f'__log{c}' for c in range(k))}) AS __top",
        )
        .selectExpr("*", *[f"exp(__log{c} - __top) AS __odds{c}" for c in range(k)])
        .selectExpr("*", f"{' + '.join(f'__odds{c}' for c in range(k))} AS __total")
        .selectExpr(
            "*",
            "__top + ln(__total) AS __log_density",
            *[f"__odds{c} / __total AS __share{c}" for c in range(k)],
        )
    )
