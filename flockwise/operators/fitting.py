"""The two clustering methods and the entry point that dispatches to them.

``own`` runs Lloyd's algorithm on the raw features, and its result is independent of row order and
partitioning. ``lib`` scales the features to unit standard deviation and uses oversampled seeding in that space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from flockwise.centres import Centres, check_k, max_centres
from flockwise.errors import (
    InvalidClusterCount,
    InvalidFeatures,
    InvalidMethod,
    InvalidSeeding,
)
from flockwise.model import ClusterModel
from flockwise.operators.features import check_features, select_fit_points, usable_rows
from flockwise.operators.joins import lookup_points
from flockwise.operators.lloyd import DEFAULT_MAX_ITER, DEFAULT_TOL, cluster_sums
from flockwise.operators.oversampling import oversampled
from flockwise.operators.passes import fit_centres
from flockwise.operators.relocation import relocate_centres
from flockwise.operators.scaling import Scaling
from flockwise.operators.seeding import (
    Seed,
    distance_weighted,
    farthest_first,
    number_centroids,
    seeds_to_centres,
)
from flockwise.runtime import working_set

# Minimum number of clusters for each supported method.
MIN_K = {"own": 1, "lib": 2}

DEFAULT_SEED = 42
SCALED_MAX_ITER = 20
SCALED_TOL = 1e-4

SeedingFn = Callable[[DataFrame, Sequence[str], int, int | None], Centres]


def _make_seeding(select_seeds: Callable[..., list[Seed]]) -> SeedingFn:
    return lambda points, features, k, seed: seeds_to_centres(
        select_seeds(points, features, k, seed), features
    )


# Strategies for choosing the initial centres. "k-mean++" is an alias for farthest-first.
DEFAULT_SEEDING = "farthest_first"
SEEDING_STRATEGIES: dict[str, SeedingFn] = {
    "farthest_first": _make_seeding(farthest_first),
    "k-mean++": _make_seeding(farthest_first),
    "distance_weighted": _make_seeding(distance_weighted),
    "oversampled": oversampled,
}


def cluster(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    method: str = "own",
    **options,
) -> ClusterModel:
    """Fit ``k`` clusters using the ``'own'`` or ``'lib'`` method.

    ``options`` are forwarded to ``lloyd_kmeans`` or ``scaled_kmeans`` respectively.
    """
    check_method(method)
    if method == "own":
        return lloyd_kmeans(table, key, features, k, **options)
    return scaled_kmeans(table, features, k, **options)


def lloyd_kmeans(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    init: str | Centres = DEFAULT_SEEDING,
    seed: int | None = None,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    scale: bool = False,
    skip_unusable: bool = False,
    count_sizes: bool = False,
) -> ClusterModel:
    """Fit k-means on the raw features until no centre moves more than ``tol``, or for ``max_iter`` iterations.

    ``init`` is a name from ``SEEDING_STRATEGIES`` or the initial centres. Farthest-first starts at the
    smallest key, or at a random one if ``seed`` is given. A cluster that becomes empty keeps its
    centre. ``scale`` runs the same deterministic fit on features scaled to unit standard deviation, in
    which case initial centres must be in scaled units. Rows with a null, NaN or infinite feature raise an
    error unless ``skip_unusable`` is set. ``count_sizes`` computes the model's ``sizes`` with one extra scan.
    The input columns are read once and cached.
    """
    check_features(table, features)
    if isinstance(init, Centres):
        if init.features != tuple(features) or len(init) != k:
            raise InvalidSeeding(
                f"the starting centres must be {k} points over {features!r}"
            )
    elif init not in SEEDING_STRATEGIES:
        raise InvalidSeeding(
            f"init must be centres or one of {list(SEEDING_STRATEGIES)}, got {init!r}"
        )
    check_k(k, MIN_K["own"], max_centres(features))
    with working_set(
        select_fit_points(table, features, key), _work_per_row(features, k)
    ) as (raw_points, n_points):
        if not skip_unusable:
            _check_all_usable(table, n_points)
        check_k(k, MIN_K["own"], n_points)
        scaling = Scaling.fit(raw_points, features) if scale else None
        points = scaling.scale_points(raw_points) if scaling else raw_points
        initial_centres = (
            init
            if isinstance(init, Centres)
            else SEEDING_STRATEGIES[init](points, features, k, seed)
        )
        if len(initial_centres) < k:
            raise InvalidClusterCount(
                f"k is {k}, but the points give only {len(initial_centres)} different seeds"
            )
        fit = fit_centres(points, initial_centres, max_iter, tol)
        sizes = cluster_sums(points, fit.centres).sizes if count_sizes else None
    return ClusterModel(fit.centres, fit.n_iter, fit.converged, scaling, sizes)


def refine(
    table: DataFrame,
    start: Centres,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> ClusterModel:
    """Refine the given centres by running k-means on the valid rows. No key or minimum row count is required."""
    with working_set(
        select_fit_points(table, start.features),
        _work_per_row(start.features, len(start)),
    ) as (points, _):
        fit = fit_centres(points, start, max_iter, tol)
    return ClusterModel(fit.centres, fit.n_iter, fit.converged)


def kmeans_from_keys(
    table: DataFrame, key: str, features: Sequence[str], keys: Iterable, **options
) -> tuple[Centres, ClusterModel]:
    """Fit k-means seeded from the valid rows with the given keys, and return the initial centres and the model.

    Clusters are numbered from 0 in key order. Unknown keys are ignored. ``options`` are forwarded to ``refine``.
    """
    initial_centres = number_centroids(
        lookup_points(usable_rows(table, features), key, keys), key, features
    )
    return initial_centres, refine(table, initial_centres, **options)


def scaled_kmeans(
    table: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int | None = None,
    max_iter: int = SCALED_MAX_ITER,
    tol: float = SCALED_TOL,
    skip_unusable: bool = False,
) -> ClusterModel:
    """Divide each feature by its sample standard deviation, and fit k-means from oversampled seeds in that space.

    The model's centres are in scaled units. Given at least ``k`` distinct points, no cluster is empty.
    """
    check_features(table, features)
    check_k(k, MIN_K["lib"], max_centres(features))
    seed = DEFAULT_SEED if seed is None else seed
    with working_set(
        select_fit_points(table, features), _work_per_row(features, k)
    ) as (raw_points, n_points):
        if not skip_unusable:
            _check_all_usable(table, n_points)
        check_k(k, MIN_K["lib"], n_points)
        scaling = Scaling.fit(raw_points, features)
        points = scaling.scale_points(raw_points)
        fit = fit_centres(
            points, oversampled(points, features, k, seed).padded_to(k), max_iter, tol
        )
        fit, sums = relocate_centres(
            points, fit, cluster_sums(points, fit.centres), max_iter, tol, seed
        )
    return ClusterModel(fit.centres, fit.n_iter, fit.converged, scaling, sums.sizes)


def check_method(method: str) -> None:
    """Raise ``InvalidMethod`` unless ``method`` exactly matches a supported method name."""
    if method not in MIN_K:
        raise InvalidMethod(f"method must be one of {list(MIN_K)}, got {method!r}")


def _check_all_usable(table: DataFrame, n_valid: int) -> None:
    """Raise if the table has more than ``n_valid`` rows. Counting columnar files reads no column data."""
    if n_invalid := table.count() - n_valid:
        raise InvalidFeatures(
            f"{n_invalid} rows have a null, NaN or infinite feature; pass skip_unusable=True to fit without them"
        )


def _work_per_row(features: Sequence[str], k: int) -> int:
    """Estimate the cost of assigning one row, relative to a typical model with five centres and five features."""
    return max(1, len(features) * k // 25)
