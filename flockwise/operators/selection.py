"""Model selection: choose k, the initialisation and the features by comparing many fits.

All fits in a search share their scans, so a search reads the points about as often as a single fit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, expr, lit
from pyspark.sql.types import StructType

from flockwise.centres import check_k, max_centres
from flockwise.errors import InvalidClusterCount
from flockwise.functions.columns import CLUSTER, DISTANCE, FIT_ID, KEY, POSITION, quoted
from flockwise.model import ClusterModel
from flockwise.operators.features import select_fit_points
from flockwise.operators.fitting import DEFAULT_SEED, MIN_K, SCALED_TOL, check_method
from flockwise.operators.lloyd import (
    DEFAULT_MAX_ITER,
    DEFAULT_TOL,
    FitResult,
    get_final_centres,
    fit_many,
    compute_sums_per_fit,
)
from flockwise.operators.oversampling import Candidates, sample_candidates
from flockwise.operators.relocation import relocate_centres
from flockwise.operators.sampling import coreset
from flockwise.operators.scaling import Scaling
from flockwise.operators.scans import Fits, assign_nearest_per_fit
from flockwise.operators.seeding import (
    Seed,
    farthest_first,
    farthest_first_per_fit,
    seeds_to_centres,
)
from flockwise.operators.silhouette import compute_silhouette_per_fit
from flockwise.runtime import create_local_df, append_double_fields, working_set

SEARCH_MAX_ITER = 20
# Relative tolerances for ties. Smaller differences come only from floating-point summation order.
SCORE_TOLERANCE = 1e-12
COST_TOLERANCE = 1e-9

# Jaccard thresholds: a cluster is recovered above the first and dissolved at or below the second (Hennig, 2007).
RECOVERED, DISSOLVED = 0.75, 0.5


@dataclass(frozen=True)
class Trial:
    """The result for one k: the model, its cluster sizes, and its cost and silhouette in the model's units."""

    k: int
    model: ClusterModel
    sizes: np.ndarray
    cost: float
    silhouette: float | None
    is_best: bool


def try_each_k(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    min_k: int = 2,
    max_k: int = 10,
    method: str = "lib",
    seed: int | None = None,
    max_iter: int = SEARCH_MAX_ITER,
) -> list[Trial]:
    """Fit and score a model on the valid rows for every k from ``min_k`` (inclusive) to ``max_k`` (exclusive).

    Values of k above the number of points are skipped. The best k has the highest silhouette, with ties
    going to the smallest k. The fits use the same initialisation, iteration and tolerance as ``cluster``.
    """
    check_method(method)
    valid_df = select_fit_points(table, features, key if method == "own" else None)
    check_k(min_k, MIN_K[method], max_k - 1)
    with working_set(valid_df, work_per_row=max_k - min_k) as (points, n_points):
        scaling = Scaling.fit(points, features) if method == "lib" else None
        if scaling:
            points, seed = scaling.scale_points(points), (
                DEFAULT_SEED if seed is None else seed
            )
        initial_centres = _init_centres_per_k(
            points, features, range(min_k, min(max_k, n_points + 1)), method, seed
        )
        if not initial_centres:
            return []
        fits = fit_many(
            points, initial_centres, max_iter, SCALED_TOL if scaling else DEFAULT_TOL
        )
        sums = compute_sums_per_fit(points, get_final_centres(fits))
        if scaling:
            for k in initial_centres:
                fits[k], sums[k] = relocate_centres(
                    points, fits[k], sums[k], max_iter, SCALED_TOL, seed
                )
        scores = compute_silhouette_per_fit(points, sums)
    best_k = _argmax_with_tolerance(scores, SCORE_TOLERANCE)
    models = {
        k: ClusterModel(fit.centres, fit.n_iter, fit.converged, scaling)
        for k, fit in fits.items()
    }
    return [
        Trial(k, models[k], sums[k].sizes, sums[k].costs.sum(), scores[k], k == best_k)
        for k in fits
    ]


def sweep_k(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    min_k: int = 2,
    max_k: int = 10,
    method: str = "lib",
    **options,
) -> DataFrame:
    """Return the elbow and silhouette curves from ``try_each_k`` as ``(k, cost, silhouette, is_best)``."""
    trials = try_each_k(table, key, features, min_k, max_k, method, **options)
    rows = [(trial.k, trial.cost, trial.silhouette, trial.is_best) for trial in trials]
    return create_local_df(
        table.sparkSession,
        rows,
        "k int, cost double, silhouette double, is_best boolean",
    )


def sweep_k_on_coreset(
    table: DataFrame,
    features: Sequence[str],
    min_k: int = 2,
    max_k: int = 10,
    summary_rows: int = 10_000,
) -> DataFrame:
    """Sweep k on a coreset, for tables that are too large to fit repeatedly.

    Returns ``(k, estimated_cost, cost, silhouette, is_best, centres)``. Each k is fitted on a weighted
    coreset of the unscaled features, which gives ``estimated_cost``. The other metrics are computed
    exactly over all valid rows, in two scans shared by all k. Use ``Centres.of`` to build a model from
    a row's ``centres``.
    """
    points = select_fit_points(table, features)
    check_k(min_k, 1, max_k - 1)
    coreset_rows = np.array(coreset(table, [], features, summary_rows).collect())
    check_k(min_k, 1, len(coreset_rows))
    weighted_points = Candidates(
        tuple(features), coreset_rows[:, :-1], coreset_rows[:, -1]
    )
    fits = {
        k: weighted_points.reduced_to(k)
        for k in range(min_k, min(max_k, len(coreset_rows) + 1))
    }
    sums = compute_sums_per_fit(points, fits)
    scores = compute_silhouette_per_fit(points, sums)
    best_k = _argmax_with_tolerance(scores, SCORE_TOLERANCE)
    rows = [
        (
            k,
            weighted_points.cost(centres.coords),
            sums[k].costs.sum(),
            scores[k],
            k == best_k,
            centres.coords.tolist(),
        )
        for k, centres in fits.items()
    ]
    metrics_schema = (
        "k int, estimated_cost double, cost double, silhouette double, is_best boolean"
    )
    return create_local_df(
        table.sparkSession, rows, f"{metrics_schema}, centres array<array<double>>"
    )


def compare_restarts(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    seeds: Sequence[int],
    max_iter: int = SEARCH_MAX_ITER,
) -> DataFrame:
    """Fit once per random seed and return ``(seed, first_key, cost, is_best)``.

    The best fit has the lowest cost. Pass its ``seed`` to ``lloyd_kmeans`` to reproduce it as a model.
    """
    valid_df = select_fit_points(table, features, key)
    check_k(k, 1, max_centres(features))
    with working_set(valid_df, work_per_row=len(seeds)) as (points, _):
        per_fit_df = points.withColumn(FIT_ID, explode(lit(sorted(set(seeds)))))
        seed_points = farthest_first_per_fit(
            per_fit_df, features, set(seeds), k, seed=col(FIT_ID)
        )
        sums = compute_sums_per_fit(
            points,
            get_final_centres(
                _fit_from_seeds(points, features, k, seed_points, max_iter)
            ),
        )
    costs = {seed: sums[seed].costs.sum() for seed in sorted(sums)}
    best_seed = _argmax_with_tolerance(
        {seed: -cost for seed, cost in costs.items()}, COST_TOLERANCE
    )
    schema = (
        StructType().add("seed", "integer").add("first_key", table.schema[key].dataType)
    )
    rows = [
        (seed, seed_points[seed][0].key, cost, seed == best_seed)
        for seed, cost in costs.items()
    ]
    return create_local_df(
        table.sparkSession, rows, schema.add("cost", "double").add("is_best", "boolean")
    )


def compare_feature_pairs(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    max_iter: int = SEARCH_MAX_ITER,
) -> DataFrame:
    """Fit every pair of unscaled features to find the best-separated scatter plot.

    Returns ``(param_1, param_2, silhouette, is_best)``.
    """
    valid_df = select_fit_points(table, features, key)
    check_k(k, 1, max_centres(features))
    pairs = list(combinations(sorted(features), 2))
    axes = ["x", "y"]
    projections = ", ".join(
        f"struct({pair_id} AS {FIT_ID}, {quoted(x)} AS x, {quoted(y)} AS y)"
        for pair_id, (x, y) in enumerate(pairs)
    )
    with working_set(valid_df, work_per_row=len(pairs)) as (points, _):
        projected_df = points.selectExpr(KEY, f"inline(array({projections}))")
        fits = _fit_from_seeds(
            projected_df,
            axes,
            k,
            farthest_first_per_fit(projected_df, axes, range(len(pairs)), k),
            max_iter,
        )
        scores = compute_silhouette_per_fit(
            projected_df, compute_sums_per_fit(projected_df, get_final_centres(fits))
        )
    best_pair_id = _argmax_with_tolerance(scores, SCORE_TOLERANCE)
    rows = [
        (*pair, scores[pair_id], pair_id == best_pair_id)
        for pair_id, pair in enumerate(pairs)
    ]
    return create_local_df(
        table.sparkSession,
        rows,
        "param_1 string, param_2 string, silhouette double, is_best boolean",
    )


def cluster_stability(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    min_k: int = 2,
    max_k: int = 8,
    resamples: int = 20,
    max_iter: int = DEFAULT_MAX_ITER,
) -> DataFrame:
    """Measure the stability of each cluster by refitting on random 50% subsamples of the keys.

    Every k from ``min_k`` (inclusive) to ``max_k`` (exclusive) is fitted on all points, and on each
    subsample with its own random initialisation. Within a subsample, each cluster of the full fit is
    matched to the refitted cluster with the highest Jaccard similarity (Hennig, 2007).

    Returns one row per k and non-empty cluster, with its ``size``, ``mean_jaccard`` and ``min_jaccard``,
    the fractions of subsamples in which it was recovered or dissolved, whether it ``is_stable`` on
    average, whether all fits for that k ``converged``, and its centre. The full fits match
    ``lloyd_kmeans`` with ``seed=0``.
    """
    valid_df = select_fit_points(table, features, key)
    check_k(min_k, 1, max_k - 1)
    with working_set(valid_df, work_per_row=(max_k - min_k) * resamples // 2) as (
        points,
        _,
    ):
        # Resample 0 is the full table. Fit IDs are encoded as resample * max_k + k.
        resampled_df = points.selectExpr(
            "*", f"explode(sequence(0, {resamples})) AS __resample"
        ).filter(f"__resample = 0 OR xxhash64(__resample, {KEY}) < 0")
        per_fit_df = resampled_df.withColumnRenamed("__resample", FIT_ID)
        seeds = farthest_first_per_fit(
            per_fit_df, features, range(resamples + 1), max_k - 1, col(FIT_ID)
        )
        initial_centres = {
            resample * max_k + k: seeds_to_centres(seed_points[:k], features)
            for resample, seed_points in seeds.items()
            for k in range(min_k, len(seed_points) + 1)
        }
        if not initial_centres:
            raise InvalidClusterCount(
                f"the points give fewer than {min_k} different seeds"
            )
        explode_k_sql = f"explode(sequence({min_k}, {max_k - 1})) AS __k"
        fit_id_expr = col("__resample") * max_k + col("__k")
        results = fit_many(
            resampled_df.selectExpr("*", explode_k_sql).withColumn(FIT_ID, fit_id_expr),
            initial_centres,
            max_iter,
        )
        fits = get_final_centres(results)
        unconverged_ks = {
            fit_id % max_k for fit_id, result in results.items() if not result.converged
        }

        baseline_df = assign_nearest_per_fit(
            resampled_df, {k: centres for k, centres in fits.items() if k < max_k}
        )
        labelled_df = (
            baseline_df.withColumnsRenamed({FIT_ID: "__k", POSITION: CLUSTER})
            .drop(DISTANCE)
            .withColumn(FIT_ID, fit_id_expr)
        )
        overlaps_df = (
            assign_nearest_per_fit(labelled_df, fits)
            .groupBy("__k", "__resample", CLUSTER, POSITION)
            .count()
        )
        report_df = _build_stability_report(
            overlaps_df.toDF("k", "resample", CLUSTER, "refitted", "shared")
        )
        rows = [
            (*row, row.k not in unconverged_ks, *fits[row.k].coords[row[CLUSTER]])
            for row in sorted(report_df.collect())
        ]
    schema = StructType([*report_df.schema]).add("converged", "boolean")
    return create_local_df(
        table.sparkSession, rows, append_double_fields(schema, features)
    )


def _init_centres_per_k(
    points: DataFrame,
    features: Sequence[str],
    k_values: range,
    method: str,
    seed: int | None,
) -> Fits:
    """Return initial centres for each k, seeding only once for the largest k.

    Smaller values of k use a prefix of the farthest-first seeds or a reduction of the same candidates.
    """
    if not k_values:
        return {}
    if method == "own":
        seeds = farthest_first(points, features, k_values[-1], seed)
        return {
            k: seeds_to_centres(seeds[:k], features)
            for k in k_values
            if k <= len(seeds)
        }
    candidates = sample_candidates(points, features, k_values[-1], seed)
    return {k: candidates.reduced_to(k, seed).padded_to(k) for k in k_values}


def _build_stability_report(overlaps_df: DataFrame) -> DataFrame:
    best_matches_df = (
        overlaps_df.selectExpr(
            "*",
            f"sum(shared) OVER (PARTITION BY k, resample, {CLUSTER}) AS size",
            "sum(shared) OVER (PARTITION BY k, resample, refitted) AS refitted_size",
        )
        .groupBy("k", "resample", CLUSTER, "size")
        .agg(
            expr(
                "max(shared / (size + refitted_size - shared)) FILTER (WHERE resample > 0) AS jaccard"
            )
        )
    )
    return best_matches_df.groupBy("k", CLUSTER).agg(
        F.max("size").alias("size"),
        count("jaccard").cast("int").alias("n_resamples"),
        avg("jaccard").alias("mean_jaccard"),
        F.min("jaccard").alias("min_jaccard"),
        avg((col("jaccard") > RECOVERED).cast("int")).alias("recovered_share"),
        avg((col("jaccard") <= DISSOLVED).cast("int")).alias("dissolved_share"),
        coalesce(avg("jaccard") > RECOVERED, lit(False)).alias("is_stable"),
    )


def _fit_from_seeds(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seeds: Mapping[int, Sequence[Seed]],
    max_iter: int,
) -> dict[int, FitResult]:
    if min(map(len, seeds.values()), default=0) < k:
        raise InvalidClusterCount(f"the points give fewer than {k} different seeds")
    return fit_many(
        points,
        {
            fit_id: seeds_to_centres(seed_points, features)
            for fit_id, seed_points in seeds.items()
        },
        max_iter,
    )


def _argmax_with_tolerance(
    scores: Mapping[int, float | None], tolerance: float
) -> int | None:
    """Return the smallest fit ID whose score equals the maximum within a relative tolerance."""
    valid_scores = {
        fit_id: score for fit_id, score in scores.items() if score is not None
    }
    max_score = max(valid_scores.values(), default=0.0)
    tied_ids = [
        fit_id
        for fit_id, score in valid_scores.items()
        if math.isclose(score, max_score, rel_tol=tolerance)
    ]
    return min(tied_ids, default=None)
