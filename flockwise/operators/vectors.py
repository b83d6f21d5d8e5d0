"""K-means on high-dimensional points stored in a single array column.

The arrays stay packed from the scan to the distance kernel, because expanding them into dozens of
columns would make the generated code too large for the JIT compiler. Seeding and iteration are the
same as for scalar feature columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, expr, lit, sqrt, when

from flockwise.centres import Centres, check_k, max_centres
from flockwise.functions.columns import (
    CLUSTER,
    COORDS,
    DISTANCE,
    KEY,
    POSITION,
    column,
    columns,
    is_finite_array,
    quoted,
)
from flockwise.functions.metrics import NEGATIVE_DOT, SQUARED_EUCLIDEAN, Metric
from flockwise.operators.assignment import cluster_id_at
from flockwise.operators.features import (
    check_new_columns,
    check_vectors,
    select_vector_points,
)
from flockwise.operators.lloyd import (
    DEFAULT_MAX_ITER,
    DEFAULT_TOL,
    FitResult,
    cluster_sums,
    iterate_until_converged,
)
from flockwise.operators.passes import fit_centres
from flockwise.operators.scans import Fits, assign_nearest_per_fit
from flockwise.operators.seeding import farthest_first, seeds_to_centres
from flockwise.runtime import working_set


def vector_kmeans(
    table: DataFrame,
    key: str,
    array_col: str,
    width: int,
    k: int,
    max_iter: int = DEFAULT_MAX_ITER,
) -> FitResult:
    """Fit k-means from farthest-first seeds on the arrays that have exactly ``width`` values, all finite."""
    with _cache_and_seed_points(
        select_vector_points(table, array_col, width, key),
        array_col,
        width,
        k,
        SQUARED_EUCLIDEAN,
    ) as (points, initial_centres):
        return fit_centres(points, initial_centres, max_iter)


def assign_vectors(table: DataFrame, array_col: str, centres: Centres) -> DataFrame:
    """Add ``cluster`` and ``distance``. Both are null if the array has the wrong length or a null or non-finite value."""
    width = len(centres.features)
    check_vectors(table, array_col, width)
    check_new_columns(table, CLUSTER, "distance")
    is_valid = col("__usable")
    coords = when(is_valid, column(array_col).cast("array<double>")).otherwise(
        array_repeat(lit(0.0), width)
    )
    prepared_df = table.withColumn(
        "__usable", is_finite_array(array_col, width)
    ).withColumn(COORDS, coords)
    return assign_nearest_per_fit(prepared_df, {0: centres}).select(
        *columns(table.columns),
        when(is_valid, cluster_id_at(centres, col(POSITION))).alias(CLUSTER),
        when(is_valid, sqrt(DISTANCE)).alias("distance"),
    )


def spherical_kmeans(
    table: DataFrame, key: str, array_col: str, width: int, k: int, max_iter: int = 20
) -> DataFrame:
    """Cluster vectors by cosine similarity, ignoring their magnitude (Dhillon and Modha, 2001).

    Returns ``(key, cluster, similarity)`` for each valid non-zero vector. Each centre is the normalised
    mean of its cluster's unit vectors, and is left unchanged if the cluster is empty or they sum to zero.
    """
    normalised_df = (
        select_vector_points(table, array_col, width, key)
        .filter(f"exists({COORDS}, x -> x != 0)")
        .withColumn(
            "__length",
            expr(f"sqrt(aggregate({COORDS}, 0D, (total, x) -> total + x * x))"),
        )
        .selectExpr(
            KEY,
            f"zip_with({COORDS}, array_repeat(__length, {width}), (x, length) -> x / length) AS {COORDS}",
        )
    )
    with _cache_and_seed_points(normalised_df, array_col, width, k, NEGATIVE_DOT) as (
        points,
        initial_centres,
    ):

        def update_centres(fits: Fits) -> Fits:
            totals = cluster_sums(points, fits[0], NEGATIVE_DOT).totals
            norms = np.linalg.norm(totals, axis=1, keepdims=True)
            return {
                0: initial_centres.moved_to(
                    np.divide(totals, norms, out=fits[0].coords.copy(), where=norms > 0)
                )
            }

        centres = iterate_until_converged(
            update_centres, {0: initial_centres}, max_iter, DEFAULT_TOL
        )[0].centres
    return assign_nearest_per_fit(normalised_df, {0: centres}, NEGATIVE_DOT).selectExpr(
        f"{KEY} AS {quoted(key)}",
        f"{POSITION} AS {CLUSTER}",
        f"-{DISTANCE} AS similarity",
    )


@contextmanager
def _cache_and_seed_points(
    candidates: DataFrame, array_col: str, width: int, k: int, metric: Metric
) -> Iterator[tuple[DataFrame, Centres]]:
    """Yield the cached points and their farthest-first initial centres, with features named ``<array_col>_<axis>``."""
    feature_names = [f"{array_col}_{axis}" for axis in range(width)]
    with working_set(candidates, work_per_row=width // 2) as (points, n_points):
        check_k(k, 1, min(n_points, max_centres(feature_names)))
        seeds = farthest_first(points, feature_names, k, metric=metric)
        check_k(k, 1, len(seeds))
        yield points, seeds_to_centres(seeds, feature_names)
