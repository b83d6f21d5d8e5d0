"""Compute distances from points to the centres of one or more fits, row by row and without a shuffle.

These are the building blocks of the fitting algorithms. ``points`` must come from ``select_fit_points`` or
``select_vector_points``. Points with a ``FIT_ID`` column are compared only with that fit, and are dropped if
it is not in ``fits``. Points without one are expanded to one row per fit, so all fits share a single scan.

Small models are unrolled into generated JVM code. Above ``MAX_UNROLLED_TERMS`` that code no longer
compiles efficiently, so matrix multiplication over Arrow batches is used instead. Both paths give the
same result and break ties by lowest position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, inline, sort_array

from flockwise.centres import MAX_CENTRE_VALUES, Centres
from flockwise.functions.columns import (
    COORDS,
    DISTANCE,
    DISTANCES,
    FIT_ID,
    INFINITY,
    MAX_SUM_CHAIN,
    POSITION,
    columns,
    with_pushdown_barrier,
    coords_sql,
    double_sql,
    quoted,
)
from flockwise.functions.kernels import (
    to_list_array,
    to_matrix,
    find_nearest_centres,
    split_by_fit,
)
from flockwise.functions.metrics import SQUARED_EUCLIDEAN, Metric

# Limit on centres times features. Whole-stage codegen is limited to 100 columns, and the JIT to 8 KB per method.
MAX_UNROLLED_TERMS = MAX_SUM_CHAIN
# Relative tolerance for floating-point error when comparing distances across iterations.
DISTANCE_TOLERANCE = 1e-12

Fits = Mapping[int, Centres]


def assign_nearest_per_fit(
    points: DataFrame,
    fits: Fits,
    metric: Metric = SQUARED_EUCLIDEAN,
    filterable: bool = True,
) -> DataFrame:
    """Add ``FIT_ID``, the ``POSITION`` of the nearest centre within that fit, and the ``DISTANCE`` to it.

    If the added columns will not be filtered on, ``filterable=False`` skips the pushdown barrier for a small speedup.
    """
    if is_unrolled(points, fits):
        return with_min_distance(
            *_with_centre_columns(points, fits, metric), filterable
        )
    coords_by_fit = {fit_id: centres.coords for fit_id, centres in fits.items()}

    @arrow_udf(f"{POSITION} int, {DISTANCE} double")
    def nearest_centre(fit_ids: pa.Array, values: pa.Array) -> pa.Array:
        positions = np.empty((len(fit_ids), 1), dtype=np.int32)
        distances = np.empty((len(fit_ids), 1))
        for fit_id, rows, point_coords in split_by_fit(fit_ids, values):
            positions[rows], distances[rows] = find_nearest_centres(
                point_coords, coords_by_fit[fit_id], metric
            )
        return pa.StructArray.from_arrays(
            [positions.ravel(), distances.ravel()], [POSITION, DISTANCE]
        )

    nearest_col = nearest_centre(
        FIT_ID, F.expr(coords_sql(points, get_shared_features(fits)))
    )
    return with_fit_id(points, fits).select("*", inline(array(nearest_col)))


def with_distances_per_fit(points: DataFrame, fits: Fits) -> DataFrame:
    """Add ``FIT_ID`` and ``DISTANCES``, an array of squared distances to that fit's centres in cluster order.

    Arrays for fits with fewer centres are padded with infinity.
    """
    if is_unrolled(points, fits):
        joined_df, passthrough_cols, distance_exprs = _with_centre_columns(
            points, fits, SQUARED_EUCLIDEAN
        )
        return joined_df.selectExpr(
            *passthrough_cols, f"array({', '.join(distance_exprs)}) AS {DISTANCES}"
        )
    coords_by_fit = {fit_id: centres.coords for fit_id, centres in fits.items()}

    @arrow_udf("array<double>")
    def centre_distances(fit_ids: pa.Array, values: pa.Array) -> pa.Array:
        sq_distances = np.full(
            (len(fit_ids), max(map(len, coords_by_fit.values()))), np.inf
        )
        for fit_id, rows, point_coords in split_by_fit(fit_ids, values):
            sq_distances[rows, : len(coords_by_fit[fit_id])] = (
                SQUARED_EUCLIDEAN.between(
                    point_coords[:, None], coords_by_fit[fit_id][None]
                )
            )
        return to_list_array(sq_distances)

    distances_col = centre_distances(
        FIT_ID, F.expr(coords_sql(points, get_shared_features(fits)))
    )
    return with_fit_id(points, fits).withColumn(DISTANCES, distances_col)


def rank_nearest_centres(coords: Column, centres: Centres, count: int) -> Column:
    """Return a struct of ``clusters`` and Euclidean ``distances`` for the ``count`` nearest centres, nearest first."""
    centre_coords = centres.coords
    cluster_ids = np.array(centres.clusters, dtype=np.int32)

    @arrow_udf("clusters array<int>, distances array<double>")
    def rank_centres(values: pa.Array) -> pa.Array:
        positions, sq_distances = find_nearest_centres(
            to_matrix(values), centre_coords, SQUARED_EUCLIDEAN, count
        )
        ranked = [
            to_list_array(cluster_ids[positions]),
            to_list_array(np.sqrt(sq_distances)),
        ]
        return pa.StructArray.from_arrays(ranked, ["clusters", "distances"])

    return rank_centres(coords)


def filter_boundary_points(
    points: DataFrame, centres: Centres, margin: float
) -> DataFrame:
    """Return the points whose second-nearest centre is at most ``margin`` farther away than their nearest."""
    if len(centres) == 1:
        return points.limit(0)
    if is_unrolled(points, {0: centres}):
        df = with_distances_per_fit(points, {0: centres})
        sorted_distances = sort_array(DISTANCES)
        nearest = "sqrt(__ascending[0])"
        second_nearest = "sqrt(__ascending[1])"
    else:
        ranked = rank_nearest_centres(
            F.expr(coords_sql(points, centres.features)), centres, 2
        )
        df, sorted_distances = points, ranked["distances"]
        nearest = "__ascending[0]"
        second_nearest = "__ascending[1]"
    within_margin = f"{second_nearest} <= ({nearest} + {double_sql(margin)}) * {double_sql(1 + DISTANCE_TOLERANCE)}"
    return (
        df.select("*", with_pushdown_barrier({"__ascending": sorted_distances}))
        .filter(within_margin)
        .select(columns(points.columns))
    )


def with_min_distance(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    distance_exprs: Sequence[str],
    filterable: bool = True,
) -> DataFrame:
    """Select ``passthrough_cols`` plus the argmin (``POSITION``) and minimum (``DISTANCE``) of the SQL expressions.

    Each distance is a separate column, so it can stay in a register and no array is allocated.
    """
    distance_cols = [f"__d{position}" for position in range(len(distance_exprs))]
    min_sql = (
        f"least({', '.join(distance_cols)})"
        if len(distance_cols) > 1
        else distance_cols[0]
    )
    when_clauses = " ".join(
        f"WHEN {name} THEN {position}" for position, name in enumerate(distance_cols)
    )
    argmin_sql = f"CASE __least {when_clauses} ELSE 0 END"
    aliased_exprs = [
        f"{expr} AS {name}" for expr, name in zip(distance_exprs, distance_cols)
    ]
    distances_df = df.selectExpr(*passthrough_cols, *aliased_exprs).selectExpr(
        "*", f"{min_sql} AS __least"
    )
    if filterable:
        return distances_df.select(
            *passthrough_cols,
            with_pushdown_barrier(
                {POSITION: F.expr(argmin_sql), DISTANCE: col("__least")}
            ),
        )
    return distances_df.selectExpr(
        *passthrough_cols, f"{argmin_sql} AS {POSITION}", f"__least AS {DISTANCE}"
    )


def with_parameter_columns(
    points: DataFrame,
    col_names: Sequence[str],
    params_by_fit: Mapping[int, Sequence[float]],
) -> DataFrame:
    """Add each fit's parameter values to its points as columns.

    Literals would be inlined in the generated code, forcing recompilation and JIT warm-up on every
    iteration. Columns leave the code unchanged, so all iterations reuse one JIT-compiled class.
    """
    _check_centre_size_limit(len(col_names) * len(params_by_fit))
    if FIT_ID in points.columns:
        fields = [
            pa.field(FIT_ID, pa.int32(), False),
            *[pa.field(name, pa.float64(), False) for name in col_names],
        ]
        params_table = pa.table(
            [list(params_by_fit), *np.array(list(params_by_fit.values())).T],
            schema=pa.schema(fields),
        )
        return points.join(
            broadcast(points.sparkSession.createDataFrame(params_table)), FIT_ID
        )
    structs_sql = ", ".join(
        f"struct({fit_id}, {', '.join(map(double_sql, params))})"
        for fit_id, params in params_by_fit.items()
    )
    return points.selectExpr(
        "*", f"inline(array({structs_sql})) AS ({', '.join([FIT_ID, *col_names])})"
    )


def with_fit_id(points: DataFrame, fits: Fits) -> DataFrame:
    """Return one row per point and applicable fit, identified by ``FIT_ID``."""
    _check_centre_size_limit(sum(centres.coords.size for centres in fits.values()))
    fit_ids_sql = ", ".join(map(str, fits))
    if FIT_ID in points.columns:
        return points.filter(f"{FIT_ID} IN ({fit_ids_sql})")
    return points.selectExpr("*", f"explode(array({fit_ids_sql})) AS {FIT_ID}")


def is_unrolled(points: DataFrame, fits: Fits) -> bool:
    """Return whether distances for these fits use generated JVM code rather than matrix multiplication."""
    return COORDS not in points.columns and all(
        centres.coords.size <= MAX_UNROLLED_TERMS for centres in fits.values()
    )


def get_shared_features(fits: Fits) -> tuple[str, ...]:
    """Return the feature names, which must be the same for all fits in a scan."""
    (features,) = {centres.features for centres in fits.values()}
    return features


def _with_centre_columns(
    points: DataFrame, fits: Fits, metric: Metric
) -> tuple[DataFrame, list[str], list[str]]:
    """Return the points with centre coordinates added, the passthrough columns, and a SQL expression per distance.

    All fits are padded to the size of the largest, but distances to the padding centres are not computed.
    """
    features = get_shared_features(fits)
    min_k = min(map(len, fits.values()))
    max_k = max(map(len, fits.values()))
    centre_cols = [
        [f"__c{position}_{axis}" for axis in range(len(features))]
        for position in range(max_k)
    ]
    params_by_fit = {
        fit_id: [len(centres), *centres.padded_to(max_k).coords.ravel()]
        for fit_id, centres in fits.items()
    }
    distance_exprs = [
        metric.sql(map(quoted, features), centre) for centre in centre_cols
    ]
    for position in range(min_k, max_k):
        distance_exprs[position] = (
            f"if(__n_centres > {position}, {distance_exprs[position]}, {INFINITY})"
        )
    return (
        with_parameter_columns(
            points,
            ["__n_centres", *[name for centre in centre_cols for name in centre]],
            params_by_fit,
        ),
        [*[quoted(name) for name in points.columns if name != FIT_ID], FIT_ID],
        distance_exprs,
    )


def _check_centre_size_limit(n_values: int) -> None:
    if n_values > MAX_CENTRE_VALUES:
        raise ValueError(
            f"one scan can send {MAX_CENTRE_VALUES} coordinates to its tasks; run fewer fits at once"
        )
