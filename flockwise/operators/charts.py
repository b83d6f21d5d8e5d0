"""DataFrames for plotting clusters.

Each can be plotted with ``cluster`` to show the result, or without it to show the data before clustering.
Samples, density grids and quantile bands stay small enough to plot regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    greatest,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    row_number,
    struct,
)

from flockwise.centres import Centres
from flockwise.functions.columns import (
    CLUSTER,
    column,
    columns,
    double_sql,
    merge_bucket,
    quoted,
)
from flockwise.functions.draws import key_digest
from flockwise.model import ClusterModel
from flockwise.operators.features import (
    check_features,
    select_fit_points,
    unpivot_features,
)
from flockwise.operators.ordering import top_n_per_group
from flockwise.operators.statistics import filter_assigned_rows

BAND_PERCENTS = (5, 25, 50, 75, 95)
# KLL sketches of this size give a quantile rank error of about 0.15%.
BAND_SKETCH_SIZE = 2_000


def chart_table(
    labelled_df: DataFrame,
    key_col: str,
    model: ClusterModel,
    with_centroids: bool = False,
    per_cluster: int | None = None,
) -> DataFrame:
    """Return scatter plot data for a model with two features, or parallel coordinates data for more."""
    if len(model.features) > 2:
        return parallel_coordinates_table(
            labelled_df, key_col, model.features, per_cluster
        )
    centres = model.centres_in("input") if with_centroids else None
    return scatter_table(labelled_df, key_col, *model.features, centres, per_cluster)


def scatter_table(
    labelled_df: DataFrame,
    key_col: str,
    x: str,
    y: str,
    centres: Centres | None = None,
    per_cluster: int | None = None,
) -> DataFrame:
    """Return ``(kind, key, x, y, cluster)`` with a ``'point'`` row per point and a ``'centroid'`` row per given centre.

    If ``per_cluster`` is set, a deterministic random sample of that many points is taken from each cluster.
    """
    plot_cols = [
        column(x).cast("double").alias("x"),
        column(y).cast("double").alias("y"),
        CLUSTER,
    ]
    points_df = filter_assigned_rows(labelled_df).select(
        lit("point").alias("kind"), column(key_col), *plot_cols
    )
    points_df = _sample_per_cluster(points_df, key_col, per_cluster)
    if centres is None:
        return points_df
    centroids_df = centres.to_table(labelled_df.sparkSession).select(
        lit("centroid").alias("kind"), *plot_cols
    )
    return points_df.unionByName(centroids_df, allowMissingColumns=True)


def parallel_coordinates_table(
    labelled_df: DataFrame,
    key_col: str,
    features: Sequence[str],
    per_cluster: int | None = None,
) -> DataFrame:
    """Unpivot to ``(key, cluster, axis, param, value)``, with one row per point and feature, in input units."""
    return unpivot_features(
        _sample_per_cluster(filter_assigned_rows(labelled_df), key_col, per_cluster),
        features,
        [key_col],
    )


def scatter_density(
    labelled_df: DataFrame,
    x: str,
    y: str,
    cells_per_unit: float,
    cell_range: tuple[int, int],
) -> DataFrame:
    """Count rows per grid cell and cluster. Values outside ``cell_range`` are clamped to the edge cells.

    ``cell_rows`` is the cell's total across all clusters. ``is_dominant`` flags the largest cluster in
    each cell, with ties going to the lowest cluster ID.
    """
    low, high = (lit(float(bound)) for bound in cell_range)
    cell_cols = [
        floor(greatest(low, least(high, column(name) * float(cells_per_unit))))
        .cast("int")
        .alias(alias)
        for name, alias in [(x, "x_cell"), (y, "y_cell")]
    ]
    rank_window = Window.partitionBy("x_cell", "y_cell").orderBy(
        desc("n_rows"), CLUSTER
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        filter_assigned_rows(labelled_df)
        .groupBy(*cell_cols, CLUSTER)
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "cell_rows": F.sum("n_rows").over(total_window),
                "is_dominant": row_number().over(rank_window) == 1,
            }
        )
    )


def coordinate_bands(
    labelled_df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = BAND_PERCENTS,
) -> DataFrame:
    """Return approximate quantiles per cluster and feature as ``(cluster, axis, param, size, p05, ...)``.

    Uses mergeable KLL sketches (Karnin, Lang and Liberty, 2016), so each quantile is an observed value.
    """
    check_features(labelled_df, features)
    sketches = [
        struct(
            lit(axis).alias("axis"),
            lit(name).alias("param"),
            kll_sketch_agg_double(column(name).cast("double"), BAND_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        for axis, name in enumerate(features)
    ]
    probabilities = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", BAND_SKETCH_SIZE), probabilities
    )
    quantile_cols = [
        col("edges")[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        filter_assigned_rows(labelled_df)
        .groupBy(CLUSTER, merge_bucket())
        .agg(count("*").alias("rows"), array(*sketches).alias("sketches"))
        .select(CLUSTER, "rows", inline("sketches"))
        .groupBy(CLUSTER, "axis", "param")
        .agg(F.sum("rows").alias("size"), quantiles.alias("edges"))
        .select(CLUSTER, "axis", "param", "size", *quantile_cols)
    )


def principal_axes_scatter(
    labelled_df: DataFrame, key_col: str, features: Sequence[str]
) -> DataFrame:
    """Project the mean-centred points onto the first two principal components, returning ``(key, x, y, cluster)``.

    Each component's sign is chosen so that its largest-magnitude loading is positive, which keeps the
    chart from flipping between runs.
    """
    quoted_cols = [quoted(name) for name in features]
    cov_exprs = [
        f"coalesce(covar_samp({a}, {b}), 0D)"
        for a, b in combinations_with_replacement(quoted_cols, 2)
    ]
    means, upper_triangle = (
        select_fit_points(labelled_df, features)
        .selectExpr(
            f"array({', '.join(f'coalesce(avg({name}), 0D)' for name in quoted_cols)})",
            f"array({', '.join(cov_exprs)})",
        )
        .collect()[0]
    )
    cov_matrix = np.zeros((len(quoted_cols), len(quoted_cols)))
    cov_matrix[np.triu_indices(len(quoted_cols))] = upper_triangle
    projections = []
    for alias, eigenvector in zip(
        "xy", np.linalg.eigh(cov_matrix, UPLO="U")[1].T[::-1]
    ):
        loadings = eigenvector * np.sign(
            eigenvector[np.abs(eigenvector).round(12).argmax()]
        )
        terms = [
            f"({name} - {double_sql(mean)}) * {double_sql(loading)}"
            for name, mean, loading in zip(quoted_cols, means, loadings)
        ]
        projections.append(f"{' + '.join(terms)} AS {alias}")
    return filter_assigned_rows(labelled_df).selectExpr(
        quoted(key_col), *projections, CLUSTER
    )


def _sample_per_cluster(
    points_df: DataFrame, key_col: str, per_cluster: int | None
) -> DataFrame:
    if per_cluster is None:
        return points_df
    hashed_df = points_df.withColumn("__digest", key_digest(column(key_col)))
    return top_n_per_group(
        hashed_df, [CLUSTER], columns(["__digest", key_col]), per_cluster, "__rank"
    ).drop("__digest", "__rank")
