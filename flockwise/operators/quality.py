"""Clustering evaluation: internal quality indices and agreement with ground-truth classes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, grouping_id, lit, sqrt, var_pop

from flockwise.centres import Centres
from flockwise.functions.columns import CLUSTER, POSITION, column
from flockwise.functions.metrics import SQUARED_EUCLIDEAN
from flockwise.operators.distances import distance_to_own_centre
from flockwise.operators.features import select_fit_points, unpivot_features
from flockwise.operators.lloyd import aggregate_assignments
from flockwise.operators.scans import assign_nearest_per_fit
from flockwise.operators.statistics import filter_assigned_rows
from flockwise.runtime import create_local_df, run_concurrently, working_set

# Means within this relative tolerance differ only because of floating-point summation order.
EQUAL_MEANS_TOLERANCE = 1e-9


def compute_quality_indices(
    df: DataFrame, features: Sequence[str], candidates: Mapping[str, Centres]
) -> DataFrame:
    """Evaluate named sets of centres on the same points, returning one row per set.

    Empty clusters are ignored. ``cost`` is the sum of squared distances to the given centres, and
    ``within_sum`` and ``between_sum`` are the within-cluster and between-cluster sums of squares.
    ``variance_ratio`` is the Calinski-Harabasz index (1974), where higher is better, and
    ``overlap`` is the Davies-Bouldin index (1979), where lower is better.
    """
    spark = df.sparkSession
    max_k = max(map(len, candidates.values()), default=0)
    with working_set(select_fit_points(df, features), work_per_row=1 + max_k // 20) as (
        points,
        _,
    ):
        rows = run_concurrently(
            spark,
            lambda name: (name, *_compute_indices(points, candidates[name])),
            candidates,
        )
    return create_local_df(
        spark,
        rows,
        "set_name string, n_clusters int, cost double, within_sum double, between_sum double,"
        " variance_ratio double, overlap double",
    )


def _compute_indices(points: DataFrame, centres: Centres) -> tuple:
    assigned_df = assign_nearest_per_fit(points, {0: centres})
    sums = aggregate_assignments(assigned_df, {0: centres})[0]
    non_empty = sums.sizes > 0
    if not non_empty.any():
        return 0, 0.0, 0.0, 0.0, None, None
    sizes = sums.sizes[non_empty]
    means = sums.means().coords[non_empty]
    distances_df = distance_to_own_centre(
        assigned_df.withColumnRenamed(POSITION, CLUSTER),
        Centres.of(centres.features, means, np.flatnonzero(non_empty)),
        "__square",
    )
    scatter_df = distances_df.groupBy(CLUSTER).agg(
        F.sum("__square"), avg(sqrt("__square"))
    )
    _, cluster_ss, avg_distances = np.array(sorted(scatter_df.collect())).T

    n, k = sizes.sum(), len(sizes)
    within_ss = cluster_ss.sum()
    between_ss = sizes @ SQUARED_EUCLIDEAN.between(means, sums.totals.sum(axis=0) / n)
    variance_ratio = (
        (between_ss / (k - 1)) / (within_ss / (n - k))
        if 1 < k < n and within_ss > 0
        else None
    )
    return (
        k,
        sums.costs.sum(),
        within_ss,
        between_ss,
        variance_ratio,
        _davies_bouldin_index(means, avg_distances) if k > 1 else None,
    )


def _davies_bouldin_index(means: np.ndarray, avg_distances: np.ndarray) -> float:
    max_ratios = []
    for i, mean in enumerate(means):
        separations = np.sqrt(SQUARED_EUCLIDEAN.between(means, mean))
        separations[i] = np.inf
        max_ratios.append(((avg_distances[i] + avg_distances) / separations).max())
    return float(np.mean(max_ratios))


def compute_feature_separation(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return ``(param, between_sum, within_sum, explained_share)``: the variance the clusters explain per feature.

    A feature with a share near 0 does not contribute to the clustering. The share is null for a constant feature.
    """
    cluster_stats_df = (
        unpivot_features(filter_assigned_rows(labelled_df), features)
        .groupBy("axis", CLUSTER)
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    overall_mean = (
        "sum(n * mean) OVER (PARTITION BY axis) / sum(n) OVER (PARTITION BY axis)"
    )
    sums_df = (
        cluster_stats_df.selectExpr("*", f"mean - {overall_mean} AS gap")
        .groupBy("axis")
        .agg(
            expr("sum(n * gap * gap) AS between_sum"),
            expr("sum(n * variance) AS within_sum"),
            expr(
                f"bool_or(variance > 0 OR abs(gap) > abs(mean) * {EQUAL_MEANS_TOLERANCE}) AS varies"
            ),
        )
    )
    share = expr(
        "CASE WHEN varies THEN between_sum / (between_sum + within_sum) END AS explained_share"
    )
    return sums_df.select(
        lit(list(features))[col("axis")].alias("param"),
        "between_sum",
        "within_sum",
        share,
    )


def compute_class_agreement(labelled_df: DataFrame, class_col: str) -> DataFrame:
    """Return one row of metrics comparing the clusters with ground-truth classes. Rows with a null class are ignored.

    The metrics are purity, the adjusted Rand index (Hubert and Arabie, 1985) and mutual information
    normalised by the mean of both entropies. A metric with a zero denominator is null. All three are derived from
    the contingency table and its marginals, which are never collected to the driver, however many classes there are.
    """
    contingency_df = (
        filter_assigned_rows(labelled_df)
        .filter(column(class_col).isNotNull())
        .groupBy(CLUSTER, column(class_col).alias("class"))
        .agg(count("*").alias("rows"))
    )
    marginals_df = contingency_df.cube(CLUSTER, "class").agg(
        grouping_id().alias("level"),
        F.sum("rows").cast("double").alias("n"),
        F.max("rows").alias("largest"),
    )
    levels = {"cell": 0, "cluster": 1, "class": 2, "all": 3}
    terms = {
        "count": "1",
        "rows": "n",
        "largest": "largest",
        "pairs": "n * (n - 1) / 2",
        "log": "n * ln(n)",
    }
    totals_df = marginals_df.selectExpr(
        *[
            f"coalesce(sum({term}) FILTER (WHERE level = {level}), 0) AS {name}_{measure}"
            for name, level in levels.items()
            for measure, term in terms.items()
        ]
    )
    expected_pairs = "cluster_pairs * try_divide(class_pairs, all_pairs)"
    mutual_information = "greatest(cell_log - cluster_log - class_log + all_log, 0)"
    return totals_df.selectExpr(
        "bigint(all_rows) AS n_points",
        "int(cluster_count) AS n_clusters",
        "int(class_count) AS n_classes",
        "try_divide(cluster_largest, all_rows) AS purity",
        f"try_divide(cell_pairs - {expected_pairs}, (cluster_pairs + class_pairs) / 2 - {expected_pairs}) AS adjusted_rand",
        f"try_divide({mutual_information}, all_log - (cluster_log + class_log) / 2) AS normalised_information",
    )
