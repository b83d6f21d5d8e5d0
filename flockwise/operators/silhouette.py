"""Silhouette scores (Rousseeuw, 1987), computed in time linear in the number of points.

A point's score is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the other points in its
cluster and ``b`` is its smallest mean distance to the points of another cluster. A point in a singleton
cluster scores 0, and the score is null if there is only one cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    rand,
    transform,
    try_divide,
    when,
)

from flockwise.centres import MAX_CENTRE_VALUES, Centres, max_centres
from flockwise.functions.columns import (
    CLUSTER,
    DISTANCES,
    FIT_ID,
    INFINITY,
    KEY,
    POSITION,
    columns,
    with_pushdown_barrier,
    quoted,
    sum_sql,
)
from flockwise.functions.kernels import (
    to_list_array,
    to_matrix,
    estimate_squared_distances,
    iter_row_blocks,
)
from flockwise.operators.distances import distance_to_own_centre
from flockwise.operators.features import select_fit_points
from flockwise.operators.lloyd import ClusterSums
from flockwise.operators.scans import with_distances_per_fit, assign_nearest_per_fit
from flockwise.operators.statistics import filter_assigned_rows
from flockwise.runtime import collect_at_most, create_local_df

MAX_UNROLLED_CLUSTERS = 24
SCORED_PER_CLUSTER = 8_000
REFERENCE_POINTS_PER_CLUSTER = 1_500

WeightedPoints = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ClusterSummaries:
    """Mean, size and spread (mean squared distance to the mean) of each non-empty cluster in a fit."""

    means: Centres
    sizes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of_fit(cls, sums: ClusterSums) -> ClusterSummaries:
        """Build summaries from a fit's cluster sums.

        The centres are close to the means, so the spreads lose little precision to cancellation.
        """
        non_empty = sums.sizes > 0
        centres = sums.centres
        means = sums.means().coords
        squared_offsets = np.square(means - centres.coords).sum(axis=1)[non_empty]
        spreads = np.maximum(
            sums.costs[non_empty] / sums.sizes[non_empty] - squared_offsets, 0
        )
        cluster_ids = np.array(centres.clusters)[non_empty]
        return cls(
            Centres.of(centres.features, means[non_empty], cluster_ids),
            sums.sizes[non_empty],
            spreads,
        )


def summarise_clusters(
    points: DataFrame, features: Sequence[str]
) -> dict[int, ClusterSummaries]:
    """Summarise labelled ``select_fit_points`` output per ``FIT_ID``, which defaults to 0 if the column is absent."""
    quoted_names = [quoted(name) for name in features]
    summary_df = points.groupBy(
        col(FIT_ID) if FIT_ID in points.columns else lit(0).alias(FIT_ID), CLUSTER
    ).agg(
        expr(f"array({', '.join(f'avg({name})' for name in quoted_names)})"),
        count("*"),
        expr(sum_sql(f"var_pop({name})" for name in quoted_names)),
    )
    summaries = {}
    for fit_id, rows in groupby(
        sorted(collect_at_most(summary_df, max_centres(features), "clusters")),
        lambda row: row[0],
    ):
        _, cluster_ids, means, sizes, spreads = zip(*rows)
        summaries[fit_id] = ClusterSummaries(
            Centres.of(features, means, cluster_ids), np.array(sizes), np.array(spreads)
        )
    return summaries


def compute_point_silhouettes(
    labelled_df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Return each point's exact squared Euclidean score as ``(key, cluster, neighbour_cluster, silhouette)``."""
    points = select_fit_points(
        filter_assigned_rows(labelled_df), features, key, keep=[CLUSTER]
    )
    scored_df = _with_silhouette_scores(points, summarise_clusters(points, features))
    return scored_df.selectExpr(
        f"{KEY} AS {quoted(key)}",
        CLUSTER,
        "__neighbour AS neighbour_cluster",
        "__score AS silhouette",
    )


def silhouette(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the exact mean squared Euclidean silhouette as one row of ``(n_points, n_clusters, silhouette)``."""
    points = select_fit_points(
        filter_assigned_rows(labelled_df), features, keep=[CLUSTER]
    )
    summaries = summarise_clusters(points, features)
    return _with_silhouette_scores(points, summaries).agg(
        count("*").alias("n_points"),
        lit(len(summaries[0].means) if summaries else 0).alias("n_clusters"),
        avg("__score").alias("silhouette"),
    )


def compute_silhouette_per_fit(
    points: DataFrame, sums: Mapping[int, ClusterSums]
) -> dict[int, float | None]:
    """Return the mean silhouette of every fit in a single scan. ``sums`` must come from the same ``points``."""
    labelled_df = assign_nearest_per_fit(
        points, {fit_id: fit_sums.centres for fit_id, fit_sums in sums.items()}
    )
    summaries = {
        fit_id: ClusterSummaries.of_fit(fit_sums) for fit_id, fit_sums in sums.items()
    }
    scored_df = _with_silhouette_scores(
        labelled_df.withColumnRenamed(POSITION, CLUSTER), summaries
    )
    return dict(scored_df.groupBy(FIT_ID).avg("__score").collect())


def estimate_euclidean_silhouette(
    labelled_df: DataFrame,
    features: Sequence[str],
    scored_per_cluster: int = SCORED_PER_CLUSTER,
    partners_per_cluster: int = REFERENCE_POINTS_PER_CLUSTER,
    seed: int = 0,
) -> DataFrame:
    """Estimate each cluster's mean silhouette under Euclidean distance, as ``(cluster, size, silhouette)``.

    Mean Euclidean distance has no closed form, so a uniform sample of each cluster is scored against
    weighted reference points (partners) from every cluster. Reference points far from their cluster's
    mean are oversampled, because a few of them can dominate a mean distance. Clusters smaller than both
    sample sizes are scored exactly.
    """
    spark = labelled_df.sparkSession
    points = select_fit_points(
        filter_assigned_rows(labelled_df), features, keep=[CLUSTER]
    )
    summary = summarise_clusters(points, features).get(0)
    rows = (
        zip(
            summary.means.clusters,
            summary.sizes,
            summary.spreads,
            range(len(summary.means)),
        )
        if summary
        else []
    )
    clusters_df = create_local_df(
        spark, rows, f"{CLUSTER} int, __size bigint, __spread double, __own int"
    )
    sizes_df = clusters_df.select(CLUSTER, col("__size").alias("size"))
    if summary is None or len(summary.means) == 1:
        return sizes_df.withColumn("silhouette", lit(None).cast("double"))
    if (
        np.minimum(summary.sizes, 2 * partners_per_cluster).sum() * len(features)
        > MAX_CENTRE_VALUES
    ):
        raise ValueError(
            "too many partners to send to every task; lower partners_per_cluster"
        )

    members_df = points.join(broadcast(clusters_df), CLUSTER)
    reference_points = _sample_reference_points(
        members_df, summary.means, partners_per_cluster, seed
    )
    distances_df = (
        members_df.filter(rand(seed + (1 << 32)) < scored_per_cluster / col("__size"))
        .repartition(spark.sparkContext.defaultParallelism)
        .select(
            CLUSTER,
            "__size",
            "__own",
            _mean_distances(array(columns(features)), reference_points).alias("means"),
        )
    )
    other_distances = transform(
        "means", lambda mean, index: when(index != col("__own"), mean)
    )
    score = _silhouette_expr(
        col("means")[col("__own")], col("__size"), array_min(other_distances)
    )
    return sizes_df.join(
        distances_df.groupBy(CLUSTER).agg(avg(score).alias("silhouette")),
        CLUSTER,
        "left",
    )


def _sample_reference_points(
    members_df: DataFrame, means: Centres, per_cluster: int, seed: int
) -> list[WeightedPoints]:
    """Sample reference points from each cluster, with inverse-probability weights.

    About ``per_cluster`` are sampled uniformly, and as many again in proportion to squared distance from the mean.
    """
    normalised_distance = coalesce(try_divide("__square", "__spread"), lit(0.0))
    sample = (
        distance_to_own_centre(members_df, means, "__square")
        .withColumn(
            "__chance",
            least(lit(1.0), per_cluster * (1 + normalised_distance) / col("__size")),
        )
        .filter(rand(seed) < col("__chance"))
        .select("__own", "__chance", array(columns(means.features)))
        .toArrow()
    )
    cluster_indices = sample[0].to_numpy()
    probabilities = sample[1].to_numpy()
    coords = to_matrix(sample[2])
    return [
        (coords[cluster_indices == index], 1 / probabilities[cluster_indices == index])
        for index in range(len(means))
    ]


def _mean_distances(
    coords: Column, reference_points: Sequence[WeightedPoints]
) -> Column:
    """Return an array column of a point's weighted mean Euclidean distances to each cluster's reference points."""

    @arrow_udf("array<double>")
    def mean_distances(values: pa.Array) -> pa.Array:
        batch = to_matrix(values)
        means = np.empty((len(batch), len(reference_points)))
        for index, (reference_coords, weights) in enumerate(reference_points):
            for block in iter_row_blocks(len(batch), len(reference_coords)):
                squared_distances = np.maximum(
                    estimate_squared_distances(batch[block], reference_coords)[0], 0.0
                )
                means[block, index] = (
                    np.sqrt(squared_distances, out=squared_distances)
                    @ weights
                    / weights.sum()
                )
        return to_list_array(means)

    return mean_distances(coords)


def _with_silhouette_scores(
    points: DataFrame, summaries: dict[int, ClusterSummaries]
) -> DataFrame:
    """Add the ``__score`` and ``__neighbour`` columns.

    The mean squared distance from a point to a cluster's points equals its squared distance to the
    cluster mean plus the cluster's spread, so no pairwise distances are needed.
    """
    if not summaries:
        return points.selectExpr(
            "*", "double(NULL) AS __score", "int(NULL) AS __neighbour"
        )
    max_clusters = max(len(summary.means) for summary in summaries.values())
    summaries_df = create_local_df(
        points.sparkSession,
        [
            (
                fit_id,
                summary.means.clusters,
                summary.sizes,
                [*summary.spreads, *[np.inf] * (max_clusters - len(summary.means))],
            )
            for fit_id, summary in summaries.items()
        ],
        f"{FIT_ID} int, __clusters array<int>, __sizes array<bigint>, __spreads array<double>",
    )
    distances_df = (
        with_distances_per_fit(
            points, {fit_id: summary.means for fit_id, summary in summaries.items()}
        )
        .join(broadcast(summaries_df), FIT_ID)
        .selectExpr("*", f"int(array_position(__clusters, {CLUSTER})) - 1 AS __own")
        .selectExpr(
            "*",
            f"{DISTANCES}[__own] + __spreads[__own] AS __within",
            f"{_other_cluster_distances_sql(max_clusters)} AS __others",
        )
        .selectExpr("*", "array_min(__others) AS __between", "__sizes[__own] AS __size")
    )
    has_multiple_clusters = F.size("__clusters") > 1
    output_cols = {
        "__score": when(
            has_multiple_clusters,
            _silhouette_expr(col("__within"), col("__size"), col("__between")),
        ),
        "__neighbour": when(
            has_multiple_clusters,
            expr("__clusters[int(array_position(__others, __between)) - 1]"),
        ),
    }
    return distances_df.select("*", with_pushdown_barrier(output_cols))


def _other_cluster_distances_sql(max_clusters: int) -> str:
    """Build SQL for the array of a point's mean squared distances to each cluster, with infinity for its own."""

    def cluster_distance_sql(index: int | str) -> str:
        return f"if(__own = {index}, {INFINITY}, get({DISTANCES}, {index}) + get(__spreads, {index}))"

    if max_clusters <= MAX_UNROLLED_CLUSTERS:
        return f"array({', '.join(map(cluster_distance_sql, range(max_clusters)))})"
    return f"transform({DISTANCES}, (square, place) -> {cluster_distance_sql('place')})"


def _silhouette_expr(within: Column, size: Column, between: Column) -> Column:
    """Build the score expression. ``within`` is the mean distance over the point's own cluster, including itself."""
    a = within * size / (size - 1)
    return (
        when(size == 1, 0.0)
        .when(a == between, 0.0)
        .otherwise((between - a) / greatest(a, between))
    )
