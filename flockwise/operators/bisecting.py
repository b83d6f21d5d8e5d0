"""Hierarchical clustering with bisecting k-means (Steinbach, Karypis and Kumar, 2000).

A cluster's path starts with ``r``, and each split appends 0 or 1. A point's cluster is derived from
the centres of the ancestor splits, so no intermediate labels are stored or joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, concat, lit, when

from flockwise.centres import Centres, check_k, max_centres
from flockwise.functions.columns import (
    CLUSTER,
    POSITION,
    all_finite,
    columns,
    with_pushdown_barrier,
)
from flockwise.operators.assignment import assign_clusters
from flockwise.operators.features import check_new_columns, select_fit_points
from flockwise.operators.passes import fit_centres
from flockwise.operators.scans import assign_nearest_per_fit
from flockwise.operators.seeding import farthest_first
from flockwise.operators.silhouette import summarise_clusters
from flockwise.runtime import working_set

ROOT_PATH = "r"


def bisecting_kmeans(
    df: DataFrame, key_col: str, features: Sequence[str], k: int, max_iter: int = 20
) -> DataFrame:
    """Split the cluster with the highest SSE until there are ``k`` clusters, and add ``cluster`` and ``path``.

    SSE is the sum of squared distances to the cluster mean; ties go to the lexicographically smallest path.
    A cluster of identical points is never split, so there may be fewer than ``k`` clusters. Cluster IDs
    follow the sort order of the leaf paths. Rows with a null, NaN or infinite feature get nulls.
    """
    valid_df = select_fit_points(df, features, key_col)
    check_k(k, 1, max_centres(features))
    check_new_columns(df, CLUSTER, "path")
    splits: dict[str, Centres] = {}
    sse_by_path = {ROOT_PATH: 0.0}
    with working_set(valid_df) as (points_df, _):
        while sse_by_path and len(splits) < k - 1:
            path = min(
                sse_by_path, key=lambda candidate: (-sse_by_path[candidate], candidate)
            )
            del sse_by_path[path]
            with working_set(_filter_cluster_members(points_df, path, splits)) as (
                members_df,
                _,
            ):
                seeds = farthest_first(members_df, features, 2)
                if len(seeds) < 2 or seeds[1].distance == 0:
                    continue
                splits[path] = fit_centres(
                    members_df,
                    Centres.of(features, [seed.coords for seed in seeds]),
                    max_iter,
                ).centres
                assigned_df = assign_nearest_per_fit(
                    members_df, {0: splits[path]}
                ).withColumnRenamed(POSITION, CLUSTER)
                stats = summarise_clusters(assigned_df, features)[0]
            sse_by_path.update(
                zip(
                    [f"{path}{digit}" for digit in stats.means.clusters],
                    stats.sizes * stats.spreads,
                )
            )
    return _with_paths(df, features, splits)


def _filter_cluster_members(
    points_df: DataFrame, path: str, splits: Mapping[str, Centres]
) -> DataFrame:
    members_df = points_df
    for depth in range(1, len(path)):
        assigned_df = assign_nearest_per_fit(members_df, {0: splits[path[:depth]]})
        members_df = assigned_df.filter(col(POSITION) == int(path[depth])).select(
            columns(points_df.columns)
        )
    return members_df


def _with_paths(
    df: DataFrame, features: Sequence[str], splits: Mapping[str, Centres]
) -> DataFrame:
    """Route each row to a leaf and add ``cluster`` and ``path``. ``splits`` must list parents before children."""
    input_cols = columns(df.columns)
    routed_df = df.withColumn("path", when(all_finite(features), ROOT_PATH))
    for path, centres in splits.items():
        next_path = when(
            col("path") == path, concat("path", col("__side").cast("string"))
        ).otherwise(col("path"))
        routed_df = assign_clusters(routed_df, centres, "__side").select(
            *input_cols, with_pushdown_barrier({"path": next_path})
        )
    leaf_paths = sorted(
        ({ROOT_PATH} | {path + digit for path in splits for digit in "01"})
        - set(splits)
    )
    cluster_id = (array_position(lit(leaf_paths), col("path")) - 1).cast("int")
    return routed_df.select(*input_cols, cluster_id.alias(CLUSTER), "path")
