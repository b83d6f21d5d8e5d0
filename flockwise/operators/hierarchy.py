"""Agglomerative merging of fine clusters (Ward, 1963) into a hierarchy that can be cut at any smaller k.

Merge costs depend only on cluster sizes and means, so a single scan of the data is enough for all merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flockwise.centres import Centres, check_k
from flockwise.functions.columns import CLUSTER
from flockwise.functions.metrics import SQUARED_EUCLIDEAN
from flockwise.operators.assignment import assign_clusters
from flockwise.operators.features import select_fit_points
from flockwise.operators.silhouette import ClusterSummaries, summarise_clusters
from flockwise.runtime import collect_at_most, create_local_df, append_double_fields

# The pairwise merge cost matrix takes 128 MB at this size.
MAX_FINE_CLUSTERS = 4096
MERGE_COST_TOLERANCE = 1e-9


def merge_clusters(table: DataFrame, centres: Centres) -> DataFrame:
    """Assign valid rows to their nearest centre, then merge the lowest-cost pair of clusters until one remains.

    The result has one row per merge: ``(merge_no, left_cluster, right_cluster, size, *features, added_cost,
    n_clusters, cost)``. The merged cluster keeps the lower ID, and ties are broken by the lowest cluster IDs.
    """
    check_k(len(centres), 1, MAX_FINE_CLUSTERS)
    summaries = summarise_clusters(
        assign_clusters(select_fit_points(table, centres.features), centres),
        centres.features,
    )
    merge_fields = StructType.fromDDL(
        "merge_no int, left_cluster int, right_cluster int, size bigint"
    )
    cost_fields = StructType.fromDDL("added_cost double, n_clusters int, cost double")
    schema = StructType(
        [*append_double_fields(merge_fields, centres.features), *cost_fields]
    )
    return create_local_df(
        table.sparkSession, _iter_merges(summaries[0]) if summaries else [], schema
    )


def coarse_clusters(merges: DataFrame, k: int) -> DataFrame:
    """Cut the hierarchy from ``merge_clusters`` at ``k`` clusters and return the ``(fine_cluster, cluster)`` mapping."""
    check_k(k, 1, MAX_FINE_CLUSTERS)
    steps = collect_at_most(
        merges.select("n_clusters", "left_cluster", "right_cluster"),
        MAX_FINE_CLUSTERS,
        "merges",
    )
    fine_to_coarse = {}
    for n_clusters, left, right in sorted(steps):
        coarse_id = fine_to_coarse.setdefault(left, left)
        fine_to_coarse[right] = coarse_id if n_clusters >= k else right
    return create_local_df(
        merges.sparkSession,
        sorted(fine_to_coarse.items()),
        f"fine_cluster int, {CLUSTER} int",
    )


def _iter_merges(summaries: ClusterSummaries) -> Iterator[tuple]:
    cluster_ids = summaries.means.clusters
    means = summaries.means.coords.copy()
    sizes = summaries.sizes.copy()
    cost = float(sizes @ summaries.spreads)
    is_active = np.ones(len(sizes), bool)

    def compute_merge_costs(index: int) -> np.ndarray:
        costs = SQUARED_EUCLIDEAN.between(means, means[index]) / (
            1 / sizes + 1 / sizes[index]
        )
        costs[index] = costs[~is_active] = np.inf
        return costs

    merge_costs = np.array([compute_merge_costs(index) for index in range(len(sizes))])
    min_costs = merge_costs.min(axis=1)
    for merge_no in range(1, len(sizes)):
        threshold = min_costs.min() * (1 + MERGE_COST_TOLERANCE)
        left = (min_costs <= threshold).argmax()
        right = (merge_costs[left] <= threshold).argmax()
        added_cost = merge_costs[left, right]
        size = sizes[left] + sizes[right]
        means[left] = (sizes[left] * means[left] + sizes[right] * means[right]) / size
        sizes[left], is_active[right], cost = size, False, cost + added_cost
        yield merge_no, cluster_ids[left], cluster_ids[right], size, *means[
            left
        ], added_cost, len(sizes) - merge_no, cost

        is_stale = is_active & (
            (merge_costs[left] == min_costs) | (merge_costs[right] == min_costs)
        )
        is_stale[[left, right]] = True
        merge_costs[left] = merge_costs[:, left] = compute_merge_costs(left)
        merge_costs[right] = merge_costs[:, right] = np.inf
        min_costs = np.minimum(min_costs, merge_costs[left])
        min_costs[is_stale] = merge_costs[is_stale].min(axis=1)
