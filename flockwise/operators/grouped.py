"""Per-group k-means for a large number of groups with heavily skewed sizes.

Small groups are shuffled once, many per task, and fitted together with vectorised NumPy code. A group too
large for one task is never collected: it is fitted by the distributed algorithm, sharing its scans with
the other large groups. Both paths follow the same rules and produce the same centres.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod
from pyspark.sql.types import StructType

from flockwise.centres import check_k, max_centres
from flockwise.functions.columns import CLUSTER, FIT_ID, KEY, columns
from flockwise.functions.metrics import SQUARED_EUCLIDEAN
from flockwise.operators.features import select_fit_points
from flockwise.operators.lloyd import (
    DEFAULT_MAX_ITER,
    DEFAULT_TOL,
    get_final_centres,
    fit_many,
    compute_sums_per_fit,
)
from flockwise.operators.seeding import farthest_first_per_fit, seeds_to_centres
from flockwise.runtime import create_local_df, append_double_fields, working_set

# Maximum number of coordinate values in a group fitted by one task, and the target bucket size (16 MB).
TASK_VALUES = 2_000_000
BUCKETS_PER_TASK = 8
MAX_GROUPS_PER_WAVE = 50_000


def kmeans_per_group(
    table: DataFrame,
    group: str,
    features: Sequence[str],
    k: int,
    max_iter: int = DEFAULT_MAX_ITER,
    task_rows: int | None = None,
) -> DataFrame:
    """Fit up to ``k`` centres per group and return ``(group, cluster, size, *features)``. No row key is required.

    Seeds are chosen farthest-first from the group's lexicographically smallest point, and numbered in
    coordinate order. A group with fewer than ``k`` distinct points gets one centre per distinct point. Rows with
    a null group are dropped. Groups with more than ``task_rows`` rows are fitted by the distributed algorithm.
    """
    points = select_fit_points(table, features, group).filter(col(KEY).isNotNull())
    check_k(k, 1, max_centres(features))
    task_rows = task_rows or TASK_VALUES // len(features)
    base_schema = (
        StructType()
        .add(KEY, table.schema[group].dataType)
        .add(CLUSTER, "integer")
        .add("size", "long")
    )
    schema = append_double_fields(base_schema, features)

    sizes = points.groupBy(KEY).count()
    large_keys = sizes.filter(col("count") > task_rows).select(KEY)
    n_points, n_large = sizes.selectExpr(
        "coalesce(sum(count), 0)", f"count_if(count > {task_rows})"
    ).collect()[0]

    # Fit large groups in batches so that the number of centres held at once stays within the per-model limit.
    results, remaining_keys, batch_size = (
        [],
        large_keys,
        min(MAX_GROUPS_PER_WAVE, max_centres(features) // k),
    )
    for _ in range(math.ceil(n_large / batch_size)):
        batch_keys = [
            row[0] for row in remaining_keys.orderBy(KEY).limit(batch_size).collect()
        ]
        results.append(
            _fit_across_tasks(points, batch_keys, features, k, max_iter, schema)
        )
        remaining_keys = large_keys.filter(col(KEY) > batch_keys[-1])

    small_groups = points
    if n_large:
        small_groups = points.join(
            broadcast(large_keys) if n_large <= batch_size else large_keys,
            KEY,
            "left_anti",
        )
    results.append(
        _fit_within_tasks(small_groups, n_points, features, k, max_iter, schema)
    )
    return reduce(DataFrame.union, results).withColumnRenamed(KEY, group)


def _fit_within_tasks(
    points: DataFrame,
    n_points: int,
    features: Sequence[str],
    k: int,
    max_iter: int,
    schema: StructType,
) -> DataFrame:
    """Hash whole groups into buckets of about ``TASK_VALUES`` coordinates, and fit each bucket's groups together."""
    coord_cols = [f"axis{axis}" for axis in range(len(features))]

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([(name, "ascending") for name in [KEY, *coord_cols]])
        encoded_keys = bucket[KEY].combine_chunks().dictionary_encode()
        coords = np.stack([bucket[name].to_numpy() for name in coord_cols]).T
        centres, sizes = _fit_groups_vectorised(
            encoded_keys.indices.to_numpy(), coords, k, max_iter
        )
        group_ids, cluster_ids = np.nonzero(np.isfinite(centres[..., 0]))
        arrays = [
            encoded_keys.dictionary.take(group_ids),
            cluster_ids.astype(np.int32),
            sizes[group_ids, cluster_ids],
        ]
        return pa.table(
            [*arrays, *centres[group_ids, cluster_ids].T], names=schema.names
        )

    min_partitions = math.ceil(
        n_points * len(features) / (TASK_VALUES * BUCKETS_PER_TASK)
    )
    n_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism, min_partitions
    )
    return (
        points.select(columns([KEY, *features]))
        .toDF(KEY, *coord_cols)
        .withColumn("bucket", pmod(F.hash(KEY), lit(n_partitions * BUCKETS_PER_TASK)))
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(fit_bucket, schema)
    )


def _fit_across_tasks(
    points: DataFrame,
    groups: Sequence,
    features: Sequence[str],
    k: int,
    max_iter: int,
    schema: StructType,
) -> DataFrame:
    """Fit the given groups with the distributed algorithm, using one fit per group and sharing scans between fits."""
    spark = points.sparkSession
    fit_id_lookup = create_local_df(
        spark, enumerate(groups), StructType().add(FIT_ID, "integer").add(schema[KEY])
    )
    with working_set(points.join(broadcast(fit_id_lookup), KEY).drop(KEY)) as (
        group_points,
        _,
    ):
        seeds_by_fit = farthest_first_per_fit(
            group_points, features, range(len(groups)), k
        )
        fits = fit_many(
            group_points,
            {
                fit_id: seeds_to_centres(seeds, features)
                for fit_id, seeds in seeds_by_fit.items()
            },
            max_iter,
        )
        sums_by_fit = compute_sums_per_fit(group_points, get_final_centres(fits))
    rows = [
        (groups[fit_id], cluster, size, *centre)
        for fit_id, sums in sums_by_fit.items()
        for cluster, size, centre in zip(
            sums.centres.clusters, sums.sizes, sums.centres.coords
        )
    ]
    return create_local_df(spark, rows, schema)


def _fit_groups_vectorised(
    group_ids: np.ndarray, points: np.ndarray, k: int, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres and sizes per group and cluster. Points must be sorted by group and coordinates.

    If a group has fewer than ``k`` distinct points, its unused centres are set to infinity.
    """
    centres = _seed_groups_vectorised(group_ids, points, k)
    flat_centres = centres.reshape(-1, points.shape[1])

    def assign_nearest(groups: np.ndarray, coords: np.ndarray) -> np.ndarray:
        nearest = groups * k
        min_dists = SQUARED_EUCLIDEAN.between(
            coords, centres[:, 0].take(groups, axis=0)
        )
        for cluster in range(1, k):
            dists = SQUARED_EUCLIDEAN.between(
                coords, centres[:, cluster].take(groups, axis=0)
            )
            nearest = np.where(dists < min_dists, groups * k + cluster, nearest)
            min_dists = np.minimum(dists, min_dists)
        return nearest

    active_groups, active_points = group_ids, points
    for _ in range(max_iter):
        labels = assign_nearest(active_groups, active_points)
        sizes = np.bincount(labels, minlength=len(flat_centres))
        non_empty = np.flatnonzero(sizes)
        means = (
            np.stack(
                [np.bincount(labels, values)[non_empty] for values in active_points.T],
                axis=1,
            )
            / sizes[non_empty, None]
        )
        has_moved = np.zeros(len(centres), dtype=bool)
        has_moved[
            non_empty[
                np.sqrt(SQUARED_EUCLIDEAN.between(means, flat_centres[non_empty]))
                > DEFAULT_TOL
            ]
            // k
        ] = True
        flat_centres[non_empty] = means
        is_active = has_moved[active_groups]
        if not is_active.any():
            break
        if not is_active.all():
            active_groups, active_points = (
                active_groups[is_active],
                active_points[is_active],
            )
    return centres, np.bincount(
        assign_nearest(group_ids, points), minlength=len(flat_centres)
    ).reshape(-1, k)


def _seed_groups_vectorised(
    group_ids: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    """Select farthest-first seeds for every group. The input is sorted, so ties resolve to the smallest point."""
    offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
    sentinel = len(points)
    seed_indices = [offsets]
    farthest = offsets
    min_dists = np.full(len(points), np.inf)
    for _ in range(k - 1):
        min_dists = np.minimum(
            min_dists, SQUARED_EUCLIDEAN.between(points, points[farthest][group_ids])
        )
        group_max = np.maximum.reduceat(min_dists, offsets)
        farthest = np.minimum.reduceat(
            np.where(
                min_dists == group_max[group_ids], np.arange(len(points)), sentinel
            ),
            offsets,
        )
        seed_indices.append(np.where(group_max > 0, farthest, sentinel))
    padded = np.vstack([points, np.full(points.shape[1], np.inf)])
    return np.ascontiguousarray(padded[np.sort(np.stack(seed_indices, axis=1), axis=1)])
