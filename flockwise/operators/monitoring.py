"""Cluster monitoring: drift over time, per-subject activity and comparison with a new model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    sqrt,
    when,
    xxhash64,
)

from flockwise.centres import MAX_CENTRE_VALUES, Centres
from flockwise.functions.columns import CLUSTER, column, columns, merge_bucket
from flockwise.operators.assignment import assign_clusters
from flockwise.operators.distances import distance_to_own_centre
from flockwise.operators.features import select_fit_points
from flockwise.operators.ordering import RANGE_BUCKET, with_range_buckets
from flockwise.operators.statistics import filter_assigned_rows
from flockwise.runtime import collect_at_most

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and take at most 16 KB.
SKETCH_LOG_SIZE = 14
ALL_PERIODS = "all"


def compute_cluster_migration(
    df: DataFrame, old_centres: Centres, new_centres: Centres
) -> DataFrame:
    """Compare the cluster assignments and costs of the usable rows under ``old_centres`` and ``new_centres``.

    Returns one row per ``old_cluster`` and ``new_cluster`` with the row count, its ``share`` of the old
    cluster and the sum of squared distances under each model. Both labels are assigned in a single scan.
    """
    points = select_fit_points(
        df, list(dict.fromkeys([*old_centres.features, *new_centres.features]))
    )
    labelled_df = assign_clusters(
        assign_clusters(points, old_centres, "old_cluster", "__old"),
        new_centres,
        "new_cluster",
        "__new",
    )
    migration_df = labelled_df.groupBy("old_cluster", "new_cluster").agg(
        F.count("*").alias("n_rows"),
        expr("sum(__old * __old) AS old_cost"),
        expr("sum(__new * __new) AS new_cost"),
    )
    share = _share_within_group("n_rows", ["old_cluster"])
    return migration_df.select(
        "old_cluster", "new_cluster", "n_rows", share, "old_cost", "new_cost"
    )


def align_cluster_ids(
    df: DataFrame, old_centres: Centres, new_centres: Centres
) -> DataFrame:
    """Relabel ``new_centres`` with the IDs of the matching old clusters, so that labels stay stable.

    Clusters are matched greedily and one to one, in descending order of shared rows. An unmatched new
    cluster gets an ID that no old cluster had. Returns ``(cluster, *features, fitted_as, size,
    n_unchanged)``, where ``fitted_as`` is the ID in ``new_centres`` and ``n_unchanged`` counts the rows
    that keep their label.
    """
    pairs = collect_at_most(
        compute_cluster_migration(df, old_centres, new_centres),
        MAX_CENTRE_VALUES,
        "pairs of clusters",
    )
    sizes = Counter()
    matches = {}
    matched_old_ids = set()
    for pair in sorted(
        pairs, key=lambda pair: (-pair.n_rows, pair.old_cluster, pair.new_cluster)
    ):
        sizes[pair.new_cluster] += pair.n_rows
        if pair.new_cluster not in matches and pair.old_cluster not in matched_old_ids:
            matches[pair.new_cluster] = pair.old_cluster, pair.n_rows
            matched_old_ids.add(pair.old_cluster)
    unused_ids = count(max(old_centres.clusters) + 1)
    aligned_ids, n_unchanged = np.array(
        [
            matches.get(cluster) or (next(unused_ids), 0)
            for cluster in new_centres.clusters
        ]
    ).T
    order = aligned_ids.argsort()
    return Centres.of(
        new_centres.features, new_centres.coords[order], aligned_ids[order]
    ).to_table(
        df.sparkSession,
        fitted_as=np.array(new_centres.clusters, dtype=np.int32)[order],
        size=np.array([sizes[cluster] for cluster in new_centres.clusters])[order],
        n_unchanged=n_unchanged[order],
    )


def drift(labelled_df: DataFrame, centres: Centres, by: Sequence[str]) -> DataFrame:
    """Return ``(*by, cluster, size, share, drift)``, with each cluster's share of the rows in each ``by`` group.

    ``drift`` is the distance between the cluster's centre and the mean of its rows in that group.
    """
    means_df = (
        filter_assigned_rows(labelled_df)
        .groupBy(*columns(by), CLUSTER)
        .agg(
            F.count("*").alias("__size"),
            *[avg(column(name)).alias(name) for name in centres.features],
        )
    )
    return distance_to_own_centre(means_df, centres, "__square").select(
        *columns(by),
        CLUSTER,
        col("__size").alias("size"),
        _share_within_group("__size", by),
        sqrt("__square").alias("drift"),
    )


def transitions(
    labelled_df: DataFrame, subject_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return ``(from_cluster, to_cluster, n_steps, n_subjects, share)`` over each subject's consecutive rows.

    To handle skew, a subject with many rows is split across several range buckets. Transitions are counted
    within each bucket, and only each bucket's first and last row are used to find those between buckets.
    Subjects that are not split are pre-aggregated together under a null subject.
    """
    time_cols = [f"time{i}" for i in range(len(order_cols))]
    events_df = (
        filter_assigned_rows(labelled_df)
        .select(columns([subject_col, *order_cols, CLUSTER]))
        .toDF("subject", *time_cols, "to_cluster")
    )
    bucket_window = Window.partitionBy("subject", RANGE_BUCKET).orderBy(*time_cols)
    is_split = col(RANGE_BUCKET).isNotNull()
    is_last = lead("to_cluster").over(bucket_window).isNull()
    bucket_counts_df = (
        with_range_buckets(
            events_df.filter("subject IS NOT NULL"),
            ["subject", *time_cols],
            as_partitions=False,
        )
        .withColumns(
            {
                "from_cluster": lag("to_cluster").over(bucket_window),
                "is_last": is_split & is_last,
            }
        )
        .filter(is_split | col("from_cluster").isNotNull())
        .withColumn(
            "edge_of",
            when(col("from_cluster").isNull() | col("is_last"), col(RANGE_BUCKET)),
        )
        .groupBy(
            "subject", RANGE_BUCKET, "edge_of", "is_last", "from_cluster", "to_cluster"
        )
        .count()
        .groupBy(
            when(is_split, col("subject")).alias("subject"),
            "edge_of",
            "is_last",
            "from_cluster",
            "to_cluster",
        )
        .agg(F.sum("count").alias("steps"), F.count("*").alias("subjects"))
    )
    # Boundary rows sort in time order, so a bucket's first row follows the last row of the previous bucket.
    boundary_window = Window.partitionBy("subject").orderBy(
        asc_nulls_last("edge_of"), "is_last"
    )
    subject_count = when(col("subject").isNull(), F.sum("subjects")).otherwise(1)
    transitions_df = (
        bucket_counts_df.withColumn(
            "from_cluster",
            coalesce("from_cluster", lag("to_cluster").over(boundary_window)),
        )
        .filter("from_cluster IS NOT NULL")
        .groupBy("subject", "from_cluster", "to_cluster")
        .agg(F.sum("steps").alias("steps"), subject_count.alias("subjects"))
        .groupBy("from_cluster", "to_cluster")
        .agg(F.sum("steps").alias("n_steps"), F.sum("subjects").alias("n_subjects"))
    )
    return transitions_df.select("*", _share_within_group("n_steps", ["from_cluster"]))


def reach(labelled_df: DataFrame, subject_col: str, period: Column) -> DataFrame:
    """Return ``(cluster, period, n_rows, n_subjects)``, with approximate distinct subject counts.

    HyperLogLog sketches are built once per period and unioned to get the overall count, under period ``'all'``.
    """
    sketches_df = (
        filter_assigned_rows(labelled_df)
        .select(
            CLUSTER,
            period.cast("string").alias("period"),
            column(subject_col).alias("subject"),
        )
        .filter("period IS NOT NULL AND subject IS NOT NULL")
        .groupBy(CLUSTER, "period", merge_bucket())
        .agg(
            F.count("*").alias("rows"),
            hll_sketch_agg(xxhash64("subject"), SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    return (
        sketches_df.select(
            CLUSTER,
            explode(array("period", lit(ALL_PERIODS))).alias("period"),
            "rows",
            "sketch",
        )
        .groupBy(CLUSTER, "period")
        .agg(
            F.sum("rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_subjects"),
        )
        .withColumn("n_subjects", least("n_subjects", "n_rows"))
    )


def _share_within_group(count_col: str, group_cols: Sequence[str]) -> Column:
    return (
        col(count_col) / F.sum(count_col).over(Window.partitionBy(*columns(group_cols)))
    ).alias("share")
