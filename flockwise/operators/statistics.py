"""Descriptive statistics for the clusters of a labelled table. Rows with a null cluster are excluded."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, stddev_samp

from flockwise.centres import MAX_CENTRE_VALUES
from flockwise.functions.columns import CLUSTER, column, columns
from flockwise.functions.moments import mean_and_stddev, aggregate_moments, row_moments
from flockwise.operators.features import check_features, unpivot_features
from flockwise.operators.ordering import top_n_per_group
from flockwise.operators.quantiles import (
    LOWER_MEDIAN_POSITION,
    UPPER_MEDIAN_POSITION,
    compute_order_statistics,
    quantile_position_sql,
)
from flockwise.runtime import collect_at_most, create_local_df, persisted, working_set


def filter_assigned_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null cluster."""
    return labelled_df.filter(col(CLUSTER).isNotNull())


def cluster_statistics(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``(cluster, size, mean, se)`` over each cluster's pooled feature values, sorted by cluster.

    Despite its name, ``se`` is the sample standard deviation of those values. For a true standard
    error per feature, see ``compute_feature_profile``.
    """
    check_features(labelled_df, features)
    return (
        filter_assigned_rows(labelled_df)
        .select(CLUSTER, row_moments(features).alias("moments"))
        .groupBy(CLUSTER)
        .agg(F.count("*").alias("size"), aggregate_moments("moments").alias("moments"))
        .select(CLUSTER, "size", *mean_and_stddev("moments"))
        .orderBy(CLUSTER)
    )


def compute_feature_profile(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the size, mean, standard deviation, standard error, range and exact median per cluster and feature."""
    with persisted(
        filter_assigned_rows(labelled_df).select(CLUSTER, *columns(features))
    ) as points:
        values_df = unpivot_features(points, features).withColumn(
            "group", col(CLUSTER) * len(features) + col("axis")
        )
        summary_df = values_df.groupBy("group").agg(
            F.count("*"),
            avg("value"),
            stddev_samp("value"),
            F.min("value"),
            F.max("value"),
        )
        rows = collect_at_most(
            summary_df, MAX_CENTRE_VALUES, "pairs of cluster and feature"
        )
        median_bounds = compute_order_statistics(
            values_df,
            [LOWER_MEDIAN_POSITION, UPPER_MEDIAN_POSITION],
            {row.group: row[-2:] for row in rows},
        )
    profile_df = create_local_df(
        labelled_df.sparkSession,
        [
            (
                group // len(features),
                features[group % len(features)],
                *stats,
                *median_bounds[group],
            )
            for group, *stats in rows
        ],
        f"{CLUSTER} int, param string, size bigint, mean double, deviation double,"
        " min_value double, max_value double, lower double, upper double",
    )
    return profile_df.selectExpr(
        CLUSTER,
        "param",
        "size",
        "mean",
        "deviation",
        "deviation / sqrt(size) AS standard_error",
        "min_value",
        "lower / 2 + upper / 2 AS median",
        "max_value",
    )


def exemplars(
    labelled_df: DataFrame, key: str, count: int, distance_col: str = "distance"
) -> DataFrame:
    """Return ``(cluster, nearness, key, distance)`` for the ``count`` rows nearest each centre, breaking ties by key."""
    members_df = filter_assigned_rows(labelled_df).select(
        columns([CLUSTER, key, distance_col])
    )
    nearest_df = top_n_per_group(
        members_df, [CLUSTER], columns([distance_col, key]), count, "nearness"
    )
    return nearest_df.select(columns([CLUSTER, "nearness", key, distance_col]))


def outliers(
    labelled_df: DataFrame,
    quantile: Fraction = Fraction(99, 100),
    distance_col: str = "distance",
) -> DataFrame:
    """Return the rows whose distance strictly exceeds their cluster's ``threshold``, which is added as a column.

    The threshold is the exact distance at rank ``ceiling(quantile * n)`` among the cluster's n rows.
    """
    distances_df = filter_assigned_rows(labelled_df).select(
        col(CLUSTER).alias("group"), column(distance_col).alias("value")
    )
    with working_set(distances_df) as (values_df, _):
        thresholds = {
            cluster: value
            for cluster, (value,) in compute_order_statistics(
                values_df, [quantile_position_sql(quantile)]
            ).items()
        }
    thresholds_df = create_local_df(
        labelled_df.sparkSession, thresholds.items(), f"{CLUSTER} int, threshold double"
    )
    # This pre-filter needs no join, so Catalyst can push it down below any shuffle in the input.
    candidates_df = labelled_df.filter(
        column(distance_col) > min(thresholds.values(), default=0.0)
    )
    outliers_df = candidates_df.join(broadcast(thresholds_df), CLUSTER).filter(
        column(distance_col) > col("threshold")
    )
    return outliers_df.select(*columns(labelled_df.columns), "threshold")
