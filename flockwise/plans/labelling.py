"""Jobs that assign clusters and run k-means steps using precomputed centres."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flockwise.operators import assignment, lloyd
from flockwise.operators.capacity import assign_within_capacity
from flockwise.operators.features import usable_rows
from flockwise.plans.tables import (
    FEATURES,
    READING_VERSION_KEYS,
    read_centre_rows,
    load_centre_set,
    read_profiles,
    readings,
)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every reading with its nearest current centre, keeping all rows and columns."""
    return assignment.assign_clusters(
        readings(spark, data_dir), load_centre_set(spark, data_dir)
    )


def assign_many_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two nearest centres in the ``fine`` set for each distinct usable reading version."""
    versions = (
        usable_rows(readings(spark, data_dir), FEATURES)
        .select(*READING_VERSION_KEYS, *FEATURES)
        .distinct()
    )
    return assignment.nearest_centres(
        versions, load_centre_set(spark, data_dir, "fine"), count=2
    ).selectExpr(
        *READING_VERSION_KEYS,
        "clusters[0] AS cluster",
        "distances[0] AS distance",
        "clusters[1] AS second_cluster",
        "distances[1] AS second_distance",
    )


def label_incomplete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label readings that have only two to four features, and impute the missing values from the assigned centre."""
    readings_df = readings(spark, data_dir).select(*READING_VERSION_KEYS, *FEATURES)
    return (
        assignment.assign_incomplete(readings_df, load_centre_set(spark, data_dir))
        .filter(col("n_present").between(2, len(FEATURES) - 1))
        .select(*READING_VERSION_KEYS, "n_present", "cluster", *FEATURES)
        .dropDuplicates(READING_VERSION_KEYS)
    )


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means iteration, updating each current centre to the mean of its assigned readings."""
    updated_centres = lloyd.update_centroids(
        readings(spark, data_dir), load_centre_set(spark, data_dir)
    )
    return updated_centres.select("cluster", "size", *FEATURES)


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check convergence by measuring the shift between the current and proposed centres."""
    return lloyd.centroid_shift(
        read_centre_rows(spark, data_dir, "current"),
        read_centre_rows(spark, data_dir, "proposed"),
        FEATURES,
    )


def capacity_limited_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign usable profiles to the proposed centres, capping each cluster at a sixth of the profiles (rounded up)."""
    profiles = usable_rows(read_profiles(spark, data_dir), FEATURES)
    capacity = math.ceil(profiles.count() / 6)
    return assign_within_capacity(
        profiles, "person_id", load_centre_set(spark, data_dir, "proposed"), capacity
    )
