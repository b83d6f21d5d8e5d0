"""Jobs that evaluate and describe the current clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.operators import quality, rules, silhouette, statistics
from flockwise.plans.tables import (
    FEATURES,
    READING_VERSION_KEYS,
    load_all_centre_sets,
    load_centre_set,
    read_labelled_profiles,
    read_labelled_readings,
    read_profiles,
    readings,
)


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette of all valid readings, using squared Euclidean distance."""
    return silhouette.silhouette(read_labelled_readings(spark, data_dir), FEATURES)


def point_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's silhouette and neighbouring cluster, to identify poorly clustered persons."""
    return silhouette.compute_point_silhouettes(
        read_labelled_profiles(spark, data_dir), "person_id", FEATURES
    )


def euclidean_silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's standard (Euclidean) silhouette to within about 0.01."""
    return silhouette.estimate_euclidean_silhouette(
        read_labelled_profiles(spark, data_dir), FEATURES
    )


def cluster_quality_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all centre sets on the profiles by cost, variance ratio and overlap."""
    return quality.compute_quality_indices(
        read_profiles(spark, data_dir), FEATURES, load_all_centre_sets(spark, data_dir)
    )


def class_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the clusters agree with the manually labelled response classes."""
    return quality.compute_class_agreement(
        read_labelled_profiles(spark, data_dir), "response_class"
    )


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates the clusters of readings, as its fraction of variance explained."""
    return quality.compute_feature_separation(
        read_labelled_readings(spark, data_dir), FEATURES
    )


def cluster_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature statistics for each cluster of readings, showing differences that pooled statistics hide."""
    return statistics.compute_feature_profile(
        read_labelled_readings(spark, data_dir), FEATURES
    )


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten persons nearest to each cluster's centre."""
    return statistics.exemplars(
        read_labelled_profiles(spark, data_dir), "person_id", count=10
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated reading versions whose distance exceeds their cluster's 99th percentile."""
    versions_df = (
        read_labelled_readings(spark, data_dir)
        .select(*READING_VERSION_KEYS, "cluster", "distance")
        .distinct()
    )
    return statistics.outliers(versions_df)


def cluster_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to 16 threshold rules that explain the current clusters of readings, and report each rule's accuracy."""
    return rules.fit_threshold_rules(
        readings(spark, data_dir), load_centre_set(spark, data_dir)
    )
