"""Jobs that run k-means variants, for data that standard k-means handles poorly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flockwise.operators import bisecting, robust, sampling, vectors
from flockwise.operators.classifier import nearest_centroid_classes
from flockwise.operators.features import usable_rows
from flockwise.operators.grouped import kmeans_per_group
from flockwise.operators.mixture import gaussian_mixture
from flockwise.plans.tables import (
    CHART_FEATURES,
    EMBEDDING_WIDTH,
    FEATURES,
    READING_VERSION_KEYS,
    load_centre_set,
    read_profiles,
    read_table,
    readings,
)
from flockwise.runtime import create_local_df
from flockwise.sources.folders import create_unique_folder
from flockwise.sources.stored import SnapshotTable


def kmeans_per_point_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to three clusters for each ``set_id`` in ``plane_points``, regardless of group size."""
    return kmeans_per_group(
        read_table(spark, data_dir, "plane_points"), "set_id", ["col1", "col2"], k=3
    )


def bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the usable profiles into a hierarchy of six clusters with bisecting k-means."""
    points_df = usable_rows(read_profiles(spark, data_dir), FEATURES)
    return bisecting.bisecting_kmeans(points_df, "person_id", FEATURES, k=6).select(
        "person_id", "cluster", "path"
    )


def k_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readings with k-medians and Manhattan distance, which is robust to outliers."""
    centres_df = robust.k_medians(
        readings(spark, data_dir), load_centre_set(spark, data_dir, "start")
    )
    return centres_df.select("cluster", "size", *FEATURES, "cost")


def trimmed_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the readings, trimming the farthest 1% so that unit errors do not bias the centres."""
    centres_df = robust.trimmed_kmeans(
        readings(spark, data_dir), load_centre_set(spark, data_dir, "start")
    )
    return centres_df.select("cluster", "n_kept", "n_trimmed", *FEATURES, "cutoff")


def spherical_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings into ten clusters by cosine similarity."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return vectors.spherical_kmeans(
        embeddings_df, "vec_id", "embedding", EMBEDDING_WIDTH, k=10
    )


def sampled_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on a weighted sample to save compute, then evaluate the centres on all readings."""
    centres_df = sampling.sampled_kmeans(
        readings(spark, data_dir), load_centre_set(spark, data_dir, "start")
    )
    return centres_df.select("cluster", "size", *FEATURES, "cost")


def kmeans_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the readings to a weighted coreset of at most 10,000 rows, for trying many values of k."""
    return sampling.coreset(
        readings(spark, data_dir), READING_VERSION_KEYS, FEATURES, max_rows=10_000
    )


def soft_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a three-component, full-covariance Gaussian mixture on the profiles, and save each person's ``memberships``."""
    points_df = read_profiles(spark, data_dir).select("person_id", *CHART_FEATURES)
    mixture = gaussian_mixture(points_df, "person_id", CHART_FEATURES, k=3)
    output = output or create_unique_folder(spark, "soft_clusters")
    memberships_df = SnapshotTable(spark, f"{output}/memberships").replace(
        mixture.transform(points_df)
    )
    totals = (
        memberships_df.groupBy("cluster")
        .agg(count("*").alias("size"), F.sum("log_density").alias("log_sum"))
        .collect()
    )
    sizes = {row.cluster: row.size for row in totals}
    mean_log_likelihood = sum(row.log_sum for row in totals) / sum(sizes.values())
    rows = [
        (
            cluster,
            sizes.get(cluster, 0),
            weight,
            *mean,
            *covariance.diagonal(),
            covariance[0, 1],
            mean_log_likelihood,
        )
        for cluster, (weight, mean, covariance) in enumerate(
            zip(mixture.weights, mixture.means, mixture.covariances)
        )
    ]
    return create_local_df(
        spark,
        rows,
        "cluster int, size bigint, weight double, mean_t32 double, mean_t33 double,"
        " var_t32 double, var_t33 double, covariance double, log_likelihood double",
    )


def nearest_centroid_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each usable profile's response class from the nearest class centroid on scaled features."""
    points_df = usable_rows(read_profiles(spark, data_dir), FEATURES)
    predictions_df = nearest_centroid_classes(points_df, FEATURES, "response_class")
    return predictions_df.select(
        "person_id", "response_class", "predicted_class", "distance"
    )
