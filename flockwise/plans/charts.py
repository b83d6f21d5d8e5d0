"""Jobs that prepare data for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.operators import charts
from flockwise.operators.assignment import assign_clusters
from flockwise.operators.fitting import lloyd_kmeans, scaled_kmeans
from flockwise.plans.tables import (
    CHART_FEATURES,
    FEATURES,
    load_centre_set,
    read_labelled_profiles,
    read_labelled_readings,
    read_profiles,
)


def lloyd_parallel_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters on three unscaled features and return parallel coordinates data for each person."""
    profiles_df = read_profiles(spark, data_dir)
    model = lloyd_kmeans(
        profiles_df, "person_id", ["t36", "t34", "t32"], k=5, skip_unusable=True
    )
    return charts.chart_table(model.transform(profiles_df), "person_id", model)


def scaled_cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on two scaled features and return scatter plot data with centres in the original units."""
    profiles_df = read_profiles(spark, data_dir)
    model = scaled_kmeans(profiles_df, CHART_FEATURES, k=3, skip_unusable=True)
    return charts.chart_table(
        model.transform(profiles_df), "person_id", model, with_centroids=True
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data, deterministically downsampled to 200 persons per cluster, plus the centres."""
    centres = load_centre_set(spark, data_dir)
    labelled_df = assign_clusters(read_profiles(spark, data_dir), centres)
    return charts.scatter_table(
        labelled_df, "person_id", *CHART_FEATURES, centres, per_cluster=200
    )


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings on a grid of half-unit bins from 0 to 100, with overflow bins for out-of-range values."""
    return charts.scatter_density(
        read_labelled_readings(spark, data_dir),
        *CHART_FEATURES,
        2,
        cell_range=(-1, 200),
    )


def parallel_coordinate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantile bands per cluster and axis, for when there are too many readings to plot as lines."""
    return charts.coordinate_bands(read_labelled_readings(spark, data_dir), FEATURES)


def principal_axes_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the labelled profiles onto the first two principal components of all five features."""
    return charts.principal_axes_scatter(
        read_labelled_profiles(spark, data_dir), "person_id", FEATURES
    )
