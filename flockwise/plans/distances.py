"""Jobs that compute distances between points, and from points to centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.operators import distances, neighbours
from flockwise.operators.features import pack_coordinates
from flockwise.plans.tables import (
    FEATURES,
    READING_VERSION_KEYS,
    TRACE_WIDTH,
    load_centre_set,
    read_profiles,
    readings,
    read_traces,
)


def distance_to_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's distance to its person's profile. The control sample is a skewed join key and is salted."""
    points = readings(spark, data_dir).select(
        *READING_VERSION_KEYS, "person_id", *FEATURES
    )
    distances_df = distances.distance_by_key(
        points, read_profiles(spark, data_dir), "person_id", FEATURES
    )
    return distances_df.select(*READING_VERSION_KEYS, "person_id", "distance")


def successive_trace_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trace's distance to the same person's previous trace. Any length works if the two match."""
    distances_df = distances.distance_to_previous(
        read_traces(spark, data_dir), "trace_id", "coords", within="person_id"
    )
    return distances_df.select("trace_id", "person_id", "previous_id", "distance")


def study_pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full pairwise distance matrix within each study, in long format."""
    return distances.pairwise_distances(
        read_profiles(spark, data_dir), "person_id", FEATURES, within="study_id"
    )


def anchor_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled distance matrix from each valid profile to the current centres, in wide format."""
    return distances.distance_matrix(
        read_profiles(spark, data_dir),
        "person_id",
        FEATURES,
        load_centre_set(spark, data_dir),
    )


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the proposed centres by their distance from each valid profile."""
    return distances.centroid_distances(
        read_profiles(spark, data_dir),
        "person_id",
        load_centre_set(spark, data_dir, "proposed"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each valid profile's three exact nearest neighbours. Squared distances equal to six decimals are ties."""
    points = pack_coordinates(read_profiles(spark, data_dir), FEATURES)
    return neighbours.nearest_neighbours(
        points, "person_id", "coords", len(FEATURES), count=3, decimals=6
    )


def approximate_trace_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each complete trace, with high recall."""
    return neighbours.nearest_neighbours(
        read_traces(spark, data_dir),
        "trace_id",
        "coords",
        TRACE_WIDTH,
        count=5,
        reach=neighbours.APPROXIMATE_REACH,
    )
