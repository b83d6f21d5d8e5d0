"""Jobs that validate and reshape features before fitting."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flockwise.operators import features, joins, scaling
from flockwise.operators.assignment import assign_clusters
from flockwise.plans.tables import (
    FEATURES,
    READING_VERSION_KEYS,
    load_centre_set,
    read_profiles,
    read_table,
    readings,
)


def feature_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature of the readings: null, NaN and infinite counts, range, mean and standard deviation."""
    return features.profile_features(readings(spark, data_dir), FEATURES)


def pack_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble three features of each profile, in the listed order, into a coordinate array and an ML vector."""
    feature_cols = ["t32", "t36", "t34"]
    points = features.select_features(
        read_profiles(spark, data_dir), "person_id", feature_cols
    )
    assembled = features.assemble_vectors(
        features.pack_coordinates(points, feature_cols), feature_cols
    )
    vector = col("vector_data")
    return assembled.select(
        "person_id",
        "coords",
        when(vector.isNotNull(), vector_to_array(vector)).alias("vector_data"),
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of all usable readings to unit standard deviation, without centring."""
    usable_readings = features.usable_rows(readings(spark, data_dir), FEATURES)
    return scaling.scale_features(
        usable_readings.select(*READING_VERSION_KEYS, *FEATURES), FEATURES
    )


def lookup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of every person in ``lookup_keys``. Duplicate keys do not duplicate rows."""
    points = readings(spark, data_dir).select(
        *READING_VERSION_KEYS, "person_id", *FEATURES
    )
    return joins.lookup_points(
        points, "person_id", read_table(spark, data_dir, "lookup_keys")
    )


def unpivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all profiles, with their current cluster, to one row per person and feature."""
    labelled = assign_clusters(
        read_profiles(spark, data_dir), load_centre_set(spark, data_dir)
    )
    return features.unpivot_features(labelled, FEATURES, ["person_id"]).drop("axis")
