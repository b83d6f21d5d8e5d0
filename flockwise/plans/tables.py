"""Readers for the input tables of the built-in jobs.

A measurement series has five features, ``t36`` to ``t32``: carbon dioxide tension at five steps.
``pco2_readings`` holds the raw series, including duplicates and corrections, and ``person_profiles`` one
series per person. ``centre_sets`` holds named sets of centres: ``current`` is used for labelling,
``proposed`` is its revision, ``start`` holds rough initial centres and ``fine`` has about a thousand centres.

A row is *usable* if none of the selected features is null, NaN or infinite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flockwise.centres import Centres, max_centres
from flockwise.model import ClusterModel
from flockwise.operators.assignment import assign_clusters
from flockwise.operators.features import usable_rows
from flockwise.operators.ordering import latest_per_key
from flockwise.runtime import collect_at_most

FEATURES = ["t36", "t35", "t34", "t33", "t32"]
CHART_FEATURES = ["t32", "t33"]
READING_VERSION_KEYS = ["reading_id", "revision"]
TRACE_WIDTH = 48
EMBEDDING_WIDTH = 64


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings, including duplicates and corrections."""
    return read_table(spark, data_dir, "pco2_readings")


def read_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readings, deduplicated to the latest revision of each."""
    return latest_per_key(readings(spark, data_dir), ["reading_id"], "revision")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profiles, which hold one series per person."""
    return read_table(spark, data_dir, "person_profiles")


def read_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the high-resolution series, whose ``coords`` should have ``TRACE_WIDTH`` values."""
    return read_table(spark, data_dir, "pco2_traces")


def read_centre_rows(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read the named centre set as ``(cluster, *features)`` rows."""
    centres_df = read_table(spark, data_dir, "centre_sets").filter(
        col("set_name") == set_name
    )
    return centres_df.select(col("cluster_no").alias("cluster"), *FEATURES)


def load_centre_set(
    spark: SparkSession, data_dir: str, set_name: str = "current"
) -> Centres:
    """Load the named centre set onto the driver."""
    return Centres.from_table(read_centre_rows(spark, data_dir, set_name), FEATURES)


def load_all_centre_sets(spark: SparkSession, data_dir: str) -> dict[str, Centres]:
    """Load all centre sets, keyed by name."""
    centres_df = read_table(spark, data_dir, "centre_sets").select(
        "set_name", "cluster_no", *FEATURES
    )
    rows_by_set: dict[str, list] = {}
    for set_name, *centre in collect_at_most(
        centres_df, max_centres(FEATURES), "centres"
    ):
        rows_by_set.setdefault(set_name, []).append(centre)
    return {
        set_name: Centres.from_rows(FEATURES, rows)
        for set_name, rows in rows_by_set.items()
    }


def load_current_model(spark: SparkSession, data_dir: str) -> ClusterModel:
    """Load the ``current`` centre set as a model."""
    return ClusterModel(load_centre_set(spark, data_dir))


def read_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable readings and add ``cluster`` and ``distance`` using the current centres."""
    usable_df = usable_rows(readings(spark, data_dir), FEATURES)
    return assign_clusters(
        usable_df, load_centre_set(spark, data_dir), distance_col="distance"
    )


def read_labelled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable profiles and add ``cluster`` and ``distance`` using the current centres."""
    usable_df = usable_rows(read_profiles(spark, data_dir), FEATURES)
    return assign_clusters(
        usable_df, load_centre_set(spark, data_dir), distance_col="distance"
    )
