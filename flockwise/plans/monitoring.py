"""Jobs that monitor the current clusters over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from flockwise.functions.periods import utc_day, utc_month
from flockwise.operators import monitoring
from flockwise.operators.assignment import assign_clusters
from flockwise.operators.ordering import latest_per_key
from flockwise.plans.tables import (
    load_centre_set,
    read_labelled_readings,
    read_latest_readings,
    readings,
)


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by current and proposed cluster, and compare their cost under both sets of centres."""
    current, proposed = (
        load_centre_set(spark, data_dir, name) for name in ("current", "proposed")
    )
    return monitoring.compute_cluster_migration(
        readings(spark, data_dir), current, proposed
    )


def renumber_proposed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the proposed cluster IDs with the current ones, so that most readings keep their label."""
    current, proposed = (
        load_centre_set(spark, data_dir, name) for name in ("current", "proposed")
    )
    return monitoring.align_cluster_ids(readings(spark, data_dir), current, proposed)


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster transitions between each person's consecutive readings, using the latest revision of each."""
    labelled = assign_clusters(
        readings(spark, data_dir), load_centre_set(spark, data_dir)
    )
    latest = latest_per_key(labelled, ["reading_id"], "revision").filter(
        col("measured_at").isNotNull()
    )
    transition_counts = monitoring.transitions(
        latest, "person_id", ["measured_at", "reading_id"]
    )
    return transition_counts.withColumnRenamed("n_subjects", "n_persons")


def monthly_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's share of readings and centroid drift per site and measurement month."""
    centres = load_centre_set(spark, data_dir)
    readings_with_month = (
        read_latest_readings(spark, data_dir)
        .dropna(subset=["site_id", "measured_at"])
        .withColumn("month_start", utc_month(col("measured_at")))
    )
    return monitoring.drift(
        assign_clusters(readings_with_month, centres),
        centres,
        by=["site_id", "month_start"],
    )


def cluster_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct persons in each cluster, per month and overall."""
    year_month = substring_index(utc_day(col("measured_at")).cast("string"), "-", 2)
    person_counts = monitoring.reach(
        read_labelled_readings(spark, data_dir), "person_id", year_month
    )
    return person_counts.withColumnRenamed("n_subjects", "n_persons")
