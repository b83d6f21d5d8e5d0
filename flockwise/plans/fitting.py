"""Jobs that fit k-means on raw or scaled features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit

from flockwise.centres import check_k
from flockwise.model import UNITS
from flockwise.operators import fitting
from flockwise.operators.features import select_fit_points, usable_rows
from flockwise.operators.passes import compute_iteration_history
from flockwise.operators.seeding import farthest_first, seeds_to_centres
from flockwise.operators.statistics import cluster_statistics
from flockwise.operators.vectors import assign_vectors, vector_kmeans
from flockwise.plans.tables import (
    CHART_FEATURES,
    FEATURES,
    TRACE_WIDTH,
    read_profiles,
    read_table,
    readings,
    read_traces,
)
from flockwise.runtime import create_local_df, working_set
from flockwise.sources.folders import create_unique_folder
from flockwise.sources.stored import SnapshotTable


def lloyd_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit five clusters on the raw features, write the ``centres`` table, and return the labelled profiles."""
    profiles = read_profiles(spark, data_dir)
    model = fitting.lloyd_kmeans(
        profiles, "person_id", FEATURES, k=5, skip_unusable=True
    )
    output = output or create_unique_folder(spark, "lloyd_kmeans")
    SnapshotTable(spark, f"{output}/centres").replace(
        model.centroid_table(spark).coalesce(1)
    )
    return model.transform(profiles)


def scaled_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit five clusters on the scaled profiles, and return each person's scaled features and cluster centre.

    Also writes the profiles, with all their columns and their cluster, to the ``labels`` table.
    """
    profiles = read_profiles(spark, data_dir)
    model = fitting.scaled_kmeans(profiles, FEATURES, k=5, skip_unusable=True)
    output = output or create_unique_folder(spark, "scaled_kmeans")
    labels = SnapshotTable(spark, f"{output}/labels").replace(model.transform(profiles))
    scaled_cols, centre_cols = (
        [f"{prefix}_{name}" for name in FEATURES] for prefix in ("scaled", "centre")
    )
    return (
        model.scaling.transform(labels, scaled_cols)
        .join(
            broadcast(model.centres.on_columns(centre_cols).to_table(spark)), "cluster"
        )
        .select("person_id", *scaled_cols, "cluster", *centre_cols)
    )


def kmeans_from_chosen_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster usable profiles, seeded by the five most requested persons, and write ``start`` and ``centres``."""
    profiles = usable_rows(read_profiles(spark, data_dir), FEATURES)
    request_counts = (
        read_table(spark, data_dir, "lookup_keys").groupBy("person_id").count()
    )
    top_rows = (
        request_counts.join(profiles, "person_id", "left_semi")
        .orderBy(desc("count"), "person_id")
        .take(5)
    )
    seed_keys = sorted(row.person_id for row in top_rows)
    if not seed_keys:
        return create_local_df(
            spark, [], "person_id bigint, cluster int, seed_id bigint, distance double"
        )
    initial_centres, model = fitting.kmeans_from_keys(
        profiles, "person_id", FEATURES, seed_keys
    )
    output = output or create_unique_folder(spark, "kmeans_from_chosen_keys")
    for name, centres in (("start", initial_centres), ("centres", model.centres)):
        SnapshotTable(spark, f"{output}/{name}").replace(
            centres.to_table(spark).coalesce(1)
        )
    seed_id = lit(seed_keys)[col("cluster")].cast("long").alias("seed_id")
    return model.transform(profiles, distance_col="distance").select(
        "person_id", "cluster", seed_id, "distance"
    )


def lloyd_cluster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on two raw features, and return each cluster's pooled mean and standard error."""
    points = usable_rows(read_profiles(spark, data_dir), CHART_FEATURES)
    model = fitting.lloyd_kmeans(
        points, "person_id", CHART_FEATURES, k=3, skip_unusable=True
    )
    return cluster_statistics(model.transform(points), CHART_FEATURES).drop("size")


def scaled_cluster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on two scaled features, and return each centre with pooled statistics of the raw values."""
    points = usable_rows(read_profiles(spark, data_dir), CHART_FEATURES)
    model = fitting.scaled_kmeans(points, CHART_FEATURES, k=3, skip_unusable=True)
    centres = model.centres.on_columns([f"centre_{name}" for name in CHART_FEATURES])
    return (
        cluster_statistics(model.transform(points), CHART_FEATURES)
        .join(broadcast(centres.to_table(spark)), "cluster")
        .select("cluster", "size", *centres.features, "mean", "se")
        .orderBy("cluster")
    )


def scaled_centroid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters on the scaled readings, and return the centres in both model and input units."""
    model = fitting.scaled_kmeans(
        readings(spark, data_dir), FEATURES, k=5, skip_unusable=True
    )
    scaled_df, raw_df = (
        model.centres_in(units).to_table(spark, units=units, size=model.sizes)
        for units in UNITS
    )
    return scaled_df.union(raw_df).select("units", "cluster", "size", *FEATURES)


def lloyd_pass_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on the profiles, and return the convergence metrics for each iteration."""
    with working_set(
        select_fit_points(read_profiles(spark, data_dir), FEATURES, "person_id")
    ) as (points, n_points):
        check_k(3, 1, n_points)
        return compute_iteration_history(
            points, seeds_to_centres(farthest_first(points, FEATURES, k=3), FEATURES)
        )


def trace_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters on the complete traces. Incomplete traces are returned with a null cluster."""
    traces = read_traces(spark, data_dir)
    fit = vector_kmeans(traces, "trace_id", "coords", TRACE_WIDTH, k=5)
    return assign_vectors(traces, "coords", fit.centres).select(
        "trace_id", "cluster", "distance"
    )
