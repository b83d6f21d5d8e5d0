"""Batch jobs that persist models and labels. Pass the same ``output`` to rerun or resume a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, zeroifnull

from flockwise.operators.fitting import lloyd_kmeans
from flockwise.plans.tables import (
    FEATURES,
    READING_VERSION_KEYS,
    load_centre_set,
    load_current_model,
    read_latest_readings,
    read_profiles,
    read_table,
    readings,
)
from flockwise.runtime import materialise
from flockwise.sources.folders import create_unique_folder
from flockwise.streaming.revisions import (
    RevisedRows,
    incremental_statistics,
    upsert_labels,
)
from flockwise.workflows.promotion import refit_monthly
from flockwise.workflows.requests import run_requests
from flockwise.workflows.results import CENTRE_DISTANCE, score_with_saved_model
from flockwise.workflows.resumable import advance_fit, finish_fit


def run_fit_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the fit requests, run the valid ones on the profiles and save their results."""
    requests_df = read_table(spark, data_dir, "fit_requests")
    output = output or create_unique_folder(spark, "run_fit_requests")
    return run_requests(
        requests_df, read_profiles(spark, data_dir), "person_id", FEATURES, output
    )


def resumable_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None, pause_after: int = 3
) -> DataFrame:
    """Fit k-means on all readings, pausing after ``pause_after`` iterations and resuming from the checkpoint."""
    readings_df = readings(spark, data_dir)
    initial_centres = load_centre_set(spark, data_dir, "start")
    output = output or create_unique_folder(spark, "resumable_kmeans")
    advance_fit(readings_df, initial_centres, output, max_iter=pause_after)
    result = finish_fit(readings_df, initial_centres, output)
    return result.centres.join(
        result.labels.groupBy("cluster").count(), "cluster", "left"
    ).select(
        "cluster",
        zeroifnull("count").alias("size"),
        *FEATURES,
        lit(result.model.n_iter).alias("passes"),
        lit(result.model.converged).alias("converged"),
    )


def save_model_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on the profiles, score all readings with the saved model, and summarise the labels."""
    output = output or create_unique_folder(spark, "save_model_and_score")
    model = lloyd_kmeans(
        read_profiles(spark, data_dir), "person_id", FEATURES, k=5, skip_unusable=True
    )
    model.save(spark, f"{output}/model")
    labels_df = score_with_saved_model(
        readings(spark, data_dir), f"{output}/model", output
    )
    stats_df = labels_df.groupBy("cluster").agg(
        count("*").alias("n"), avg(CENTRE_DISTANCE).alias("mean_distance")
    )
    unlabelled_count = labels_df.select(count_if(col("cluster").isNull())).scalar()
    return (
        model.centroid_table(spark)
        .join(stats_df, "cluster", "left")
        .select(
            "cluster",
            *FEATURES,
            zeroifnull("n").alias("n_readings"),
            "mean_distance",
            unlabelled_count.alias("n_unlabelled"),
        )
    )


def refit_and_promote_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the current model monthly, promoting a candidate only if it performs better on the following month."""
    latest_df = (
        read_latest_readings(spark, data_dir)
        .select("measured_at", *FEATURES)
        .filter("measured_at IS NOT NULL")
    )
    sorted_df = materialise(latest_df.sortWithinPartitions("measured_at"), "readings")
    output = output or create_unique_folder(spark, "refit_and_promote_model")
    return refit_monthly(
        sorted_df, "measured_at", load_centre_set(spark, data_dir), output
    )


def _read_revised_readings(spark: SparkSession, data_dir: str) -> RevisedRows:
    readings_df = readings(spark, data_dir).select(
        *READING_VERSION_KEYS, "person_id", "received_at", *FEATURES
    )
    return RevisedRows(
        readings_df, key="reading_id", version="revision", received="received_at"
    )


def upsert_reading_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one labelled row per reading from monthly batches of new readings, corrections and duplicates."""
    output = output or create_unique_folder(spark, "upsert_reading_labels")
    return upsert_labels(
        _read_revised_readings(spark, data_dir),
        load_current_model(spark, data_dir),
        output,
    )


def incremental_cluster_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the pooled cluster statistics incrementally by month, retracting superseded revisions."""
    output = output or create_unique_folder(spark, "incremental_cluster_statistics")
    return incremental_statistics(
        _read_revised_readings(spark, data_dir),
        load_current_model(spark, data_dir),
        output,
    )
