"""Jobs that backfill the streaming tables by replaying stored data.

The data is replayed in several deliveries, and the stream restarts from its checkpoint for each one.
``output`` must be a new location, because every replay starts from the beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flockwise.functions.periods import utc_month
from flockwise.plans.tables import (
    FEATURES,
    READING_VERSION_KEYS,
    load_centre_set,
    load_current_model,
    read_table,
    readings,
)
from flockwise.sources.delimited import Layout
from flockwise.sources.folders import create_unique_folder
from flockwise.sources.line_files import read_lines
from flockwise.streaming.daily import update_daily_statistics
from flockwise.streaming.labels import label_export_stream, label_stream
from flockwise.streaming.online import online_kmeans
from flockwise.streaming.runner import replay_files, replay_table
from flockwise.streaming.subjects import update_subject_states

DELIVERIES = 3
ALLOWED_DELAY = timedelta(hours=48)


def _replay_by_month(
    table: DataFrame, deliveries: int | None = DELIVERIES
) -> Iterator[DataFrame]:
    return replay_table(table, utc_month(col("received_at")), deliveries)


def stream_assign_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label a stream of readings and write them to a table, deduplicating by reading ID and revision."""
    model = load_current_model(spark, data_dir)
    output = output or create_unique_folder(spark, "stream_assign_clusters")
    for stream_df in _replay_by_month(readings(spark, data_dir)):
        labels_df = label_stream(
            stream_df, model, READING_VERSION_KEYS, output, keep=["person_id"]
        )
    return labels_df


def stream_csv_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Watch a folder for CSV exports, and write their labelled records to a table as the files arrive."""
    model = load_current_model(spark, data_dir)
    output = output or create_unique_folder(spark, "stream_csv_scoring")
    for input_dir in replay_files(
        read_table(spark, data_dir, "profile_csv_lines"), DELIVERIES
    ):
        layout = Layout.of_files(read_lines(spark, input_dir), features=FEATURES)
        labels_df = label_export_stream(
            spark, input_dir, layout, "person_id", model, output
        )
    return labels_df.select("file_name", "person_id", "cluster")


def stream_daily_cluster_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain pooled statistics per day and cluster. Readings over 48 hours late are counted separately."""
    model = load_current_model(spark, data_dir)
    output = output or create_unique_folder(spark, "stream_daily_cluster_statistics")
    for stream_df in _replay_by_month(
        readings(spark, data_dir).select(
            *READING_VERSION_KEYS, "measured_at", "received_at", *FEATURES
        )
    ):
        daily_df = update_daily_statistics(
            stream_df,
            model,
            READING_VERSION_KEYS,
            "measured_at",
            "received_at",
            ALLOWED_DELAY,
            output,
        )
    return daily_df


def stream_person_cluster_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each person's first and latest cluster by event time, handling out-of-order readings."""
    model = load_current_model(spark, data_dir)
    output = output or create_unique_folder(spark, "stream_person_cluster_state")
    order_cols = ["measured_at", *READING_VERSION_KEYS]
    for stream_df in _replay_by_month(
        readings(spark, data_dir).select(
            "person_id", *order_cols, "received_at", *FEATURES
        )
    ):
        states_df = update_subject_states(
            stream_df, model, "person_id", order_cols, output
        )
    return states_df.selectExpr(
        "person_id",
        "first.cluster AS first_cluster",
        "last.cluster AS last_cluster",
        "last.reading_id AS last_reading_id",
        "last.measured_at AS last_measured_at",
        "n_clusters",
    )


def stream_online_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run online k-means on monthly batches of readings, with a decay factor of 0.5 per batch."""
    initial_centres = load_centre_set(spark, data_dir, "start")
    output = output or create_unique_folder(spark, "stream_online_kmeans")
    for stream_df in _replay_by_month(
        readings(spark, data_dir).select("received_at", *FEATURES), deliveries=None
    ):
        history_df = online_kmeans(stream_df, initial_centres, "received_at", output)
    return history_df.select("batch_month", "cluster", "n_rows", "weight", *FEATURES)
