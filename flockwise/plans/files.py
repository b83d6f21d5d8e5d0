"""Jobs on delimited files. Input files are stored as tables with one row per line and are rebuilt before reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flockwise.operators.charts import chart_table
from flockwise.operators.features import usable_rows
from flockwise.operators.fitting import cluster
from flockwise.plans.tables import (
    CHART_FEATURES,
    FEATURES,
    read_labelled_profiles,
    read_table,
)
from flockwise.sources.delimited import (
    OK,
    Layout,
    infer_column_types,
    read_points,
    rename_key,
    write_points,
)
from flockwise.sources.folders import create_unique_folder, create_scratch_folder
from flockwise.sources.line_files import write_line_files
from flockwise.workflows.exports import (
    cluster_csv_folder,
    import_exports,
    import_point_files,
)
from flockwise.workflows.results import store_clustering

POINT_COLUMNS = ["col1", "col2"]


def _materialise_files(spark: SparkSession, data_dir: str, name: str) -> str:
    folder = f"{create_scratch_folder(spark, name)}/files"
    write_line_files(read_table(spark, data_dir, name), folder)
    return folder


def csv_to_cluster_scatter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job: cluster keyed CSV exports on two features (k=3), save the result and return scatter data."""
    folder = _materialise_files(spark, data_dir, "profile_csv_lines")
    output = output or create_unique_folder(spark, "csv_to_cluster_scatter")
    result = cluster_csv_folder(
        spark, folder, "person_id", CHART_FEATURES, k=3, method="own", output=output
    )
    chart = chart_table(result.labels, "person_id", result.model, with_centroids=True)
    return chart.withColumnsRenamed(dict(zip("xy", CHART_FEATURES)))


def cluster_inferred_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read valid CSV records with schema inference, fit and save three clusters on two features, and return centres."""
    lines = read_table(spark, data_dir, "profile_csv_lines")
    folder = f"{create_scratch_folder(spark, 'exports')}/files"
    layout = Layout.of_files(lines.filter("line_no = 1"))
    write_line_files(
        lines.filter((col("line_no") == 1) | layout.is_record(col("line_text"))), folder
    )
    records = rename_key(
        read_points(spark, folder).drop("file_name"), layout.names[0], "person_id"
    )
    model = cluster(
        records,
        "person_id",
        CHART_FEATURES,
        k=3,
        method="own",
        skip_unusable=True,
        count_sizes=True,
    )
    store_clustering(
        usable_rows(records, CHART_FEATURES),
        model,
        output or create_unique_folder(spark, "cluster_inferred_csv"),
    )
    column_types = lit([dtype for _, dtype in records.dtypes]).alias("column_types")
    return model.centres.to_table(spark, size=model.sizes).select(
        "cluster", "size", *CHART_FEATURES, column_types
    )


def read_profile_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest keyed CSV exports into a typed table and a quarantine table, and return their union with row status."""
    folder = _materialise_files(spark, data_dir, "profile_csv_lines")
    imported = import_exports(
        spark,
        folder,
        "person_id",
        output or create_unique_folder(spark, "read_profile_csv"),
        FEATURES,
    )
    return (
        imported.records.unionByName(imported.quarantine, allowMissingColumns=True)
        .fillna({"status": OK})
        .select("file_name", "status", "person_id", *FEATURES, "rejected_text")
    )


def read_point_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read space-delimited point files that have no key column, and assign deterministic row numbers per file."""
    folder = _materialise_files(spark, data_dir, "point_file_lines")
    return import_point_files(
        spark,
        folder,
        output or create_unique_folder(spark, "read_point_files"),
        POINT_COLUMNS,
    ).records


def export_labelled_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the labelled profiles to CSV, and return the rows read back with a plain CSV reader."""
    labelled = read_labelled_profiles(spark, data_dir).select(
        "person_id", *FEATURES, "cluster"
    )
    folder = f"{output or create_unique_folder(spark, 'export_labelled_csv')}/csv"
    write_points(labelled, folder)
    return read_points(spark, folder, schema=labelled.schema)


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each point file's column types from a full scan, to check which files can be clustered."""
    return infer_column_types(
        read_table(spark, data_dir, "point_file_lines"), POINT_COLUMNS, sep=" "
    )
