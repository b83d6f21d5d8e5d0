"""Ingest directories of delimited files and write the resulting points, labels and centres."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flockwise.errors import InvalidFeatures
from flockwise.functions.columns import columns
from flockwise.operators.fitting import check_method, cluster
from flockwise.operators.ordering import with_row_numbers
from flockwise.runtime import persisted, run_concurrently
from flockwise.sources.delimited import (
    Layout,
    get_accepted_lines,
    get_rejected_lines,
    rename_key,
)
from flockwise.sources.line_files import read_lines
from flockwise.sources.stored import SnapshotTable
from flockwise.workflows.results import StoredClustering, store_clustering


@dataclass(frozen=True)
class ImportedFiles:
    """The tables written by an import: typed ``records`` and ``quarantine`` ``(file_name, status, rejected_text)``."""

    records: DataFrame
    quarantine: DataFrame


def import_exports(
    spark: SparkSession,
    folder: str,
    key: str,
    output: str,
    features: Sequence[str] | None = None,
    required: Sequence[str] = (),
    sep: str = ",",
) -> ImportedFiles:
    """Ingest a directory of keyed exports into the ``records`` and ``quarantine`` tables under ``output``.

    The first column is renamed to ``key``, regardless of its header. ``features`` declares the other
    columns, which are otherwise inferred from the header. Lines missing a ``required`` feature are quarantined.
    """
    lines_df = read_lines(spark, folder)
    layout = Layout.of_files(lines_df, sep, features=features)
    if missing_features := [name for name in required if name not in layout.features]:
        raise InvalidFeatures(f"the files lack the features {missing_features!r}")
    with persisted(layout.parse(lines_df, required)) as parsed_df:
        return _store_imported_files(
            rename_key(get_accepted_lines(parsed_df), layout.names[0], key),
            get_rejected_lines(parsed_df),
            output,
        )


def import_point_files(
    spark: SparkSession,
    folder: str,
    output: str,
    features: Sequence[str] | None = None,
    sep: str = " ",
) -> ImportedFiles:
    """Ingest a directory of unkeyed points into the ``records`` and ``quarantine`` tables under ``output``.

    ``point_no`` is the row number within each file, ordered by coordinates, so it is independent of line order.
    """
    lines_df = read_lines(spark, folder)
    layout = Layout.of_files(lines_df, sep, keyed=False, features=features)
    with persisted(layout.parse(lines_df, required=layout.features)) as parsed_df:
        numbered_df = with_row_numbers(
            get_accepted_lines(parsed_df), "file_name", layout.features, "point_no"
        )
        records_df = numbered_df.select(
            "file_name", "point_no", *columns(layout.features)
        )
        return _store_imported_files(records_df, get_rejected_lines(parsed_df), output)


def cluster_csv_folder(
    spark: SparkSession,
    folder: str,
    key: str,
    features: Sequence[str],
    k: int,
    method: str,
    output: str,
    sep: str = ",",
    **options,
) -> StoredClustering:
    """Ingest a directory of keyed exports, cluster its points and write all results under ``output``.

    ``options`` are forwarded to ``cluster``.
    """
    check_method(method)
    points_df = import_exports(
        spark, folder, key, output, required=features, sep=sep
    ).records
    return store_clustering(
        points_df, cluster(points_df, key, features, k, method, **options), output
    )


def _store_imported_files(
    records_df: DataFrame, rejected_df: DataFrame, output: str
) -> ImportedFiles:
    spark = records_df.sparkSession
    df_by_table = {"records": records_df, "quarantine": rejected_df}

    def write_table(table_name: str) -> DataFrame:
        return SnapshotTable(spark, f"{output}/{table_name}").replace(
            df_by_table[table_name]
        )

    return ImportedFiles(*run_concurrently(spark, write_table, df_by_table))
