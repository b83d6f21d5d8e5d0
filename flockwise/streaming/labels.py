"""Assign cluster labels to row and file streams, and write them with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, when

from flockwise.functions.columns import CLUSTER, all_finite, columns
from flockwise.model import ClusterModel
from flockwise.runtime import create_local_df, persisted, run_concurrently
from flockwise.sources.delimited import (
    Layout,
    get_accepted_lines,
    get_rejected_lines,
    rename_key,
)
from flockwise.sources.key_ranges import in_key_ranges, near_keys_of
from flockwise.sources.line_files import read_lines
from flockwise.sources.stored import AppendTable
from flockwise.streaming.runner import run_available_now


def append_deduplicated(
    table: AppendTable,
    batch_id: int,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    key_filter: Column | None = None,
) -> None:
    """Deduplicate a batch on ``key_cols`` and append the rows whose key is not yet in the table.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict keys from a state store.
    The batch is anti-joined against the table instead. The table is range-partitioned on the first key column,
    and only the ranges that overlap the batch are read. Pass ``key_filter`` to reuse a precomputed range filter.
    """
    new_df = batch_df.dropDuplicates(list(key_cols))
    if table.commits():
        existing_df = table.read().filter(
            near_keys_of(batch_df, key_cols[0]) if key_filter is None else key_filter
        )
        new_df = new_df.join(
            existing_df.select(columns(key_cols)), list(key_cols), "left_anti"
        )
    # Persist to avoid deduplicating twice: range partitioning scans once to sample boundaries and once to shuffle.
    with persisted(new_df.select(columns(batch_df.columns)), "DISK_ONLY") as cached_df:
        table.append(batch_id, in_key_ranges(cached_df, key_cols[0]))


def label_stream(
    stream_df: DataFrame,
    model: ClusterModel,
    key_cols: Sequence[str],
    output: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Append new rows to ``labels`` under ``output`` and return it as ``(*key_cols, *keep, cluster, distance)``.

    Rows with the same key must be exact duplicates, and are written once however late they arrive. Rows
    with a null, NaN or infinite feature go to ``quarantine`` instead, with all their columns.
    """
    spark = stream_df.sparkSession
    output_cols = columns([*key_cols, *keep, CLUSTER, "distance"])
    rejected_col = when(
        ~all_finite(model.features), struct(*columns(stream_df.columns))
    ).alias("__rejected")
    scored_df = model.transform(stream_df, distance_col="distance").select(
        *output_cols, rejected_col
    )
    labels_table = AppendTable(
        spark, f"{output}/labels", scored_df.select(output_cols).schema
    )
    quarantine_table = AppendTable(spark, f"{output}/quarantine", stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as cached_df:
            df_by_sink = {
                labels_table: cached_df.filter("__rejected IS NULL").select(
                    output_cols
                ),
                quarantine_table: cached_df.filter("__rejected IS NOT NULL").select(
                    "__rejected.*"
                ),
            }
            # This also materialises the cache. Otherwise both concurrent writers would read and label the batch.
            key_filter = near_keys_of(cached_df, key_cols[0])
            run_concurrently(
                spark,
                lambda sink: append_deduplicated(
                    sink, batch_id, df_by_sink[sink], key_cols, key_filter
                ),
                df_by_sink,
            )

    run_available_now(scored_df, output, process_batch)
    return labels_table.read()


def label_export_stream(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    key: str,
    model: ClusterModel,
    output: str,
) -> DataFrame:
    """Append records from new files in ``folder``, with ``cluster``, to ``labels`` under ``output`` and return it.

    Each file is processed exactly once, even across restarts. Malformed lines and files with a mismatched
    header go to ``quarantine`` with the rejection reason.
    """

    def parse_and_label(lines_df: DataFrame) -> DataFrame:
        return model.transform(rename_key(layout.parse(lines_df), layout.names[0], key))

    stream_df = read_lines(spark, folder, stream=True)
    empty_df = parse_and_label(create_local_df(spark, [], stream_df.schema))
    labels_table = AppendTable(
        spark, f"{output}/labels", get_accepted_lines(empty_df).schema
    )
    quarantine_table = AppendTable(
        spark, f"{output}/quarantine", get_rejected_lines(empty_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(parse_and_label(batch_df)) as labelled_df:
            labels_table.append(batch_id, get_accepted_lines(labelled_df))
            quarantine_table.append(batch_id, get_rejected_lines(labelled_df))

    run_available_now(stream_df, output, process_batch)
    return labels_table.read()
