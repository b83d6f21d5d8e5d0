"""Incrementally maintain labels and pooled statistics over batches of inserts, corrections and duplicates.

A row is applied only if its version is higher than the stored version of its key, so updates are idempotent.
A batch is identified by its month and a digest of its keys and versions. Only exact duplicate batches are skipped,
and batches may have arbitrary boundaries and arrive in any order.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, greatest

from flockwise.functions.columns import CLUSTER, column, columns
from flockwise.functions.moments import (
    MOMENTS_TYPE,
    mean_and_stddev,
    merge_moments,
    aggregate_moments,
    row_moments,
    subtract_moments,
)
from flockwise.model import ClusterModel
from flockwise.operators.ordering import latest_per_key
from flockwise.operators.statistics import filter_assigned_rows
from flockwise.runtime import create_local_df
from flockwise.sources.key_ranges import in_key_ranges, near_keys_of
from flockwise.sources.stored import AppendTable, Commit, KeyedTable
from flockwise.streaming.months import MonthBatch, split_into_monthly_batches

STATISTICS_SCHEMA = (
    f"{CLUSTER} int, moments {MOMENTS_TYPE}, peak_m2 double, batch_month date"
)
# The members table stores moments as three flat columns, which Spark can aggregate without sorting.
MEMBER_MOMENTS = "struct(n, mean, m2)"
# If retractions shrink a sum of squares by more than this factor, cancellation leaves too few significant digits.
MAX_CANCELLATION = 1e4


@dataclass(frozen=True)
class RevisedRows:
    """A table in which a higher ``version`` of a ``key`` supersedes a lower one, regardless of ``received`` time."""

    table: DataFrame
    key: str
    version: str
    received: str

    def batches(self) -> list[MonthBatch]:
        """Split the rows into batches by the month in which they were received."""
        return split_into_monthly_batches(
            self.table, self.received, [self.key, self.version]
        )


def upsert_labels(rows: RevisedRows, model: ClusterModel, output: str) -> DataFrame:
    """Upsert unprocessed batches into the ``labels`` table under ``output`` and return it.

    The table holds each key's highest version, with ``cluster`` and ``distance`` in place of the features.
    A correction with invalid features has no cluster, and there is no fallback to the previous version.
    """

    def label_latest_versions(batch_df: DataFrame) -> DataFrame:
        scored_df = model.transform(batch_df, distance_col="distance").drop(
            *model.features, rows.received
        )
        return latest_per_key(scored_df, [rows.key], rows.version)

    spark = rows.table.sparkSession
    schema = label_latest_versions(rows.table).schema
    labels_table = KeyedTable(
        spark, f"{output}/labels", [rows.key], rows.version, schema
    )
    for batch in rows.batches():
        labels_table.upsert(batch.tag, label_latest_versions(batch.rows))
    return labels_table.read()


def incremental_statistics(
    rows: RevisedRows, model: ClusterModel, output: str
) -> DataFrame:
    """Apply unprocessed batches to the ``statistics`` table under ``output`` and return the current statistics.

    The result is ``(batch_month, cluster, size, mean, se)`` as of each month's end. A batch adds its new
    versions to the state of its own month and every later month, and retracts the versions they supersede.
    The ``members`` table records each version's contribution. Statistics are written last, so the next call
    completes an interrupted run.
    """
    spark = rows.table.sparkSession

    def compute_contributions(batch_df: DataFrame) -> DataFrame:
        labelled_df = model.transform(batch_df).withColumn(
            "part", row_moments(model.features)
        )
        flattened_df = labelled_df.select(
            *columns([rows.key, rows.version]), CLUSTER, "part.*"
        )
        return latest_per_key(flattened_df, [rows.key], rows.version)

    members_table = AppendTable(
        spark, f"{output}/members", compute_contributions(rows.table).schema
    )
    stats_table = AppendTable(spark, f"{output}/statistics", STATISTICS_SCHEMA)
    for batch in rows.batches():
        members_table.append(
            batch.tag, in_key_ranges(compute_contributions(batch.rows), rows.key)
        )
    current_df = stats_table.read_batches(
        _backfill_monthly_states(stats_table, members_table, rows.key, rows.version)
    )
    size_col = expr(f"moments.n DIV {len(model.features)} AS size")
    return current_df.filter("moments.n > 0").select(
        "batch_month", CLUSTER, size_col, *mean_and_stddev("moments")
    )


def _backfill_monthly_states(
    stats_table: AppendTable, members_table: AppendTable, key: str, version: str
) -> list[str]:
    """Write a new state for every month whose state is missing a committed batch from that month or earlier.

    Each state is tagged with its month and a high-water mark, the last such batch ID, and includes all such
    batches up to that ID. Returns the tags of the current states.
    """

    def read_latest_members(batch_ids: set[int]) -> DataFrame:
        rows = members_table.read_batches(batch_ids)
        return rows if len(batch_ids) == 1 else latest_per_key(rows, [key], version)

    batch_months = {
        commit.version: _parse_commit_tag(commit)[0]
        for commit in members_table.commits()
    }
    high_water_marks = {
        month: int(last_id)
        for month, last_id in map(_parse_commit_tag, stats_table.commits())
    }
    previous_month = None
    for month in sorted(set(batch_months.values())):
        base_month = month if month in high_water_marks else previous_month
        applied_ids = {
            batch_id
            for batch_id, batch_month in batch_months.items()
            if base_month
            and batch_month <= base_month
            and batch_id <= high_water_marks[base_month]
        }
        pending_ids = {
            batch_id
            for batch_id, batch_month in batch_months.items()
            if batch_month <= month
        } - applied_ids
        if pending_ids:
            deltas_df = _compute_moment_deltas(
                read_latest_members(pending_ids),
                members_table.read_batches(applied_ids),
                key,
                version,
            )
            state = _apply_moment_deltas(
                stats_table.read_batches(
                    [f"{base_month}_{high_water_marks.get(base_month)}"]
                ),
                deltas_df,
            ).collect()
            if any(map(_has_precision_loss, state)):
                state = _recompute_statistics(
                    read_latest_members(applied_ids | pending_ids)
                ).collect()
            high_water_marks[month] = max(applied_ids | pending_ids)
            state_df = create_local_df(
                members_table.spark, [(*row, month) for row in state], STATISTICS_SCHEMA
            )
            stats_table.append(
                f"{month}_{high_water_marks[month]}", state_df.coalesce(1)
            )
        previous_month = month
    return [f"{month}_{last_id}" for month, last_id in high_water_marks.items()]


def _parse_commit_tag(commit: Commit) -> tuple[date, str]:
    month, _, suffix = commit.tag.partition("_")
    return date.fromisoformat(month), suffix


def _compute_moment_deltas(
    incoming_df: DataFrame, existing_df: DataFrame, key: str, version: str
) -> DataFrame:
    """Return ``(cluster, added, removed)``: the moments of new or updated rows and of the rows they supersede."""

    def to_change_records(
        members_df: DataFrame, name: str, is_added: bool
    ) -> DataFrame:
        change_col = expr(
            f"struct({CLUSTER}, {MEMBER_MOMENTS} AS part, {is_added} AS is_added) AS {name}"
        )
        return members_df.select(
            column(key), column(version).alias(f"{name}_version"), change_col
        )

    matched_df = existing_df.filter(near_keys_of(incoming_df, key)).join(
        incoming_df, key, "left_semi"
    )
    stored_df = latest_per_key(matched_df, [key], version)
    joined_df = to_change_records(incoming_df, "offered", True).join(
        to_change_records(stored_df, "stored", False), key, "left"
    )
    upserts_df = joined_df.filter(
        "stored_version IS NULL OR offered_version > stored_version"
    )
    return (
        filter_assigned_rows(upserts_df.selectExpr("inline(array(offered, stored))"))
        .groupBy(CLUSTER)
        .agg(
            aggregate_moments("if(is_added, part, NULL)").alias("added"),
            aggregate_moments("if(is_added, NULL, part)").alias("removed"),
        )
    )


def _apply_moment_deltas(state: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Apply the deltas and return ``(cluster, moments, peak_m2)``. ``peak_m2`` bounds the residual rounding error."""
    merged_df = state.join(deltas_df, CLUSTER, "full").withColumn(
        "grown", merge_moments("moments", "added")
    )
    peak_m2 = greatest("peak_m2", "grown.m2").alias("peak_m2")
    return merged_df.select(
        CLUSTER, subtract_moments("grown", "removed").alias("moments"), peak_m2
    )


def _has_precision_loss(state: Row) -> bool:
    return (
        state.moments.n > 0 and not state.peak_m2 <= MAX_CANCELLATION * state.moments.m2
    )


def _recompute_statistics(members_df: DataFrame) -> DataFrame:
    pooled_df = (
        filter_assigned_rows(members_df)
        .groupBy(CLUSTER)
        .agg(aggregate_moments(MEMBER_MOMENTS).alias("moments"))
    )
    return pooled_df.withColumn("peak_m2", col("moments.m2"))
