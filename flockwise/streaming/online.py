"""Online k-means that tracks drift in a stream by exponentially decaying the weight of older months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flockwise.centres import Centres
from flockwise.functions.columns import CLUSTER
from flockwise.operators.features import check_features, select_fit_points
from flockwise.operators.lloyd import ClusterSums, cluster_sums
from flockwise.sources.stored import KeyedTable
from flockwise.streaming.months import split_into_monthly_batches
from flockwise.streaming.runner import run_available_now


@dataclass(frozen=True)
class _MonthState:
    """A month's centres, weights and row counts, based on the rows processed so far."""

    month: date
    centres: Centres
    weights: np.ndarray
    n_rows: np.ndarray
    n_late: np.ndarray

    def carried_into(self, month: date, decay: float) -> _MonthState:
        zero_counts = np.zeros_like(self.n_rows)
        return _MonthState(
            month, self.centres, self.weights * decay, zero_counts, zero_counts
        )

    def with_rows(self, sums: ClusterSums, month: date) -> _MonthState:
        weights = self.weights + sums.sizes
        coords = self.centres.coords
        totals = coords * self.weights[:, None] + sums.totals
        new_coords = np.divide(
            totals, weights[:, None], out=coords.copy(), where=sums.sizes[:, None] > 0
        )
        n_on_time, n_late = (0, sums.sizes) if month < self.month else (sums.sizes, 0)
        return _MonthState(
            self.month,
            self.centres.moved_to(new_coords),
            weights,
            self.n_rows + n_on_time,
            self.n_late + n_late,
        )

    def to_table(self, spark: SparkSession, batch: int) -> DataFrame:
        return self.centres.to_table(
            spark,
            batch_month=self.month,
            n_rows=self.n_rows,
            n_late=self.n_late,
            weight=self.weights,
            batch=batch,
        )


def online_kmeans(
    stream_df: DataFrame,
    initial_centres: Centres,
    received_col: str,
    output: str,
    decay: float = 0.5,
) -> DataFrame:
    """Update the ``centres`` table under ``output``: ``(cluster, *features, batch_month, n_rows, n_late, weight)``.

    Each UTC month's rows are assigned to the previous month's centres. Each centre is then updated to
    the weighted mean of its assigned rows and its previous position, whose weight is multiplied by ``decay``.
    A month may span any number of batches. Late rows from a closed month still update the current month's
    centres, but are counted separately in its ``n_late``.
    """
    spark = stream_df.sparkSession
    check_features(stream_df, initial_centres.features)
    initial_state = _MonthState(
        date.min,
        initial_centres,
        np.zeros(len(initial_centres)),
        *np.zeros((2, len(initial_centres)), dtype=np.int64),
    )
    schema = initial_state.to_table(spark, 0).schema
    history_table = KeyedTable(
        spark, f"{output}/centres", ["batch_month", CLUSTER], "batch", schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if history_table.has(batch_id):
            return
        previous, current = [
            initial_state,
            initial_state,
            *_load_last_two_months(history_table, initial_centres),
        ][-2:]
        updates = {}
        for month_batch in split_into_monthly_batches(batch, received_col):
            if month_batch.month > current.month:
                previous = current
                current = current.carried_into(month_batch.month, decay)
            sums = cluster_sums(
                select_fit_points(month_batch.rows, initial_centres.features),
                previous.centres,
            )
            current = current.with_rows(sums, month_batch.month)
            updates[current.month] = current.to_table(spark, batch_id)
        if updates:
            history_table.upsert(
                batch_id, reduce(DataFrame.union, updates.values()).coalesce(1)
            )

    run_available_now(stream_df, output, process_batch)
    return history_table.read().drop("batch")


def _load_last_two_months(
    history_table: KeyedTable, initial_centres: Centres
) -> list[_MonthState]:
    k = len(initial_centres)
    rows = (
        history_table.read()
        .orderBy(desc("batch_month"), desc(CLUSTER))
        .take(2 * k)[::-1]
    )
    return [
        _MonthState(
            month_rows[0].batch_month,
            initial_centres.moved_to(
                [[row[name] for name in initial_centres.features] for row in month_rows]
            ),
            np.array([row.weight for row in month_rows]),
            np.array([row.n_rows for row in month_rows]),
            np.array([row.n_late for row in month_rows]),
        )
        for month_rows in (rows[:k], rows[k:])
        if month_rows
    ]
