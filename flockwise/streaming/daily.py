"""Streaming aggregation of daily pooled statistics per cluster."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from flockwise.functions.columns import CLUSTER, column, columns
from flockwise.functions.moments import (
    MOMENTS_TYPE,
    mean_and_stddev,
    merge_moments,
    aggregate_moments,
    row_moments,
)
from flockwise.functions.periods import utc_day
from flockwise.model import ClusterModel
from flockwise.operators.statistics import filter_assigned_rows
from flockwise.sources.stored import AppendTable, KeyedTable
from flockwise.streaming.labels import append_deduplicated
from flockwise.streaming.runner import run_available_now

DAY_KEYS = ["measured_day", CLUSTER]
DAILY_SCHEMA = f"measured_day date, {CLUSTER} int, n_on_time bigint, n_late bigint, moments {MOMENTS_TYPE}, batch bigint"


def update_daily_statistics(
    stream_df: DataFrame,
    model: ClusterModel,
    key_cols: Sequence[str],
    measured_col: str,
    received_col: str,
    allowed_delay: timedelta,
    output: str,
) -> DataFrame:
    """Incrementally update the ``daily`` table under ``output`` and return it.

    Its columns are ``(measured_day, cluster, n_on_time, n_late, mean, se)``.
    A row is late if it was received more than ``allowed_delay`` after it was measured. Lateness is computed
    per row, so unlike a watermark it is independent of batch boundaries and drops no data.
    ``mean`` and ``se`` pool the feature values of the on-time rows. Rows are deduplicated on ``key_cols``.
    """
    spark = stream_df.sparkSession
    measured_at = column(measured_col)
    delay_micros = unix_micros(column(received_col)) - unix_micros(measured_at)
    is_on_time = delay_micros <= allowed_delay // timedelta(microseconds=1)
    observations_df = filter_assigned_rows(
        model.transform(stream_df.filter(measured_at.isNotNull()))
    ).select(
        *columns(key_cols),
        utc_day(measured_at).alias("measured_day"),
        CLUSTER,
        when(is_on_time, row_moments(model.features)).alias("moments"),
    )
    counted_table = AppendTable(spark, f"{output}/counted", observations_df.schema)
    daily_table = KeyedTable(spark, f"{output}/daily", DAY_KEYS, "batch", DAILY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_deduplicated(counted_table, batch_id, batch_df, key_cols)
        increments_df = (
            counted_table.read_batches([batch_id])
            .groupBy(DAY_KEYS)
            .agg(
                count("moments").alias("more_on_time"),
                count_if(col("moments").isNull()).alias("more_late"),
                aggregate_moments("moments").alias("more_moments"),
            )
        )
        updates_df = increments_df.join(daily_table.read(), DAY_KEYS, "left").select(
            *DAY_KEYS,
            (zeroifnull("n_on_time") + col("more_on_time")).alias("n_on_time"),
            (zeroifnull("n_late") + col("more_late")).alias("n_late"),
            merge_moments("moments", "more_moments").alias("moments"),
            lit(batch_id).cast("long").alias("batch"),
        )
        daily_table.upsert(batch_id, updates_df)

    run_available_now(observations_df, output, process_batch)
    return daily_table.read().select(
        *DAY_KEYS, "n_on_time", "n_late", *mean_and_stddev("moments")
    )
