"""Order-dependent operations that stay balanced when group sizes are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flockwise.functions.columns import column, columns
from flockwise.runtime import get_task_count, materialise

RANGE_BUCKET = "__slice"
# Sampled boundaries give uneven buckets. With this many per task, even the largest is a fraction of a task's rows.
BOUNDARIES_PER_TASK = 32
# Limits the broadcast boundaries to a few megabytes, regardless of the number of tasks.
MAX_BOUNDARIES = 100_000


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the highest ``version_col``. Rows with the same key and version must be identical.

    Map-side partial aggregation means that a hot key shuffles only one row per task.
    """
    latest_exprs = [
        max_by(column(name), column(version_col)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(columns(keys)).agg(*latest_exprs).select(columns(df.columns))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Each partition is reduced to its own top rows before the final shuffle by group. Spark
    applies this optimisation automatically for small ``n``.
    """

    def keep_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*columns(partition_cols)).orderBy(*order_cols)
        )
        return input_df.withColumn(rank_col, rank).filter(column(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(
            df.withColumn(RANGE_BUCKET, spark_partition_id()),
            [*group_cols, RANGE_BUCKET],
        ).drop(RANGE_BUCKET)
    return keep_top_n(df, group_cols)


def with_range_buckets(
    df: DataFrame, order_cols: Sequence[str], as_partitions: bool = True
) -> DataFrame:
    """Split rows into roughly equal ranges of ``order_cols``, numbered in ascending order in ``RANGE_BUCKET``.

    A large group then spans several buckets, so a window partitioned by group and bucket stays small.

    Such a window shuffles the rows anyway, so ``as_partitions=False`` assigns bucket IDs without repartitioning.
    The IDs are then local to each group (the first of ``order_cols``) and are null for a group that is not split.
    """
    if as_partitions:
        return df.repartitionByRange(*columns(order_cols)).withColumn(
            RANGE_BUCKET, spark_partition_id()
        )
    n_boundaries = min(
        BOUNDARIES_PER_TASK * get_task_count(df.sparkSession), MAX_BOUNDARIES
    )
    sort_key = struct(*columns(order_cols[1:]))
    sample_df = _sample_distinct_rows(df.select(columns(order_cols)), n_boundaries)
    boundaries_df = sample_df.groupBy(column(order_cols[0]).alias("__group")).agg(
        sort_array(collect_list(sort_key)).alias("__cuts")
    )
    joined_df = df.join(
        broadcast(boundaries_df), column(order_cols[0]) == col("__group"), "left"
    )
    # Binary search for the number of the group's boundaries that sort before the row.
    bucketed_df = joined_df.withColumn(RANGE_BUCKET, when(col("__cuts").isNotNull(), 0))
    for power in reversed(range(n_boundaries.bit_length())):
        candidate = col(RANGE_BUCKET) + 2**power
        bucketed_df = bucketed_df.withColumn(
            RANGE_BUCKET,
            when(get("__cuts", candidate - 1) < sort_key, candidate).otherwise(
                col(RANGE_BUCKET)
            ),
        )
    return bucketed_df.drop("__group", "__cuts")


def _sample_distinct_rows(df: DataFrame, n: int) -> DataFrame:
    """Sample up to ``n`` distinct rows uniformly by taking the row with the lowest hash from each of ``n`` buckets."""
    hash_buckets = df.withColumn("__draw", xxhash64(*columns(df.columns))).groupBy(
        pmod("__draw", lit(n))
    )
    min_hash_exprs = [min_by(column(name), "__draw").alias(name) for name in df.columns]
    return hash_buckets.agg(*min_hash_exprs).select(columns(df.columns))


def with_row_numbers(
    df: DataFrame, group_col: str, order_cols: Sequence[str], number_col: str
) -> DataFrame:
    """Number each group's rows from 1 by ``order_cols``, without shuffling a whole group to one task.

    Rows are numbered within their range bucket, then offset by the group's row count in the preceding buckets.
    """
    source_df = df.withColumn("__source", spark_partition_id())
    numbered_df = materialise(
        with_range_buckets(source_df, [group_col, *order_cols, "__source"])
        .sortWithinPartitions(columns([group_col, *order_cols]))
        .select(
            *columns(df.columns),
            RANGE_BUCKET,
            monotonically_increasing_id().alias("__row"),
        ),
        "numbered",
    )
    preceding_window = (
        Window.partitionBy("__group")
        .orderBy("__part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        numbered_df.groupBy(
            column(group_col).alias("__group"), col(RANGE_BUCKET).alias("__part")
        )
        .agg(count("*").alias("rows"), F.min("__row").alias("first_row"))
        .select(
            "__group",
            "__part",
            (
                coalesce(F.sum("rows").over(preceding_window), lit(0))
                - col("first_row")
                + 1
            ).alias("__offset"),
        )
    )
    joined_df = numbered_df.join(
        offsets_df,
        column(group_col).eqNullSafe(col("__group"))
        & (col(RANGE_BUCKET) == col("__part")),
    )
    return joined_df.select(
        *columns(df.columns), (col("__row") + col("__offset")).alias(number_col)
    )


def get_previous_keys(df: DataFrame, group_col: str, key: str) -> DataFrame:
    """Return ``(key, previous_id)`` for each row that has a preceding key in its group. Keys must be unique.

    The lag is computed within each range bucket, so only each bucket's first and last key are shuffled by group.
    """
    keys_df = (
        df.select(columns([group_col, key]))
        .toDF("group", "key")
        .filter("group IS NOT NULL")
    )
    bucket_window = Window.partitionBy("group", RANGE_BUCKET).orderBy("key")
    lagged_df = with_range_buckets(keys_df, ["group", "key"]).withColumn(
        "previous_id", lag("key").over(bucket_window)
    )
    within_bucket_df = materialise(lagged_df, "steps")
    cross_bucket_df = (
        within_bucket_df.groupBy("group", RANGE_BUCKET)
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .select(
            "first", lag("last").over(Window.partitionBy("group").orderBy(RANGE_BUCKET))
        )
    )
    return (
        within_bucket_df.select("key", "previous_id")
        .union(cross_bucket_df)
        .filter("previous_id IS NOT NULL")
        .toDF(key, "previous_id")
    )
