"""Helpers for multi-step jobs over tables with skewed keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from flockwise.runtime import materialise

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NUM_SALT_BUCKETS = 256


def settled(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint a step's result to shared storage and let Spark clean up the step's shuffle files.

    Reading the result back truncates the lineage, so a job retains shuffle files for only one step at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialise(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function, without shuffling a whole group to one task.

    The aggregates are joined back using a salt derived from ``salt_by``. Rows with a null key, and groups
    whose aggregates fail ``having``, are dropped.
    """
    salted = df.withColumn(
        "__salt", pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS)).cast("short")
    )
    groups = salted.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()],
        collect_set("__salt").alias("__salt"),
    )
    filtered_groups = groups if having is None else groups.filter(having)
    return salted.join(
        filtered_groups.withColumn("__salt", explode("__salt")), [key, "__salt"]
    ).drop("__salt")
