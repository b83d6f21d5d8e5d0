"""Run streaming queries with the available-now trigger, and replay static data as a stream."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from flockwise.sources.folders import glob_paths, move_into, create_scratch_folder
from flockwise.sources.line_files import write_line_files


def run_available_now(
    stream_df: DataFrame,
    output: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass all new data to ``batch_handler`` in micro-batches, then stop. The checkpoint is kept under ``output``.

    Every call resumes from that checkpoint. An interrupted batch is retried with the same ID and
    rows, so a handler that is idempotent on the batch ID has exactly-once semantics.
    """
    query = (
        stream_df.writeStream.foreachBatch(batch_handler)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set in the session config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def replay_table(
    df: DataFrame, period: Column, num_deliveries: int | None = None
) -> Iterator[DataFrame]:
    """Replay ``df`` as a file stream in ``period`` order, yielding the stream after each delivery of files.

    Each period is delivered separately, unless ``num_deliveries`` limits the number of deliveries.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    df.withColumn("arrival", period).write.partitionBy("arrival").parquet(
        f"{folder}/waiting"
    )
    for landing_dir in _deliver_files(spark, f"{folder}/waiting", num_deliveries):
        yield spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        ).parquet(landing_dir)


def replay_files(lines_df: DataFrame, num_deliveries: int) -> Iterator[str]:
    """Replay a DataFrame of lines as text files, yielding the landing directory after each delivery."""
    folder = create_scratch_folder(lines_df.sparkSession, "replay")
    write_line_files(lines_df, f"{folder}/waiting")
    return _deliver_files(lines_df.sparkSession, f"{folder}/waiting", num_deliveries)


def _deliver_files(
    spark: SparkSession, staging_dir: str, num_deliveries: int | None
) -> Iterator[str]:
    landing_dir = create_scratch_folder(spark, "landing")
    partitions = glob_paths(spark, staging_dir, "*=*")
    chunk_size = (
        math.ceil(len(partitions) / num_deliveries)
        if num_deliveries and partitions
        else 1
    )
    for start in range(0, max(len(partitions), 1), chunk_size):
        for partition in partitions[start : start + chunk_size]:
            move_into(spark, partition, landing_dir)
        yield landing_dir
