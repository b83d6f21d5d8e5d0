"""Helpers for iterative jobs: caching, materialising intermediate results and handling small DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from flockwise.sources.folders import create_scratch_folder

# Below this row count, task launch overhead exceeds the task's run time.
MIN_ROWS_PER_TASK = 100_000
# About two seconds of work in a basic assignment pass.
MAX_ROWS_PER_TASK = 20_000_000
CONCURRENT_JOBS = 4
STORAGE_LEVEL_SETTING = "spark.flockwise.storageLevel"
DEFAULT_STORAGE_LEVEL = "MEMORY_AND_DISK_DESER"

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow, so Spark knows its size and launches no Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [list(column) for column in zip(*rows)] or [[] for _ in struct_type]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct_type)), struct_type
    )


def append_double_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return the schema with a double field appended for each name."""
    return StructType([*schema, *[StructField(name, DoubleType()) for name in names]])


def collect_at_most(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``ValueError`` rather than truncate if there are more than ``limit``."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


@contextmanager
def persisted(table: DataFrame, level: str | None = None) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    ``level`` defaults to the session's ``STORAGE_LEVEL_SETTING``. ``NONE`` rereads the source on every
    pass, for data too large for the executors' disks. A DataFrame already cached by the caller stays cached.
    """
    level_name = level or table.sparkSession.conf.get(
        STORAGE_LEVEL_SETTING, DEFAULT_STORAGE_LEVEL
    )
    if level_name == "NONE" or table.storageLevel != StorageLevel.NONE:
        yield table
        return
    try:
        yield table.persist(getattr(StorageLevel, level_name))
    finally:
        table.unpersist()


@contextmanager
def working_set(
    table: DataFrame, work_per_row: int = 1, level: str | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Cache a DataFrame for repeated passes, and yield it with its row count.

    The data is repartitioned once if it would leave most cores idle. Tiny partitions are coalesced,
    because task launch overhead would dominate each pass. ``work_per_row`` is the cost of one row
    per pass, as a multiple of a basic cluster assignment.
    """
    with ExitStack() as stack:
        working_df = stack.enter_context(persisted(table, level))
        is_cached = working_df.storageLevel != StorageLevel.NONE
        partition_counts_df = working_df.groupBy(spark_partition_id()).count()
        row_count, nonempty_partitions = partition_counts_df.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).collect()[0]
        total_work = row_count * work_per_row
        cores = table.sparkSession.sparkContext.defaultParallelism
        target_partitions = max(
            1,
            min(cores, math.ceil(total_work / MIN_ROWS_PER_TASK)),
            total_work // MAX_ROWS_PER_TASK,
        )
        if is_cached and 0 < 2 * nonempty_partitions <= min(target_partitions, cores):
            working_df = stack.enter_context(
                persisted(working_df.repartition(target_partitions), level)
            )
        elif is_cached and (
            target_partitions < cores or nonempty_partitions >= 4 * target_partitions
        ):
            working_df = working_df.coalesce(target_partitions)
        yield working_df, row_count


def materialise(table: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, to snapshot its rows and truncate its lineage."""
    spark = table.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with small input, which AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool under the caller's job group, and return results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
