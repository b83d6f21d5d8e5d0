"""Directory utilities for the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='flockwise-')}"


def create_unique_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named directory under the shared root."""
    location = f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return location


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    location = create_unique_folder(spark, prefix)
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.deleteOnExit(path)
    return location


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob. Glob characters in ``folder`` are escaped."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def move_into(spark: SparkSession, source: str, folder: str) -> None:
    """Move a file or directory into ``folder``, keeping its name."""
    file_system, path = _resolve_hadoop_path(spark, source)
    _, target = _resolve_hadoop_path(spark, f"{folder}/{path.getName()}")
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(path, target):
        raise OSError(f"could not move {source} into {folder}")


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()
