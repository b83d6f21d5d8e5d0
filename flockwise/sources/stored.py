"""Versioned Parquet result tables that tolerate reruns and crashes.

Every write goes to a new directory, ``<version>-<kind>-<attempt>``, and is committed only once Spark
writes its ``_SUCCESS`` marker. Nothing is ever overwritten or deleted. Partial writes are therefore
ignored, readers always see a consistent state, and an already committed version is not written
again. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flockwise.operators.ordering import latest_per_key
from flockwise.runtime import create_local_df
from flockwise.sources.folders import glob_paths, size_in_bytes

log = logging.getLogger(__name__)

FULL, DELTA = "full", "delta"
MAX_DELTAS = 32

# Streaming batches have increasing integer IDs. Other batches have a string tag and may arrive in any order.
BatchId = int | str


@dataclass(frozen=True)
class Commit:
    """A fully written version directory. For a content-identified batch, the directory name ends with its ``tag``."""

    version: int
    kind: str
    location: str
    tag: str = ""


class _VersionedFolder:
    """Base class for versioned tables. With no commits, reads are empty if ``schema`` is given and raise otherwise."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema

    def commits(self) -> list[Commit]:
        """List the committed versions, oldest first."""
        commits_by_version = {}
        for marker in glob_paths(
            self.spark, self.path, f"[0-9]*-{{{FULL},{DELTA}}}-*/_SUCCESS"
        ):
            location = marker.rpartition("/")[0]
            version, kind, _, *tag = location.rpartition("/")[2].split("-", 3)
            commits_by_version.setdefault(
                int(version), Commit(int(version), kind, location, *tag)
            )
        return [commits_by_version[version] for version in sorted(commits_by_version)]

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch has been committed."""
        return any(
            batch_id in (commit.version, commit.tag) for commit in self.commits()
        )

    def _version_for(self, batch_id: BatchId) -> int | None:
        """Return the version to write, or None if the batch is already committed. Reject out-of-order integer IDs."""
        commits = self.commits()
        if any(batch_id in (commit.version, commit.tag) for commit in commits):
            return None
        latest_version = commits[-1].version if commits else -1
        if isinstance(batch_id, str):
            return latest_version + 1
        if batch_id < latest_version:
            raise ValueError(
                f"batch {batch_id} comes after batch {latest_version} in {self.path}"
            )
        return batch_id

    def _write(
        self, version: int, kind: str, df: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        tag_suffix = f"-{batch_id}" if isinstance(batch_id, str) else ""
        location = (
            f"{self.path}/{version:06d}-{kind}-{uuid.uuid4().hex[:12]}{tag_suffix}"
        )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(location)
        log.info("stored %s", location)
        self._schema = df.schema

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits and self._schema is None:
            raise FileNotFoundError(f"nothing is stored in {self.path}")
        if not commits:
            return create_local_df(self.spark, [], self._schema)
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*[commit.location for commit in commits])


class SnapshotTable(_VersionedFolder):
    """A table in which every write is a full snapshot."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new snapshot and read it back."""
        commits = self.commits()
        self._write(commits[-1].version + 1 if commits else 0, FULL, df)
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._read(self.commits()[-1:])


class AppendTable(_VersionedFolder):
    """An append-only table with idempotent batch writes."""

    def append(self, batch_id: BatchId, df: DataFrame) -> None:
        """Append a batch unless it is already committed."""
        if (version := self._version_for(batch_id)) is not None:
            self._write(version, DELTA, df, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self.commits())

    def read_batches(self, batch_ids: Iterable[BatchId]) -> DataFrame:
        """Read the rows appended by the given batches."""
        requested_ids = set(batch_ids)
        return self._read(
            [
                commit
                for commit in self.commits()
                if requested_ids & {commit.version, commit.tag}
            ]
        )


class KeyedTable(_VersionedFolder):
    """A merge-on-read table that keeps the row with the highest ``precedence`` for each key.

    Each batch is written as a delta on top of the last full snapshot. Once the deltas exceed the
    snapshot's size or number ``MAX_DELTAS``, the next batch compacts them into a new snapshot. Size-based
    compaction keeps the amortised cost of a batch proportional to its own size, not the table's.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: str,
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.precedence = precedence

    def upsert(self, batch_id: BatchId, df: DataFrame) -> None:
        """Upsert a batch by precedence unless it is already committed. ``df`` must have one row per key."""
        if (version := self._version_for(batch_id)) is None:
            return
        active_commits = self._live()
        if not active_commits:
            self._write(version, FULL, df, batch_id)
        elif self._is_due_for_merging(active_commits):
            merged_df = latest_per_key(
                self._read(active_commits).unionByName(df), self.keys, self.precedence
            )
            self._write(version, FULL, merged_df, batch_id)
        else:
            self._write(version, DELTA, df, batch_id)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        active_commits = self._live()
        df = self._read(active_commits)
        return (
            df
            if len(active_commits) == 1
            else latest_per_key(df, self.keys, self.precedence)
        )

    def _live(self) -> list[Commit]:
        """Return the last full snapshot and the deltas committed after it."""
        commits = self.commits()
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.kind == FULL),
                default=0,
            ) :
        ]

    def _is_due_for_merging(self, active_commits: Sequence[Commit]) -> bool:
        snapshot_size, *delta_sizes = [
            size_in_bytes(self.spark, commit.location) for commit in active_commits
        ]
        return sum(delta_sizes) > snapshot_size or len(delta_sizes) >= MAX_DELTAS
