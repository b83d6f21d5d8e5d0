"""Cluster centres stored as an in-memory NumPy array.

Keeping centres out of DataFrames avoids lineage growth: each iteration is a new, flat plan over the cached points.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from numbers import Integral

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from flockwise.errors import InvalidClusterCount
from flockwise.functions.columns import CLUSTER, columns
from flockwise.runtime import collect_at_most

# Centres are sent to every task, so cap clusters * features at 32 MB of doubles.
MAX_CENTRE_VALUES = 4_000_000


def max_centres(features: Sequence[str]) -> int:
    """Return the maximum number of centres allowed for a model with these features."""
    return MAX_CENTRE_VALUES // len(features)


def check_k(k: int, min_k: int, max_k: int) -> None:
    """Raise ``InvalidClusterCount`` unless ``k`` is an integer in ``[min_k, max_k]``."""
    if isinstance(k, bool) or not isinstance(k, Integral) or not min_k <= k <= max_k:
        raise InvalidClusterCount(
            f"k must be an integer from {min_k} to {max_k}, got {k!r}"
        )


@dataclass(frozen=True, eq=False)
class Centres:
    """Row ``i`` of ``coords`` is the centre of ``clusters[i]``. Cluster ids are ascending and may have gaps."""

    features: tuple[str, ...]
    coords: np.ndarray
    clusters: tuple[int, ...]

    def __post_init__(self) -> None:
        if not 1 <= len(self.clusters) <= max_centres(self.features):
            raise ValueError(
                f"expected 1 to {max_centres(self.features)} centres, got {len(self.clusters)}"
            )
        if self.coords.shape != (len(self.clusters), len(self.features)):
            raise ValueError("every centre needs one coordinate per feature")
        if list(self.clusters) != sorted(set(self.clusters)):
            raise ValueError("cluster numbers must be distinct and ascending")
        if not np.isfinite(self.coords).all():
            raise ValueError("centres must have finite coordinates")
        self.coords.setflags(write=False)

    def __len__(self) -> int:
        return len(self.clusters)

    @classmethod
    def of(
        cls,
        features: Sequence[str],
        coords: ArrayLike,
        clusters: Iterable[int] | None = None,
    ) -> Centres:
        """Create centres from coordinates, with cluster ids starting at 0 unless ``clusters`` is given."""
        matrix = np.array(coords, dtype=float)
        return cls(
            tuple(features),
            matrix,
            tuple(map(int, range(len(matrix)) if clusters is None else clusters)),
        )

    @classmethod
    def from_rows(cls, features: Sequence[str], rows: Sequence[Sequence]) -> Centres:
        """Create centres from ``(cluster, *coordinates)`` rows in any order."""
        if any(row[0] is None for row in rows):
            raise ValueError("every centre needs a cluster number")
        sorted_rows = sorted(rows, key=lambda row: row[0])
        return cls.of(
            features, [row[1:] for row in sorted_rows], [row[0] for row in sorted_rows]
        )

    @classmethod
    def from_table(
        cls, df: DataFrame, features: Sequence[str], cluster_col: str = CLUSTER
    ) -> Centres:
        """Collect centres from a DataFrame with one row per cluster."""
        rows = collect_at_most(
            df.select(columns([cluster_col, *features])),
            max_centres(features),
            "centres",
        )
        return cls.from_rows(features, rows)

    def moved_to(self, coords: ArrayLike) -> Centres:
        """Return a copy with the same cluster ids and new coordinates."""
        return Centres.of(self.features, coords, self.clusters)

    def padded_to(self, k: int) -> Centres:
        """Pad to at least ``k`` centres by repeating the last. The copies lose tie-breaks, so they stay empty."""
        padding_ids = range(
            self.clusters[-1] + 1, self.clusters[-1] + 1 + k - len(self)
        )
        return Centres.of(
            self.features,
            np.pad(self.coords, ((0, len(padding_ids)), (0, 0)), "edge"),
            [*self.clusters, *padding_ids],
        )

    def on_columns(self, features: Sequence[str]) -> Centres:
        """Return a copy that uses different feature column names."""
        return Centres.of(features, self.coords, self.clusters)

    def largest_shift(self, updated: Centres) -> float:
        """Return the maximum Euclidean distance between a centre and its updated position."""
        return float(np.sqrt(np.square(updated.coords - self.coords).sum(axis=1).max()))

    def to_table(self, spark: SparkSession, **measures: ArrayLike) -> DataFrame:
        """Return a ``(cluster, *features, *measures)`` DataFrame. A measure is a scalar or one value per centre."""
        values = [
            np.array(self.clusters, dtype=np.int32),
            *self.coords.T,
            *(np.full(len(self), measure) for measure in measures.values()),
        ]
        return spark.createDataFrame(
            pa.table(values, names=[CLUSTER, *self.features, *measures])
        )
