"""The fitted model that every clustering method returns."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flockwise.centres import Centres
from flockwise.functions.columns import CLUSTER
from flockwise.operators.assignment import assign_clusters
from flockwise.operators.features import check_features, select_fit_points
from flockwise.operators.lloyd import ClusterSums, cluster_sums
from flockwise.operators.scaling import Scaling
from flockwise.runtime import create_local_df
from flockwise.sources.stored import SnapshotTable

UNITS = ("model", "input")

MODEL_SCHEMA = (
    "features array<string>, clusters array<int>, coords array<array<double>>,"
    " deviations array<double>, minima array<double>, n_iter int, converged boolean"
)


@dataclass(frozen=True)
class ClusterModel:
    """A fitted clustering model. If ``scaling`` is set, centres are in scaled units and input is scaled to match.

    ``sizes`` holds the number of training points per cluster, if computed during fitting. It is not saved.
    """

    centres: Centres
    n_iter: int = 0
    converged: bool = False
    scaling: Scaling | None = None
    sizes: np.ndarray | None = field(default=None, compare=False)

    @property
    def features(self) -> list[str]:
        """The feature column names, in order."""
        return list(self.centres.features)

    def transform(
        self, df: DataFrame, cluster_col: str = CLUSTER, distance_col: str | None = None
    ) -> DataFrame:
        """Add each row's cluster, and optionally its distance in model units, to a batch or streaming DataFrame.

        Rows with a null, NaN or infinite feature get nulls. Raises an error if a feature column is missing.
        """
        if self.scaling is None:
            return assign_clusters(df, self.centres, cluster_col, distance_col)
        check_features(df, self.features)
        scaled_cols = [f"__scaled{axis}" for axis in range(len(self.features))]
        scaled_df = self.scaling.transform(df, scaled_cols)
        return assign_clusters(
            scaled_df, self.centres.on_columns(scaled_cols), cluster_col, distance_col
        ).drop(*scaled_cols)

    def measure(self, df: DataFrame) -> ClusterSums:
        """Count the valid rows nearest to each centre and sum their squared distances, in a single scan."""
        prepared_df = (
            self.scaling.transform(select_fit_points(df, self.features))
            if self.scaling
            else df
        )
        return cluster_sums(select_fit_points(prepared_df, self.features), self.centres)

    def centres_in(self, units: str) -> Centres:
        """Return the centres in ``'model'`` units (as fitted) or ``'input'`` units (unscaled)."""
        if units not in UNITS:
            raise ValueError(f"units must be one of {UNITS}, got {units!r}")
        return (
            self.scaling.to_input_units(self.centres)
            if units == "input" and self.scaling
            else self.centres
        )

    def centroid_table(self, spark: SparkSession, units: str = "model") -> DataFrame:
        """Return the centres as a DataFrame with columns ``(cluster, *features)``."""
        return self.centres_in(units).to_table(spark)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including its feature order, overwriting any existing model at ``path``."""
        scaling_params = (
            (self.scaling.deviations, self.scaling.minima)
            if self.scaling
            else (None, None)
        )
        row = (
            self.features,
            self.centres.clusters,
            self.centres.coords.tolist(),
            *scaling_params,
            self.n_iter,
            self.converged,
        )
        SnapshotTable(spark, path).replace(create_local_df(spark, [row], MODEL_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        """Load the latest fully saved model from ``path``. Raises ``FileNotFoundError`` if there is none."""
        row = SnapshotTable(spark, path).read().first()
        scaling = (
            Scaling(tuple(row.features), tuple(row.deviations), tuple(row.minima))
            if row.deviations
            else None
        )
        return cls(
            Centres.of(row.features, row.coords, row.clusters),
            row.n_iter,
            row.converged,
            scaling,
        )
