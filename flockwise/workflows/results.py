"""Write clustering results to storage and score new data with a saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flockwise.model import ClusterModel
from flockwise.sources.stored import SnapshotTable

# Column in the labels table holding each row's distance to its assigned centre, in the model's units.
CENTRE_DISTANCE = "centre_distance"


@dataclass(frozen=True)
class StoredClustering:
    """A model with its ``labels`` and its ``centres`` in input units, both read back from storage."""

    model: ClusterModel
    labels: DataFrame
    centres: DataFrame


def store_clustering(
    df: DataFrame, model: ClusterModel, output_path: str
) -> StoredClustering:
    """Overwrite the ``labels`` and ``centres`` tables under ``output_path``. All methods use the same schemas."""
    spark = df.sparkSession
    centres = SnapshotTable(spark, f"{output_path}/centres").replace(
        model.centroid_table(spark, "input").coalesce(1)
    )
    return StoredClustering(model, _store_labels(df, model, output_path), centres)


def score_with_saved_model(
    df: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score ``df`` with a saved model, overwrite the ``labels`` table under ``output_path``, and read it back."""
    return _store_labels(
        df, ClusterModel.load(df.sparkSession, model_path), output_path
    )


def _store_labels(df: DataFrame, model: ClusterModel, output_path: str) -> DataFrame:
    labelled_df = model.transform(df, distance_col=CENTRE_DISTANCE)
    return SnapshotTable(df.sparkSession, f"{output_path}/labels").replace(labelled_df)
