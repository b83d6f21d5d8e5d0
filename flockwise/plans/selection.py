"""Model selection jobs for the number of clusters, the initialisation and the features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.operators import gap, hierarchy, selection
from flockwise.plans.tables import (
    CHART_FEATURES,
    FEATURES,
    load_centre_set,
    read_profiles,
    readings,
)
from flockwise.runtime import create_local_df
from flockwise.sources.folders import create_unique_folder
from flockwise.sources.stored import SnapshotTable


def scaled_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaled profiles for k from 2 to 9, and return each fit's centres and silhouette score."""
    rows = [
        (trial.k, cluster, size, *centre, trial.silhouette, trial.is_best)
        for trial in selection.try_each_k(
            read_profiles(spark, data_dir), "person_id", FEATURES, method="lib"
        )
        for cluster, (size, centre) in enumerate(
            zip(trial.sizes, trial.model.centres.coords)
        )
    ]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    return create_local_df(
        spark,
        rows,
        f"k int, cluster int, size bigint, {feature_ddl}, silhouette double, is_best boolean",
    )


def lloyd_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deterministic elbow and silhouette curves on two raw features, for k from 2 to 9."""
    return selection.sweep_k(
        read_profiles(spark, data_dir), "person_id", CHART_FEATURES, method="own"
    )


def coreset_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k cheaply by fitting k from 2 to 9 on a weighted coreset and scoring each fit on all readings."""
    return selection.sweep_k_on_coreset(readings(spark, data_dir), FEATURES)


def gap_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap statistic on two raw features for k from 1 to 9, using ten uniform reference datasets."""
    return gap.gap_statistic(
        read_profiles(spark, data_dir), "person_id", CHART_FEATURES
    )


def merge_fine_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 8
) -> DataFrame:
    """Merge the readings' fine clusters hierarchically, and write the ``k``-cluster level to ``coarse_clusters``."""
    merges = hierarchy.merge_clusters(
        readings(spark, data_dir), load_centre_set(spark, data_dir, "fine")
    )
    output = output or create_unique_folder(spark, "merge_fine_clusters")
    SnapshotTable(spark, f"{output}/coarse_clusters").replace(
        hierarchy.coarse_clusters(merges, k).coalesce(1)
    )
    return merges


def best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters with eight random restarts, and flag the run with the lowest cost."""
    runs = selection.compare_restarts(
        read_profiles(spark, data_dir), "person_id", FEATURES, k=4, seeds=range(1, 9)
    )
    return runs.withColumnsRenamed({"seed": "run_no", "first_key": "first_seed_id"})


def feature_pair_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature pair that best separates the profiles into three clusters."""
    return selection.compare_feature_pairs(
        read_profiles(spark, data_dir), "person_id", FEATURES, k=3
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster stability across 20 random 50% subsamples, for k from 2 to 7, to detect spurious clusters."""
    return selection.cluster_stability(
        read_profiles(spark, data_dir), "person_id", FEATURES
    )
