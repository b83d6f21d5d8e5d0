"""Jobs that select initial centres for k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.operators import seeding
from flockwise.operators.features import select_fit_points, usable_rows
from flockwise.operators.lloyd import cluster_sums
from flockwise.operators.oversampling import oversampled
from flockwise.plans.tables import FEATURES, read_profiles, readings
from flockwise.runtime import working_set


def random_first_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one usable profile, uniformly and deterministically, for each random seed from 1 to 8."""
    points = usable_rows(read_profiles(spark, data_dir), FEATURES).select(
        "person_id", *FEATURES
    )
    return seeding.random_point(points, "person_id", seeds=range(1, 9))


def nearest_seed_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select four farthest-first seeds, and return the nearest seed and its distance for each non-seed profile."""
    profiles = read_profiles(spark, data_dir)
    seeds = seeding.farthest_first_seeds(profiles, "person_id", FEATURES, k=4)
    return seeding.nearest_seed_distance(profiles, "person_id", FEATURES, seeds)


def farthest_first_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and number eight farthest-first seeds from the usable readings, at most one per ``reading_id``."""
    return seeding.farthest_first_seeds(
        readings(spark, data_dir), "reading_id", FEATURES, k=8
    )


def distance_weighted_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five profiles weighted by squared distance (k-means++), so that outliers are not always selected."""
    return seeding.distance_weighted_seeds(
        read_profiles(spark, data_dir), "person_id", FEATURES, k=5
    ).drop("cluster")


def oversampled_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 200 seeds by oversampling the readings in a few scans, and return each seed's cluster size and cost."""
    with working_set(
        select_fit_points(readings(spark, data_dir), FEATURES), work_per_row=10
    ) as (points, _):
        seeds = oversampled(points, FEATURES, k=200)
        sums = cluster_sums(points, seeds)
    return seeds.to_table(spark, size=sums.sizes, cost=sums.costs).select(
        "cluster", "size", *FEATURES, "cost"
    )
