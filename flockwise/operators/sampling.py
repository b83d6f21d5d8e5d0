"""Weighted samples (coresets) that approximate a very large table for k-means (Bachem, Lucic and Krause, 2017).

Uniform sampling misses the outliers and small clusters that can account for much of the cost. Importance
sampling selects them with higher probability and lower weight, so that weighted costs stay unbiased.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, rand

from flockwise.centres import Centres
from flockwise.functions.columns import DISTANCE, POSITION, columns
from flockwise.operators.features import select_fit_points
from flockwise.operators.lloyd import DEFAULT_MAX_ITER, cluster_sums, fit_many
from flockwise.operators.oversampling import oversampled
from flockwise.operators.scans import assign_nearest_per_fit
from flockwise.runtime import (
    DEFAULT_STORAGE_LEVEL,
    create_local_df,
    working_set,
    materialise,
)

WEIGHT = "__weight"
COARSE_CENTRES = 12
COARSE_STEPS = 2
MIN_CORESET_ROWS = 100


def importance_sample(
    points: DataFrame, coarse_centres: Centres, expected_rows: float, seed: int = 0
) -> DataFrame:
    """Sample at most ``expected_rows`` on average from ``select_fit_points`` output, adding a ``WEIGHT`` column.

    Half of the probability mass is uniform, a third is proportional to squared distance from
    ``coarse_centres``, and the rest is split equally among their clusters. Within each cluster, the weights
    sum to its true size. An input with no more than ``expected_rows`` rows is returned in full.
    """
    sums = cluster_sums(points, coarse_centres)
    n_points = int(sums.sizes.sum())
    cost = float(sums.costs.sum())
    n_nonempty = int((sums.sizes > 0).sum())
    if n_points <= expected_rows:
        return points.withColumn(WEIGHT, lit(1.0))
    sizes_df = create_local_df(
        points.sparkSession, enumerate(sums.sizes), f"{POSITION} int, __size bigint"
    )
    importance = (
        1 / (2 * n_points)
        + col(DISTANCE) / (3 * cost or 1.0)
        + 1 / (6 * n_nonempty * col("__size"))
    )
    inverse_prob = 1 / col("__chance")
    return (
        assign_nearest_per_fit(points, {0: coarse_centres})
        .join(broadcast(sizes_df), POSITION)
        .withColumn("__chance", least(lit(1.0), importance * expected_rows))
        .filter(rand(seed) < col("__chance"))
        .withColumn(
            WEIGHT,
            inverse_prob
            * col("__size")
            / F.sum(inverse_prob).over(Window.partitionBy(POSITION)),
        )
        .select(*columns(points.columns), WEIGHT)
    )


def coreset(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    max_rows: int,
    seed: int = 0,
) -> DataFrame:
    """Build a coreset of at most ``max_rows`` valid rows, as ``(*id_cols, *features, weight)``.

    Its weighted cost approximates the full cost for any small set of centres, so many values of k can be
    evaluated on the coreset alone. Duplicate rows are merged and their weights summed.
    """
    if max_rows < MIN_CORESET_ROWS:
        raise ValueError(f"max_rows must be at least {MIN_CORESET_ROWS}")

    def merge_duplicates(sample: DataFrame) -> DataFrame:
        return sample.groupBy(columns([*id_cols, *features])).agg(
            F.sum(WEIGHT).alias("weight")
        )

    valid_df = select_fit_points(df, features, keep=id_cols)
    with working_set(valid_df, work_per_row=4) as (points, n_points):
        if n_points <= max_rows:
            return merge_duplicates(valid_df.withColumn(WEIGHT, lit(1.0)))
        coarse_centres = oversampled(
            points, features, COARSE_CENTRES, seed, COARSE_STEPS
        )
        # Target five standard deviations below max_rows so that retries are very rare.
        for attempt in count(seed):
            sample = importance_sample(
                points,
                coarse_centres,
                max_rows - 5 * math.sqrt(max_rows),
                attempt << 32,
            )
            coreset_df = materialise(merge_duplicates(sample), "coreset")
            if coreset_df.count() <= max_rows:
                return coreset_df


def sampled_kmeans(
    df: DataFrame,
    initial_centres: Centres,
    sample_rows: int = 50_000,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = 0,
) -> DataFrame:
    """Fit k-means on a weighted sample and evaluate on all valid rows. Return ``(cluster, *features, size, cost)``.

    The input is scanned three times regardless of the number of iterations, and is never cached.
    """
    points = select_fit_points(df, initial_centres.features)
    with working_set(
        importance_sample(points, initial_centres, sample_rows, seed),
        level=DEFAULT_STORAGE_LEVEL,
    ) as (sample, _):
        centres = fit_many(sample, {0: initial_centres}, max_iter, weight=WEIGHT)[
            0
        ].centres
    sums = cluster_sums(points, centres)
    return centres.to_table(df.sparkSession, size=sums.sizes, cost=sums.costs)
