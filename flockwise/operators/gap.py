"""Selection of k using the gap statistic (Tibshirani, Walther and Hastie, 2001), which can also select k = 1."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from flockwise.functions.columns import FIT_ID, KEY, column, columns
from flockwise.functions.draws import digest_fraction
from flockwise.operators.features import select_fit_points
from flockwise.operators.lloyd import get_final_centres, fit_many, compute_sums_per_fit
from flockwise.operators.seeding import farthest_first_per_fit, seeds_to_centres
from flockwise.operators.selection import SEARCH_MAX_ITER
from flockwise.runtime import create_local_df, working_set

GAP_SCHEMA = "k int, cost double, gap double, gap_error double, is_best boolean"


def gap_statistic(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    max_k: int = 10,
    uniform_sets: int = 10,
    max_iter: int = SEARCH_MAX_ITER,
) -> DataFrame:
    """Return ``(k, cost, gap, gap_error, is_best)`` for every k below both ``max_k`` and the distinct point count.

    The gap is the mean log cost of uniform reference datasets in the same bounding box, minus the observed
    log cost. The best k is the smallest with ``gap(k) >= gap(k + 1) - gap_error(k + 1)``, or the largest if none
    qualifies. Reference points are hashed from the keys, so the result is deterministic. All fits share their scans.
    """
    datasets = _with_reference_datasets(
        select_fit_points(table, features, key), features, uniform_sets
    )
    with working_set(datasets, work_per_row=max_k) as (points, _):
        seeds = farthest_first_per_fit(points, features, range(uniform_sets + 1), max_k)
        ks = range(1, sum(seed.distance != 0 for seed in seeds.get(0, [])))
        if not ks:
            return create_local_df(table.sparkSession, [], GAP_SCHEMA)
        initial_centres = {
            dataset_id * max_k + k: seeds_to_centres(seeds[dataset_id][:k], features)
            for dataset_id in sorted(seeds)
            for k in ks
        }
        fit_points = points.withColumn(
            FIT_ID,
            expr(
                f"explode(sequence({FIT_ID} * {max_k} + 1, {FIT_ID} * {max_k} + {ks[-1]}))"
            ),
        )
        sums = compute_sums_per_fit(
            fit_points,
            get_final_centres(fit_many(fit_points, initial_centres, max_iter)),
        )

    costs = np.array([sums[fit_id].costs.sum() for fit_id in initial_centres]).reshape(
        -1, len(ks)
    )
    log_costs = np.log(costs[0])
    ref_log_costs = np.log(costs[1:])
    gaps = ref_log_costs.mean(axis=0) - log_costs
    errors = ref_log_costs.std(axis=0) * math.sqrt(1 + 1 / uniform_sets)
    best_k = ks[np.append(gaps[:-1] >= (gaps - errors)[1:], True).argmax()]
    return create_local_df(
        table.sparkSession,
        zip(ks, costs[0], gaps, errors, [k == best_k for k in ks]),
        GAP_SCHEMA,
    )


def _with_reference_datasets(
    points: DataFrame, features: Sequence[str], n_datasets: int
) -> DataFrame:
    """Return the points as ``FIT_ID`` 0, plus ``n_datasets`` uniform datasets of the same size, numbered from 1."""
    bounds = points.agg(
        *[array(F.min(feature), F.max(feature)) for feature in columns(features)]
    ).first()
    feature_exprs = {}
    for name, (low, high) in zip(features, bounds):
        fraction = digest_fraction(
            col(KEY), concat_ws(":", col(FIT_ID).cast("string"), lit(name))
        )
        feature_exprs[name] = when(col(FIT_ID) == 0, column(name)).otherwise(
            low + (lit(high) - low) * fraction
        )
    return points.withColumn(
        FIT_ID, explode(sequence(lit(0), lit(n_datasets)))
    ).withColumns(feature_exprs)
