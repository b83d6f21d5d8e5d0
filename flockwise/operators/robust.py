"""Outlier-robust variants of k-means: k-medians and trimmed k-means."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from flockwise.centres import Centres
from flockwise.functions.columns import DISTANCE, FIT_ID, POSITION, quoted
from flockwise.functions.metrics import CITY_BLOCK
from flockwise.operators.features import select_fit_points
from flockwise.operators.lloyd import (
    cluster_sums,
    iterate_until_converged,
    aggregate_assignments,
)
from flockwise.operators.quantiles import (
    LOWER_MEDIAN_POSITION,
    compute_order_statistics,
    quantile_position_sql,
)
from flockwise.operators.scaling import Scaling
from flockwise.operators.scans import (
    Fits,
    assign_nearest_per_fit,
    with_parameter_columns,
)
from flockwise.runtime import working_set


def k_medians(df: DataFrame, initial_centres: Centres, max_iter: int = 20) -> DataFrame:
    """Fit k-medians using Manhattan distance and exact lower medians. Return ``(cluster, *features, size, cost)``.

    An empty cluster keeps its previous centre. Each median search starts within one standard deviation
    of the previous value, which takes a single scan for data with only a few decimal places.
    """
    n_features = len(initial_centres.features)
    structs_sql = ", ".join(
        f"struct({POSITION} * {n_features} + {axis}, {quoted(name)} AS v)"
        for axis, name in enumerate(initial_centres.features)
    )
    with working_set(
        select_fit_points(df, initial_centres.features), work_per_row=n_features
    ) as (points, _):
        stddevs = np.tile(
            Scaling.fit(points, initial_centres.features).deviations,
            len(initial_centres),
        )

        def update_centres(fits: Fits) -> Fits:
            coords = fits[0].coords.flatten()
            values = assign_nearest_per_fit(points, fits, CITY_BLOCK).selectExpr(
                f"inline(array({structs_sql})) AS (group, value)"
            )
            initial_ranges = dict(enumerate(zip(coords - stddevs, coords + stddevs)))
            for group, (median,) in compute_order_statistics(
                values, [LOWER_MEDIAN_POSITION], initial_ranges
            ).items():
                coords[group] = median
            return {0: initial_centres.moved_to(coords.reshape(-1, n_features))}

        centres = iterate_until_converged(
            update_centres, {0: initial_centres}, max_iter, tol=0.0
        )[0].centres
        sums = cluster_sums(points, centres, CITY_BLOCK)
    return centres.to_table(df.sparkSession, size=sums.sizes, cost=sums.costs)


def trimmed_kmeans(
    df: DataFrame,
    initial_centres: Centres,
    kept_share: Fraction = Fraction(99, 100),
    passes: int = 10,
) -> DataFrame:
    """Fit k-means, excluding the farthest points in each iteration (Cuesta-Albertos et al., 1997).

    The cutoff for an iteration is the exact distance at rank ``ceiling(kept_share * n)`` among all n points.
    Points strictly beyond it are excluded from the centre update. Returns ``(cluster, *features, n_kept,
    n_trimmed, cutoff)`` for the last iteration.
    """
    if passes < 1 or not 0 < kept_share <= 1:
        raise ValueError(
            "passes must be positive, and kept_share above 0 and at most 1"
        )
    centres, initial_ranges = initial_centres, None
    with working_set(
        select_fit_points(df, initial_centres.features), work_per_row=2
    ) as (points, _):
        for _ in range(passes):
            fits = {0: centres}
            assigned = assign_nearest_per_fit(points, fits)
            distances = assigned.selectExpr(
                f"{FIT_ID} AS group", f"sqrt({DISTANCE}) AS value"
            )
            (cutoff,) = compute_order_statistics(
                distances, [quantile_position_sql(kept_share)], initial_ranges
            ).get(0, [np.nan])
            is_trimmed = f"sqrt({DISTANCE}) > __cutoff"
            with_cutoff = with_parameter_columns(
                assigned.drop(FIT_ID), ["__cutoff"], {0: [cutoff]}
            )
            sums = aggregate_assignments(
                with_cutoff, fits, weight=f"if({is_trimmed}, 0D, 1D)", tally=is_trimmed
            )[0]
            centres = sums.means()
            shift = fits[0].largest_shift(centres)
            if shift == 0:
                break
            # No distance can change by more than the largest centre shift, so the same bound applies to the cutoff.
            initial_ranges = {0: (cutoff - shift, cutoff + shift)}
    result_df = centres.to_table(
        df.sparkSession,
        n_kept=sums.sizes.astype(np.int64),
        n_trimmed=sums.tallies,
        cutoff=cutoff,
    )
    return result_df.replace(np.nan, None, "cutoff")
