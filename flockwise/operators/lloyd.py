"""Lloyd's algorithm (1982) implemented as a loop of Spark aggregations.

Each iteration scans the cached points once. Each task assigns its rows and partially aggregates them by
cluster, so only a few rows per task are shuffled, regardless of cluster skew. Multiple fits over the same
points share their scans, and converged fits are excluded from later iterations.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, expr, lit, sqrt

from flockwise.centres import Centres
from flockwise.functions.columns import (
    CLUSTER,
    DISTANCE,
    FIT_ID,
    POSITION,
    column,
    coords_sql,
    quoted,
)
from flockwise.functions.kernels import (
    find_nearest_centres,
    split_by_fit,
    sum_by_position,
)
from flockwise.functions.metrics import SQUARED_EUCLIDEAN, Metric, squared_distance
from flockwise.operators.features import select_fit_points
from flockwise.operators.scans import (
    Fits,
    get_shared_features,
    is_unrolled,
    assign_nearest_per_fit,
    with_fit_id,
)

log = logging.getLogger(__name__)

DEFAULT_MAX_ITER = 100
# Floating-point sums vary slightly with summation order, so shifts this small are treated as zero.
DEFAULT_TOL = 1e-9


@dataclass(frozen=True)
class ClusterSums:
    """Per-cluster aggregates from a single scan.

    ``sizes`` holds the row counts or total weights, ``totals`` the coordinate sums, ``costs`` the summed
    metric values, and ``tallies`` the number of rows matching an optional condition.
    """

    centres: Centres
    sizes: np.ndarray
    totals: np.ndarray
    costs: np.ndarray
    tallies: np.ndarray | None = None

    def means(self) -> Centres:
        """Return the centres updated to their cluster means. Empty clusters keep their current centre."""
        sizes = self.sizes[:, None]
        return self.centres.moved_to(
            np.divide(
                self.totals, sizes, out=self.centres.coords.copy(), where=sizes > 0
            )
        )


@dataclass(frozen=True)
class FitResult:
    """The outcome of an iterative fit. ``n_iter`` includes the last iteration, even if no centre moved in it."""

    centres: Centres
    n_iter: int
    converged: bool


def aggregate_assignments(
    assignments: DataFrame, fits: Fits, weight: str | None = None, tally: str = "false"
) -> dict[int, ClusterSums]:
    """Aggregate the output of ``assign_nearest_per_fit``, collecting one row per centre to the driver.

    ``weight`` is a SQL expression for the row weight. ``tally`` is a SQL predicate whose matching rows are counted.
    """
    features = [quoted(name) for name in get_shared_features(fits)]
    weight_factor = f" * ({weight})" if weight else ""
    agg_exprs = [
        f"sum({weight})" if weight else "count(*)",
        f"array({', '.join(f'sum({name}{weight_factor})' for name in features)})",
        f"sum({DISTANCE}{weight_factor})",
        f"count_if({tally})",
    ]
    sums_by_fit = {
        fit_id: ClusterSums(
            centres,
            sizes=np.zeros(len(centres), dtype=float if weight else np.int64),
            totals=np.zeros(centres.coords.shape),
            costs=np.zeros(len(centres)),
            tallies=np.zeros(len(centres), dtype=np.int64),
        )
        for fit_id, centres in fits.items()
    }
    for fit_id, position, *values in (
        assignments.groupBy(FIT_ID, POSITION).agg(*map(expr, agg_exprs)).collect()
    ):
        sums = sums_by_fit[fit_id]
        (
            sums.sizes[position],
            sums.totals[position],
            sums.costs[position],
            sums.tallies[position],
        ) = values
    return sums_by_fit


def compute_sums_per_fit(
    points: DataFrame,
    fits: Fits,
    metric: Metric = SQUARED_EUCLIDEAN,
    weight: str | None = None,
) -> dict[int, ClusterSums]:
    """Assign the points to their nearest centre in each fit and aggregate by cluster, in a single scan."""
    if weight or is_unrolled(points, fits):
        return aggregate_assignments(
            assign_nearest_per_fit(points, fits, metric, filterable=False), fits, weight
        )
    return _aggregate_arrow_batches(points, fits, metric)


def _aggregate_arrow_batches(
    points: DataFrame, fits: Fits, metric: Metric
) -> dict[int, ClusterSums]:
    """Assign and aggregate each Arrow batch in the Python worker, to avoid sending its rows back to the JVM."""
    coords = {fit_id: centres.coords for fit_id, centres in fits.items()}

    def init_sums() -> dict[int, np.ndarray]:
        """Return a zeroed matrix per fit, with one row per centre: count, cost and coordinate sums."""
        return {
            fit_id: np.zeros((len(matrix), 2 + matrix.shape[1]))
            for fit_id, matrix in coords.items()
        }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = init_sums()
        for batch in batches:
            for fit_id, _, fit_points in split_by_fit(*batch.columns):
                positions, distances = find_nearest_centres(
                    fit_points, coords[fit_id], metric
                )
                values = np.hstack([np.ones(distances.shape), distances, fit_points])
                partial_sums[fit_id] += sum_by_position(
                    positions, values, len(coords[fit_id])
                )
        for fit_id, matrix in partial_sums.items():
            indices = np.flatnonzero(matrix)
            yield pa.record_batch(
                [np.full(len(indices), fit_id), indices, matrix.flat[indices]],
                ["fit", "slot", "value"],
            )

    input_df = with_fit_id(points, fits).selectExpr(
        FIT_ID, coords_sql(points, get_shared_features(fits))
    )
    partial_sums_df = input_df.mapInArrow(
        aggregate_partition, "fit bigint, slot bigint, value double"
    )
    sums_by_fit = init_sums()
    for fit_id, index, value in (
        partial_sums_df.groupBy("fit", "slot").sum("value").collect()
    ):
        sums_by_fit[fit_id].flat[index] = value
    return {
        fit_id: ClusterSums(
            fits[fit_id],
            sizes=matrix[:, 0].astype(np.int64),
            totals=matrix[:, 2:],
            costs=matrix[:, 1],
        )
        for fit_id, matrix in sums_by_fit.items()
    }


def cluster_sums(
    points: DataFrame, centres: Centres, metric: Metric = SQUARED_EUCLIDEAN
) -> ClusterSums:
    """Assign the points to a single set of centres and aggregate by cluster."""
    return compute_sums_per_fit(points, {0: centres}, metric)[0]


def validate_stopping_criteria(max_iter: int, tol: float) -> None:
    """Raise ``ValueError`` if ``max_iter`` is negative, or if ``tol`` is negative or NaN."""
    if max_iter < 0 or not tol >= 0:
        raise ValueError("max_iter and tol must not be negative")


def iterate_until_converged(
    update_fn: Callable[[Fits], Fits], initial_centres: Fits, max_iter: int, tol: float
) -> dict[int, FitResult]:
    """Apply ``update_fn`` to each fit until no centre moves more than ``tol``, or for ``max_iter`` iterations."""
    validate_stopping_criteria(max_iter, tol)
    fits = {
        fit_id: FitResult(centres, 0, False)
        for fit_id, centres in initial_centres.items()
    }
    for n_iter in range(1, max_iter + 1):
        active_fits = {
            fit_id: fit.centres for fit_id, fit in fits.items() if not fit.converged
        }
        if not active_fits:
            break
        log.info(
            "pass %d: %d of %d fits are still moving",
            n_iter,
            len(active_fits),
            len(fits),
        )
        for fit_id, new_centres in update_fn(active_fits).items():
            fits[fit_id] = FitResult(
                new_centres,
                n_iter,
                active_fits[fit_id].largest_shift(new_centres) <= tol,
            )
    return fits


def fit_many(
    points: DataFrame,
    initial_centres: Fits,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    weight: str | None = None,
) -> dict[int, FitResult]:
    """Run k-means from each set of initial centres, sharing one scan of the cached ``points`` per iteration."""

    def update_centres(fits: Fits) -> Fits:
        return {
            fit_id: sums.means()
            for fit_id, sums in compute_sums_per_fit(
                points, fits, weight=weight
            ).items()
        }

    return iterate_until_converged(update_centres, initial_centres, max_iter, tol)


def get_final_centres(fits: Mapping[int, FitResult]) -> dict[int, Centres]:
    """Return the final centres of each fit, keyed by fit ID."""
    return {fit_id: fit.centres for fit_id, fit in fits.items()}


def update_centroids(table: DataFrame, centres: Centres) -> DataFrame:
    """Run one k-means iteration over the valid rows and return ``(cluster, *features, size)``."""
    sums = cluster_sums(select_fit_points(table, centres.features), centres)
    return sums.means().to_table(table.sparkSession, size=sums.sizes)


def centroid_shift(
    old_df: DataFrame,
    new_df: DataFrame,
    features: Sequence[str],
    tol: float = DEFAULT_TOL,
) -> DataFrame:
    """Compare two DataFrames of centres by cluster ID and return ``(cluster, shift, converged, all_converged)``.

    A cluster present in only one input gets a null shift and is marked as not converged.
    """
    new_cols = [f"__new{axis}" for axis in range(len(features))]
    renamed = new_df.select(
        CLUSTER, *[column(name).alias(alias) for name, alias in zip(features, new_cols)]
    )
    shifts = (
        old_df.join(renamed, CLUSTER, "full")
        .select(CLUSTER, sqrt(squared_distance(features, new_cols)).alias("shift"))
        .withColumn("converged", coalesce(col("shift") <= tol, lit(False)))
    )
    return shifts.withColumn(
        "all_converged", shifts.select(bool_and("converged")).scalar()
    )
