"""Lloyd iterations for a single k-means fit, scanning fewer points as it converges.

Most iterations of a large fit happen near convergence, when the centres barely move. A point whose nearest
centre is closer than any other by more than ``2 * slack`` cannot change cluster until some centre has moved
``slack`` (the triangle inequality, as in Elkan, 2003). These settled points are therefore aggregated once, and
later iterations scan only the active set of points near a cluster boundary. The resulting centres are the same.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from flockwise.centres import Centres
from flockwise.functions.columns import DISTANCE, FIT_ID, POSITION
from flockwise.operators.lloyd import (
    DEFAULT_MAX_ITER,
    DEFAULT_TOL,
    ClusterSums,
    FitResult,
    validate_stopping_criteria,
    cluster_sums,
    aggregate_assignments,
)
from flockwise.operators.scans import filter_boundary_points, assign_nearest_per_fit
from flockwise.runtime import DEFAULT_STORAGE_LEVEL, create_local_df, working_set

log = logging.getLogger(__name__)

# Below this many points, job startup overhead dominates the cost of an iteration.
MIN_ROWS_TO_NARROW = 2_000_000
# Building the active set costs about two iterations, so more than that must remain.
MIN_PASSES_LEFT = 4
# The fit is near convergence once no centre moves by more than this fraction of the RMS point-to-centre distance.
SETTLING_SHIFT = 0.015
# The active set is sized to stay valid for this many more iterations at the current centre shift.
SLACK_IN_SHIFTS = 10


@dataclass(frozen=True)
class IterationResult:
    """The fit after an iteration, its pre-update cost, the largest centre shift and the reassigned point count."""

    fit: FitResult
    cost: float
    shift: float
    n_changed: int | None


@dataclass(frozen=True)
class _ActiveSet:
    """The cached points that may still change cluster, and the precomputed sums of the settled points."""

    points: DataFrame
    settled: ClusterSums
    slack: float

    def holds_for(self, centres: Centres) -> bool:
        return self.settled.centres.largest_shift(centres) <= self.slack

    def completed(self, own: ClusterSums) -> ClusterSums:
        """Merge the active set's sums (``own``) with the settled sums, adjusting settled costs for centre shifts."""
        sizes = self.settled.sizes
        reference_coords = self.settled.centres.coords
        shifts = own.centres.coords - reference_coords
        residual_sums = self.settled.totals - sizes[:, None] * reference_coords
        costs = self.settled.costs + (
            shifts * (sizes[:, None] * shifts - 2 * residual_sums)
        ).sum(axis=1)
        return replace(
            own,
            sizes=own.sizes + sizes,
            totals=own.totals + self.settled.totals,
            costs=own.costs + costs,
        )


def run_lloyd_iterations(
    points: DataFrame,
    start: Centres,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    count_changes: bool = False,
) -> Iterator[IterationResult]:
    """Run k-means on the cached ``points`` and yield each iteration. ``n_changed`` requires ``count_changes``."""
    validate_stopping_criteria(max_iter, tol)
    centres = start
    prev_centres = None
    active_set = None
    with ExitStack() as stack:
        for n_iter in range(1, max_iter + 1):
            if active_set and not active_set.holds_for(centres):
                stack.close()
                active_set = None
            scanned_sums = _compute_cluster_sums(
                active_set.points if active_set else points, centres, prev_centres
            )
            sums = active_set.completed(scanned_sums) if active_set else scanned_sums
            new_centres = sums.means()
            shift = centres.largest_shift(new_centres)
            n_changed = (
                int((sums.tallies if prev_centres else sums.sizes).sum())
                if count_changes
                else None
            )
            cost = float(sums.costs.sum())
            log.info(
                "pass %d read %d points: cost %.6g, largest shift %.3g",
                n_iter,
                scanned_sums.sizes.sum(),
                cost,
                shift,
            )
            yield IterationResult(
                FitResult(new_centres, n_iter, shift <= tol), cost, shift, n_changed
            )
            if shift <= tol:
                return
            if (
                not active_set
                and max_iter - n_iter >= MIN_PASSES_LEFT
                and _is_near_convergence(sums, shift)
            ):
                active_set = stack.enter_context(
                    _cache_active_set(points, sums, SLACK_IN_SHIFTS * shift)
                )
            centres, prev_centres = new_centres, centres if count_changes else None


def fit_centres(
    points: DataFrame,
    start: Centres,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> FitResult:
    """Run k-means on the cached ``points`` until it converges or reaches ``max_iter``."""
    fit = FitResult(start, 0, False)
    for result in run_lloyd_iterations(points, start, max_iter, tol):
        fit = result.fit
    return fit


def compute_iteration_history(
    points: DataFrame,
    start: Centres,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> DataFrame:
    """Run k-means on the cached ``points`` and return ``(pass_no, cost, n_changed, max_shift)`` per iteration."""
    rows = [
        (
            result.fit.n_iter,
            result.cost,
            result.n_changed,
            0.0 if result.fit.converged else result.shift,
        )
        for result in run_lloyd_iterations(
            points, start, max_iter, tol, count_changes=True
        )
    ]
    return create_local_df(
        points.sparkSession,
        rows,
        "pass_no int, cost double, n_changed bigint, max_shift double",
    )


def _compute_cluster_sums(
    points: DataFrame, centres: Centres, prev_centres: Centres | None
) -> ClusterSums:
    """Compute per-cluster sums, also counting reassigned points if ``prev_centres`` is given.

    Labels are never stored, so the previous assignments are recomputed from ``prev_centres``.
    """
    if prev_centres is None:
        return cluster_sums(points, centres)
    prev_assigned_df = (
        assign_nearest_per_fit(points, {0: prev_centres})
        .withColumnRenamed(POSITION, "__before")
        .drop(FIT_ID, DISTANCE)
    )
    assigned_df = assign_nearest_per_fit(
        prev_assigned_df, {0: centres}, filterable=False
    )
    return aggregate_assignments(
        assigned_df, {0: centres}, tally=f"{POSITION} != __before"
    )[0]


def _is_near_convergence(sums: ClusterSums, shift: float) -> bool:
    n_points = sums.sizes.sum()
    rms_distance = math.sqrt(sums.costs.sum() / n_points)
    return (
        n_points >= MIN_ROWS_TO_NARROW
        and shift <= SETTLING_SHIFT * rms_distance < math.inf
    )


@contextmanager
def _cache_active_set(
    points: DataFrame, sums: ClusterSums, slack: float
) -> Iterator[_ActiveSet]:
    """Cache the boundary points for ``sums.centres`` and subtract their sums from ``sums`` to get the settled sums."""
    with working_set(
        filter_boundary_points(points, sums.centres, 2 * slack),
        level=DEFAULT_STORAGE_LEVEL,
    ) as (active_df, _):
        active_sums = cluster_sums(active_df, sums.centres)
        settled = ClusterSums(
            sums.centres,
            sums.sizes - active_sums.sizes,
            sums.totals - active_sums.totals,
            sums.costs - active_sums.costs,
        )
        yield _ActiveSet(active_df, settled, slack)
