"""Capacity-constrained assignment of points to fixed centres, with provably near-optimal cost.

At the optimum, each centre has a price (dual variable) and each point is assigned to the centre that minimises
squared distance plus price. Points with the same assignment under every price vector tried so far form a group.
Allocating the groups is a small transportation problem whose solution gives an assignment and improved prices,
which the next scan uses to refine the groups. Every price vector also gives a lower bound on the cost, which
provides the stopping criterion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    expr,
    sqrt,
)

from flockwise.centres import MAX_CENTRE_VALUES, Centres
from flockwise.functions.columns import CLUSTER, DISTANCES, KEY
from flockwise.functions.kernels import to_matrix
from flockwise.functions.transport import solve_transport
from flockwise.operators.assignment import cluster_id_at
from flockwise.operators.features import select_fit_points
from flockwise.operators.ordering import with_row_numbers
from flockwise.operators.scans import with_distances_per_fit
from flockwise.runtime import collect_at_most, create_local_df, working_set

# Number of random perturbations of the latest prices to also try in each scan, which reduces the number of scans.
NEARBY_PRICES = 5
MAX_SCANS = 100


def assign_within_capacity(
    df: DataFrame,
    key_col: str,
    centres: Centres,
    capacity: int,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return ``(key, cluster, distance, nearest_cluster)`` for valid rows, with at most ``capacity`` per cluster.

    The sum of squared distances is within a relative ``tolerance`` of the optimum. Rows with identical
    coordinates may be assigned to different clusters.
    """
    distances_df = with_distances_per_fit(
        select_fit_points(df, centres.features, key_col), {0: centres}
    ).select(KEY, DISTANCES)
    with working_set(distances_df) as (points_df, n_points):
        if n_points > capacity * len(centres):
            raise ValueError(
                f"{len(centres)} clusters of {capacity} cannot hold {n_points} points"
            )
        price_history, flows = (
            _search_prices(points_df, len(centres), capacity, tolerance)
            if n_points
            else ([], {})
        )
    plans = [
        (group, np.flatnonzero(flow).tolist(), np.cumsum(flow[flow > 0]).tolist())
        for group, flow in flows.items()
    ]
    planned_df = distances_df.withColumn(
        "group", _assignment_group_key(price_history)
    ).join(
        broadcast(
            create_local_df(
                df.sparkSession,
                plans,
                "group long, targets array<int>, ends array<long>",
            )
        ),
        "group",
    )
    # When a group is split across centres, its first target gets the rows with the lowest cost relative to the last.
    cost_diff = expr(f"{DISTANCES}[targets[0]] - {DISTANCES}[element_at(targets, -1)]")
    multi_target_df = planned_df.filter("size(targets) > 1").withColumn(
        "leaning", cost_diff
    )
    ranked_df = with_row_numbers(multi_target_df, "group", ["leaning", KEY], "number")
    nearest_position = expr(
        f"int(array_position({DISTANCES}, array_min({DISTANCES}))) - 1"
    )
    assigned_df = (
        planned_df.filter("size(targets) = 1")
        .selectExpr(KEY, DISTANCES, "targets[0] AS target")
        .union(
            ranked_df.selectExpr(
                KEY, DISTANCES, "targets[size(filter(ends, last -> last < number))]"
            )
        )
    )
    return assigned_df.select(
        col(KEY).alias(key_col),
        cluster_id_at(centres, col("target")).alias(CLUSTER),
        sqrt(col(DISTANCES)[col("target")]).alias("distance"),
        cluster_id_at(centres, nearest_position).alias("nearest_cluster"),
    )


def _search_prices(
    points_df: DataFrame, k: int, capacity: int, tolerance: float
) -> tuple[list[np.ndarray], dict]:
    """Return the price vectors that define the final groups, and each group's point count per centre."""
    rng, price_history = np.random.default_rng(0), [np.zeros(k)]
    mean_costs = array(*[avg(col(DISTANCES)[position]) for position in range(k)])
    for _ in range(MAX_SCANS):
        grouped = points_df.select(
            _assignment_group_key(price_history).alias("group"), DISTANCES
        ).groupBy("group")
        rows = collect_at_most(
            grouped.agg(count("*"), mean_costs), MAX_CENTRE_VALUES // k, "groups"
        )
        group_keys, sizes, costs = map(np.array, zip(*sorted(rows)))
        flows, prices = solve_transport(costs, sizes, capacity)
        lower_bound = max(
            sizes @ (costs + p).min(axis=1) - capacity * p.sum() for p in price_history
        )
        if (flows * costs).sum() <= (1 + tolerance) * lower_bound:
            return price_history, dict(zip(group_keys.tolist(), flows))
        perturbed_prices = (
            prices
            + rng.normal(size=(NEARBY_PRICES, k))
            * np.abs(prices - price_history[-1]).mean()
            / 2
        )
        price_history += [*np.maximum(perturbed_prices, 0), prices]
    raise RuntimeError(
        f"no assignment within {tolerance} of the least cost was found in {MAX_SCANS} scans"
    )


def _assignment_group_key(price_history: list[np.ndarray]) -> Column:
    """Return a hash of the centres a point is assigned to under each price vector."""
    hash_codes = [
        np.random.default_rng(i).integers(1 << 62, size=len(p))
        for i, p in enumerate(price_history)
    ]

    @arrow_udf("long")
    def hash_assignments(distances: pa.Array) -> pa.Array:
        squared_distances = to_matrix(distances)
        group_keys = np.zeros(len(distances), np.int64)
        for prices, codes in zip(price_history, hash_codes):
            group_keys ^= codes[(squared_distances + prices).argmin(axis=1)]
        return pa.array(group_keys)

    return hash_assignments(DISTANCES)
