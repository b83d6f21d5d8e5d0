"""Transportation solver: minimum-cost allocation of a bounded number of groups to a few capacity-limited centres."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# Each extra hop must save this fraction of the median cost, so rounding error cannot create negative cycles.
MIN_COST_REDUCTION = 1e-9


def solve_transport(
    costs: np.ndarray, group_sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member count allocated from each group to each centre, and the shadow price of each centre's capacity.

    ``costs`` holds the per-member cost for every group and centre. Each group starts at its cheapest centre, and
    any excess then moves along shortest paths to centres with spare capacity, which preserves optimality.
    """
    allocation = np.zeros(costs.shape, np.int64)
    allocation[np.arange(len(costs)), costs.argmin(axis=1)] = group_sizes
    margin = MIN_COST_REDUCTION * np.median(costs)
    while True:
        slack = capacity - allocation.sum(axis=0)
        cheapest_groups, edge_costs = _find_cheapest_moves(costs, allocation)
        prices, next_hop = _find_shortest_paths(
            slack > 0 if slack.any() else np.arange(len(slack)) == 0,
            edge_costs + margin,
        )
        if slack.min() >= 0:
            return allocation, np.maximum(prices - prices.min(), 0)
        path = [slack.argmin()]
        while slack[path[-1]] <= 0:
            path.append(next_hop[path[-1]])
        moves = [
            (cheapest_groups[source, target], source, target)
            for source, target in pairwise(path)
        ]
        flow = min(
            -slack[path[0]],
            slack[path[-1]],
            *[allocation[group, source] for group, source, _ in moves],
        )
        for group, source, target in moves:
            allocation[group, [source, target]] += (-flow, flow)


def _find_cheapest_moves(
    costs: np.ndarray, allocation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cheapest group to move, and the cost of moving it, for each (source, target) pair of centres."""
    k = costs.shape[1]
    cheapest_groups = np.zeros((k, k), int)
    edge_costs = np.full((k, k), np.inf)
    for source in range(k):
        if len(source_groups := np.flatnonzero(allocation[:, source])):
            cost_deltas = costs[source_groups] - costs[source_groups, source, None]
            cheapest_groups[source], edge_costs[source] = source_groups[
                cost_deltas.argmin(axis=0)
            ], cost_deltas.min(axis=0)
    return cheapest_groups, edge_costs


def _find_shortest_paths(
    is_sink: np.ndarray, edge_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each centre's shortest distance to a sink and the next hop on that path, using Bellman-Ford."""
    distances = np.where(is_sink, 0.0, np.inf)
    next_hop = np.arange(len(edge_costs))
    for _ in range(len(edge_costs)):
        path_costs = edge_costs + distances
        is_shorter = ~is_sink & (path_costs.min(axis=1) < distances)
        distances = np.where(is_shorter, path_costs.min(axis=1), distances)
        next_hop = np.where(is_shorter, path_costs.argmin(axis=1), next_hop)
    return distances, next_hop
