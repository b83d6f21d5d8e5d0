"""Hierarchical merging, threshold rules and capacity-constrained assignment for supplied centres."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockwise import Centres
from flockwise.functions.transport import solve_transport
from flockwise.operators.capacity import assign_within_capacity
from flockwise.operators.hierarchy import coarse_clusters, merge_clusters
from flockwise.operators.rules import fit_threshold_rules
from tests.support import NAN, assert_same_rows, create_points_df

XY_FEATURES = ["x", "y"]


def make_collinear_points(*x_coords):
    return [(x, 0) for x in x_coords]


def test_merge_ties_break_by_cluster_id_and_hierarchy_can_be_cut_at_any_k(spark):
    centres = Centres.of(
        XY_FEATURES, make_collinear_points(12, 0, 2, 10, 99), [1, 3, 4, 7, 8]
    )
    merges = merge_clusters(
        create_points_df(spark, make_collinear_points(0, 2, 10, 12, NAN)), centres
    )
    expected = [
        (1, 1, 7, 2, 11.0, 0.0, 2.0, 3, 2.0),
        (2, 3, 4, 2, 1.0, 0.0, 2.0, 2, 4.0),
    ]
    assert_same_rows(merges, [*expected, (3, 1, 3, 4, 6.0, 0.0, 100.0, 1, 104.0)])
    for k, coarse_labels in {
        1: [1, 1, 1, 1],
        2: [1, 3, 3, 1],
        3: [1, 3, 4, 1],
        9: [1, 3, 4, 7],
    }.items():
        assert_same_rows(coarse_clusters(merges, k), zip([1, 3, 4, 7], coarse_labels))


def test_threshold_rules_stop_splitting_at_pure_nodes(spark):
    rules_df = fit_threshold_rules(
        create_points_df(spark, make_collinear_points(0, 1, 1, 9, None)),
        Centres.of(XY_FEATURES, make_collinear_points(0, 10), [2, 5]),
    )
    expected = [(1, "x", None, 1.0, 2, 3, 3), (2, "x", 1.0, None, 5, 1, 1)]
    assert_same_rows(
        rules_df,
        [*expected, (1, "y", None, None, 2, 3, 3), (2, "y", None, None, 5, 1, 1)],
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(2, 4))
def test_solve_transport_matches_brute_force_optimum(seed, capacity):
    costs = np.random.default_rng(seed).integers(1, 7, (4, 3)).astype(float)
    sizes = np.array([1, 2, 2, 1])
    flows, dual_prices = solve_transport(costs, sizes, capacity)
    point_costs = np.repeat(costs, sizes, axis=0)
    feasible = [
        assignment
        for assignment in product(range(3), repeat=6)
        if np.bincount(assignment).max() <= capacity
    ]
    min_cost = min(point_costs[range(6), assignment].sum() for assignment in feasible)
    assert (
        (flows.sum(axis=1) == sizes).all()
        and flows.sum(axis=0).max() <= capacity
        and flows.min() >= 0
    )
    assert (flows * costs).sum() == min_cost
    assert sizes @ (costs + dual_prices).min(
        axis=1
    ) - capacity * dual_prices.sum() == pytest.approx(min_cost)


def test_assignment_splits_duplicate_points_and_rejects_insufficient_capacity(spark):
    df = create_points_df(spark, make_collinear_points(*[0] * 7, NAN))
    centres = Centres.of(XY_FEATURES, make_collinear_points(3, 1, 2, 50))
    assigned_df = assign_within_capacity(df, "id", centres, 3).drop("id")
    assert_same_rows(assigned_df, [(1, 1.0, 1)] * 3 + [(2, 2.0, 1)] * 3 + [(0, 3.0, 1)])
    with pytest.raises(ValueError, match="cannot hold"):
        assign_within_capacity(df, "id", centres, 1)
