import re

import numpy as np
import pytest

from flockwise import lloyd_kmeans, sweep_k
from flockwise.errors import InvalidClusterCount
from flockwise.functions.columns import FIT_ID
from flockwise.operators import seeding
from flockwise.operators.features import select_fit_points
from flockwise.operators.gap import gap_statistic
from flockwise.operators.selection import (
    cluster_stability,
    compare_feature_pairs,
    compare_restarts,
    sweep_k_on_coreset,
)
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    make_blobs,
    collect_matrix,
    matrix_to_df,
    get_physical_plan,
    create_points_df,
)

XY_FEATURES = ["x", "y"]


def make_three_blobs(n_rows=150):
    centres = np.array([(0, 0), (30, 0), (15, 26)])
    return (
        centres[np.arange(n_rows) % 3]
        + np.random.default_rng(8).normal(size=(n_rows, 2))
    ).round(2)


@pytest.mark.parametrize("width", [2, 25], ids=["unrolled", "arrow"])
def test_sweep_with_shared_scans_matches_separate_fits(spark, width):
    matrix = make_blobs(9, 120, width, 3)
    df, features = matrix_to_df(spark, matrix)
    expected = []
    for k in range(2, 6):
        centres, _ = brute_force.kmeans(matrix, k, 20)
        labels = brute_force.squares(matrix, centres).argmin(axis=1)
        expected.append(
            (
                k,
                brute_force.cost(matrix, centres),
                brute_force.silhouettes(matrix, labels).mean(),
            )
        )
    assert_same_rows(sweep_k(df, "id", features, 2, 6, "own").drop("is_best"), expected)


@pytest.mark.parametrize("method", ["own", "lib"])
def test_sweep_finds_three_clusters_and_excludes_max_k(spark, method):
    sweep_df = sweep_k(
        create_points_df(spark, [*make_three_blobs(), (NAN, 0)]),
        "id",
        XY_FEATURES,
        max_k=5,
        method=method,
    )
    assert_same_rows(
        sweep_df.select("k", "is_best"), [(2, False), (3, True), (4, False)]
    )


@pytest.mark.parametrize("method", ["own", "lib"])
def test_identical_points_have_null_silhouette_and_no_best_k(spark, method):
    sweep_df = sweep_k(
        create_points_df(spark, [(1, 1)] * 3), "id", XY_FEATURES, method=method
    )
    assert_same_rows(sweep_df, [(2, 0.0, None, False), (3, 0.0, None, False)])


def test_coreset_sweep_is_evaluated_on_full_dataset(spark):
    matrix = make_three_blobs(2400)
    sweep_rows = sweep_k_on_coreset(
        create_points_df(spark, [*matrix, (NAN, 0)]),
        XY_FEATURES,
        max_k=6,
        summary_rows=400,
    ).collect()
    (best,) = [row for row in sweep_rows if row.is_best]
    reference_cost = brute_force.cost(matrix, brute_force.kmeans(matrix, 3)[0])
    assert best.k == 3 and reference_cost <= best.cost < 1.05 * reference_cost
    assert best.silhouette == pytest.approx(
        brute_force.silhouettes(matrix, np.arange(2400) % 3).mean()
    )


def test_best_restart_is_reproducible_from_its_seed(spark):
    df, features = matrix_to_df(spark, make_blobs(10, 150, 2, 7))
    runs = (
        compare_restarts(df, "id", features, 4, seeds=[5, 1, 3, 2])
        .orderBy("seed")
        .collect()
    )
    (best,) = [run for run in runs if run.is_best]
    assert best == next(
        run
        for run in runs
        if run.cost == pytest.approx(min(other.cost for other in runs))
    )
    model = lloyd_kmeans(df, "id", features, 4, seed=best.seed, max_iter=20)
    assert model.measure(df).costs.sum() == pytest.approx(best.cost)


def test_best_feature_pair_excludes_noisy_feature(spark):
    noise = np.random.default_rng(11).uniform(0, 30, size=(150, 1))
    df, features = matrix_to_df(spark, np.hstack([noise, make_three_blobs()]))
    pairs_df = compare_feature_pairs(df, "id", features, 3).select(
        "param_1", "param_2", "is_best"
    )
    assert_same_rows(
        pairs_df, [("f0", "f1", False), ("f0", "f2", False), ("f1", "f2", True)]
    )
    with pytest.raises(InvalidClusterCount):
        compare_feature_pairs(df.limit(2), "id", features, 3)


def test_true_clusters_are_stable_and_oversplit_clusters_are_not(spark):
    report = cluster_stability(
        create_points_df(spark, [*make_three_blobs(600), (None, 0)]),
        "id",
        XY_FEATURES,
        3,
        7,
        resamples=8,
    ).collect()
    rows_by_k = {k: [row for row in report if row.k == k] for k in range(3, 7)}
    assert [
        (row.size, row.n_resamples, row.min_jaccard, row.is_stable)
        for row in rows_by_k[3]
    ] == [(200, 8, 1.0, True)] * 3
    assert not all(row.is_stable for row in rows_by_k[6])
    assert all(sum(row.size for row in rows) == 600 for rows in rows_by_k.values())


def test_stability_report_runs_full_data_fits_to_convergence(spark):
    df = create_points_df(
        spark, np.random.default_rng(45).normal(size=(3000, 2)) * [6, 0.1]
    )
    model = lloyd_kmeans(df, "id", XY_FEATURES, 5, seed=0)
    report_df = cluster_stability(df, "id", XY_FEATURES, 5, 6, resamples=1)
    assert model.n_iter > 20 and all(row.converged for row in report_df.collect())
    np.testing.assert_allclose(
        collect_matrix(report_df, XY_FEATURES, "cluster"), model.centres.coords
    )


def test_seeding_few_fits_avoids_sort_and_matches_many_fits_path(spark, monkeypatch):
    points_df = select_fit_points(
        create_points_df(spark, make_blobs(46, 80, 2, 3, decimals=0)), XY_FEATURES, "id"
    )
    fit_points_df = points_df.selectExpr("*", f"explode(array(1, 2)) AS {FIT_ID}")
    plans = []
    original_collect = type(fit_points_df).collect

    def collect_and_record_plan(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(fit_points_df), "collect", collect_and_record_plan)
    seeds = seeding.farthest_first_per_fit(
        fit_points_df, XY_FEATURES, [1, 2], 3, fit_points_df[FIT_ID]
    )
    assert len(plans) == 3 and not any(re.search(r"\bSort \[", plan) for plan in plans)
    monkeypatch.setattr(seeding, "MAX_FILTERED_MINIMA", 1)
    assert (
        seeding.farthest_first_per_fit(
            fit_points_df, XY_FEATURES, [1, 2], 3, fit_points_df[FIT_ID]
        )
        == seeds
    )


def test_gap_statistic_distinguishes_one_cluster_from_two(spark):
    blob = np.random.default_rng(47).normal(size=(200, 2))
    for points, expected_k in ((blob, 1), (np.vstack([blob, blob + 20]), 2)):
        gap_df = gap_statistic(
            create_points_df(spark, points),
            "id",
            XY_FEATURES,
            max_k=4,
            uniform_sets=5,
            max_iter=8,
        )
        assert_same_rows(
            gap_df.select("k", "is_best"), [(k, k == expected_k) for k in (1, 2, 3)]
        )
    assert_same_rows(
        gap_statistic(
            create_points_df(spark, [(0, 0), (0, 0), (3, 0)]), "id", XY_FEATURES
        ).select("k", "cost"),
        [(1, 6.0)],
    )
