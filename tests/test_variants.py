from fractions import Fraction

import numpy as np
import pytest

from flockwise import Centres
from flockwise.operators import grouped
from flockwise.operators.bisecting import bisecting_kmeans
from flockwise.operators.classifier import nearest_centroid_classes
from flockwise.operators.mixture import gaussian_mixture
from flockwise.operators.robust import k_medians, trimmed_kmeans
from flockwise.operators.sampling import coreset, sampled_kmeans
from flockwise.operators.vectors import assign_vectors, spherical_kmeans, vector_kmeans
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_blobs,
    collect_matrix,
    matrix_to_df,
    create_points_df,
)

XY_FEATURES = ["x", "y"]


@pytest.mark.parametrize(
    ("task_rows", "centres_in_flight"),
    [(10_000, 100), (25, 100), (2, 6)],
    ids=["small", "mixed", "waves"],
)
def test_per_group_fit_is_independent_of_execution_strategy(
    spark, monkeypatch, task_rows, centres_in_flight
):
    monkeypatch.setattr(grouped, "max_centres", lambda features: centres_in_flight)
    groups = {
        "large": make_blobs(24, 150, 2, 2, decimals=0),
        "loose": make_blobs(25, 20, 2, 4),
        "line": np.array([(1.0, y) for y in (0, 1, 2, 3, 4, 4)]),
        "pair": np.array([(5.0, 5.0), (-1.0, 0.0), (5.0, 5.0)]),
        "single": np.array([(2.0, 2.0)]),
    }
    expected = []
    for name, matrix in groups.items():
        points = np.array(sorted(matrix.tolist()))
        centres, _ = brute_force.kmeans(points, min(3, len(np.unique(points, axis=0))))
        labels = brute_force.squares(points, centres).argmin(axis=1)
        expected += [
            (name, c, int((labels == c).sum()), *centre)
            for c, centre in enumerate(centres.tolist())
        ]
    rows = [
        (name, *point) for name, matrix in groups.items() for point in matrix.tolist()
    ]
    df = spark.createDataFrame(
        [*rows, ("broken", NAN, 1.0), ("pair", 1.0, None), (None, 1.0, 1.0)],
        "name string, x double, y double",
    )
    assert_same_rows(
        grouped.kmeans_per_group(df, "name", XY_FEATURES, 3, task_rows=task_rows),
        expected,
    )


def test_bisecting_splits_highest_cost_cluster_first(spark):
    matrix = make_blobs(26, 120, 2, 5)
    result_df = bisecting_kmeans(
        create_points_df(spark, [*matrix, (INF, 0)]), "id", XY_FEATURES, 4
    )
    paths = brute_force.bisecting_paths(matrix, 4)
    expected = [
        (key, sorted(set(paths)).index(path), path) for key, path in enumerate(paths, 1)
    ]
    assert_same_rows(
        result_df.select("id", "cluster", "path"), [*expected, (121, None, None)]
    )


def test_bisecting_stops_when_no_cluster_can_be_split(spark):
    df = create_points_df(spark, [(0.1, 0.1), (0.1, 0.1), (0.1, 0.1), (0, 0)])
    assert_same_rows(
        bisecting_kmeans(df, "id", XY_FEATURES, 5).select("cluster", "path"),
        [(0, "r0")] * 3 + [(1, "r1")],
    )
    assert_same_rows(
        bisecting_kmeans(df.filter("id < 3"), "id", XY_FEATURES, 5).select(
            "cluster", "path"
        ),
        [(0, "r")] * 2,
    )


def test_k_medians_uses_lower_median_and_is_robust_to_outliers(spark):
    df = create_points_df(spark, [(1, 4), (2, 3), (3, 2), (-1e6, 1), (None, 1)])
    centres_df = k_medians(df, Centres.of(XY_FEATURES, [(0, 0), (900, 900)]))
    assert_same_rows(
        centres_df, [(0, 1.0, 2.0, 4, 1_000_008.0), (1, 900.0, 900.0, 0, 0.0)]
    )


def test_trimmed_kmeans_keeps_all_points_tied_at_cutoff(spark):
    df = create_points_df(spark, [(1, 0), (-1, 0), (0, 1), (0, -1), (50, 0), (NAN, 0)])
    centres_df = trimmed_kmeans(
        df, Centres.of(XY_FEATURES, [(0, 0), (70, 0)]), Fraction(1, 2), passes=3
    )
    assert_same_rows(centres_df, [(0, 0.0, 0.0, 4, 0, 1.0), (1, 70.0, 0.0, 0, 1, 1.0)])


def test_vector_kmeans_matches_reference_and_leaves_invalid_arrays_unassigned(spark):
    matrix = make_blobs(27, 150, 30, 3)
    invalid_vectors = [None, [], [1.0] * 31, [1.0] * 29 + [None], [NAN] * 30]
    df = spark.createDataFrame(
        list(enumerate([*matrix.tolist(), *invalid_vectors])),
        "id int, coords array<double>",
    )
    fit = vector_kmeans(df, "id", "coords", 30, 4)
    squared_distances = brute_force.squares(matrix, brute_force.kmeans(matrix, 4)[0])
    expected = [
        (key, int(row.argmin()), np.sqrt(row.min()))
        for key, row in enumerate(squared_distances)
    ]
    labelled_df = assign_vectors(df, "coords", fit.centres).drop("coords")
    assert_same_rows(
        labelled_df, expected + [(key, None, None) for key in range(150, 155)]
    )


def test_spherical_kmeans_ignores_vector_magnitude(spark):
    vectors = [
        [2.0, 0.0],
        [500.0, 0.0],
        [0.0, 0.001],
        [0.0, 7.0],
        [0.0, -0.0],
        None,
        [1.0, NAN],
    ]
    df = spark.createDataFrame(list(enumerate(vectors)), "id int, vector array<float>")
    assert_same_rows(
        spherical_kmeans(df, "id", "vector", 2, 2),
        [(0, 0, 1.0), (1, 0, 1.0), (2, 1, 1.0), (3, 1, 1.0)],
    )


def test_spherical_kmeans_keeps_centre_when_unit_vectors_sum_to_zero(spark):
    df = spark.createDataFrame(
        [(1, [3.0, 0.0]), (2, [-1.0, 0.0])], "id int, vector array<double>"
    )
    assert_same_rows(
        spherical_kmeans(df, "id", "vector", 2, 1), [(1, 0, 1.0), (2, 0, -1.0)]
    )


def test_coreset_approximates_cost_despite_duplicates_and_outliers(spark):
    matrix = np.vstack([make_blobs(28, 12_000, 3, 4), [(4000, 0, 0), (0, -2500, 0)]])
    df, features = matrix_to_df(spark, matrix)
    duplicates_df = (
        df.filter("id = 0")
        .selectExpr("*", "explode(sequence(1, 6000)) AS copy")
        .drop("copy")
    )
    all_points = np.vstack([matrix, np.repeat(matrix[:1], 6000, axis=0)])
    coreset_matrix = collect_matrix(
        coreset(df.union(duplicates_df), ["id"], features, max_rows=2000),
        ["id", "weight", *features],
    )
    ids = coreset_matrix[:, 0].astype(int)
    weights = coreset_matrix[:, 1]
    points = coreset_matrix[:, 2:]
    assert len(set(ids)) == len(ids) <= 2000 and weights.sum() == pytest.approx(
        len(all_points)
    )
    np.testing.assert_array_equal(points, matrix[ids])
    for centres in (
        matrix[:1],
        matrix[5:11],
        matrix[-8:],
        brute_force.kmeans(all_points, 6)[0],
    ):
        assert brute_force.cost(points, centres, weights) == pytest.approx(
            brute_force.cost(all_points, centres), rel=0.1
        )


def test_sampled_kmeans_cost_is_close_to_full_fit(spark):
    matrix = np.vstack([make_blobs(29, 15_000, 2, 3), [(900, 900), (1100, 950)]])
    df, features = matrix_to_df(spark, matrix)
    initial_centres = np.vstack([matrix[:3], (500, 500)])
    result = collect_matrix(
        sampled_kmeans(df, Centres.of(features, initial_centres), 1000),
        [*features, "size", "cost"],
        "cluster",
    )
    assert result[:, 2].sum() == len(matrix)
    assert result[:, 3].sum() == pytest.approx(brute_force.cost(matrix, result[:, :2]))
    assert result[:, 3].sum() < 1.05 * brute_force.cost(
        matrix, brute_force.lloyd(matrix, initial_centres)[0]
    )


def test_gaussian_mixture_recovers_overlapping_components_with_correlated_features(
    spark,
):
    rng = np.random.default_rng(30)
    means = [(0, 0), (4, 0)]
    covariances = [[[1, 0.8], [0.8, 1]], [[1, -0.6], [-0.6, 2]]]
    matrix = np.vstack(
        [
            rng.multivariate_normal(*params, size)
            for *params, size in zip(means, covariances, (3000, 1000))
        ]
    )
    df = create_points_df(spark, [*matrix, (NAN, 0)])
    mixture = gaussian_mixture(df, "id", XY_FEATURES, 2)
    order = mixture.means[:, 0].argsort()
    np.testing.assert_allclose(mixture.weights[order], [0.75, 0.25], atol=0.02)
    np.testing.assert_allclose(mixture.covariances[order], covariances, atol=0.2)
    densities = brute_force.weighted_densities(
        matrix, mixture.weights, mixture.means, mixture.covariances
    )
    memberships = [
        row.memberships for row in mixture.transform(df).orderBy("id").collect()
    ]
    np.testing.assert_allclose(
        memberships, densities / densities.sum(axis=1, keepdims=True), atol=1e-12
    )


@pytest.mark.parametrize(
    "points",
    [
        [*make_blobs(31, 200, 2, 1), *[(1, 1)] * 100],
        [(x, 2 * x) for x in range(9)],
        [(3, 3)] * 4,
    ],
    ids=["many copies", "a line", "one point"],
)
def test_gaussian_mixture_is_valid_for_degenerate_input(spark, points):
    mixture = gaussian_mixture(create_points_df(spark, points), "id", XY_FEATURES, 3)
    assert (
        len(mixture.weights) == 3
        and mixture.weights.min() > 0
        and mixture.weights.sum() == pytest.approx(1)
    )
    assert np.linalg.eigvalsh(mixture.covariances).min() > 0


def test_classifier_is_accurate_on_held_out_rows_regardless_of_feature_scale(spark):
    rng = np.random.default_rng(32)
    true_labels = rng.integers(2, size=300)
    matrix = np.column_stack(
        [true_labels + rng.normal(scale=0.1, size=300), rng.normal(scale=1e4, size=300)]
    )
    rows = [
        (*point, "ab"[label], "ab"[label] if i < 100 else None)
        for i, (point, label) in enumerate(zip(matrix.tolist(), true_labels))
    ]
    df = spark.createDataFrame(rows, "x double, y double, truth string, known string")
    assert (
        nearest_centroid_classes(df, XY_FEATURES, "known")
        .filter("known IS NULL AND predicted_class = truth")
        .count()
        >= 196
    )
    untrained_predictions_df = nearest_centroid_classes(
        df.filter("known IS NULL"), XY_FEATURES, "known"
    )
    assert_same_rows(
        untrained_predictions_df.select("predicted_class", "distance"),
        [(None, None)] * 200,
    )
