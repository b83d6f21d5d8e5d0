from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator

from flockwise import (
    Centres,
    assemble_vectors,
    assign_clusters,
    cluster_statistics,
    silhouette,
)
from flockwise.operators.monitoring import align_cluster_ids
from flockwise.operators.quality import (
    compute_class_agreement,
    compute_feature_separation,
    compute_quality_indices,
)
from flockwise.operators.silhouette import (
    estimate_euclidean_silhouette,
    compute_point_silhouettes,
)
from flockwise.operators.statistics import exemplars, compute_feature_profile, outliers
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    make_blobs,
    collect_matrix,
    matrix_to_df,
    create_points_df,
)

XY_FEATURES = ["x", "y"]
LABELLED_SCHEMA = "id int, x double, y double, cluster int"


def create_labelled_df(spark, matrix, k):
    """Return the labelled DataFrame, feature names and expected labels, using the first ``k`` rows as centres."""
    df, features = matrix_to_df(spark, matrix)
    labels = brute_force.squares(matrix, matrix[:k]).argmin(axis=1)
    return assign_clusters(df, Centres.of(features, matrix[:k])), features, labels


@pytest.mark.parametrize("k", [4, 40], ids=["unrolled", "arrow"])
def test_silhouettes_match_brute_force_and_mllib(spark, k):
    matrix = np.vstack([(500, 500, 500), make_blobs(20, 250, 3, 3, decimals=0)])
    labelled_df, features, labels = create_labelled_df(spark, matrix, k)
    expected = brute_force.silhouettes(matrix, labels)
    actual = collect_matrix(
        compute_point_silhouettes(labelled_df, "id", features),
        ["silhouette"],
        order_by="id",
    ).ravel()
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    evaluator = ClusteringEvaluator(predictionCol="cluster", featuresCol="vector_data")
    mllib_score = evaluator.evaluate(assemble_vectors(labelled_df, features))
    assert_same_rows(
        silhouette(labelled_df, features), [(251, len(set(labels)), mllib_score)]
    )


def test_metrics_are_numerically_stable_with_large_offset(spark):
    matrix = make_blobs(21, 100, 2, 3)
    labelled_df, features, labels = create_labelled_df(spark, matrix + 1e8, 3)
    assert silhouette(labelled_df, features).first().silhouette == pytest.approx(
        brute_force.silhouettes(matrix, labels).mean()
    )
    stddevs = [row.se for row in cluster_statistics(labelled_df, features).collect()]
    assert stddevs == pytest.approx(
        [matrix[labels == cluster].std(ddof=1) for cluster in range(3)]
    )


def test_silhouette_is_null_for_fewer_than_two_clusters(spark):
    labelled_df = spark.createDataFrame(
        [(1, 0.0, 0.0, 3), (2, 1.0, 1.0, 3), (3, NAN, 1.0, None)], LABELLED_SCHEMA
    )
    assert_same_rows(silhouette(labelled_df, XY_FEATURES), [(2, 1, None)])
    assert_same_rows(
        compute_point_silhouettes(labelled_df, "id", XY_FEATURES),
        [(1, 3, None, None), (2, 3, None, None)],
    )
    assert_same_rows(
        estimate_euclidean_silhouette(labelled_df, XY_FEATURES), [(3, 2, None)]
    )
    assert_same_rows(silhouette(labelled_df.limit(0), XY_FEATURES), [(0, 0, None)])
    assert_same_rows(
        estimate_euclidean_silhouette(labelled_df.limit(0), XY_FEATURES), []
    )


@pytest.mark.parametrize(
    ("sample", "tolerance"), [(10_000, 1e-6), (400, 0.03)], ids=["whole", "sampled"]
)
def test_euclidean_silhouette_estimate_is_robust_to_outliers(spark, sample, tolerance):
    matrix = np.vstack([make_blobs(22, 2500, 2, 3), [(3000, 0), (0, -5000)]])
    labelled_df, features, labels = create_labelled_df(spark, matrix, 3)
    scores = brute_force.silhouettes(matrix, labels, power=1)
    expected = [
        (cluster, int((labels == cluster).sum()), scores[labels == cluster].mean())
        for cluster in range(3)
    ]
    assert_same_rows(
        estimate_euclidean_silhouette(labelled_df, features, sample, sample),
        expected,
        tolerance,
    )


def test_quality_indices_match_hand_computed_values(spark):
    df = create_points_df(spark, [(0, 0), (2, 0), (10, 0), (14, 0), (None, 0)])
    candidates = {
        "two": Centres.of(XY_FEATURES, [(0, 0), (500, 0), (10, 0)]),
        "one": Centres.of(XY_FEATURES, [(0, 0)]),
    }
    expected = [
        ("two", 2, 20.0, 10.0, 121.0, 24.2, 3 / 11),
        ("one", 1, 300.0, 131.0, 0.0, None, None),
    ]
    assert_same_rows(compute_quality_indices(df, XY_FEATURES, candidates), expected)


@pytest.mark.parametrize(
    ("clusters", "classes", "expected"),
    [
        ([5, 5, 2, 2, 2], ["a", "a", "A", "A", None], (4, 2, 2, 1.0, 1.0, 1.0)),
        ([0, 0, 1, 1], ["a", "b", "a", "b"], (4, 2, 2, 0.5, -0.5, 0.0)),
        ([0, 0, 1, 2], ["a", "a", "b", "b"], (4, 3, 2, 1.0, 4 / 7, 0.8)),
        ([0, 0, 0], ["a", "a", "a"], (3, 1, 1, 1.0, None, None)),
        ([0, 1], ["a", "b"], (2, 2, 2, 1.0, None, 1.0)),
        ([], [], (0, 0, 0, None, None, None)),
    ],
)
def test_class_agreement_matches_hand_computed_values(
    spark, clusters, classes, expected
):
    labelled_df = spark.createDataFrame(
        list(zip(clusters, classes)), "cluster int, known string"
    )
    assert_same_rows(compute_class_agreement(labelled_df, "known"), [expected])


def test_separation_distinguishes_informative_uninformative_and_constant_features(
    spark,
):
    rows = [(x, y, 0.1, int(x > 5)) for x in (0.0, 10.0) for y in (1.0, 2.0, 3.0)]
    labelled_df = spark.createDataFrame(
        [*rows, (NAN, 1.0, 1.0, None)], "x double, y double, z double, cluster int"
    )
    expected = [("x", 150.0, 0.0, 1.0), ("y", 0.0, 4.0, 0.0), ("z", 0.0, 0.0, None)]
    assert_same_rows(compute_feature_separation(labelled_df, ["x", "y", "z"]), expected)


def test_align_cluster_ids_reuses_ids_of_matching_old_clusters(spark):
    df = create_points_df(spark, [(0, 0), (1, 0), (4, 0), (20, 0), (None, 0)])
    old_centres = Centres.of(XY_FEATURES, [(2, 0), (20, 0)], [3, 7])
    new_centres = Centres.of(XY_FEATURES, [(19, 0), (4, 0), (0.5, 0), (99, 0)])
    aligned_df = align_cluster_ids(df, old_centres, new_centres).select(
        "cluster", "x", "fitted_as", "size", "n_unchanged"
    )
    assert_same_rows(
        aligned_df,
        [(3, 0.5, 2, 2, 2), (7, 19.0, 0, 1, 1), (8, 4.0, 1, 1, 0), (9, 99.0, 3, 0, 0)],
    )


def test_feature_profile_has_exact_medians_and_null_stddev_for_single_row(spark):
    rows = [
        (1, 1.0, 5.0, 0),
        (2, 2.0, 5.0, 0),
        (3, 4.0, 5.0, 0),
        (4, 9.0, 5.0, 0),
        (5, 7.0, 8.0, 4),
        (6, NAN, 0.0, None),
    ]
    stddev = float(np.std([1, 2, 4, 9], ddof=1))
    expected = [
        (0, "x", 4, 4.0, stddev, stddev / 2, 1.0, 3.0, 9.0),
        (0, "y", 4, 5.0, 0.0, 0.0, 5.0, 5.0, 5.0),
        (4, "x", 1, 7.0, None, None, 7.0, 7.0, 7.0),
        (4, "y", 1, 8.0, None, None, 8.0, 8.0, 8.0),
    ]
    assert_same_rows(
        compute_feature_profile(
            spark.createDataFrame(rows, LABELLED_SCHEMA), XY_FEATURES
        ),
        expected,
    )


def test_exemplars_break_ties_by_key_and_outliers_strictly_exceed_threshold(spark):
    rows = [
        (4, 0, 1.0),
        (3, 0, 1.0),
        (2, 0, 1.0),
        (1, 0, 9.0),
        (5, 1, 2.0),
        (6, 1, 2.0),
        (7, None, None),
    ]
    labelled_df = spark.createDataFrame(rows, "id int, cluster int, distance double")
    assert_same_rows(
        exemplars(labelled_df, "id", 2),
        [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (1, 1, 5, 2.0), (1, 2, 6, 2.0)],
    )
    assert_same_rows(outliers(labelled_df, Fraction(1, 2)), [(1, 0, 9.0, 1.0)])
