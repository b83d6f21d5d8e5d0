import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from flockwise import Centres, assign_clusters, centroid_shift, update_centroids
from flockwise.functions.kernels import find_nearest_centres
from flockwise.functions.metrics import CITY_BLOCK, NEGATIVE_DOT, SQUARED_EUCLIDEAN
from flockwise.operators.assignment import assign_incomplete, nearest_centres
from flockwise.runtime import collect_at_most
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_blobs,
    collect_matrix,
    matrix_to_df,
    get_physical_plan,
    create_points_df,
)

XY_FEATURES = ["x", "y"]
EDGE_CASE_FLOATS = st.sampled_from(
    [0.0, 0.1, 0.2, 0.3, 1.0, -1.0, 1e8, 1e8 + 0.1, 1e-9, 1e150]
)


@pytest.mark.parametrize("k", [1, 5, 90], ids=["single", "unrolled", "arrow"])
def test_labels_and_distances_match_brute_force_with_ties(spark, k):
    matrix = make_blobs(2, 400, 3, 4, decimals=0)
    df, features = matrix_to_df(spark, matrix)
    cluster_ids = np.arange(k) * 3 + 1
    labelled_df = assign_clusters(
        df, Centres.of(features, matrix[:k], cluster_ids), distance_col="distance"
    )
    squared_distances = brute_force.squares(matrix, matrix[:k])
    expected = np.column_stack(
        [
            cluster_ids[squared_distances.argmin(axis=1)],
            np.sqrt(squared_distances.min(axis=1)),
        ]
    )
    np.testing.assert_array_equal(
        collect_matrix(labelled_df, ["cluster", "distance"], order_by="id"), expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    arrays(float, (12, 3), elements=EDGE_CASE_FLOATS),
    arrays(float, st.tuples(st.integers(2, 7), st.just(3)), elements=EDGE_CASE_FLOATS),
    st.sampled_from([SQUARED_EUCLIDEAN, CITY_BLOCK, NEGATIVE_DOT]),
    st.integers(1, 2),
)
def test_matmul_kernel_matches_exact_ranking(points, centres, metric, n_nearest):
    exact_distances = metric.between(points[:, None], centres[None])
    indices, distances = find_nearest_centres(points, centres, metric, n_nearest)
    np.testing.assert_array_equal(
        indices, exact_distances.argsort(axis=1, kind="stable")[:, :n_nearest]
    )
    np.testing.assert_array_equal(
        distances, np.sort(exact_distances, axis=1)[:, :n_nearest]
    )


@pytest.mark.parametrize("k", [2, 90], ids=["unrolled", "arrow"])
def test_rows_with_null_or_non_finite_features_get_null_cluster(spark, k):
    centres = Centres.of(XY_FEATURES, [(i, 0) for i in range(k)])
    labelled_df = assign_clusters(
        create_points_df(spark, [(1, 0), (None, 0), (0, NAN), (INF, 0), (0, 1e200)]),
        centres,
        distance_col="d",
    )
    expected = [
        (1, 1, 0.0),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, 0, INF),
    ]
    assert_same_rows(labelled_df.select("id", "cluster", "d"), expected)


def test_supports_arbitrary_feature_column_names(spark):
    features = ["distance", "row", "a.b `c` (д)"]
    df = spark.createDataFrame([(9.0, 8.0, 7.0)], features)
    labelled_df = assign_clusters(df, Centres.of(features, [(0, 0, 0), (9, 9, 9)]))
    assert labelled_df.columns == [*features, "cluster"]
    assert_same_rows(labelled_df, [(9.0, 8.0, 7.0, 1)])
    with pytest.raises(ValueError, match="already has"):
        assign_clusters(labelled_df, Centres.of(features, [(0, 0, 0)]))


def test_assignment_has_no_shuffle_join_or_udf_and_is_not_recomputed_by_filter(
    spark, tmp_path
):
    create_points_df(spark, [(0, 0)]).write.parquet(str(tmp_path / "points"))
    labelled_df = assign_clusters(
        spark.read.parquet(str(tmp_path / "points")),
        Centres.of(XY_FEATURES, [(0, 0), (4321.5, 1)]),
    )
    plan = get_physical_plan(labelled_df.filter("cluster = 1 AND id > 0"))
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))
    assert plan.count("4321.5") == get_physical_plan(labelled_df).count("4321.5")
    assert "GreaterThan(id,0)" in plan


def test_duplicate_centres_are_ranked_separately(spark):
    centres = Centres.of(XY_FEATURES, [(5, 0), (3, 4), (3, 4)], [2, 4, 8])
    ranked_df = nearest_centres(
        create_points_df(spark, [(3, 5), (0, 0), (NAN, 0)]), centres, 2
    ).select("id", "clusters", "distances")
    assert_same_rows(ranked_df, [(1, [4, 8], [1.0, 1.0]), (2, [2, 4], [5.0, 5.0])])


@pytest.mark.parametrize("k", [3, 90], ids=["unrolled", "arrow"])
def test_incomplete_rows_are_assigned_using_available_features(spark, k):
    centres = Centres.of(XY_FEATURES, [(10 * i, -i) for i in range(k)], range(1, k + 1))
    imputed_df = assign_incomplete(
        create_points_df(spark, [(19, None), (INF, -1.2), (NAN, None)]), centres
    )
    assert_same_rows(
        imputed_df,
        [(1, 19.0, -2.0, 1, 3), (2, 10.0, -1.2, 1, 2), (3, None, None, 0, None)],
    )


def test_empty_cluster_keeps_previous_centroid(spark):
    centres = Centres.of(XY_FEATURES, [(0, 0), (0, 0), (50, 50)])
    updated_df = update_centroids(
        create_points_df(spark, [(1, 1), (3, 1), (None, 1)]), centres
    )
    assert_same_rows(
        updated_df, [(0, 2.0, 1.0, 2), (1, 0.0, 0.0, 0), (2, 50.0, 50.0, 0)]
    )


def test_centroid_shift_joins_on_cluster_id(spark):
    old_df = Centres.of(XY_FEATURES, [(0, 0), (1, 1), (2, 2)]).to_table(spark)
    new_df = Centres.of(XY_FEATURES, [(0, 0), (4, 5), (2, 2)], [0, 1, 3]).to_table(
        spark
    )
    expected = [
        (0, 0.0, True, False),
        (1, 5.0, False, False),
        (2, None, False, False),
        (3, None, False, False),
    ]
    assert_same_rows(centroid_shift(old_df, new_df, XY_FEATURES), expected)
    assert_same_rows(centroid_shift(new_df, old_df, XY_FEATURES), expected)
    assert all(
        row.all_converged
        for row in centroid_shift(old_df, old_df, XY_FEATURES).collect()
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, 1.0, NAN)],
        [(0, 1.0, None)],
        [(0, 1.0, 1.0), (0, 2.0, 2.0)],
        [(None, 1.0, 1.0)],
    ],
)
def test_rejects_invalid_centre_tables(spark, rows):
    with pytest.raises(ValueError):
        Centres.from_table(
            spark.createDataFrame(rows, "cluster int, x double, y double"), XY_FEATURES
        )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_at_most(spark.range(6), 5, "rows")
