import numpy as np
import pytest

from flockwise import (
    Centres,
    centroid_distances,
    distance_matrix,
    euclidean_distance,
    pairwise_distances,
)
from flockwise.operators import distances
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


def test_row_wise_distance_from_columns_or_arrays(spark):
    df = create_points_df(
        spark, [(3, 4), (0, 0), (None, 1), (NAN, 1), (INF, 1)]
    ).selectExpr(
        "*",
        "0 AS zero",
        "array(x, y) AS point",
        "array(0, 0) AS origin",
        "array(0) AS short",
    )
    expected = [(1, 5.0), (2, 0.0), (3, None), (4, None), (5, None)]
    assert_same_rows(
        euclidean_distance(df, XY_FEATURES, ["zero", "zero"]).select("id", "distance"),
        expected,
    )
    assert_same_rows(
        euclidean_distance(df, "point", "origin").select("id", "distance"), expected
    )
    assert (
        euclidean_distance(df, "point", "short")
        .filter("distance IS NOT NULL")
        .isEmpty()
    )


def test_high_dimensional_distance_exactly_matches_left_to_right_sum(spark):
    matrix = make_blobs(48, 20, 200, 2, decimals=9)
    df, features = matrix_to_df(spark, matrix)
    actual = collect_matrix(
        euclidean_distance(df, features[:100], features[100:]), ["distance"], "id"
    ).ravel()
    np.testing.assert_array_equal(
        actual,
        np.sqrt(brute_force.squares(matrix[:, :100], matrix[:, 100:]).diagonal()),
    )


@pytest.mark.parametrize("rows", [4, 120], ids=["unrolled", "arrow"])
def test_distance_matrix_has_labelled_row_and_column_per_point(spark, rows):
    matrix = make_blobs(12, rows, 2, 2)
    df, features = matrix_to_df(spark, matrix)
    wide_df = distance_matrix(df, "id", features).selectExpr(
        "*", "int(substring(point_id, 7)) AS row"
    )
    point_cols = [f"point_{key}" for key in range(rows)]
    assert wide_df.columns == ["point_id", *point_cols, "row"]
    np.testing.assert_array_equal(
        collect_matrix(wide_df, point_cols, order_by="row"),
        np.sqrt(brute_force.squares(matrix, matrix)),
    )


def test_distance_matrix_preserves_string_keys_in_labels(spark):
    df = spark.createDataFrame(
        [("a_1", 0, 0), ("b.1", 3, 4), ("c", None, 0)], "id string, x int, y int"
    )
    wide_df = distance_matrix(df, "id", XY_FEATURES, anchors=df.filter("x = 3"))
    assert wide_df.columns == ["point_id", "point_b.1"]
    assert_same_rows(wide_df, [("point_a_1", 5.0), ("point_b.1", 0.0)])


def test_distance_matrix_rejects_too_many_columns(spark, monkeypatch):
    monkeypatch.setattr(distances, "MAX_MATRIX_COLUMNS", 2)
    with pytest.raises(ValueError, match="at most 2 anchors"):
        distance_matrix(
            create_points_df(spark, [(0, 0), (1, 1), (2, 2)]), "id", XY_FEATURES
        )


def test_centroid_distances_are_ranked_without_shuffle(spark):
    ranked_df = centroid_distances(
        create_points_df(spark, [(0, 0), (NAN, 0)]),
        "id",
        Centres.of(XY_FEATURES, [(0, 5), (1, 0), (3, 4)], [2, 5, 9]),
    )
    assert_same_rows(ranked_df, [(1, 5, 1.0, 1), (1, 2, 5.0, 2), (1, 9, 5.0, 3)])
    assert "Exchange" not in get_physical_plan(ranked_df)


def test_pairwise_distances_tile_skewed_group_and_return_each_pair_once(spark):
    matrix = make_blobs(13, 60, 2, 2, decimals=0)
    df, features = matrix_to_df(spark, matrix)
    groups = [0] * 45 + [1] * 9 + [2] + [None] * 5
    grouped_df = df.join(
        spark.createDataFrame(list(enumerate(groups)), "id long, study int"), "id"
    )
    dists = np.sqrt(brute_force.squares(matrix, matrix))
    expected = [
        (groups[a], a, b, dists[a, b])
        for a in range(55)
        for b in range(55)
        if groups[a] == groups[b]
    ]
    pairs_df = pairwise_distances(grouped_df, "id", features, "study", tile_rows=8)
    assert_same_rows(pairs_df, expected)
    assert (
        max(
            row["count"]
            for row in pairs_df.selectExpr("spark_partition_id() p")
            .groupBy("p")
            .count()
            .collect()
        )
        < 700
    )
