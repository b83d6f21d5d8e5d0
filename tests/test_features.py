from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler

from flockwise import (
    assemble_vectors,
    pack_coordinates,
    scale_features,
    select_features,
    unpivot_features,
    usable_rows,
)
from flockwise.errors import InvalidFeatures
from flockwise.operators.features import profile_features, select_vector_points
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_blobs,
    collect_matrix,
    matrix_to_df,
    create_points_df,
)


@pytest.mark.parametrize(
    "features",
    [
        None,
        "xy",
        [],
        ["x"],
        {"x", "y"},
        ["x", "x"],
        ["x", "Y"],
        ["x", None],
        ["x", "note"],
    ],
)
def test_rejects_invalid_feature_lists(spark, features):
    df = spark.createDataFrame([], "id int, x double, y double, note string")
    with pytest.raises(InvalidFeatures):
        select_features(df, "id", features)


def test_numeric_features_are_cast_to_double(spark):
    df = spark.createDataFrame(
        [("a", -(2**31), Decimal("1.25"), 0.5)],
        "id string, i int, d decimal(5, 2), f float",
    )
    selected_df = select_features(
        usable_rows(df, ["i", "d", "f"]), "id", ["f", "d", "i"]
    )
    assert selected_df.dtypes == [
        ("id", "string"),
        ("f", "double"),
        ("d", "double"),
        ("i", "double"),
    ]
    assert_same_rows(selected_df, [("a", 0.5, 1.25, -(2.0**31))])


def test_packing_preserves_feature_order_and_invalid_values(spark):
    df = create_points_df(spark, [(1, 0), (None, 2), (NAN, -INF)])
    rows = (
        assemble_vectors(pack_coordinates(df, ["y", "x"]), ["y", "x"])
        .orderBy("id")
        .collect()
    )
    assert_same_rows(
        [row.coords for row in rows], [[0.0, 1.0], [2.0, None], [-INF, NAN]]
    )
    assert [row.vector_data and row.vector_data.tolist() for row in rows] == [
        [0.0, 1.0],
        None,
        None,
    ]


def test_select_vector_points_keeps_only_finite_arrays_of_expected_length(spark):
    arrays = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [NAN, 1.0],
        [1.0, INF],
        [-INF, 1.0],
    ]
    df = spark.createDataFrame(list(enumerate(arrays)), "id int, coords array<float>")
    assert_same_rows(select_vector_points(df, "coords", 2, "id"), [(0, [1.0, 2.0])])


def test_scaling_matches_standard_scaler(spark):
    matrix = np.column_stack([make_blobs(1, 50, 2, 3) * [1, 1000], np.full(50, -0.1)])
    df, features = matrix_to_df(spark, matrix)
    vectors_df = VectorAssembler(inputCols=features, outputCol="raw").transform(df)
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=False).fit(
        vectors_df
    )
    expected = [
        row.scaled.toArray()
        for row in scaler.transform(vectors_df).orderBy("id").collect()
    ]
    actual = collect_matrix(scale_features(df, features), features, order_by="id")
    np.testing.assert_allclose(actual, expected)
    assert not actual[:, 2].any() and not np.signbit(actual[:, 2]).any()


def test_scaling_excludes_invalid_rows_from_statistics_and_keeps_them_invalid(spark):
    scaled_df = scale_features(
        create_points_df(spark, [(0, 7), (2, 7), (4, 7), (1000, NAN), (None, INF)]),
        ["x", "y"],
    )
    assert_same_rows(
        scaled_df,
        [(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 2.0, 0.0), (4, 500.0, NAN), (5, None, NAN)],
    )


def test_single_row_scales_to_zero(spark):
    assert_same_rows(
        scale_features(create_points_df(spark, [(3, 4)]), ["x", "y"]), [(1, 0.0, 0.0)]
    )


def test_unpivoting_keeps_null_values(spark):
    df = spark.createDataFrame(
        [(1, None, None, 2)], "id int, cluster int, x double, y int"
    )
    assert_same_rows(
        unpivot_features(df, ["y", "x"], ["id"]),
        [(1, None, 0, "y", 2.0), (1, None, 1, "x", None)],
    )


def test_profile_features_counts_null_nan_and_infinite_values_separately(spark):
    profile_df = profile_features(
        create_points_df(spark, [(1, None), (3, NAN), (INF, -INF), (None, None)]),
        ["x", "y"],
    )
    assert_same_rows(
        profile_df,
        [
            ("x", 1, 0, 1, 2, 1.0, 3.0, 2.0, 2**0.5, 0),
            ("y", 2, 1, 1, 0, None, None, None, None, 2),
        ],
    )
