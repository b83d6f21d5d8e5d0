import numpy as np

from flockwise import Centres, ClusterModel, chart_table, scatter_table
from flockwise.operators.charts import (
    coordinate_bands,
    principal_axes_scatter,
    scatter_density,
)
from flockwise.operators.scaling import Scaling
from tests.support import NAN, assert_same_rows, make_blobs, create_points_df

XY_FEATURES = ["x", "y"]


def test_two_features_produce_scatter_chart_with_unscaled_centroids(spark):
    model = ClusterModel(
        Centres.of(XY_FEATURES, [(1, 1), (9, 9)]),
        scaling=Scaling(("x", "y"), (10.0, 2.0), (0.0, 0.0)),
    )
    labelled_df = model.transform(create_points_df(spark, [(11, 3), (NAN, 3)]))
    point_row = ("point", 1, 11.0, 3.0, 0)
    assert_same_rows(chart_table(labelled_df, "id", model), [point_row])
    centroid_rows = [
        ("centroid", None, 10.0, 2.0, 0),
        ("centroid", None, 90.0, 18.0, 1),
    ]
    assert_same_rows(
        chart_table(labelled_df, "id", model, with_centroids=True),
        [point_row, *centroid_rows],
    )


def test_more_than_two_features_produce_parallel_coordinates(spark):
    model = ClusterModel(Centres.of(["z", "x", "y"], [(0, 0, 0)]))
    labelled_df = model.transform(
        create_points_df(spark, [(1, 2), (None, 2)]).selectExpr("*", "3 AS z")
    )
    assert_same_rows(
        chart_table(labelled_df, "id", model),
        [(1, 0, 0, "z", 3.0), (1, 0, 1, "x", 1.0), (1, 0, 2, "y", 2.0)],
    )


def test_sample_is_stratified_by_cluster_and_independent_of_input_order(spark):
    labelled_df = create_points_df(spark, make_blobs(23, 100, 2, 1)).selectExpr(
        "*", "int(id > 3) AS cluster"
    )
    sample_df = scatter_table(labelled_df, "id", "x", "y", per_cluster=10)
    assert_same_rows(sample_df.groupBy("cluster").count(), [(0, 3), (1, 10)])
    assert_same_rows(
        scatter_table(labelled_df.repartition(5), "id", "x", "y", per_cluster=10),
        sample_df,
    )


def test_outliers_are_clamped_to_edge_bins(spark):
    rows = [
        (0.6, 0.1, 2),
        (0.9, 0.4, 1),
        (-1e308, 1e308, 1),
        (-0.1, 5.0, 3),
        (-7.0, 99.0, 3),
    ]
    density_df = scatter_density(
        spark.createDataFrame(rows, "x double, y double, cluster int"),
        "x",
        "y",
        2,
        (-1, 10),
    )
    assert_same_rows(
        density_df,
        [
            (1, 0, 1, 1, 2, True),
            (1, 0, 2, 1, 2, False),
            (-1, 10, 1, 1, 3, False),
            (-1, 10, 3, 2, 3, True),
        ],
    )


def test_quantile_bands_stay_accurate_when_merging_many_sketches(spark):
    labelled_df = spark.range(0, 300_000, 1, 300).selectExpr(
        "id AS x", "int(id % 3 > 0) AS y", "0 AS cluster"
    )
    x_bands, y_bands = (
        coordinate_bands(labelled_df, XY_FEATURES).orderBy("axis").collect()
    )
    np.testing.assert_allclose(
        x_bands[3:], [300_000, 15_000, 75_000, 150_000, 225_000, 285_000], atol=1_500
    )
    assert y_bands[4:] == (0, 0, 1, 1, 1)


def test_pca_projection_is_centred_with_deterministic_sign(spark):
    labelled_df = create_points_df(spark, [(3, -4), (6, -8), (9, -12)]).selectExpr(
        "*", "0 AS cluster"
    )
    rows = (
        principal_axes_scatter(labelled_df, "id", XY_FEATURES).orderBy("id").collect()
    )
    np.testing.assert_allclose(
        rows, [(1, 5, 0, 0), (2, 0, 0, 0), (3, -5, 0, 0)], atol=1e-12
    )
    assert_same_rows(
        principal_axes_scatter(labelled_df.filter("id = 1"), "id", XY_FEATURES),
        [(1, 0.0, 0.0, 0)],
    )
