import numpy as np
import pytest
from pyspark import StorageLevel

from flockwise import (
    Centres,
    ClusterModel,
    cluster,
    cluster_statistics,
    lloyd_kmeans,
    scaled_kmeans,
    silhouette,
)
from flockwise.errors import (
    InvalidClusterCount,
    InvalidFeatures,
    InvalidMethod,
    InvalidSeeding,
)
from flockwise.operators import passes
from flockwise.operators.features import select_fit_points
from flockwise.operators.lloyd import (
    cluster_sums,
    iterate_until_converged,
    compute_sums_per_fit,
)
from flockwise.operators.passes import fit_centres, compute_iteration_history
from flockwise.operators.relocation import relocate_centres
from flockwise.runtime import working_set
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_blobs,
    collect_matrix,
    matrix_to_df,
    create_points_df,
    session_settings,
)

XY_FEATURES = ["x", "y"]
TWO_SQUARES_POINTS = [
    (0, 0),
    (0, 2),
    (2, 0),
    (2, 2),
    (10, 10),
    (10, 12),
    (12, 10),
    (12, 12),
]


@pytest.mark.parametrize(
    ("points", "centres", "n_iter", "score"),
    [
        pytest.param(
            TWO_SQUARES_POINTS, [[1, 1], [11, 11]], 2, 0.973334, id="two squares"
        ),
        pytest.param(
            [(0, 0), (1, 0), (2, 0)],
            [[0.5, 0], [2, 0]],
            2,
            0.25,
            id="a tie goes to the lower cluster",
        ),
        pytest.param(
            [(0, 0), (1, 0), (5, 0), (11, 0)],
            [[0.5, 0], [5, 0], [11, 0]],
            2,
            0.474375,
            id="key order",
        ),
        pytest.param(
            [(0, 0), (0, 0), (5, 5)],
            [[0, 0], [0, 0], [5, 5]],
            1,
            0.666667,
            id="an empty cluster stays",
        ),
    ],
)
def test_fit_matches_hand_computed_values(spark, points, centres, n_iter, score):
    df = create_points_df(spark, points)
    model = cluster(df, "id", XY_FEATURES, len(centres), "own", init="k-mean++")
    assert (model.centres.coords.tolist(), model.n_iter, model.converged) == (
        centres,
        n_iter,
        True,
    )
    assert silhouette(
        model.transform(df), XY_FEATURES
    ).first().silhouette == pytest.approx(score, abs=1e-6)


def test_statistics_pool_all_features_and_are_sorted_by_cluster(spark):
    df = create_points_df(spark, TWO_SQUARES_POINTS)
    rows = cluster_statistics(
        lloyd_kmeans(df, "id", XY_FEATURES, 2).transform(df), XY_FEATURES
    ).collect()
    np.testing.assert_allclose(
        rows, [(0, 4, 1.0, 1.069045), (1, 4, 11.0, 1.069045)], atol=1e-6
    )


@pytest.mark.parametrize(("width", "k"), [(3, 4), (20, 5)], ids=["unrolled", "arrow"])
def test_fit_matches_brute_force_regardless_of_partitioning(spark, width, k):
    matrix = make_blobs(5, 300, width, 3)
    df, features = matrix_to_df(spark, matrix)
    centres, n_iter = brute_force.kmeans(matrix, k)
    for input_df in (df, df.repartition(5)):
        model = lloyd_kmeans(input_df, "id", features, k)
        np.testing.assert_allclose(model.centres.coords, centres, atol=1e-12)
        assert model.n_iter == n_iter
    labels = collect_matrix(model.transform(df), ["cluster"], order_by="id").ravel()
    np.testing.assert_array_equal(
        labels, brute_force.squares(matrix, centres).argmin(axis=1)
    )


def test_fits_and_scores_hundreds_of_feature_columns(spark):
    matrix = make_blobs(42, 40, 300, 2)
    df, features = matrix_to_df(
        spark, np.vstack([matrix, [NAN, *[0.0] * 299], [*[0.0] * 299, -INF]])
    )
    labelled_df = lloyd_kmeans(df, "id", features, 2, skip_unusable=True).transform(df)
    labels = brute_force.squares(matrix, brute_force.kmeans(matrix, 2)[0]).argmin(
        axis=1
    )
    expected = [
        (
            c,
            int((labels == c).sum()),
            matrix[labels == c].mean(),
            matrix[labels == c].std(ddof=1),
        )
        for c in (0, 1)
    ]
    assert_same_rows(cluster_statistics(labelled_df, features), expected)
    assert_same_rows(
        silhouette(labelled_df, features),
        [(40, 2, brute_force.silhouettes(matrix, labels).mean())],
    )


@pytest.mark.parametrize(
    "init",
    ["distance_weighted", "oversampled", Centres.of(XY_FEATURES, [(3, 3), (7, 7)])],
)
def test_init_methods_converge_to_expected_centres(spark, init):
    model = lloyd_kmeans(
        create_points_df(spark, TWO_SQUARES_POINTS),
        "id",
        XY_FEATURES,
        2,
        init=init,
        seed=1,
    )
    assert model.centres.coords.tolist() == [[1, 1], [11, 11]]


def test_fit_reports_not_converged_at_max_iter(spark):
    model = lloyd_kmeans(
        create_points_df(spark, TWO_SQUARES_POINTS), "id", XY_FEATURES, 2, max_iter=1
    )
    assert (model.n_iter, model.converged) == (1, False)


def test_rows_with_duplicate_keys_are_all_labelled(spark):
    df = spark.createDataFrame(
        [(1, 0, 0), (1, 0, 0), (1, 9, 9), (2, 8, 8)], "id int, x int, y int"
    )
    labelled_df = lloyd_kmeans(df, "id", XY_FEATURES, 2).transform(df)
    assert_same_rows(
        labelled_df, [(1, 0, 0, 0), (1, 0, 0, 0), (1, 9, 9, 1), (2, 8, 8, 1)]
    )


@pytest.mark.parametrize(
    ("arguments", "refusal"),
    [
        ({"method": "OWN"}, InvalidMethod),
        ({"features": ["x"]}, InvalidFeatures),
        ({"features": ["x"], "method": "lib"}, InvalidFeatures),
        ({"init": "k-means++"}, InvalidSeeding),
        ({"init": Centres.of(XY_FEATURES, [(0, 0)])}, InvalidSeeding),
        *[
            ({"k": k}, InvalidClusterCount)
            for k in (None, 0, 2.5, True, 9, 2_000_000_000)
        ],
        *[({"k": k, "method": "lib"}, InvalidClusterCount) for k in (1, 9)],
    ],
)
def test_rejects_invalid_arguments(spark, arguments, refusal):
    with pytest.raises(refusal):
        cluster(
            create_points_df(spark, TWO_SQUARES_POINTS),
            **{"key": "id", "features": XY_FEATURES, "k": 2, **arguments},
        )


@pytest.mark.parametrize("method", ["own", "lib"])
def test_invalid_rows_raise_unless_skip_unusable_is_set(spark, method):
    df = create_points_df(spark, [*TWO_SQUARES_POINTS, (None, 1), (NAN, 1), (1, INF)])
    with pytest.raises(InvalidFeatures, match="3 rows"):
        cluster(df, "id", XY_FEATURES, 2, method)
    labelled_df = cluster(
        df, "id", XY_FEATURES, 2, method, skip_unusable=True
    ).transform(df)
    assert labelled_df.dtypes == [*df.dtypes, ("cluster", "int")]
    assert_same_rows(
        labelled_df.groupBy("cluster").count(), [(0, 4), (1, 4), (None, 3)]
    )


def test_scaled_centres_convert_back_to_input_units(spark):
    df = create_points_df(spark, TWO_SQUARES_POINTS).selectExpr("*", "0.1D AS constant")
    model = scaled_kmeans(df, [*XY_FEATURES, "constant"], 2)
    model_units_df, input_units_df = (
        model.centroid_table(spark, units).drop("cluster")
        for units in ("model", "input")
    )
    assert_same_rows(
        model_units_df,
        [(0.183450, 0.183450, 0.0), (2.017948, 2.017948, 0.0)],
        tolerance=1e-6,
    )
    assert_same_rows(input_units_df, [(1.0, 1.0, 0.1), (11.0, 11.0, 0.1)])
    with pytest.raises(ValueError, match="units"):
        model.centroid_table(spark, "raw")


def test_scaling_prevents_large_magnitude_feature_from_dominating(spark):
    df = create_points_df(
        spark, [(x, y) for x in (0, 1) for y in (0, 400, 500, 500, 500, 500, 600, 1000)]
    )
    labelled_df = cluster(df, "id", XY_FEATURES, 2, "lib").transform(df)
    assert labelled_df.select("x", "cluster").distinct().count() == 2


def test_lloyd_kmeans_supports_feature_scaling(spark):
    matrix = make_blobs(37, 100, 2, 4) * [1, 1000]
    stddevs = matrix.std(axis=0, ddof=1)
    model = lloyd_kmeans(
        create_points_df(spark, matrix), "id", XY_FEATURES, 3, scale=True
    )
    np.testing.assert_allclose(
        model.centres_in("input").coords,
        brute_force.kmeans(matrix / stddevs, 3)[0] * stddevs,
    )


def test_scaled_kmeans_has_no_empty_clusters_with_extreme_outliers(spark):
    df = create_points_df(
        spark, [(0, 0)] * 50 + [(10.0**power, 0) for power in (0, 2, 4, 6, 8)]
    )
    assert sorted(scaled_kmeans(df, XY_FEATURES, 6).measure(df).sizes) == [
        1,
        1,
        1,
        1,
        1,
        50,
    ]


def test_scaled_kmeans_returns_k_centres_with_fewer_distinct_points(spark):
    df = create_points_df(spark, [(0, 0), (0, 0), (0, 0), (1, 1)])
    assert sorted(scaled_kmeans(df, XY_FEATURES, 4).measure(df).sizes) == [0, 0, 1, 3]


@pytest.mark.parametrize(
    "options",
    [{"method": "lib"}, {"method": "own", "scale": True, "count_sizes": True}],
)
def test_scaled_fit_with_cluster_sizes_scans_source_once(spark, options):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = create_points_df(spark, [*TWO_SQUARES_POINTS, (NAN, 0)])
    model = cluster(
        df.mapInArrow(count_rows, df.schema),
        "id",
        XY_FEATURES,
        2,
        skip_unusable=True,
        **options,
    )
    assert (model.sizes.tolist(), rows_read.value) == ([4, 4], 9)


def test_relocating_redundant_centre_escapes_local_minimum(spark):
    points_df = select_fit_points(
        create_points_df(spark, [(x, y) for x in (0, 100, 120) for y in (-1, 1)]),
        XY_FEATURES,
    )
    initial_fit = fit_centres(
        points_df, Centres.of(XY_FEATURES, [(0, -1), (0, 1), (110, 0)])
    )
    assert initial_fit.converged and initial_fit.centres.coords[2].tolist() == [110, 0]
    relocated_fit, sums = relocate_centres(
        points_df,
        initial_fit,
        cluster_sums(points_df, initial_fit.centres),
        20,
        tol=0,
        seed=0,
    )
    assert (
        sorted(relocated_fit.centres.coords.tolist()) == [[0, 0], [100, 0], [120, 0]]
        and sums.costs.sum() == 6
    )
    assert (
        relocate_centres(points_df, relocated_fit, sums, 20, tol=0, seed=0)[0]
        is relocated_fit
    )


@pytest.mark.parametrize("method", ["own", "lib"])
def test_model_save_load_round_trip_preserves_predictions(spark, tmp_path, method):
    df = create_points_df(spark, make_blobs(6, 60, 2, 3))
    ClusterModel(Centres.of(XY_FEATURES, [(0, 0)])).save(spark, str(tmp_path))
    model = cluster(df, "id", ["y", "x"], 3, method)
    model.save(spark, str(tmp_path))
    loaded = ClusterModel.load(spark, str(tmp_path))
    assert (loaded.features, loaded.n_iter, loaded.converged) == (
        ["y", "x"],
        model.n_iter,
        model.converged,
    )
    assert_same_rows(
        loaded.transform(df, distance_col="d"),
        model.transform(df, distance_col="d"),
        tolerance=0,
    )
    with pytest.raises(InvalidFeatures, match="lacks"):
        loaded.transform(df.drop("x"))


def test_iteration_history_counts_reassignments_and_cost_never_increases(spark):
    points_df = select_fit_points(
        create_points_df(spark, [(0, 0), (2, 0), (3, 0), (10, 0)]), XY_FEATURES
    )
    history_df = compute_iteration_history(
        points_df, Centres.of(XY_FEATURES, [(0, 0), (2, 0)])
    )
    assert_same_rows(
        history_df,
        [(1, 65.0, 4, 3.0), (2, 33.0, 1, 1.5), (3, 18.25, 1, 3.5), (4, 14 / 3, 0, 0.0)],
    )


@pytest.mark.parametrize(
    ("width", "slack"),
    [(2, 10), (2, 1.5), (30, 10)],
    ids=["wide border", "outgrown border", "arrow"],
)
def test_scanning_only_boundary_points_preserves_centres_and_iteration_count(
    spark, monkeypatch, width, slack
):
    monkeypatch.setattr(passes, "MIN_ROWS_TO_NARROW", 0)
    monkeypatch.setattr(passes, "SLACK_IN_SHIFTS", slack)
    rows_read = []
    original_cluster_sums = passes.cluster_sums

    def spy_cluster_sums(points, centres):
        sums = original_cluster_sums(points, centres)
        rows_read.append(sums.sizes.sum())
        return sums

    monkeypatch.setattr(passes, "cluster_sums", spy_cluster_sums)
    matrix = (
        np.random.default_rng(38).normal(size=(4000, width)) * [6, *[0.3] * (width - 1)]
    ).round(2)
    df, features = matrix_to_df(spark, matrix)
    model = lloyd_kmeans(df, "id", features, 3)
    centres, n_iter = brute_force.kmeans(matrix, 3)
    np.testing.assert_allclose(model.centres.coords, centres, atol=1e-12)
    assert model.n_iter == n_iter
    assert sum(row_count < len(matrix) / 4 for row_count in rows_read) >= 3


def test_scanning_only_boundary_points_preserves_iteration_history(spark, monkeypatch):
    matrix = np.random.default_rng(39).normal(size=(3000, 2)) * [6, 0.3]
    df, features = matrix_to_df(spark, matrix)
    with working_set(select_fit_points(df, features)) as (points_df, _):
        full_scan_history_df = compute_iteration_history(
            points_df, Centres.of(features, matrix[:3])
        )
        monkeypatch.setattr(passes, "MIN_ROWS_TO_NARROW", 0)
        assert_same_rows(
            compute_iteration_history(points_df, Centres.of(features, matrix[:3])),
            full_scan_history_df,
        )


def test_fit_tolerates_cache_eviction(spark):
    matrix = make_blobs(7, 200, 2, 2)
    df, features = matrix_to_df(spark, matrix)
    with working_set(select_fit_points(df, features), work_per_row=10_000) as (
        points_df,
        _,
    ):

        def clear_cache_and_update_centres(fits):
            spark.catalog.clearCache()
            return {0: compute_sums_per_fit(points_df, fits)[0].means()}

        fit = iterate_until_converged(
            clear_cache_and_update_centres,
            {0: Centres.of(features, matrix[:3])},
            100,
            1e-9,
        )[0]
    np.testing.assert_allclose(
        fit.centres.coords, brute_force.lloyd(matrix, matrix[:3])[0]
    )


def test_caching_can_be_disabled(spark):
    with session_settings(spark, {"spark.flockwise.storageLevel": "NONE"}):
        df = create_points_df(spark, TWO_SQUARES_POINTS)
        with working_set(df) as (working_df, row_count):
            assert (
                working_df is df
                and row_count == 8
                and df.storageLevel == StorageLevel.NONE
            )
        assert lloyd_kmeans(df, "id", XY_FEATURES, 2).centres.coords.tolist() == [
            [1, 1],
            [11, 11],
        ]


def test_fit_unpersists_own_cache_and_preserves_caller_cache(spark):
    spark.catalog.clearCache()
    df = create_points_df(spark, TWO_SQUARES_POINTS)
    lloyd_kmeans(df, "id", XY_FEATURES, 2, init="oversampled")
    with pytest.raises(InvalidClusterCount):
        lloyd_kmeans(df, "id", XY_FEATURES, 9)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    with working_set(df.cache()):
        pass
    assert df.storageLevel != StorageLevel.NONE
    df.unpersist()
