import hashlib

import numpy as np
import pytest

from flockwise import (
    farthest_first_seeds,
    lookup_points,
    nearest_seed_distance,
    number_centroids,
    random_point,
)
from flockwise.operators.features import select_fit_points
from flockwise.operators.oversampling import oversampled
from flockwise.operators.seeding import distance_weighted_seeds, farthest_first
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    make_blobs,
    matrix_to_df,
    create_points_df,
)

XY_FEATURES = ["x", "y"]


def test_seeds_are_selected_by_distance_and_numbered_by_key(spark):
    seeds_df = farthest_first_seeds(
        create_points_df(spark, [(0, 0), (1, 0), (5, 0), (11, 0), (99, NAN)]),
        "id",
        XY_FEATURES,
        3,
    )
    assert_same_rows(
        seeds_df,
        [
            (0, 1, 1, 0.0, 0.0, None),
            (2, 2, 4, 11.0, 0.0, 11.0),
            (1, 3, 3, 5.0, 0.0, 5.0),
        ],
    )


@pytest.mark.parametrize("pick", [farthest_first_seeds, distance_weighted_seeds])
def test_seeding_rejects_zero_k(spark, pick):
    with pytest.raises(ValueError, match="k must be"):
        pick(create_points_df(spark, [(0, 0)]), "id", XY_FEATURES, 0)


def test_seeds_are_deterministic_under_ties_and_repartitioning(spark):
    matrix = make_blobs(3, 200, 2, 2, decimals=0)
    df, features = matrix_to_df(spark, matrix)
    seeds = farthest_first(
        select_fit_points(df.repartition(7), features, "id"), features, 9
    )
    assert [seed.key for seed in seeds] == brute_force.farthest_first(matrix, 9)


def test_duplicate_keys_yield_at_most_one_seed(spark):
    rows = [
        ("a_1", 5.0, 0.0),
        ("a_1", 0.0, 0.0),
        ("a_1", 100.0, 0.0),
        ("b_1", 1.0, 0.0),
        ("b_1", 2.0, 0.0),
    ]
    seeds_df = farthest_first_seeds(
        spark.createDataFrame(rows, "id string, x double, y double"),
        "id",
        XY_FEATURES,
        4,
    )
    assert_same_rows(seeds_df.select("id", "x"), [("a_1", 0.0), ("b_1", 2.0)])


def test_null_keys_are_treated_as_one_key(spark):
    df = spark.createDataFrame(
        [(None, 0.0, 0.0), (None, 9.0, 0.0), (4, 1.0, 0.0)],
        "id int, x double, y double",
    )
    assert_same_rows(
        farthest_first_seeds(df, "id", XY_FEATURES, 3).select("cluster", "id"),
        [(0, None), (1, 4)],
    )


def test_manually_selected_centres_are_numbered_in_key_order(spark):
    selected_df = lookup_points(
        create_points_df(spark, [(9, 9), (5, 5), (1, 1)]), "id", [3, 1]
    ).orderBy("x")
    assert number_centroids(selected_df, "id", XY_FEATURES).coords.tolist() == [
        [9, 9],
        [1, 1],
    ]


def test_point_with_same_coordinates_as_seed_has_zero_distance(spark):
    df = create_points_df(spark, [(0, 0), (0, 0), (2, 0), (4, 0)])
    seeds_df = farthest_first_seeds(df, "id", XY_FEATURES, 2)
    assert_same_rows(
        nearest_seed_distance(df, "id", XY_FEATURES, seeds_df),
        [(2, 1, 0.0), (3, 1, 2.0)],
    )


def test_random_point_selects_key_with_smallest_hash(spark):
    df = create_points_df(spark, [(x, 0) for x in range(40)])
    expected = [
        (
            seed,
            min(
                range(1, 41),
                key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).digest(),
            ),
        )
        for seed in (3, 7)
    ]
    assert_same_rows(
        random_point(df, "id", [3, 7]).select("random_seed", "id"), expected
    )
    assert (
        farthest_first(
            select_fit_points(df, XY_FEATURES, "id"), XY_FEATURES, 1, seed=7
        )[0].key
        == expected[1][1]
    )
    assert random_point(df.limit(0), "id", [3]).count() == 0


def test_weighted_seeding_stops_when_all_distances_are_zero(spark):
    seeds_df = distance_weighted_seeds(
        create_points_df(spark, [(0, 0)] * 5 + [(3, 4)] * 5), "id", XY_FEATURES, 4
    )
    assert_same_rows(seeds_df.select("pick_no", "weight"), [(1, 1.0), (2, 25.0)])


def test_oversampling_finds_all_clusters_in_imbalanced_data(spark):
    rng = np.random.default_rng(4)
    true_centres = np.array(
        [(x, y) for x in range(0, 600, 100) for y in range(0, 500, 100)], dtype=float
    )
    matrix = np.repeat(true_centres, [2000] + [5] * 29, axis=0)
    df, features = matrix_to_df(
        spark, matrix + rng.normal(scale=0.1, size=matrix.shape)
    )
    seeds = oversampled(select_fit_points(df, features), features, k=30)
    assert len(seeds) == 30
    assert brute_force.squares(true_centres, seeds.coords).min(axis=1).max() < 1
    np.testing.assert_array_equal(
        seeds.coords,
        oversampled(select_fit_points(df, features), features, k=30).coords,
    )


def test_oversampling_returns_at_most_one_seed_per_distinct_point(spark):
    points_df = select_fit_points(
        create_points_df(spark, [(0, 0)] * 30 + [(1, 1), (1e9, 0), (0, 1e-3)]),
        XY_FEATURES,
    )
    assert oversampled(points_df, XY_FEATURES, k=10, steps=1).coords.tolist() == [
        [0, 0],
        [0, 1e-3],
        [1, 1],
        [1e9, 0],
    ]
    with pytest.raises(ValueError, match="no usable points"):
        oversampled(points_df.limit(0), XY_FEATURES, k=2)
