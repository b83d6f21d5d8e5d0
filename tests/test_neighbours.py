import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockwise import nearest_neighbours
from flockwise.functions.regions import NeighbourSearch, RegionTree
from flockwise.operators import cells, neighbours
from flockwise.operators.neighbours import APPROXIMATE_REACH
from tests import brute_force
from tests.support import NAN, assert_same_rows, make_blobs, collect_matrix


def create_vectors_df(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "id long, coords array<double>")


def test_neighbours_are_exact_across_cells_with_ties_duplicates_and_outliers(spark):
    rng = np.random.default_rng(14)
    outliers = [(1e6, 0, 0), (-300, 40, 5)]
    matrix = rng.permutation(
        np.vstack([make_blobs(14, 700, 3, 3, decimals=1), np.ones((350, 3)), outliers])
    )
    df = create_vectors_df(spark, [*matrix.tolist(), None, [1.0, NAN, 1.0], [1.0]])
    result_df = nearest_neighbours(
        df, "id", "coords", 3, count=3, decimals=6, cell_rows=20
    )
    assert_same_rows(result_df, brute_force.neighbours(matrix, 3, decimals=6))


def test_cell_size_is_bounded_with_small_initial_sample(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_SAMPLE_VALUES", 4 * 3 * cells.SAMPLE_PER_CELL)
    captured = []

    def spy_on_cell_assignment(*args):
        captured.extend(cells.deal_into_cells(*args))
        return captured

    monkeypatch.setattr(neighbours, "deal_into_cells", spy_on_cell_assignment)
    matrix = make_blobs(43, 1500, 3, 4)
    result_df = nearest_neighbours(
        create_vectors_df(spark, matrix.tolist()),
        "id",
        "coords",
        3,
        count=3,
        cell_rows=30,
    )
    assert_same_rows(result_df, brute_force.neighbours(matrix, 3))
    assigned_df, splits = captured
    assert len(splits.first) == 4 and len(splits.further) >= 2
    assert (
        max(size for _, size in assigned_df.groupBy("cell").count().collect())
        <= cells.OVERFULL * 30
    )


def test_cell_size_is_bounded_by_match_count_for_low_dimensional_points(
    spark, monkeypatch
):
    captured = []

    def spy_on_cell_assignment(*args):
        captured.extend(cells.deal_into_cells(*args))
        return captured

    monkeypatch.setattr(neighbours, "deal_into_cells", spy_on_cell_assignment)
    matrix = np.random.default_rng(45).normal(size=(12_000, 2))
    n_neighbours = 49
    result_df = nearest_neighbours(
        create_vectors_df(spark, matrix.tolist()), "id", "coords", 2, n_neighbours
    )
    assert (
        max(size for _, size in captured[0].groupBy("cell").count().collect())
        * (n_neighbours + 1)
        <= 500_000
    )
    sampled_rows = result_df.filter("id % 100 = 0").orderBy("id", "nearness").collect()
    expected = brute_force.squares(matrix[::100], matrix).argsort(
        axis=1, kind="stable"
    )[:, 1 : n_neighbours + 1]
    assert [row.neighbour_id for row in sampled_rows] == expected.ravel().tolist()


def test_approximate_search_is_independent_of_partitioning(spark):
    df = create_vectors_df(spark, make_blobs(44, 1000, 10, 1).tolist())
    single_partition_df, multi_partition_df = (
        nearest_neighbours(
            df.repartition(n_partitions),
            "id",
            "coords",
            10,
            3,
            reach=0.2,
            cell_rows=250,
        )
        for n_partitions in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_searches_other_cells_when_cell_has_too_few_points(spark):
    matrix = make_blobs(15, 30, 2, 3)
    result_df = nearest_neighbours(
        create_vectors_df(spark, matrix.tolist()),
        "id",
        "coords",
        2,
        count=5,
        cell_rows=1,
    )
    assert_same_rows(result_df, brute_force.neighbours(matrix, 5))


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_returns_all_other_points_when_count_exceeds_table_size(spark, rows):
    matrix = make_blobs(16, rows, 2, 1)
    assert_same_rows(
        nearest_neighbours(
            create_vectors_df(spark, matrix.tolist()), "id", "coords", 2, 5
        ),
        brute_force.neighbours(matrix, 5),
    )


def test_ties_after_rounding_are_broken_by_key(spark):
    rows = [("me", [0.0, 0.0]), ("b", [1.0, 0.0]), ("a", [-1.0000001, 0.0])]
    df = spark.createDataFrame(rows, "id string, coords array<double>")
    for decimals, expected in ((None, "b"), (6, "a")):
        result_df = nearest_neighbours(df, "id", "coords", 2, 1, decimals)
        assert result_df.filter("id = 'me'").first().neighbour_id == expected


@pytest.mark.parametrize("true_axes", [2, 8, 48])
def test_approximate_search_has_high_recall_and_exact_distances(spark, true_axes):
    rng = np.random.default_rng(17)
    matrix = (
        rng.normal(size=(2500, true_axes))
        @ np.linalg.qr(rng.normal(size=(48, true_axes)))[0].T
    )
    result_df = nearest_neighbours(
        create_vectors_df(spark, matrix.tolist()),
        "id",
        "coords",
        48,
        5,
        reach=APPROXIMATE_REACH,
        cell_rows=400,
    )
    query_ids, neighbour_ids, distances = collect_matrix(
        result_df, ["id", "neighbour_id", "distance"]
    ).T
    query_ids = query_ids.astype(int)
    neighbour_ids = neighbour_ids.astype(int)
    true_distances = np.sqrt(brute_force.squares(matrix, matrix))
    kth_distances = np.sort(true_distances, axis=1)[query_ids, 5]
    assert (
        len(set(zip(query_ids, neighbour_ids))) == 5 * len(matrix)
        and (query_ids != neighbour_ids).all()
    )
    np.testing.assert_array_equal(distances, true_distances[query_ids, neighbour_ids])
    assert (distances <= kth_distances).mean() > 0.95
    assert (distances <= kth_distances / APPROXIMATE_REACH).all()


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(2, 14),
    st.integers(0, 2),
    st.sampled_from([0.0, 1e7]),
)
def test_task_local_search_matches_brute_force(seed, n_dims, decimals, offset):
    candidates, queries = np.split(
        make_blobs(seed, 1300, n_dims, 3, decimals) + offset, [1200]
    )
    query_idx, neighbour_idx, _ = NeighbourSearch(4, None, 1.0).run(
        queries, np.full(100, np.inf), candidates
    )
    expected = brute_force.squares(queries, candidates).argsort(axis=1, kind="stable")[
        :, :4
    ]
    np.testing.assert_array_equal(query_idx, np.repeat(np.arange(100), 4))
    np.testing.assert_array_equal(neighbour_idx, expected.ravel())


def test_regions_are_balanced_on_skewed_data():
    matrix = np.vstack(
        [
            make_blobs(18, 3000, 5, 1, decimals=6) / 1000,
            make_blobs(19, 1000, 5, 4) * 100,
        ]
    )
    tree = RegionTree.cut(matrix, 16)
    assert (
        np.unique(tree.home(tree.rotate(matrix)), return_counts=True)[1].tolist()
        == [250] * 16
    )


def test_region_is_split_when_most_points_are_at_upper_bound():
    for sign in (1, -1):
        matrix = np.array([(0.0, 0.0)] * 5 + [(sign, 0.0)])
        tree = RegionTree.cut(matrix, 2)
        assert len(set(tree.home(tree.rotate(matrix)))) == 2
