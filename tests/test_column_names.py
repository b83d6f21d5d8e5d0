"""Check that every operator returns the same values regardless of the input column names."""

import pytest

import flockwise as fw
from flockwise.operators import (
    charts,
    monitoring,
    quality,
    robust,
    sampling,
    seeding,
    selection,
    statistics,
)
from flockwise.operators.assignment import assign_incomplete, nearest_centres
from flockwise.operators.bisecting import bisecting_kmeans
from flockwise.operators.classifier import nearest_centroid_classes
from flockwise.operators.distances import distance_by_key
from flockwise.operators.features import profile_features
from flockwise.operators.grouped import kmeans_per_group
from flockwise.operators.mixture import gaussian_mixture
from flockwise.operators.silhouette import (
    estimate_euclidean_silhouette,
    compute_point_silhouettes,
)
from flockwise.operators.vectors import spherical_kmeans
from flockwise.runtime import create_local_df
from tests.support import assert_same_rows, make_blobs, collect_rows

PLAIN_NAMES = ["key", "team", "first", "second"]
SPECIAL_CHAR_NAMES = ["the `key`.no", "team's {0}", "a.b (мм)", "select *"]
COLLISION_PRONE_NAMES = ["id", "group", "count", "value"]


class ColumnNameCase:
    """A small test DataFrame with integer features and string keys, using the given column names."""

    def __init__(self, spark, names):
        rows = [
            (f"k{idx}", idx % 2, *point)
            for idx, point in enumerate(make_blobs(41, 30, 2, 2).astype(int).tolist())
        ]
        self.key, self.group, *self.features = names
        self.table = create_local_df(spark, rows, "a string, b int, c int, d int").toDF(
            *names
        )
        self.centres = fw.Centres.of(self.features, [rows[0][2:], rows[3][2:]])
        self.labelled = fw.assign_clusters(
            self.table, self.centres, distance_col="distance"
        )
        self.keyed = self.table, self.key, self.features
        self.packed = (
            fw.pack_coordinates(self.table, self.features),
            self.key,
            "coords",
            2,
        )


OPERATORS = {
    "own": lambda c: fw.cluster(*c.keyed, 2, init="oversampled", scale=True).transform(
        c.table
    ),
    "lib": lambda c: fw.cluster(*c.keyed, 2, "lib").transform(c.table),
    "scale": lambda c: fw.scale_features(fw.select_features(*c.keyed), c.features),
    "health": lambda c: profile_features(c.table, c.features),
    "incomplete": lambda c: assign_incomplete(c.table, c.centres),
    "ranked": lambda c: nearest_centres(c.table, c.centres, 2),
    "update": lambda c: fw.update_centroids(c.table, c.centres),
    "lookup": lambda c: fw.lookup_points(c.table, c.key, c.table.limit(3)),
    "random point": lambda c: fw.random_point(c.table, c.key, [1]),
    "weighted seeds": lambda c: seeding.distance_weighted_seeds(*c.keyed, 2),
    "seed cover": lambda c: fw.nearest_seed_distance(
        *c.keyed, fw.farthest_first_seeds(*c.keyed, 2)
    ),
    "by key": lambda c: distance_by_key(c.table, c.table.limit(5), c.key, c.features),
    "matrix": lambda c: fw.distance_matrix(*c.keyed),
    "to centres": lambda c: fw.centroid_distances(c.table, c.key, c.centres),
    "pairs": lambda c: fw.pairwise_distances(*c.keyed, c.group),
    "neighbours": lambda c: fw.nearest_neighbours(*c.packed, 2),
    "spherical": lambda c: spherical_kmeans(*c.packed, 2),
    "sweep": lambda c: fw.sweep_k(*c.keyed, max_k=3),
    "restarts": lambda c: selection.compare_restarts(*c.keyed, 2, [1, 2]),
    "feature pairs": lambda c: selection.compare_feature_pairs(*c.keyed, 2),
    "stability": lambda c: selection.cluster_stability(*c.keyed, max_k=3, resamples=2),
    "per group": lambda c: kmeans_per_group(
        c.table.limit(29), c.group, c.features, 2, task_rows=14
    ),
    "bisecting": lambda c: bisecting_kmeans(*c.keyed, 3),
    "medians": lambda c: robust.k_medians(c.table, c.centres),
    "trimmed": lambda c: robust.trimmed_kmeans(c.table, c.centres, passes=1),
    "mixture": lambda c: gaussian_mixture(*c.keyed, 1).transform(c.table),
    "coreset": lambda c: sampling.coreset(c.table, [c.key], c.features, 100),
    "sampled": lambda c: sampling.sampled_kmeans(c.table, c.centres, sample_rows=15),
    "classes": lambda c: nearest_centroid_classes(c.table, c.features, c.group),
    "statistics": lambda c: fw.cluster_statistics(c.labelled, c.features),
    "profile": lambda c: statistics.compute_feature_profile(c.labelled, c.features),
    "exemplars": lambda c: statistics.exemplars(c.labelled, c.key, 2),
    "outliers": lambda c: statistics.outliers(c.labelled),
    "silhouettes": lambda c: compute_point_silhouettes(c.labelled, c.key, c.features),
    "euclidean": lambda c: estimate_euclidean_silhouette(c.labelled, c.features),
    "indices": lambda c: quality.compute_quality_indices(
        c.table, c.features, {"only": c.centres}
    ),
    "separation": lambda c: quality.compute_feature_separation(c.labelled, c.features),
    "agreement": lambda c: quality.compute_class_agreement(c.labelled, c.group),
    "renumber": lambda c: monitoring.align_cluster_ids(c.table, c.centres, c.centres),
    "drift": lambda c: monitoring.drift(c.labelled, c.centres, [c.group]),
    "transitions": lambda c: monitoring.transitions(c.labelled, c.group, [c.key]),
    "scatter": lambda c: fw.scatter_table(
        c.labelled, c.key, *c.features, c.centres, per_cluster=3
    ),
    "lines": lambda c: fw.parallel_coordinates_table(c.labelled, c.key, c.features),
    "density": lambda c: charts.scatter_density(c.labelled, *c.features, 1, (-5, 5)),
    "bands": lambda c: charts.coordinate_bands(c.labelled, c.features),
    "axes": lambda c: charts.principal_axes_scatter(c.labelled, c.key, c.features),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_column_names(spark, name):
    expected = collect_rows(OPERATORS[name](ColumnNameCase(spark, PLAIN_NAMES)))
    for names in (SPECIAL_CHAR_NAMES, COLLISION_PRONE_NAMES):
        name_map = dict(zip(names, PLAIN_NAMES))
        rows = collect_rows(OPERATORS[name](ColumnNameCase(spark, names)))
        renamed = [
            [
                name_map.get(value, value) if isinstance(value, str) else value
                for value in row
            ]
            for row in rows
        ]
        assert_same_rows(renamed, expected)
