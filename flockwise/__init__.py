"""Centroid clustering of large tables on Apache Spark."""

import sys

from pyspark import cloudpickle

from flockwise.centres import Centres
from flockwise.errors import InvalidRequest
from flockwise.model import ClusterModel
from flockwise.operators.assignment import assign_clusters
from flockwise.operators.charts import (
    chart_table,
    parallel_coordinates_table,
    scatter_table,
)
from flockwise.operators.distances import (
    centroid_distances,
    distance_matrix,
    euclidean_distance,
    pairwise_distances,
)
from flockwise.operators.features import (
    assemble_vectors,
    pack_coordinates,
    select_features,
    unpivot_features,
    usable_rows,
)
from flockwise.operators.fitting import cluster, lloyd_kmeans, scaled_kmeans
from flockwise.operators.joins import lookup_points
from flockwise.operators.lloyd import centroid_shift, update_centroids
from flockwise.operators.neighbours import nearest_neighbours
from flockwise.operators.scaling import scale_features
from flockwise.operators.seeding import (
    farthest_first_seeds,
    nearest_seed_distance,
    number_centroids,
    random_point,
)
from flockwise.operators.selection import sweep_k
from flockwise.operators.silhouette import silhouette
from flockwise.operators.statistics import cluster_statistics
from flockwise.sources.delimited import read_points, rename_key

# Pickle by value so the few functions used in Python tasks ship with them and executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Centres",
    "ClusterModel",
    "InvalidRequest",
    "assemble_vectors",
    "assign_clusters",
    "centroid_distances",
    "centroid_shift",
    "chart_table",
    "cluster",
    "cluster_statistics",
    "distance_matrix",
    "euclidean_distance",
    "farthest_first_seeds",
    "lloyd_kmeans",
    "lookup_points",
    "nearest_neighbours",
    "nearest_seed_distance",
    "number_centroids",
    "pack_coordinates",
    "pairwise_distances",
    "parallel_coordinates_table",
    "random_point",
    "read_points",
    "rename_key",
    "scale_features",
    "scaled_kmeans",
    "scatter_table",
    "select_features",
    "silhouette",
    "sweep_k",
    "unpivot_features",
    "update_centroids",
    "usable_rows",
]
