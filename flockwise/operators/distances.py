"""Euclidean distances on DataFrames: row-wise, point-to-centre, and pairwise within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    zip_with,
)

from flockwise.centres import Centres
from flockwise.functions.columns import (
    CLUSTER,
    DISTANCES,
    KEY,
    all_finite,
    column,
    quoted,
)
from flockwise.functions.metrics import squared_distance
from flockwise.operators.features import (
    check_features,
    check_new_columns,
    select_fit_points,
)
from flockwise.operators.joins import salted_join
from flockwise.operators.ordering import get_previous_keys
from flockwise.operators.scans import with_distances_per_fit
from flockwise.runtime import collect_at_most, get_task_count

# Rows and columns of the wide matrix are labelled with this prefix and their key.
LABEL_PREFIX = "point_"
MAX_MATRIX_COLUMNS = 10_000
TILE_ROWS = 1_000


def euclidean_distance(
    table: DataFrame,
    left: str | Sequence[str],
    right: str | Sequence[str],
    output_col: str = "distance",
) -> DataFrame:
    """Add the distance between two points in each row, given as two array columns or two lists of columns.

    The distance is null if a coordinate is null, NaN or infinite, or if the arrays are empty or differ in length.
    """
    check_new_columns(table, output_col)
    if isinstance(left, str):
        diffs = zip_with(
            column(left),
            column(right),
            lambda x, y: x.cast("double") - y.cast("double"),
        )
        initial = when(size(column(left)) > 0, 0.0)
        squared = aggregate(
            diffs,
            initial,
            lambda acc, diff: when(F.abs(diff) < float("inf"), acc + diff * diff),
        )
    else:
        squared = when(all_finite([*left, *right]), squared_distance(left, right))
    return table.withColumn(output_col, sqrt(squared))


def distance_by_key(
    table: DataFrame, baselines: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Add each row's ``distance`` to the single ``baselines`` row with the same key, or null if unmatched."""
    check_features(table, features)
    baseline_cols = [f"__baseline{axis}" for axis in range(len(features))]
    joined = salted_join(
        table,
        select_fit_points(baselines, features, key).toDF(*baseline_cols, key),
        key,
        "left",
    )
    return euclidean_distance(joined, features, baseline_cols).drop(*baseline_cols)


def distance_to_previous(
    table: DataFrame, key: str, array_col: str, within: str
) -> DataFrame:
    """Add ``previous_id``, the preceding key in the row's group, and the ``distance`` between the two rows' arrays.

    Keys must be unique. Both columns are null for the first row of a group and for rows with a null group.
    """
    check_new_columns(table, "previous_id")
    previous = table.select(
        column(key).alias("previous_id"), column(array_col).alias("__previous")
    )
    joined = table.join(
        get_previous_keys(table, within, key).join(previous, "previous_id"), key, "left"
    )
    return euclidean_distance(joined, array_col, "__previous").drop("__previous")


def distance_to_own_centre(
    labelled: DataFrame, centres: Centres, squared_col: str
) -> DataFrame:
    """Add each row's squared distance to the centre of its assigned ``cluster``, which may not be the nearest."""
    centre_cols = [f"__centre{axis}" for axis in range(len(centres.features))]
    joined = labelled.join(
        broadcast(centres.on_columns(centre_cols).to_table(labelled.sparkSession)),
        CLUSTER,
    )
    return joined.withColumn(
        squared_col, squared_distance(centres.features, centre_cols)
    ).drop(*centre_cols)


def centroid_distances(table: DataFrame, key: str, centres: Centres) -> DataFrame:
    """Return ``(key, cluster, distance, nearness)`` for every valid point and centre, ranked by distance per point."""
    cluster_ids = f"array({', '.join(map(str, centres.clusters))})"
    entries = f"zip_with({DISTANCES}, {cluster_ids}, (d, c) -> struct(sqrt(d) AS distance, c AS cluster))"
    return (
        with_distances_per_fit(
            select_fit_points(table, centres.features, key), {0: centres}
        )
        .selectExpr(KEY, f"posexplode(sort_array({entries}))")
        .selectExpr(
            f"{KEY} AS {quoted(key)}",
            f"col.cluster AS {CLUSTER}",
            "col.distance",
            "pos + 1 AS nearness",
        )
    )


def distance_matrix(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    anchors: Centres | DataFrame | None = None,
) -> DataFrame:
    """Return a wide distance matrix with a ``point_<key>`` row per valid point and a ``point_<key>`` column per anchor.

    ``anchors`` is either a set of centres, keyed by cluster ID, or a DataFrame of points. It defaults to
    the input points. The row count is unlimited, but more than ``MAX_MATRIX_COLUMNS`` anchors raise
    an error: use ``nearest_neighbours`` or ``pairwise_distances`` at that scale.
    """
    points = select_fit_points(table, features, key)
    point_id = f"concat('{LABEL_PREFIX}', string({KEY})) AS point_id"
    if isinstance(anchors, Centres):
        labels = anchors.clusters
    else:
        anchor_points = (
            points if anchors is None else select_fit_points(anchors, features, key)
        )
        rows = collect_at_most(
            anchor_points.orderBy(KEY), MAX_MATRIX_COLUMNS, "anchors"
        )
        if not rows:
            return points.selectExpr(point_id)
        labels, anchors = [row[-1] for row in rows], Centres.of(
            features, [row[:-1] for row in rows]
        )
    if len(labels) > MAX_MATRIX_COLUMNS or len(set(labels)) < len(labels):
        raise ValueError(
            f"expected at most {MAX_MATRIX_COLUMNS} anchors, each with a key of its own"
        )
    distance_exprs = [
        f"sqrt({DISTANCES}[{i}]) AS {quoted(f'{LABEL_PREFIX}{label}')}"
        for i, label in enumerate(labels)
    ]
    return with_distances_per_fit(points, {0: anchors}).selectExpr(
        point_id, *distance_exprs
    )


def pairwise_distances(
    table: DataFrame,
    key: str,
    features: Sequence[str],
    within: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each group's distance matrix in long format: ``(within, left_id, right_id, distance)``.

    A group of n points produces n * n rows, so this is best suited to many small groups. A large group's
    matrix is split into square tiles of about ``tile_rows`` rows per side, which are distributed across tasks.
    """
    points = select_fit_points(
        table.withColumn("__group", column(within)), features, key, keep=["__group"]
    )
    points = points.filter("__group IS NOT NULL")
    large_groups = (
        points.groupBy("__group")
        .agg(ceil(count("*") / tile_rows).cast("int").alias("__tiles"))
        .filter("__tiles > 1")
    )
    n_tiles = coalesce("__tiles", lit(1))

    def build_join_side(
        prefix: str, hashed_tile_col: str, exploded_tile_col: str
    ) -> tuple[DataFrame, list[str]]:
        coords = [f"{prefix}{axis}" for axis in range(len(features))]
        tiled = points.join(large_groups, "__group", "left").select(
            "__group",
            col(KEY).alias(f"{prefix}_id"),
            *[column(feature).alias(coord) for feature, coord in zip(features, coords)],
            pmod(F.hash(KEY), n_tiles).alias(hashed_tile_col),
            explode(sequence(lit(0), n_tiles - 1)).alias(exploded_tile_col),
        )
        return (
            tiled.repartition(
                get_task_count(table.sparkSession), "__group", "tile_row", "tile_column"
            ),
            coords,
        )

    left, left_coords = build_join_side("left", "tile_row", "tile_column")
    right, right_coords = build_join_side("right", "tile_column", "tile_row")
    return left.join(
        right.hint("merge"), ["__group", "tile_row", "tile_column"]
    ).select(
        col("__group").alias(within),
        "left_id",
        "right_id",
        sqrt(squared_distance(left_coords, right_coords)).alias("distance"),
    )
