"""Distributed k-nearest-neighbour search that avoids computing the full distance matrix.

1. Points with equal coordinates form a site, identified by a 128-bit hash. Only a site's smallest keys
   can be returned as neighbours, so duplicate points are reduced to a few rows before the search.
2. The space is partitioned into cells of bounded size, and each cell is searched in one task. This
   gives an upper bound on the distance to a site's neighbours.
3. A site whose search radius overlaps other cells is replicated to those cells. Most sites are not.
4. The matches are merged per site and joined back to all of its points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sort_array,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import StructType

from flockwise.functions.kernels import to_matrix
from flockwise.functions.regions import NeighbourSearch
from flockwise.operators.cells import CellIndex, deal_into_cells
from flockwise.operators.features import select_vector_points
from flockwise.operators.joins import salted_join
from flockwise.operators.ordering import top_n_per_group
from flockwise.runtime import materialise

# Coordinate values searched per task (16 MB).
CELL_VALUES = 2_000_000
# Matches produced per task. For low-dimensional points they take far more memory than the coordinates.
CELL_MATCHES = 250_000
# A site with too few neighbours in its own cell must search all others, so cells hold several times that many sites.
MIN_SITES_PER_NEIGHBOUR = 8

# Gives about 99% recall in a fraction of the time of an exact search on high-dimensional points.
APPROXIMATE_REACH = 0.6


def nearest_neighbours(
    table: DataFrame,
    key: str,
    array_col: str,
    width: int,
    count: int,
    decimals: int | None = None,
    reach: float = 1.0,
    cell_rows: int | None = None,
) -> DataFrame:
    """Return ``(key, nearness, neighbour_id, distance)`` for the ``count`` nearest neighbours of each usable point.

    Points are arrays of ``width`` values, as produced by ``pack_coordinates``, and keys must be unique.
    A point is never its own neighbour. Neighbours are ordered by squared distance and then by key. With
    ``decimals``, the squared distance is rounded first, so that floating-point noise does not break ties.

    With ``reach`` 1 the result is exact. A smaller value searches only the regions within that fraction
    of a point's search radius. Reported distances are still exact for the returned pairs, and none exceeds
    the distance to the true neighbour divided by ``reach`` (Arya et al., 1998).
    """
    if count < 1 or not 0 < reach <= 1:
        raise ValueError("count must be positive, and reach above 0 and at most 1")
    site_hash = array(xxhash64("coords"), xxhash64(lit(1), "coords"))
    valid_df = select_vector_points(table, array_col, width, key).toDF("id", "coords")
    points = materialise(valid_df.withColumn("site", site_hash), "points")
    search = NeighbourSearch(count + 1, decimals, reach)
    candidates_df = materialise(
        top_n_per_group(points, ["site"], [col("id")], search.count, "place"), "sites"
    )
    partitioned_df, cell_index = deal_into_cells(
        candidates_df, width, cell_rows or _max_sites_per_cell(width, search.count)
    )

    own_cell_df = _search_own_cells(partitioned_df, cell_index, search)
    if len(cell_index.first) == 1:
        matches_df = own_cell_df.filter("place = 1")
    else:
        own_cell_df = materialise(own_cell_df, "neighbours")
        cross_cell_df = _search_other_cells(own_cell_df, cell_index, search)
        matches_df = (
            own_cell_df.filter("place = 1")
            .select("site", "matches")
            .unionByName(cross_cell_df)
        )
    top_matches_df = matches_df.groupBy("site").agg(
        F.slice(sort_array(flatten(collect_list("matches"))), 1, search.count).alias(
            "matches"
        )
    )

    neighbours = F.slice(
        F.filter("matches", lambda match: match["id"] != col("id")), 1, count
    )
    return (
        salted_join(points.select("site", "id"), top_matches_df, "site", "left")
        .select("id", posexplode(neighbours))
        .select(
            col("id").alias(key),
            (col("pos") + 1).alias("nearness"),
            col("col.id").alias("neighbour_id"),
            sqrt("col.square").alias("distance"),
        )
    )


def _max_sites_per_cell(width: int, count: int) -> int:
    """Return how many sites fit in one task, given ``width`` coordinates and ``count`` matches per site."""
    limit_by_matches = max(CELL_MATCHES // count, MIN_SITES_PER_NEIGHBOUR * count)
    return max(1, min(CELL_VALUES // width, limit_by_matches))


def _search_own_cells(
    partitioned_df: DataFrame, cell_index: CellIndex, search: NeighbourSearch
) -> DataFrame:
    """Add each row's ``matches`` within its cell, their squared-distance ``bound``, and the search ``radius``.

    ``reached`` lists the top-level cells that may contain another leaf cell within that radius.
    """
    regions = cell_index.first
    has_subcells = bool(cell_index.further)

    def search_cell(rows: pa.Table) -> pa.Table:
        points = to_matrix(rows["coords"])
        matches, bounds = _matches(points, np.full(len(rows), np.inf), rows, search)
        rotated = regions.rotate(points)
        radii = search.reach * np.sqrt(search.widened(bounds))
        probes = np.array(regions.others_within(rotated, radii))
        if has_subcells:
            probes = np.hstack([probes, [np.arange(len(rows)), regions.home(rotated)]])
        row_indices, cell_ids = probes[:, np.argsort(probes[0])]
        reached = _build_list_array(row_indices, len(rows), pa.array(cell_ids))
        return pa.table(
            [*rows.columns, matches, bounds, radii, reached], names=schema.names
        )

    added_fields = StructType.fromDDL(
        f"matches {_matches_type(partitioned_df)}, bound double, radius double, reached array<long>"
    )
    schema = StructType([*partitioned_df.schema, *added_fields])
    return (
        partitioned_df.repartition(cell_index.partitions, "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, schema)
    )


def _search_other_cells(
    own_cell_df: DataFrame, cell_index: CellIndex, search: NeighbourSearch
) -> DataFrame:
    """Search the other cells within each site's radius and return ``(site, matches)`` for each non-empty result."""

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({})
        matches, _ = _matches(
            to_matrix(queries["coords"]),
            queries["bound"].to_numpy(),
            candidates,
            search,
        )
        return pa.table({"site": queries["site"], "matches": matches})

    top_level_probes_df = own_cell_df.filter("place = 1").selectExpr(
        "site", "coords", "bound", "radius", "cell AS home", "explode(reached) AS cell"
    )
    probes_df = cell_index.descend(top_level_probes_df).filter("cell != home")
    schema = f"site array<bigint>, matches {_matches_type(own_cell_df)}"
    return cell_index.meet(
        probes_df, own_cell_df.select("id", "coords", "cell"), search_cell, schema
    ).filter("size(matches) > 0")


def _matches(
    queries: np.ndarray,
    bounds: np.ndarray,
    candidates: pa.Table,
    search: NeighbourSearch,
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each query's matches among ``candidates`` and their maximum squared distance.

    The maximum is infinite for a query with fewer than ``search.count`` matches.
    """
    candidates = candidates.select(["id", "coords"]).sort_by("id")
    with np.errstate(over="ignore", invalid="ignore"):
        query_indices, match_indices, sq_distances = search.run(
            queries, bounds, to_matrix(candidates["coords"])
        )
        ranks = search.rank_values(sq_distances)
    ids = candidates["id"].take(match_indices).combine_chunks()
    max_sq_distances = np.where(
        np.bincount(query_indices, minlength=len(queries)) == search.count, 0.0, np.inf
    )
    np.maximum.at(max_sq_distances, query_indices, sq_distances)
    return (
        _build_list_array(
            query_indices,
            len(queries),
            pa.StructArray.from_arrays(
                [ranks, ids, sq_distances], ["rank", "id", "square"]
            ),
        ),
        max_sq_distances,
    )


def _build_list_array(
    row_indices: np.ndarray, rows: int, values: pa.Array
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(rows + 1)).astype(np.int32), values
    )


def _matches_type(rows: DataFrame) -> str:
    return f"array<struct<rank: double, id: {rows.schema['id'].dataType.simpleString()}, square: double>>"
