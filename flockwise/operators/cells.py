"""Dealing any number of points into cells of space that each fit into one task.

A sample of bounded size makes the first cut. Cells that come out too full are cut again on the executors,
each from a sample of its own, until none is. Regions are numbered like the nodes of one binary tree, so
that the numbers of all levels differ.

Points have ``coords``, a ``site`` digest of them, and their ``place`` among the few points of that site.
Samples are drawn by site, so the cells do not depend on the partitioning or on the cluster.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from flockwise.functions.kernels import to_matrix
from flockwise.functions.regions import RegionTree
from flockwise.runtime import materialise

# Coordinates that the sample for one cut may have: 64 MB.
MAX_SAMPLE_VALUES = 8_000_000
SAMPLE_PER_CELL = 64
# A cell with more than so many times the wanted sites is cut again.
OVERFULL = 2
# Spare partitions keep two heavy groups from being hashed to the same task.
PARTITIONS_PER_CELL = 3

CogroupFn = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class CellIndex:
    """The ``first`` cut, and for each further level a table ``(cell, cut)``. A cell has about ``rows`` points."""

    first: RegionTree
    further: tuple[DataFrame, ...]
    rows: int
    partitions: int

    def descend(self, visits: DataFrame) -> DataFrame:
        """Turn rows in cells of the first cut into one row for each final cell there within their ``radius``."""
        for cuts in self.further:
            visits = materialise(
                self.meet(visits, cuts, _route_to_child_cells, visits.schema), "visits"
            )
        return visits

    def meet(
        self,
        rows: DataFrame,
        hosts: DataFrame,
        work: CogroupFn,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``work`` to the rows and the hosts of each cell.

        A cell may have any number of rows, so they come in parties, and each party meets a copy of the hosts.
        """
        per_cell = materialise(
            rows.groupBy("cell").agg(ceil(count("*") / self.rows).alias("parties")),
            "parties",
        )

        def by_party(side: DataFrame, party: Column) -> GroupedData:
            placed = side.join(per_cell, "cell").select(
                *side.columns, party.alias("party")
            )
            # Both sides may come from one table, and a cogroup needs to tell their columns apart.
            return (
                placed.toDF(*placed.columns)
                .repartition(self.partitions, "cell", "party")
                .groupBy("cell", "party")
            )

        parties = by_party(rows, expr("pmod(site[0], parties)"))
        return parties.cogroup(
            by_party(hosts, expr("explode(sequence(0, parties - 1))"))
        ).applyInArrow(work, schema)


def deal_into_cells(
    points: DataFrame, width: int, cell_rows: int
) -> tuple[DataFrame, CellIndex]:
    """Add every point's ``cell``. No cell has more than ``OVERFULL`` times ``cell_rows`` sites."""
    sites = points.filter("place = 1")
    largest = sites.count()
    most_parts = max(2, MAX_SAMPLE_VALUES // (width * SAMPLE_PER_CELL))
    if largest <= cell_rows:
        whole = CellIndex(RegionTree.cut(np.zeros((1, width)), 1), (), cell_rows, 1)
        return points.withColumn("cell", lit(1).cast("long")), whole

    parts = min(largest / cell_rows, most_parts)
    sample = (
        sites.filter(_is_sampled(lit(parts / largest), 0)).select("coords").toArrow()
    )
    cells = CellIndex(
        _build_region_tree(sample, parts),
        (),
        cell_rows,
        PARTITIONS_PER_CELL * math.ceil(largest / cell_rows),
    )
    placed = points.withColumn("cell", _home_cell_id(cells.first))
    while True:
        sizes = placed.filter("place = 1").groupBy("cell").count()
        overfull = materialise(
            sizes.filter(col("count") > OVERFULL * cell_rows), "overfull"
        )
        previous = largest
        largest = overfull.agg(F.max("count")).first()[0]
        if largest is None:
            return placed, cells
        if largest >= previous:
            raise ValueError(
                "the points are too close together, or too far apart, to be cut into cells"
            )
        cuts = materialise(
            _split_overfull_cells(
                placed, overfull, cell_rows, most_parts, len(cells.further) + 1
            ),
            "cuts",
        )
        placed = materialise(
            cells.meet(placed, cuts, _route_to_child_cells, placed.schema), "placed"
        )
        cells = replace(cells, further=(*cells.further, cuts))


def _is_sampled(parts_per_site: Column, level: int) -> Column:
    return (
        shiftrightunsigned(xxhash64("site", lit(level)), 1) / 2.0**63
        < parts_per_site * SAMPLE_PER_CELL
    )


def _build_region_tree(sample: pa.Table, parts: float) -> RegionTree:
    return RegionTree.cut(np.unique(to_matrix(sample["coords"]), axis=0), parts)


def _home_cell_id(regions: RegionTree) -> Column:
    @arrow_udf("long")
    def home(coords: pa.Array) -> pa.Array:
        return pa.array(regions.home(regions.rotate(to_matrix(coords))), pa.int64())

    return home("coords")


def _split_overfull_cells(
    placed: DataFrame, overfull: DataFrame, cell_rows: int, most_parts: int, level: int
) -> DataFrame:
    def cut_cell(sample: pa.Table) -> pa.Table:
        regions = _build_region_tree(sample, sample["parts"][0].as_py())
        return pa.table(
            {"cell": sample["cell"][:1], "cut": [pickle.dumps(vars(regions))]}
        )

    wanted = overfull.withColumn(
        "parts", least(col("count") / cell_rows, lit(float(most_parts)))
    )
    sample = (
        placed.filter("place = 1")
        .join(wanted, "cell")
        .filter(_is_sampled(col("parts") / col("count"), level))
    )
    return (
        sample.select("cell", "parts", "coords")
        .groupBy("cell")
        .applyInArrow(cut_cell, "cell long, cut binary")
    )


def _route_to_child_cells(party: pa.Table, cuts: pa.Table) -> pa.Table:
    """Move rows to their part of a cut cell. Those with a ``radius`` also go to the other parts within it."""
    rows = party.drop_columns("party")
    if not len(rows) or not len(cuts):
        return rows
    regions = RegionTree(**pickle.loads(cuts["cut"][0].as_py()))
    rotated = regions.rotate(to_matrix(rows["coords"]))
    moves = np.arange(len(rows)), regions.home(rotated)
    if "radius" in rows.column_names:
        moves = np.hstack(
            [moves, regions.others_within(rotated, rows["radius"].to_numpy())]
        )
    numbers = (cuts["cell"][0].as_py() - 1) * len(regions) + moves[1].astype(np.int64)
    return rows.take(moves[0]).set_column(
        rows.column_names.index("cell"), "cell", [numbers]
    )
