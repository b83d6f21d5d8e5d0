"""Explain a clustering with threshold rules from a shallow, histogram-based decision tree.

Each tree level takes one aggregation, which counts rows by node, feature, bin and cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf

from flockwise.centres import MAX_CENTRE_VALUES, Centres
from flockwise.functions.columns import POSITION, columns
from flockwise.functions.kernels import to_list_array, to_matrix
from flockwise.operators.features import select_fit_points
from flockwise.operators.scans import assign_nearest_per_fit
from flockwise.runtime import create_local_df, working_set

BINS = 512
SAMPLE_PER_BIN = 100
RULES_SCHEMA = "rule_no int, param string, lower_bound double, upper_bound double, cluster int, size long, n_agree long"


@dataclass(frozen=True)
class _RuleNode:
    """A tree node covering bins ``first`` to ``last`` (inclusive) of each feature, with row counts per cluster."""

    first: np.ndarray
    last: np.ndarray
    counts: np.ndarray | None = None

    def sql(self) -> str:
        bin_ranges = enumerate(zip(self.first, self.last))
        return " AND ".join(
            f"bins[{axis}] BETWEEN {first} AND {last}"
            for axis, (first, last) in bin_ranges
        )

    def verdict(self, centres: Centres) -> tuple[int, int, int]:
        """Return the majority cluster, the total row count and the majority cluster's row count."""
        return (
            centres.clusters[self.counts.argmax()],
            self.counts.sum(),
            self.counts.max(),
        )

    def split(self, histogram: np.ndarray) -> list[_RuleNode]:
        """Return the two children that minimise Gini impurity, or a single leaf if the node is pure or unsplittable."""
        left_counts = histogram.cumsum(axis=1)
        counts = left_counts[0, -1]
        child_counts = np.stack([left_counts, counts - left_counts])
        sizes = child_counts.sum(axis=-1)
        purity = (
            np.square(child_counts, dtype=float).sum(axis=-1) / np.maximum(sizes, 1)
        ).sum(axis=0) * sizes.all(axis=0)
        if np.count_nonzero(counts) < 2 or not purity.any():
            return [_RuleNode(self.first, self.last, counts)]
        axis, split_bin = np.unravel_index(purity.argmax(), purity.shape)
        axis_mask = np.arange(len(self.first)) == axis
        return [
            _RuleNode(
                self.first,
                np.where(axis_mask, split_bin, self.last),
                child_counts[0, axis, split_bin],
            ),
            _RuleNode(
                np.where(axis_mask, split_bin + 1, self.first),
                self.last,
                child_counts[1, axis, split_bin],
            ),
        ]


def fit_threshold_rules(df: DataFrame, centres: Centres, depth: int = 4) -> DataFrame:
    """Fit up to ``2 ** depth`` rules approximating nearest-centre assignment. Return one row per rule and feature.

    A rule requires ``lower_bound < value <= upper_bound`` for each ``param``, where a null bound means unbounded.
    Every point matches exactly one rule. ``size`` is the number of valid rows matched, ``cluster`` is their majority
    label and ``n_agree`` is the number with that label. Candidate thresholds come from a sample, but counts are exact.
    """
    features, k = centres.features, len(centres)
    if depth < 1 or 2 ** (depth - 1) * len(features) * BINS * k > MAX_CENTRE_VALUES:
        raise ValueError(
            "the depth must be positive, and small enough for the histograms of one level to be collected"
        )
    points = select_fit_points(df, features)
    n_points = points.count()
    if not n_points:
        return create_local_df(df.sparkSession, [], RULES_SCHEMA)
    coords = array(columns(features))
    sample = (
        points.sample(min(1.0, BINS * SAMPLE_PER_BIN / n_points), seed=0)
        .select(coords)
        .toArrow()
    )
    bin_edges = np.quantile(
        to_matrix(sample[0]), np.arange(1, BINS) / BINS, axis=0, method="inverted_cdf"
    ).T

    @arrow_udf("array<int>")
    def assign_bins(values: pa.Array) -> pa.Array:
        return to_list_array(
            np.column_stack(
                list(map(np.searchsorted, bin_edges, to_matrix(values).T))
            ).astype(np.int32)
        )

    nodes = [_RuleNode(np.zeros(len(features), int), np.full(len(features), BINS - 1))]
    binned_df = assign_nearest_per_fit(points, {0: centres}).select(
        POSITION, assign_bins(coords).alias("bins")
    )
    with working_set(binned_df, work_per_row=len(features)) as (cached_df, _):
        for _ in range(depth):
            nodes = [
                child
                for node, histogram in zip(
                    nodes, _compute_histograms(cached_df, nodes, k)
                )
                for child in node.split(histogram)
            ]
    bounds = [[None, *feature_edges.tolist(), None] for feature_edges in bin_edges]
    rules = [
        (
            rule_no,
            name,
            feature_bounds[first],
            feature_bounds[last + 1],
            *node.verdict(centres),
        )
        for rule_no, node in enumerate(nodes, start=1)
        for name, feature_bounds, first, last in zip(
            features, bounds, node.first, node.last
        )
    ]
    return create_local_df(df.sparkSession, rules, RULES_SCHEMA)


def _compute_histograms(
    binned_df: DataFrame, nodes: Sequence[_RuleNode], k: int
) -> np.ndarray:
    """Count rows by node, feature, bin and cluster."""
    node_id_sql = f"CASE {' '.join(f'WHEN {node.sql()} THEN {node_id}' for node_id, node in enumerate(nodes))} END AS box"
    counts_df = (
        binned_df.selectExpr(node_id_sql, "posexplode(bins)", POSITION)
        .groupBy("box", "pos", "col", POSITION)
        .count()
    )
    *indices, counts = (values.to_numpy() for values in counts_df.toArrow().columns)
    histograms = np.zeros((len(nodes), len(nodes[0].first), BINS, k), np.int64)
    histograms[tuple(indices)] = counts
    return histograms
