"""Cumulative-link regression (McCullagh, 1980) on a table of sparse rows.

One set of weights gives each row a score, and ordered thresholds cut that scale into grades:
the probability of a grade above the j-th is the logistic function of ``score - thresholds[j]``.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from flockwise.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from flockwise.runtime import persisted

STEPS = 600
FIRST_STEP_SIZE = 0.5
# How long the optimiser remembers the mean and the mean square of the gradient.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.95
MIN_THRESHOLD_GAP = 1e-3
# Beside held weights most others rest at 0, so their columns are looked at only once in so many steps.
RESTING_STEPS = 20
# A table with up to so many rows and entries together, 24 MB, is fitted on the driver, which saves a job per step.
MAX_DRIVER_ENTRIES = 2_000_000
# A task reads a larger table in blocks of about so many: 1 MB.
BLOCK_ENTRIES = 50_000

FrozenParams = tuple[Sequence[float], Sequence[float]]


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix of ``shape`` that has ``values`` at ``(rows, columns)`` and zeros elsewhere."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, per_column: np.ndarray) -> np.ndarray:
        """The product of the matrix and a vector."""
        return np.bincount(
            self.rows, self.values * per_column[self.columns], self.shape[0]
        )

    def transposed_times(self, per_row: np.ndarray) -> np.ndarray:
        """The product of the transposed matrix and a vector."""
        return np.bincount(
            self.columns, self.values * per_row[self.rows], self.shape[1]
        )

    def only(self, is_kept: np.ndarray) -> SparseMatrix:
        """The matrix with zeros in the columns that are not kept."""
        kept = np.flatnonzero(is_kept[self.columns])
        return SparseMatrix(
            self.rows[kept], self.columns[kept], self.values[kept], self.shape
        )


@dataclass(frozen=True)
class _LocalBlock:
    """Rows in the memory of one process, with their levels and the number of documents that each stands for."""

    features: SparseMatrix
    levels: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.Table | pa.RecordBatch, grades: Sequence[int], width: int
    ) -> _LocalBlock:
        features = SparseMatrix(
            offsets_to_parent_indices(
                lengths_to_offsets(pc.list_value_length(rows["columns"]).to_numpy())
            ),
            pc.list_flatten(rows["columns"]).to_numpy(),
            pc.list_flatten(rows["values"]).to_numpy(),
            (len(rows), width),
        )
        return cls(
            features,
            np.searchsorted(grades, rows["grade"].to_numpy()),
            rows["count"].to_numpy(),
        )

    @classmethod
    def unpack(cls, packed: bytes) -> _LocalBlock:
        features, levels, repeats = pickle.loads(packed)
        return cls(SparseMatrix(**features), levels, repeats)

    def pack(self) -> bytes:
        return pickle.dumps((vars(self.features), self.levels, self.repeats))

    def only(self, is_kept: np.ndarray) -> _LocalBlock:
        return replace(self, features=self.features.only(is_kept))

    def gradient(self, weights: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """How fast the log-likelihood falls with each weight, and then with each gap. It adds up over blocks."""
        levels, repeats = self.levels, self.repeats
        scores = self.features.times(weights)
        cuts = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        lower, upper = cuts[levels], cuts[levels + 1]
        too_high = repeats * _sigmoid(scores - upper)
        too_low = repeats * _sigmoid(lower - scores)
        squeeze = repeats * np.exp(lower - upper) / -np.expm1(lower - upper)
        as_lower = np.bincount(levels, too_low + squeeze, len(cuts))
        by_cut = as_lower - np.bincount(levels + 1, too_high + squeeze, len(cuts))
        by_gap = np.cumsum(by_cut[1:-1][::-1])[::-1]
        return np.concatenate(
            [self.features.transposed_times(too_high - too_low), by_gap]
        )


@dataclass(frozen=True)
class _DistributedBlocks:
    """Blocks that stay on the executors. Each task sends the driver only the sum of its gradients."""

    blocks: RDD[bytes]
    is_kept: np.ndarray

    def only(self, is_kept: np.ndarray) -> _DistributedBlocks:
        return replace(self, is_kept=is_kept)

    def gradient(self, weights: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        slope = self.blocks.map(
            lambda packed: _LocalBlock.unpack(packed).gradient(weights, gaps)
        ).sum()
        slope[: len(weights)] *= self.is_kept
        return slope


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each score and threshold, the probability of a grade above that threshold."""
    return _sigmoid(scores[:, None] - thresholds)


def score_gradients(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each row, how fast the log-likelihood of its level grows with its score."""
    cuts = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return _sigmoid(cuts[levels] - scores) - _sigmoid(scores - cuts[levels + 1])


def fit_ordinal_regression(
    rows: DataFrame, width: int, penalty: float, held: FrozenParams | None = None
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The grades of a table ``(grade, columns, values)``, and the weights and thresholds of ``fit_cumulative_link``.

    Equal rows are merged. If more than ``MAX_DRIVER_ENTRIES`` are left, they stay on the executors, which compute
    the gradient of every step. Both ways take the same steps. With fewer than two grades all weights are 0.
    """
    with persisted(rows.groupBy("grade", "columns", "values").count()) as distinct:
        totals = F.sum("count").alias("documents"), F.sum(size("columns") + 1).alias(
            "entries"
        )
        per_grade = sorted(distinct.groupBy("grade").agg(*totals).collect())
        grades = [row.grade for row in per_grade]
        entries = sum(row.entries for row in per_grade)
        if len(grades) < 2:
            return grades, np.zeros(width), np.empty(0)
        if entries <= MAX_DRIVER_ENTRIES:
            whole = _LocalBlock.of(distinct.toArrow(), grades, width)
            return grades, *fit_cumulative_link(
                whole.features, whole.levels, whole.repeats, penalty, held
            )

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = (
                    lengths_to_offsets(
                        pc.list_value_length(batch["columns"]).to_numpy() + 1
                    )[:-1]
                    // BLOCK_ENTRIES
                )
                for start, end in pairwise(
                    [*np.flatnonzero(np.diff(part, prepend=-1)), len(batch)]
                ):
                    yield pa.record_batch(
                        [[_LocalBlock.of(batch[start:end], grades, width).pack()]],
                        ["block"],
                    )

        tasks = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(entries / BLOCK_ENTRIES),
        )
        # A cached RDD hands out one block at a time, while a cached table would copy thousands of them at once.
        blocks = (
            distinct.repartition(tasks)
            .mapInArrow(pack, "block binary")
            .rdd.map(lambda row: row.block)
        )
        try:
            spread = _DistributedBlocks(
                blocks.persist(StorageLevel.MEMORY_AND_DISK), np.ones(width, bool)
            )
            return grades, *_minimise_loss(
                spread,
                width,
                np.array([row.documents for row in per_grade]),
                penalty,
                held,
            )
        finally:
            blocks.unpersist()


def fit_cumulative_link(
    features: SparseMatrix,
    levels: np.ndarray,
    repeats: np.ndarray,
    penalty: float,
    held: FrozenParams | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the highest likelihood, less ``penalty`` for every unit of weight.

    ``levels`` number the grades from 0 without gaps, and ``repeats`` tells how many documents a row stands
    for. Weights are never negative. The problem is convex, and is solved by projected Adam steps.
    ``held`` fixes the weights of the first columns and the thresholds, so that only the other weights are fitted.
    """
    return _minimise_loss(
        _LocalBlock(features, levels, repeats),
        features.shape[1],
        np.bincount(levels, repeats),
        penalty,
        held,
    )


def _minimise_loss(
    rows: _LocalBlock | _DistributedBlocks,
    width: int,
    per_level: np.ndarray,
    penalty: float,
    held: FrozenParams | None,
) -> tuple[np.ndarray, np.ndarray]:
    up_to = np.cumsum(per_level)[:-1] / per_level.sum()
    # Holding the first threshold and the gaps to the next ones turns their order into plain lower bounds.
    point = np.concatenate(
        [np.zeros(width), np.diff(np.log(up_to / (1 - up_to)), prepend=0)]
    )
    floor = np.concatenate(
        [np.zeros(width), [-np.inf], np.full(len(up_to) - 1, MIN_THRESHOLD_GAP)]
    )
    is_free = np.ones(len(point), bool)
    if held:
        is_free[: len(held[0])] = is_free[width:] = False
        point[~is_free] = np.concatenate([held[0], np.diff(held[1], prepend=0)])
    costs = penalty * (np.arange(len(point)) < width)

    mean = np.zeros_like(point)
    square = np.zeros_like(point)
    moving = rows
    for step in range(STEPS):
        sees_all = step % RESTING_STEPS == 0
        slope = is_free * (
            (rows if sees_all else moving).gradient(point[:width], point[width:])
            + costs
        )
        if held and sees_all:
            moving = rows.only(((point > 0) | (slope < 0) | (mean < 0))[:width])
        mean = MEAN_DECAY * mean + (1 - MEAN_DECAY) * slope
        square = SQUARE_DECAY * square + (1 - SQUARE_DECAY) * slope**2
        point = np.maximum(
            point
            - FIRST_STEP_SIZE * (1 - step / STEPS) * mean / (np.sqrt(square) + 1e-9),
            floor,
        )
    return point[:width], np.cumsum(point[width:])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
