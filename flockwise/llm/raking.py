"""Resample a corpus to target weights across several dimensions using iterative proportional fitting.

Token counts are aggregated per cell, a combination of one value from each dimension, such as source, language
and topic. Raking (Deming and Stephan, 1940) then rescales the cells one dimension at a time until all margins
match their targets. A cell's scale factor is the sampling probability of its documents. It is capped at 1,
so no document is duplicated, and the cells below the cap make up the shortfall.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
)

from flockwise.functions.columns import column, columns
from flockwise.functions.draws import uniform_draw
from flockwise.llm.steps import settled, with_group_aggregates
from flockwise.operators.joins import salted_join
from flockwise.runtime import create_local_df

logger = logging.getLogger(__name__)

# Maximum cells to rake on the driver and broadcast. Larger tables are raked and joined in Spark, with the same result.
MAX_LOCAL_CELLS = 250_000
MAX_SWEEPS = 1000
# Convergence tolerance: the maximum gap between a margin and its target, as a fraction of the token budget.
TOLERANCE = 1e-9
# Cap on scale factors, which would otherwise grow without bound when a target is infeasible.
MAX_SCALE = 1e9


@dataclass(frozen=True)
class Tempered:
    """Temperature sampling targets, proportional to each value's token count raised to ``exponent``.

    An exponent of 1 preserves the distribution and 0 makes it uniform. Every value gets a target, regardless of
    its size or the column's cardinality. If a value has too few tokens, the shortfall is redistributed to the
    others by weight. Set ``min_share`` to exclude values below that share from reweighting.
    """

    exponent: float
    min_share: float = 0.0


Targets = Mapping[str, Mapping[str, float] | Tempered]
# A dimension's explicit weights by value, or a Tempered spec that derives a weight for every value.
Weights = dict[str, float] | Tempered


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: each dimension's targeted values, and a ``(cell, chance)`` table with ``n_cells`` rows.

    A cell key holds a 1-based index into each dimension's value list. Index 0 covers all other values and null.
    If every value in a dimension has a target, its list is None and the key holds the value itself.
    """

    values: dict[str, list[str] | None]
    chances: DataFrame
    n_cells: int
    converged: bool

    @property
    def probabilities(self) -> dict[tuple, float]:
        """Collect each cell's sampling probability to the driver."""
        return {
            tuple(cell): probability for cell, probability in self.chances.collect()
        }


def fit_mixture(
    documents: DataFrame,
    targets: Targets,
    tokens_col: str = "n_tokens",
    keep: float = 0.5,
) -> Mixture:
    """Fit sampling probabilities that retain the fraction ``keep`` of all tokens and match the target margins.

    ``targets`` maps each column to either weights by value or ``Tempered``. Values without a target, including
    null, keep their combined current share, and the remainder is split by weight. Targets for values absent
    from the data are ignored. Null and negative token counts are treated as 0. If a target needs more tokens
    than are available, it gets as many as possible and ``converged`` is false.

    The documents are scanned once. The number of cells is unlimited, as only small cell tables are collected.
    """
    if not targets or not 0 < keep <= 1:
        raise ValueError(
            "give at least one dimension, and a share to keep above 0 and at most 1"
        )
    tokens = greatest(column(tokens_col), lit(0))
    combination = array(*[value.cast("string") for value in columns(targets)]).alias(
        "combination"
    )
    grouped = documents.select(combination, tokens.alias("tokens")).groupBy(
        "combination"
    )
    totals = settled(grouped.agg(F.sum("tokens").alias("tokens")), "token-totals")

    weights = [
        _resolve_weights(totals, axis, target)
        for axis, target in enumerate(targets.values())
    ]
    values = {
        name: None if isinstance(axis_weights, Tempered) else list(axis_weights)
        for name, axis_weights in zip(targets, weights)
    }
    cell_key = _cell_key(
        [col("combination")[axis] for axis in range(len(targets))], values.values()
    )
    cells = totals.groupBy(cell_key.alias("cell")).agg(
        F.sum("tokens").cast("double").alias("tokens")
    )
    n_cells = cells.count()
    probabilities, converged = (
        _rake_in_memory if n_cells <= MAX_LOCAL_CELLS else _rake_distributed
    )(cells, weights, keep)
    if not converged:
        logger.warning(
            "the targets cannot all be met while keeping %g of the tokens", keep
        )
    return Mixture(values, probabilities, n_cells, converged)


def sample_mixture(
    documents: DataFrame, mixture: Mixture, id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``probability`` and ``sampled`` columns, replacing any existing columns with those names.

    The random draw depends only on the seed and the id, so it is deterministic, and rows with the same id or
    a null id share a draw. Cells not seen during fitting have probability 0. A shuffle is needed only if
    there are more than ``MAX_LOCAL_CELLS`` cells.
    """
    passthrough_cols = [
        name
        for name in documents.columns
        if name.lower() not in ("probability", "sampled")
    ]
    keyed_rows = documents.select(
        _cell_key(
            [value.cast("string") for value in columns(mixture.values)],
            mixture.values.values(),
        ).alias("cell"),
        uniform_draw(column(id_col), seed).alias("draw"),
        struct(*columns(passthrough_cols)).alias("row"),
    )
    if mixture.n_cells <= MAX_LOCAL_CELLS:
        joined = keyed_rows.join(broadcast(mixture.chances), "cell", "left")
    else:
        joined = salted_join(keyed_rows, mixture.chances, "cell", "left")
    probability = coalesce("chance", lit(0.0))
    return joined.select(
        "row.*",
        probability.alias("probability"),
        (col("draw") < probability).alias("sampled"),
    )


def _resolve_weights(
    totals: DataFrame, axis: int, target: Mapping[str, float] | Tempered
) -> Weights:
    if not isinstance(target, Tempered):
        if any(weight < 0 for weight in target.values()):
            raise ValueError("target weights must not be negative")
        return {str(value): float(weight) for value, weight in target.items()}
    if target.min_share <= 0:
        return target
    margin = (
        totals.groupBy(col("combination")[axis].alias("value"))
        .agg(F.sum("tokens").alias("size"))
        .dropna()
    )
    min_tokens = totals.select(
        greatest(F.sum("tokens") * target.min_share, lit(1))
    ).scalar()
    return {
        value: size**target.exponent
        for value, size in sorted(margin.filter(col("size") >= min_tokens).collect())
    }


def _cell_key(
    values: Sequence[Column], category_lists: Iterable[list[str] | None]
) -> Column:
    fields = [
        value if categories is None else _category_index(value, categories)
        for value, categories in zip(values, category_lists)
    ]
    return struct(*[field.alias(f"axis{axis}") for axis, field in enumerate(fields)])


def _category_index(value: Column, categories: list[str]) -> Column:
    return coalesce(
        array_position(lit(categories).cast("array<string>"), value), lit(0)
    )


def _solve_tokens_per_weight(
    budget: float,
    totals_at_rate: Callable[[float], Sequence[float]],
    axis_weights: Weights,
) -> float:
    """Return the tokens per unit weight that fill ``budget``. Tempered weights raise it to offset exhausted values.

    ``totals_at_rate`` returns the total tokens of the values exhausted at a rate, and the total weight of the rest.
    """
    rate, prev_exhausted_tokens = 0.0, None
    while True:
        exhausted_tokens, remaining_weight = totals_at_rate(rate)
        if not remaining_weight or exhausted_tokens == prev_exhausted_tokens:
            return rate
        rate = max(rate, (budget - exhausted_tokens) / remaining_weight)
        prev_exhausted_tokens = exhausted_tokens
        if not isinstance(axis_weights, Tempered):
            return rate


def _rake_in_memory(
    cells: DataFrame, weights: Sequence[Weights], keep: float
) -> tuple[DataFrame, bool]:
    """Rake on the driver, returning the ``(cell, chance)`` table and whether all margins converged."""
    rows = sorted(
        cells.collect(),
        key=lambda row: [(field is not None, field) for field in row.cell],
    )
    sizes = np.array([row.tokens for row in rows], float)
    scales = np.full(len(rows), float(keep))
    abs_tolerance = TOLERANCE * keep * sizes.sum()
    margins = [
        _compute_margin([row.cell[axis] for row in rows], sizes, axis_weights, keep)
        for axis, axis_weights in enumerate(weights)
    ]
    for _ in range(MAX_SWEEPS):
        max_gap = max_feasible_gap = 0.0
        for indices, available, target in margins:
            sampled = np.bincount(indices, sizes * np.minimum(scales, 1), len(target))
            max_gap = max(max_gap, np.abs(sampled - target).max())
            max_feasible_gap = max(
                max_feasible_gap, np.abs(sampled - np.minimum(target, available)).max()
            )
            factors = np.divide(
                target, sampled, out=np.ones(len(target)), where=sampled > 0
            )
            scales = np.minimum(scales * factors[indices], MAX_SCALE)
        if max_feasible_gap <= abs_tolerance:
            break
    probabilities = zip(
        [tuple(row.cell) for row in rows], np.minimum(scales, 1).tolist()
    )
    return create_local_df(cells.sparkSession, probabilities, cells.schema).toDF(
        "cell", "chance"
    ), bool(max_gap <= abs_tolerance)


def _compute_margin(
    axis_values: list, sizes: np.ndarray, axis_weights: Weights, keep: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's category index in one dimension, and the available and target tokens per category."""
    if isinstance(axis_weights, Tempered):
        index_by_value = {None: 0}
        indices = np.array(
            [
                index_by_value.setdefault(value, len(index_by_value))
                for value in axis_values
            ],
            int,
        )
        available = np.bincount(indices, sizes, len(index_by_value))
        weights = (
            np.where(available[1:] > 0, available[1:], 1.0) ** axis_weights.exponent
        )
    else:
        indices = np.array(axis_values, int)
        available = np.bincount(indices, sizes, len(axis_weights) + 1)
        weights = np.array(list(axis_weights.values()))
    capacity = available[1:]
    effective_weights = weights * (capacity > 0)

    def totals_at_rate(rate: float) -> tuple[float, float]:
        is_exhausted = rate * effective_weights > capacity
        return capacity[is_exhausted].sum(), effective_weights[~is_exhausted].sum()

    target = effective_weights * _solve_tokens_per_weight(
        keep * capacity.sum(), totals_at_rate, axis_weights
    )
    return indices, available, np.concatenate([keep * available[:1], target])


def _rake_distributed(
    cells: DataFrame, weights: Sequence[Weights], keep: float
) -> tuple[DataFrame, bool]:
    """Run the same algorithm as ``_rake_in_memory`` in Spark, without collecting cells or margins."""
    # Wrap each key in a struct so that grouping and joins are null-safe.
    keys = {
        f"key{axis}": struct(col(f"cell.axis{axis}")) for axis in range(len(weights))
    }
    table = cells.withColumns({**keys, "scale": lit(float(keep))})
    for axis, axis_weights in enumerate(weights):
        table = _with_margin(table, axis, axis_weights, keep)
    abs_tolerance = TOLERANCE * keep * table.select(F.sum("tokens")).first()[0]
    probability = least("scale", lit(1.0))
    sampled = col("drawn")
    for _ in range(MAX_SWEEPS):
        table = table.withColumns({"gap": lit(0.0), "closable_gap": lit(0.0)})
        for axis, key in enumerate(keys):
            available = col(f"present{axis}")
            target = col(f"wanted{axis}")
            updates = {
                "gap": greatest("gap", F.abs(sampled - target)),
                "closable_gap": greatest(
                    "closable_gap", F.abs(sampled - least(target, available))
                ),
                "scale": least(
                    col("scale") * when(sampled > 0, target / sampled).otherwise(1.0),
                    lit(MAX_SCALE),
                ),
            }
            with_sampled = with_group_aggregates(
                table, key, "cell", {"drawn": F.sum(col("tokens") * probability)}
            )
            table = settled(
                with_sampled.withColumns(updates).drop("drawn"), "raked-cells"
            )
        max_gap, max_feasible_gap = table.select(
            F.max("gap"), F.max("closable_gap")
        ).first()
        if max_feasible_gap <= abs_tolerance:
            break
    return table.select("cell", probability.alias("chance")), max_gap <= abs_tolerance


def _with_margin(
    table: DataFrame, axis: int, axis_weights: Weights, keep: float
) -> DataFrame:
    """Add the available and target token counts for each cell's category in one dimension."""
    key = f"key{axis}"
    available = col(f"present{axis}")
    category = col(f"{key}.axis{axis}")
    token_sum = F.sum("tokens")
    if isinstance(axis_weights, Tempered):
        has_target = category.isNotNull()
        weight = F.pow(available, float(axis_weights.exponent))
    else:
        has_target = category > 0
        weight = get(lit([0.0, *axis_weights.values()]), category.cast("int"))
    effective_weight = when(available > 0, weight).otherwise(0.0)
    margin = (
        table.filter(has_target).groupBy(key).agg(token_sum.alias(f"present{axis}"))
    )

    def collect_sums(*exprs: Column) -> list[float]:
        return [total or 0.0 for total in margin.select(*map(F.sum, exprs)).first()]

    def totals_at_rate(rate: float) -> list[float]:
        is_exhausted = rate * effective_weight > available
        return collect_sums(
            when(is_exhausted, available), when(~is_exhausted, effective_weight)
        )

    rate = _solve_tokens_per_weight(
        keep * collect_sums(available)[0], totals_at_rate, axis_weights
    )
    target = when(has_target, effective_weight * rate).otherwise(keep * available)
    with_available = with_group_aggregates(
        table, key, "cell", {f"present{axis}": token_sum}
    )
    return settled(with_available.withColumn(f"wanted{axis}", target), "raked-cells")
