"""Mergeable count, mean and sum of squared deviations for pooled feature values.

Moments are a struct ``(n, mean, m2)``, where ``m2`` is the sum of squared deviations from the mean. A null
or all-zero struct represents an empty set. The functions take moments as a column name or SQL expression.
Merging follows Chan, Golub and LeVeque (1983), which avoids catastrophic cancellation in sums of squares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from flockwise.functions.columns import quoted, sum_sql
from flockwise.functions.metrics import SQUARED_EUCLIDEAN

MOMENTS_TYPE = "struct<n: bigint, mean: double, m2: double>"


def row_moments(features: Sequence[str]) -> Column:
    """Compute the moments of one row's feature values, shifting by the first value to cancel any common offset."""
    first, *rest = [f"double({quoted(name)})" for name in features]
    delta_sum = sum_sql(f"({value} - {first})" for value in rest)
    square_sum = SQUARED_EUCLIDEAN.sql(rest, [first] * len(rest))
    n = str(len(features))
    return _moments_struct(
        n,
        f"{first} + {delta_sum} / {n}",
        f"{square_sum} - {delta_sum} * {delta_sum} / {n}",
    )


def aggregate_moments(moments: str) -> Column:
    """Aggregate ``row_moments`` structs into the moments of all underlying values."""
    n = f"sum(({moments}).n)"
    return _moments_struct(
        n,
        f"avg(({moments}).mean)",
        f"sum(({moments}).m2) + {n} * var_pop(({moments}).mean)",
    )


def merge_moments(left: str, right: str) -> Column:
    """Merge the moments of two groups of values."""
    return _combine_moments(left, right, "+")


def subtract_moments(total: str, subset: str) -> Column:
    """Return the moments of ``total`` after removing the values in ``subset``."""
    return _combine_moments(total, subset, "-")


def mean_and_stddev(moments: str) -> list[Column]:
    """Return the ``mean`` and ``se`` (sample standard deviation) columns. Each is null if there are too few values."""
    n, mean, m2 = _moment_fields_sql(moments)
    return [
        expr(f"CASE WHEN {n} > 0 THEN {mean} END AS mean"),
        expr(f"CASE WHEN {n} > 1 THEN sqrt(greatest({m2}, 0D) / ({n} - 1)) END AS se"),
    ]


def _combine_moments(left: str, right: str, sign: str) -> Column:
    (left_n, left_mean, left_m2), (right_n, right_mean, right_m2) = _moment_fields_sql(
        left
    ), _moment_fields_sql(right)
    n = f"({left_n} {sign} {right_n})"
    delta = f"({right_mean} - {left_mean})"
    mean_shift = f"{delta} * try_divide({right_n}, {n})"
    return _moments_struct(
        n,
        f"{left_mean} {sign} {mean_shift}",
        f"{left_m2} {sign} ({right_m2} + {mean_shift} * {left_n} * {delta})",
    )


def _moment_fields_sql(moments: str) -> list[str]:
    return [f"coalesce(({moments}).{field}, 0)" for field in ("n", "mean", "m2")]


def _moments_struct(n: str, mean: str, m2: str) -> Column:
    return expr(
        f"named_struct('n', coalesce({n}, 0L), 'mean', coalesce({mean}, 0D), 'm2', coalesce({m2}, 0D))"
    )
