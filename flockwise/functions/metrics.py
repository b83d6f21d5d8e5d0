"""Distance metrics, each implemented for both Spark SQL and NumPy.

Both implementations add one term per feature, in feature order and in double precision. Their results
are therefore bit-identical, so they agree on ties between centres.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from flockwise.functions.columns import quoted, sum_sql


@dataclass(frozen=True)
class Metric:
    """A dissimilarity that is a sum of one term per feature. Smaller means nearer."""

    term_sql: str
    term: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def sql(self, point: Iterable[str], centre: Iterable[str]) -> str:
        """Build SQL for the distance between two points whose coordinates are SQL expressions."""
        return sum_sql(
            self.term_sql.format(x=x, c=c) for x, c in zip(point, centre, strict=True)
        )

    def between(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Compute distances between two broadcastable arrays whose last axis holds the features."""
        total = self.term(points[..., 0], centres[..., 0])
        for axis in range(1, points.shape[-1]):
            total += self.term(points[..., axis], centres[..., axis])
        return total


SQUARED_EUCLIDEAN = Metric("({x} - {c}) * ({x} - {c})", lambda x, c: np.square(x - c))
CITY_BLOCK = Metric("abs({x} - {c})", lambda x, c: np.abs(x - c))
NEGATIVE_DOT = Metric("-({x} * {c})", lambda x, c: -(x * c))
# Squared distance that skips a point's missing features, which are encoded as NaN.
NAN_SQUARED_EUCLIDEAN = Metric(
    "nanvl(({x} - {c}) * ({x} - {c}), 0D)",
    lambda x, c: np.where(np.isnan(x), 0.0, np.square(x - c)),
)


def squared_distance(left: Sequence[str], right: Sequence[str]) -> Column:
    """Return the row-wise squared Euclidean distance between two lists of columns."""
    left_exprs, right_exprs = (
        [f"double({quoted(name)})" for name in side] for side in (left, right)
    )
    return expr(SQUARED_EUCLIDEAN.sql(left_exprs, right_exprs))
