"""Column names, SQL literals and validity checks.

Expressions that grow with the number of features or centres are built as SQL strings. Spark parses
a string in one call, whereas every ``Column`` operator is a separate round trip to the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, spark_partition_id, struct

CLUSTER = "cluster"

# Internal columns. The prefix avoids name collisions with the caller's columns.
FIT_ID = "__fit"
KEY = "__key"
COORDS = "__coords"
POSITION = "__position"
DISTANCE = "__distance"
DISTANCES = "__distances"

INFINITY = "double('inf')"

# Spark traverses expression trees recursively, so longer operator chains use array functions instead.
MAX_SUM_CHAIN = 72
MAX_PER_COLUMN_CHECKS = 24

MERGE_BUCKETS = 256


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    return [column(name) for name in names]


def coords_sql(points_df: DataFrame, features: Sequence[str]) -> str:
    """Build SQL for a point's coordinate array, from ``COORDS`` if present or else the feature columns."""
    return (
        COORDS
        if COORDS in points_df.columns
        else f"array({', '.join(map(quoted, features))})"
    )


def double_sql(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sum_sql(terms: Iterable[str]) -> str:
    """Build SQL that sums any number of terms strictly from left to right."""
    first, *rest = terms
    if len(rest) < MAX_SUM_CHAIN:
        return f"({' + '.join([first, *rest])})"
    return (
        f"aggregate(array({', '.join(rest)}), {first}, (total, term) -> total + term)"
    )


def finite_sql(name: str) -> str:
    """Build a SQL predicate that is true for finite values and false for null, NaN and infinity."""
    return f"({quoted(name)} IS NOT NULL AND abs(double({quoted(name)})) < {INFINITY})"


def is_finite(name: str) -> Column:
    """Return true for finite values and false for null, NaN and infinity."""
    return expr(finite_sql(name))


def all_finite(names: Sequence[str]) -> Column:
    """Return true where all the named columns are finite. The result is never null."""
    if len(names) > MAX_PER_COLUMN_CHECKS:
        return _is_finite_array_expr(
            f"array({', '.join(f'double({quoted(name)})' for name in names)})",
            len(names),
        )
    return expr(" AND ".join(map(finite_sql, names)))


def is_finite_array(name: str, length: int) -> Column:
    """Return true for an array of exactly ``length`` finite values. The result is never null."""
    return _is_finite_array_expr(quoted(name), length)


def _is_finite_array_expr(array_sql: str, length: int) -> Column:
    # array_contains returns null, not false, for an array with a null element; NaN sorts above infinity.
    return expr(
        f"coalesce(size({array_sql}) = {length} AND NOT array_contains({array_sql}, float('-inf'))"
        f" AND array_max({array_sql}) < {INFINITY}, false)"
    )


def merge_bucket() -> Column:
    """Return a salt key for two-stage aggregation, so that no single task merges every partition's sketch."""
    return (spark_partition_id() % MERGE_BUCKETS).alias("__branch")


def with_pushdown_barrier(expressions: Mapping[str, Column]) -> Column:
    """Project named expressions behind a pushdown barrier, so downstream filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, regardless
    of their size. It does not push filters through a generator, and this generator yields one row.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in expressions.items()]))
    )
