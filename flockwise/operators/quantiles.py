"""Exact order statistics for a few very large groups, without sorting or collecting their values.

Each scan builds an equal-width histogram and narrows the search to the bucket containing the target
rank. The search ends once the result is that bucket's minimum or maximum. Counts are partially
aggregated before the shuffle, so uneven group sizes do not cause skew. Two or three scans are typical.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from flockwise.centres import MAX_CENTRE_VALUES
from flockwise.runtime import collect_at_most, create_local_df

BUCKETS = 1 << 14


@dataclass(frozen=True)
class _SearchRange:
    """A value range to search. ``rank`` is relative to ``low``, and is None for an initial, unverified range."""

    group: int
    target: int | None
    low: float
    high: float
    rank: int | None


def quantile_position_sql(quantile: Fraction) -> str:
    """Return SQL for the position ``ceiling(quantile * n)``, using exact integer arithmetic."""
    return f"(n * {quantile.numerator} + {quantile.denominator - 1}) DIV {quantile.denominator}"


LOWER_MEDIAN_POSITION = quantile_position_sql(Fraction(1, 2))
UPPER_MEDIAN_POSITION = "n DIV 2 + 1"


def compute_order_statistics(
    values: DataFrame,
    positions: Sequence[str],
    initial_ranges: Mapping[int, tuple[float, float]] | None = None,
    buckets: int = BUCKETS,
) -> dict[int, list[float]]:
    """For each group of ``values (group int, value double)``, its values at the given positions.

    A position is a SQL expression of the group's size ``n``, and counts from 1 in ascending order.
    ``guesses`` gives, for every group wanted, a range in which the answers probably lie. It saves
    the scan that finds the groups and their ranges. A wrong guess costs a scan and nothing else.
    """
    if initial_ranges is None:
        bounds_df = values.groupBy("group").agg(F.min("value"), F.max("value"))
        initial_ranges = {
            group: (low, high)
            for group, low, high in collect_at_most(
                bounds_df, MAX_CENTRE_VALUES, "groups"
            )
        }
    searches = [
        _SearchRange(group, None, low, high, None)
        for group, (low, high) in initial_ranges.items()
    ]
    results: dict[int, list[float]] = {}
    while searches:
        narrowed = _narrow_search_ranges(values, searches, positions, buckets)
        for search in narrowed:
            results.setdefault(search.group, [search.low] * len(positions))[
                search.target
            ] = search.low
        searches = [search for search in narrowed if search.low < search.high]
    return results


def _narrow_search_ranges(
    values: DataFrame,
    searches: Sequence[_SearchRange],
    positions: Sequence[str],
    buckets: int,
) -> list[_SearchRange]:
    """Narrow each range to the bucket containing its target rank. An initial range yields one bucket per position."""
    ranges_df = create_local_df(
        values.sparkSession,
        [
            (search.group, search.target, search.low, search.high, search.rank)
            for search in searches
        ],
        "group int, target int, low double, high double, rank bigint",
    )
    # The endpoints get their own buckets so every scan makes progress. Halving keeps the width from overflowing.
    bucket = expr(
        f"CASE WHEN value <= low THEN -1 WHEN value >= high THEN {buckets + 1}"
        f" ELSE coalesce(floor(try_divide(value * 0.5D - low * 0.5D, high * 0.5D - low * 0.5D) * {buckets}), 0) END"
    )
    histogram = (
        values.join(broadcast(ranges_df), "group")
        .filter("rank IS NULL OR (value >= low AND value <= high)")
        .groupBy("group", "target", "rank", bucket.alias("bucket"))
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    search = Window.partitionBy("group", "target").orderBy("bucket")
    full_window = search.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = (
        histogram.withColumns(
            {
                "below": F.sum("size").over(search) - col("size"),
                "n": F.sum("size").over(full_window),
            }
        )
        .selectExpr(
            "*",
            f"posexplode(if(rank IS NULL, array({', '.join(positions)}), array(rank))) AS (place, wanted)",
        )
        .filter("wanted > below AND wanted <= below + size")
        .selectExpr(
            "group",
            "coalesce(target, place)",
            "if(wanted = below + size, high, low)",
            "if(wanted = below + 1, low, high)",
            "wanted - below",
        )
    )
    return [_SearchRange(*row) for row in target_buckets.collect()]
