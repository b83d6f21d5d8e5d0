"""Range partitioning and data skipping, so that a later batch reads only the key ranges it overlaps.

Parquet keeps min/max statistics for every row group and page, and skips those that a pushed-down filter excludes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit
from pyspark.sql.types import IntegralType

from flockwise.functions.columns import column

# A batch's key span is split into BUCKETS equal-width buckets, which are merged into at most MAX_RANGES ranges.
BUCKETS = 4096
MAX_RANGES = 32


def in_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by ``key``, so that each output file holds one sorted key range."""
    return df.repartitionByRange(column(key)).sortWithinPartitions(column(key))


def near_keys_of(df: DataFrame, key: str) -> Column:
    """Build a range filter that matches every key in ``df`` and excludes the widest gaps between them.

    One very old key therefore adds only its own range to the scan, rather than every key after it.
    Non-integer keys are covered by a single range.
    """
    min_max_aggs = [F.min(column(key)), F.max(column(key))]
    ranges = [tuple(df.agg(*min_max_aggs).first())]
    min_key, max_key = ranges[0]
    if min_key != max_key and isinstance(df.schema[key].dataType, IntegralType):
        bucket = floor(
            (column(key).cast("double") - float(min_key))
            * (BUCKETS / (max_key - min_key))
        )
        ranges = _merge_ranges(
            sorted(row[1:] for row in df.groupBy(bucket).agg(*min_max_aggs).collect())
        )
    return reduce(
        or_, [column(key).between(lit(lower), lit(upper)) for lower, upper in ranges]
    )


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``MAX_RANGES``, splitting only at the widest gaps."""
    gaps_by_width = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = sorted(gaps_by_width[: MAX_RANGES - 1])
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(ranges)])
    ]
