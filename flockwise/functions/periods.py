"""UTC day and month expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, trunc, unix_seconds

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def in_utc_month(timestamp: Column, month: date) -> Column:
    """Build a range predicate for one UTC month that can be pushed down to the Parquet scan."""
    start = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
    end = datetime(
        month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc
    )
    return (timestamp >= lit(start)) & (timestamp < lit(end))
