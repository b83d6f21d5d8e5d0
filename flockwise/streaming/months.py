"""Split incoming data into batches by calendar month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from flockwise.functions.columns import column
from flockwise.functions.draws import content_digest
from flockwise.functions.periods import in_utc_month, utc_month


@dataclass(frozen=True)
class MonthBatch:
    """The rows of one UTC month and their content digest. ``month`` is the first day of that month."""

    month: date
    rows: DataFrame
    digest: str

    @property
    def tag(self) -> str:
        """Batch ID derived from the month and the content digest, independent of row order."""
        return f"{self.month}_{self.digest}"


def split_into_monthly_batches(
    df: DataFrame, time_col: str, key_cols: Sequence[str] = ()
) -> list[MonthBatch]:
    """Return one batch for each UTC month in ``time_col``, oldest first.

    ``key_cols`` identify a row and are hashed into the digest. All columns are used by default.
    """
    timestamp = column(time_col)
    digests = dict(
        df.groupBy(utc_month(timestamp))
        .agg(content_digest(key_cols or df.columns))
        .collect()
    )
    if None in digests:
        raise ValueError(f"every row needs a value in {time_col!r}")
    return [
        MonthBatch(month, df.filter(in_utc_month(timestamp, month)), digests[month])
        for month in sorted(digests)
    ]
