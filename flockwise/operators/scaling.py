"""Scale features to unit standard deviation, without centring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from flockwise.centres import Centres
from flockwise.functions.columns import double_sql, quoted
from flockwise.operators.features import select_fit_points


@dataclass(frozen=True)
class Scaling:
    """Per-feature scaling statistics: the sample standard deviation (0 for a constant feature) and the minimum."""

    features: tuple[str, ...]
    deviations: tuple[float, ...]
    minima: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaling:
        """Compute the scaling statistics over the rows where every feature is valid."""
        quoted_cols = [quoted(name) for name in features]
        stats = (
            select_fit_points(df, features)
            .selectExpr(
                *[
                    f"if(min({name}) < max({name}), stddev_samp({name}), 0D)"
                    for name in quoted_cols
                ],
                *[f"coalesce(min({name}), 0D)" for name in quoted_cols],
            )
            .collect()[0]
        )
        return cls(
            tuple(features), stats[: len(quoted_cols)], stats[len(quoted_cols) :]
        )

    def scaled_columns(self) -> list[Column]:
        """Return the scaled feature columns. Constant features become 0, and invalid values remain invalid."""
        return [
            expr(
                f"double({quoted(name)}) "
                + (f"/ {double_sql(stddev)}" if stddev else "* 0D + 0D")
            )
            for name, stddev in zip(self.features, self.deviations)
        ]

    def transform(
        self, df: DataFrame, output_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Scale the features, replacing the input columns unless ``output_cols`` is given."""
        return df.withColumns(
            dict(zip(output_cols or self.features, self.scaled_columns(), strict=True))
        )

    def scale_points(self, points: DataFrame) -> DataFrame:
        """Scale the output of ``select_fit_points``, keeping the feature columns non-nullable."""
        scaled_cols = [coalesce(feature, lit(0.0)) for feature in self.scaled_columns()]
        return points.withColumns(dict(zip(self.features, scaled_cols)))

    def to_input_units(self, centres: Centres) -> Centres:
        """Convert scaled centres back to the input units, restoring the original value of constant features."""
        stddevs = np.array(self.deviations)
        return centres.moved_to(
            np.where(stddevs > 0, centres.coords * stddevs, self.minima)
        )


def scale_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Divide each feature by its sample standard deviation, so that no feature dominates because of its units."""
    return Scaling.fit(df, features).transform(df)
