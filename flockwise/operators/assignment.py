"""Nearest-centre assignment for batch and streaming DataFrames. Ties go to the lowest cluster ID."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, inline, sqrt, when

from flockwise.centres import Centres
from flockwise.functions.columns import (
    CLUSTER,
    DISTANCE,
    POSITION,
    all_finite,
    column,
    columns,
    double_sql,
    finite_sql,
    is_finite,
    quoted,
    sum_sql,
)
from flockwise.functions.metrics import SQUARED_EUCLIDEAN, NAN_SQUARED_EUCLIDEAN, Metric
from flockwise.operators.features import check_features, check_new_columns
from flockwise.operators.scans import (
    is_unrolled,
    assign_nearest_per_fit,
    rank_nearest_centres,
    with_min_distance,
)


def assign_clusters(
    df: DataFrame,
    centres: Centres,
    cluster_col: str = CLUSTER,
    distance_col: str | None = None,
) -> DataFrame:
    """Add each row's nearest cluster, and the Euclidean distance to it if ``distance_col`` is given.

    Preserves all rows and columns, and requires no join or shuffle. Rows with a null, NaN or
    infinite feature get nulls.
    """
    check_features(df, centres.features)
    check_new_columns(df, cluster_col, distance_col)
    is_valid = all_finite(centres.features)
    new_cols = [
        when(is_valid, cluster_id_at(centres, col(POSITION))).alias(cluster_col)
    ]
    if distance_col:
        new_cols.append(when(is_valid, sqrt(DISTANCE)).alias(distance_col))
    return _with_nearest_centre(df, centres, SQUARED_EUCLIDEAN, unusable_as=0.0).select(
        *columns(df.columns), *new_cols
    )


def assign_incomplete(df: DataFrame, centres: Centres) -> DataFrame:
    """Assign clusters using each row's available features, and impute missing values from the assigned centre.

    Adds ``n_present``, the number of finite features, and ``cluster``, which is null if ``n_present`` is 0.
    """
    check_features(df, centres.features)
    check_new_columns(df, CLUSTER, "n_present")
    counted_df = df.withColumn(
        "n_present",
        expr(sum_sql(f"int({finite_sql(name)})" for name in centres.features)),
    )
    position = when(col("n_present") > 0, col(POSITION))
    imputed_cols = {}
    for name, values in zip(centres.features, centres.coords.T):
        centre_value = get(
            expr(f"array({', '.join(map(double_sql, values))})"), position
        )
        imputed_cols[name] = when(
            is_finite(name), column(name).cast("double")
        ).otherwise(centre_value)
    return (
        _with_nearest_centre(
            counted_df, centres, NAN_SQUARED_EUCLIDEAN, unusable_as=math.nan
        )
        .withColumns(imputed_cols)
        .select(
            *columns(counted_df.columns),
            cluster_id_at(centres, position).alias(CLUSTER),
        )
    )


def nearest_centres(df: DataFrame, centres: Centres, count: int) -> DataFrame:
    """Return valid rows with ``clusters`` and ``distances`` arrays for the ``count`` nearest centres, nearest first."""
    if not 1 <= count <= len(centres):
        raise ValueError(f"count must be between 1 and the {len(centres)} centres")
    check_features(df, centres.features)
    check_new_columns(df, "clusters", "distances")
    ranked = rank_nearest_centres(
        array(*[column(name).cast("double") for name in centres.features]),
        centres,
        count,
    )
    return df.filter(all_finite(centres.features)).select("*", inline(array(ranked)))


def cluster_id_at(centres: Centres, position: Column) -> Column:
    """Return the cluster ID of the centre at index ``position``."""
    if centres.clusters == tuple(range(len(centres))):
        return position
    return get(expr(f"array({', '.join(map(str, centres.clusters))})"), position)


def _with_nearest_centre(
    df: DataFrame, centres: Centres, metric: Metric, unusable_as: float
) -> DataFrame:
    """Add ``POSITION`` and ``DISTANCE``, treating null and non-finite features as ``unusable_as``.

    The plan runs only once, so the centres are inlined as literals.
    """
    input_cols = [f"__x{axis}" for axis in range(len(centres.features))]
    prepared_df = df.selectExpr(
        "*",
        *[
            f"coalesce(CASE WHEN {finite_sql(name)} THEN double({quoted(name)}) END, {double_sql(unusable_as)}) AS {x}"
            for name, x in zip(centres.features, input_cols)
        ],
    )
    centres_by_fit = {0: centres.on_columns(input_cols)}
    if not is_unrolled(prepared_df, centres_by_fit):
        return assign_nearest_per_fit(prepared_df, centres_by_fit, metric)
    distance_exprs = [
        metric.sql(input_cols, map(double_sql, centre)) for centre in centres.coords
    ]
    return with_min_distance(
        prepared_df, [quoted(name) for name in df.columns], distance_exprs
    )
