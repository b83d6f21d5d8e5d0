"""Selection, validation and reshaping of feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct, when
from pyspark.sql.types import ArrayType, NumericType

from flockwise.errors import InvalidFeatures
from flockwise.functions.columns import (
    CLUSTER,
    COORDS,
    INFINITY,
    KEY,
    all_finite,
    column,
    columns,
    finite_sql,
    is_finite_array,
    quoted,
    sum_sql,
)

MIN_FEATURES = 2


def check_features(table: DataFrame, features: Sequence[str]) -> None:
    """Validate that ``features`` lists at least two distinct numeric columns. Names are case-sensitive."""
    if not isinstance(features, (list, tuple)) or len(features) < MIN_FEATURES:
        raise InvalidFeatures(
            f"features must be a list of at least {MIN_FEATURES} column names, got {features!r}"
        )
    if len(set(features)) < len(features):
        raise InvalidFeatures(f"features must not repeat: {features!r}")
    types = {field.name: field.dataType for field in table.schema}
    if missing := [name for name in features if name not in types]:
        raise InvalidFeatures(f"the input lacks the features {missing!r}")
    if non_numeric := [
        name for name in features if not isinstance(types[name], NumericType)
    ]:
        raise InvalidFeatures(f"the features {non_numeric!r} are not numeric")


def check_vectors(table: DataFrame, array_col: str, width: int) -> None:
    """Validate that ``array_col`` is a numeric array column and that the expected ``width`` is at least two."""
    dtype = table.schema[array_col].dataType if array_col in table.columns else None
    if (
        not (
            isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType)
        )
        or width < MIN_FEATURES
    ):
        raise InvalidFeatures(
            f"{array_col!r} must be a column of numeric arrays, at least {MIN_FEATURES} wide"
        )


def check_new_columns(table: DataFrame, *names: str | None) -> None:
    """Raise ``ValueError`` if a new column name conflicts with an existing one, ignoring case."""
    existing = {name.lower() for name in table.columns}
    if conflicts := [name for name in names if name and name.lower() in existing]:
        raise ValueError(f"the input already has the columns {conflicts!r}")


def select_features(table: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Select the key and the validated features, cast to double."""
    check_features(table, features)
    return table.select(
        column(key), *[column(name).cast("double").alias(name) for name in features]
    )


def usable_rows(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Filter out rows with a null, NaN or infinite feature."""
    check_features(table, features)
    return table.filter(all_finite(features))


def select_fit_points(
    table: DataFrame,
    features: Sequence[str],
    key: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the valid rows and the columns needed for fitting: the features, the key as ``KEY``, and ``keep``.

    The features are made non-nullable, which removes all null checks from the generated distance code.
    """
    return usable_rows(table, features).selectExpr(
        *[
            f"coalesce(double({quoted(name)}), 0D) AS {quoted(name)}"
            for name in features
        ],
        *([] if key is None else [f"{quoted(key)} AS {KEY}"]),
        *map(quoted, keep),
    )


def select_vector_points(
    table: DataFrame, array_col: str, width: int, key: str
) -> DataFrame:
    """Select ``(KEY, COORDS)`` for arrays of exactly ``width`` finite values. Arrays are never padded or truncated."""
    check_vectors(table, array_col, width)
    valid_df = table.filter(is_finite_array(array_col, width))
    return valid_df.select(
        column(key).alias(KEY), column(array_col).cast("array<double>").alias(COORDS)
    )


def pack_coordinates(
    table: DataFrame, features: Sequence[str], output_col: str = "coords"
) -> DataFrame:
    """Add the features as one array of doubles, in list order. Null, NaN and infinite values are preserved."""
    check_features(table, features)
    check_new_columns(table, output_col)
    return table.withColumn(
        output_col, array(*[column(name).cast("double") for name in features])
    )


def assemble_vectors(
    table: DataFrame, features: Sequence[str], output_col: str = "vector_data"
) -> DataFrame:
    """Add the features as an MLlib vector, which is null if any feature is null, NaN or infinite."""
    packed = pack_coordinates(table, features, output_col)
    return packed.withColumn(
        output_col, when(all_finite(features), array_to_vector(column(output_col)))
    )


def unpivot_features(
    labelled: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*id_cols, cluster, axis, param, value)``, with one row per point and feature, including nulls.

    ``param`` is the feature name and ``axis`` is its index in ``features``.
    """
    check_features(labelled, features)
    entries = [
        struct(
            lit(axis).alias("axis"),
            lit(name).alias("param"),
            column(name).cast("double").alias("value"),
        )
        for axis, name in enumerate(features)
    ]
    return labelled.select(*columns(id_cols), CLUSTER, inline(array(*entries)))


def profile_features(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with its null, NaN and infinite counts and summary statistics, in a single scan.

    ``n_only_fault`` counts the rows in which only that feature is invalid, so excluding it would make them valid.
    """
    check_features(table, features)
    invalid_count_sql = sum_sql(f"int(NOT {finite_sql(name)})" for name in features)
    profiles = []
    for name in features:
        value = f"double({quoted(name)})"
        finite_value = f"CASE WHEN {finite_sql(name)} THEN {value} END"
        agg_exprs = {
            "n_null": f"count_if({value} IS NULL)",
            "n_nan": f"count_if(isnan({value}))",
            "n_infinite": f"count_if(abs({value}) = {INFINITY})",
            "n_finite": f"count({finite_value})",
            "min_value": f"min({finite_value})",
            "max_value": f"max({finite_value})",
            "mean": f"avg({finite_value})",
            "deviation": f"stddev_samp({finite_value})",
            "n_only_fault": f"count_if(NOT {finite_sql(name)} AND __faults = 1)",
        }
        profiles.append(
            struct(
                lit(name).alias("param"),
                *[expr(sql).alias(m) for m, sql in agg_exprs.items()],
            )
        )
    return (
        table.withColumn("__faults", expr(invalid_count_sql))
        .agg(array(*profiles).alias("reports"))
        .select(inline("reports"))
    )
