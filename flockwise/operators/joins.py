"""Equi-joins between two large tables, one of which may have a skewed join key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from flockwise.functions.columns import column, columns
from flockwise.runtime import create_local_df

ROWS_PER_SALT = 100_000
# Expected number of sampled rows per salt bucket: enough to estimate a key's row count to within about 10%.
SAMPLE_PER_SALT = 100
# Keys below this fraction of the rows are never treated as hot, as no job has enough tasks for them to cause skew.
# This also caps the number of hot keys at 1 / HOT_KEY_FRACTION.
HOT_KEY_FRACTION = 1e-5


def salted_join(
    facts: DataFrame,
    details: DataFrame,
    key: str,
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``facts`` to ``details``, which has one row per key. ``how`` is inner, left, left_semi or left_anti.

    Hot keys, including null, are detected by sampling the join key. Their rows are distributed across
    several salts, and only their ``details`` rows are replicated. Sampling affects the partitioning,
    never the join result. Neither table is assumed to fit in memory.
    """
    fraction = min(1.0, SAMPLE_PER_SALT / rows_per_salt)
    counts = (
        facts.select(column(key).alias("__hot"))
        .sample(fraction, seed=0)
        .groupBy("__hot")
        .count()
    )
    threshold = greatest(
        lit(fraction * rows_per_salt),
        counts.select(F.sum("count") * HOT_KEY_FRACTION).scalar(),
    )
    hot_keys = counts.filter(col("count") > threshold).select(
        "__hot", ceil(col("count") / threshold).cast("int").alias("__salts")
    )
    hot_key_rows = hot_keys.collect()
    if not hot_key_rows:
        return facts.join(details, key, how)
    salt_lookup = broadcast(
        create_local_df(facts.sparkSession, hot_key_rows, hot_keys.schema)
    )
    is_hot = column(key).eqNullSafe(col("__hot"))
    n_salts = coalesce("__salts", lit(1))
    # Hashing the row values spreads a key concentrated in one partition, and the partition ID spreads exact
    # duplicates. Both are stable across task retries.
    hash_cols = columns(
        field.name for field in facts.schema if _is_hashable_type(field.dataType)
    )
    salted_facts = facts.join(salt_lookup, is_hot, "left").select(
        *columns(facts.columns),
        pmod(F.hash(*hash_cols, spark_partition_id()), n_salts).alias("__salt"),
    )
    replicated_details = details.join(salt_lookup, is_hot, "left").select(
        *columns(details.columns),
        explode(sequence(lit(0), n_salts - 1)).alias("__salt"),
    )
    return salted_facts.join(replicated_details, [key, "__salt"], how).drop("__salt")


def _is_hashable_type(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_hashable_type(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_hashable_type(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def lookup_points(table: DataFrame, key: str, keys: DataFrame | Iterable) -> DataFrame:
    """Return the rows whose key is in ``keys``, preserving duplicates in ``table``. Null keys never match.

    ``keys`` is an iterable of values, or a DataFrame of any size that contains the ``key`` column.
    """
    if not isinstance(keys, DataFrame):
        return table.filter(column(key).isin(list(keys)))
    unique_keys = keys.select(column(key)).distinct()
    return salted_join(
        table.filter(column(key).isNotNull()), unique_keys, key, "left_semi"
    ).select(columns(table.columns))
