"""Deterministic random draws and digests that depend only on row values, not on partitioning or retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, conv, count, lit, md5, substring, xxhash64

from flockwise.functions.columns import columns

UNIFORM_DIGITS = 12


def key_digest(key: Column, seed: int | Column | None = None) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``, or of the key alone. Sort by it for a pseudorandom order."""
    parts = [key] if seed is None else [lit(seed), key]
    return md5(concat_ws(":", *[part.cast("string") for part in parts]))


def digest_fraction(key: Column, seed: int | Column) -> Column:
    """Map the leading digits of the key's digest to a fraction in ``[0, 1)``."""
    return (
        conv(substring(key_digest(key, seed), 1, UNIFORM_DIGITS), 16, 10).cast("long")
        / 16.0**UNIFORM_DIGITS
    )


def uniform_draw(key: Column, seed: int | Column) -> Column:
    """Derive a uniform value in the open interval ``(0, 1)`` from the leading digits of the key's digest."""
    return digest_fraction(key, seed) + 0.5 / 16**UNIFORM_DIGITS


def content_digest(names: Sequence[str]) -> Column:
    """Aggregate the named columns into a hex digest that is independent of row order."""
    hash_sum = F.sum(xxhash64(*columns(names)).cast("decimal(20, 0)"))
    return md5(concat_ws(":", count("*").cast("string"), hash_sum.cast("string")))
