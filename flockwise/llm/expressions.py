"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    ceil,
    coalesce,
    get,
    inline,
    lit,
    log2,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from flockwise.functions.columns import columns

# Word delimiters other than the space character.
CONTROL_WHITESPACE = "\t\n\v\f\r"


def let(values: Column | Sequence[Column], body: Callable[..., Column]) -> Column:
    """Evaluate ``values`` once per row and pass them to ``body``.

    Without this, an expression used inside a higher-order function is re-evaluated for every array element.
    """
    if isinstance(values, Column):
        return transform(array(values), lambda value: body(value))[0]
    field_names = [f"value{index}" for index in range(len(values))]
    values_struct = struct(
        *[value.alias(name) for name, value in zip(field_names, values)]
    )
    return let(
        values_struct, lambda bindings: body(*[bindings[name] for name in field_names])
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    normalized = coalesce(text, lit(""))
    for character in CONTROL_WHITESPACE:
        normalized = replace(normalized, lit(character), lit(" "))
    # Splitting on a single literal character bypasses the regex engine.
    return array_remove(split(normalized, " "), "")


def count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the values below ``limit`` in a sorted, non-empty array, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_values, next_count - 1) < limit, next_count).otherwise(
            count
        )

    return aggregate(
        sequence(ceil(log2(size(sorted_values))).cast("int"), lit(0), lit(-1)),
        lit(0),
        advance,
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is computed once per row, even if its fields are used in a downstream filter.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *columns(name for name in df.columns if name.lower() not in field_names), fields
    )
