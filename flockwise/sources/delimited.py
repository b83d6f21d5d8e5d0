"""Read points from delimited text files.

``read_points`` wraps Spark's CSV reader and does no validation. ``Layout`` is for files that may be
malformed: it accepts only plain decimal numbers, whereas Spark also accepts ``NaN``, ``1e3`` or padding,
and it reports a rejection reason for each invalid line instead of parsing it as nulls.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from flockwise.runtime import append_double_fields

# Numeric patterns: INTEGER is an optional minus sign and up to 18 digits; NUMBER adds an optional fraction.
INTEGER = r"-?[0-9]{1,18}"
NUMBER = INTEGER + r"(?:\.[0-9]+)?"
INT_RANGE = (-(2**31), 2**31 - 1)

OK = "ok"
SPREADSHEET_ROWS = 1_000_000
# Up to this many files are matched with an IN list in the query plan, which avoids a join.
MAX_LISTED_FILES = 10_000


def read_points(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read UTF-8 CSV files with a header. Without a ``schema``, schema inference costs an extra scan."""
    return spark.read.csv(
        path, schema=schema, sep=sep, header=True, inferSchema=schema is None
    )


def write_points(
    table: DataFrame,
    output_dir: str,
    sep: str = ",",
    rows_per_file: int = SPREADSHEET_ROWS,
) -> None:
    """Write a DataFrame to a new folder as UTF-8 CSV files, each with a header and small enough for a spreadsheet."""
    table.write.option("maxRecordsPerFile", rows_per_file).csv(
        output_dir, sep=sep, header=True
    )


def rename_key(table: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename the key column. Unlike ``withColumnRenamed``, raise if it is missing or the new name is taken."""
    if old_name not in table.columns or (
        new_name != old_name and new_name in table.columns
    ):
        raise ValueError(
            f"cannot rename {old_name!r} to {new_name!r} among {table.columns!r}"
        )
    return table.withColumnRenamed(old_name, new_name)


@dataclass(frozen=True)
class Layout:
    """Layout of unquoted CSV files that share a header. If ``keyed``, the first column is an integer key."""

    header: str
    sep: str = ","
    keyed: bool = True

    @classmethod
    def of_files(
        cls,
        lines: DataFrame,
        sep: str = ",",
        keyed: bool = True,
        features: Sequence[str] | None = None,
    ) -> Layout:
        """Infer the header from ``read_lines`` output: the first non-empty line, or the first matching ``features``."""
        nonempty_df = lines.filter("line_text != ''")
        if features is None:
            first_row = nonempty_df.first()
            if first_row is None:
                raise FileNotFoundError("there is no file to take a header from")
            return cls(first_row.line_text, sep, keyed)
        default_layout = cls(
            sep.join(["key", *features] if keyed else features), sep, keyed
        )
        header_row = nonempty_df.filter(
            default_layout.is_header(col("line_text"))
        ).first()
        if header_row is None and not nonempty_df.isEmpty():
            raise ValueError(
                f"no file has a header with the features {list(features)!r}"
            )
        return cls(header_row.line_text, sep, keyed) if header_row else default_layout

    @property
    def names(self) -> list[str]:
        """The column names."""
        return self.header.split(self.sep)

    @property
    def features(self) -> list[str]:
        """The column names, excluding the key."""
        return self.names[1:] if self.keyed else self.names

    @property
    def schema(self) -> StructType:
        """The record schema: a long key, if ``keyed``, and double features."""
        return append_double_fields(
            StructType().add(self.names[0], "long") if self.keyed else StructType(),
            self.features,
        )

    def is_header(self, line: Column) -> Column:
        """Check whether a line lists this layout's features in order. The key column may have any name."""
        feature_header = (
            get(split(line, re.escape(self.sep), 2), 1) if self.keyed else line
        )
        return feature_header.eqNullSafe(self.sep.join(self.features))

    def is_record(self, line: Column, required: Sequence[str] = ()) -> Column:
        """Check whether a line has a valid key and numeric or empty features. ``required`` features cannot be empty."""
        patterns = [
            NUMBER if name in required else f"(?:{NUMBER})?" for name in self.features
        ]
        return _full_match(
            line,
            re.escape(self.sep).join([INTEGER, *patterns] if self.keyed else patterns),
        )

    def parse(self, lines: DataFrame, required: Sequence[str] = ()) -> DataFrame:
        """Parse ``read_lines`` output, or a micro-batch of lines, into ``(file_name, status, *columns, rejected_text)``.

        Empty lines and headers are dropped. ``status`` is the first match among ``bad_header`` (the file
        does not start with this layout's header), ``field_count``, ``bad_key``, ``bad_value``,
        ``missing_value`` (a ``required`` feature is empty) and ``ok``. Valid lines populate the columns,
        with null for empty features. Rejected lines keep their raw text in ``rejected_text``.
        """
        line = col("line_text")
        sep_pattern = re.escape(self.sep)
        fields = split(line, sep_pattern)
        status = (
            when(col("is_foreign"), "bad_header")
            .when(self.is_record(line, required), OK)
            .when(size(fields) != len(self.names), "field_count")
            .when(lit(self.keyed) & ~_full_match(fields[0], INTEGER), "bad_key")
            .when(~self.is_record(line), "bad_value")
            .otherwise("missing_value")
        )
        is_ok = col("status") == OK
        return (
            self._mark_foreign_files(lines)
            .filter(~line.isin("", self.header))
            .withColumn("status", status)
            .withColumn("fields", when(is_ok, fields))
            .select(
                "file_name",
                "status",
                *[
                    nullif(get("fields", index), lit(""))
                    .cast(field.dataType)
                    .alias(field.name)
                    for index, field in enumerate(self.schema)
                ],
                when(~is_ok, line).alias("rejected_text"),
            )
        )

    def _mark_foreign_files(self, lines: DataFrame) -> DataFrame:
        """Add ``is_foreign``, which is true for files whose first non-empty line is not the expected header."""
        first_split_df = lines.filter("in_first_split AND line_text != ''").withColumn(
            "place", monotonically_increasing_id()
        )
        line = col("line_text")
        header_pos = when(
            line.endswith(self.names[-1]) & self.is_header(line), col("place")
        )
        files_df = first_split_df.groupBy("file_path").agg(
            (~F.min("place").eqNullSafe(F.min(header_pos))).alias("is_foreign")
        )
        bad_header_df = files_df.filter("is_foreign")
        bad_header_paths = [
            row.file_path for row in bad_header_df.take(MAX_LISTED_FILES + 1)
        ]
        if len(bad_header_paths) > MAX_LISTED_FILES:
            return lines.join(bad_header_df, "file_path", "left")
        return lines.withColumn("is_foreign", col("file_path").isin(bad_header_paths))


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``Layout.parse`` as ``(file_name, *columns)``."""
    return parsed_df.filter(col("status") == OK).drop("status", "rejected_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows from ``Layout.parse`` as ``(file_name, status, rejected_text)``."""
    return parsed_df.filter(col("status") != OK).select(
        "file_name", "status", "rejected_text"
    )


def infer_column_types(lines: DataFrame, names: Sequence[str], sep: str) -> DataFrame:
    """Infer the narrowest type per file and column from a full scan of ``(file_name, line_no, line_text)``.

    The result is ``(file_name, column_name, inferred_type, n_values, n_text)``. Empty, missing and
    extra fields are ignored. A column with any non-numeric value, or with no values, is ``string``.
    """
    fields = when(
        col("line_no") > 1, split("line_text", re.escape(sep), len(names) + 1)
    )
    field_structs = [
        struct(
            lit(name).alias("column_name"),
            nullif(get("fields", index), lit("")).alias("value"),
        )
        for index, name in enumerate(names)
    ]
    value = col("value")
    is_number = col("is_number")
    has_fraction = col("value").contains(".")
    overflows_int = when(
        is_number & ~has_fraction, ~value.cast("long").between(*INT_RANGE)
    )
    counts_df = (
        lines.withColumn("fields", fields)
        .select("file_name", inline(array(*field_structs)))
        .withColumn("is_number", _full_match(value, NUMBER))
        .groupBy("file_name", "column_name")
        .agg(
            count(value).alias("n_values"),
            count_if(~is_number).alias("n_text"),
            count_if(has_fraction).alias("n_fractions"),
            count_if(overflows_int).alias("n_large"),
        )
    )
    inferred_type = (
        when((col("n_values") == 0) | (col("n_text") > 0), "string")
        .when(col("n_fractions") > 0, "double")
        .when(col("n_large") > 0, "bigint")
        .otherwise("int")
    )
    return counts_df.select(
        "file_name",
        "column_name",
        inferred_type.alias("inferred_type"),
        "n_values",
        "n_text",
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
