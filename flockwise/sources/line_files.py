"""Read and write directories of UTF-8 text files as ``(file_name, line_text)`` DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from flockwise.sources.folders import glob_paths

LINES_PER_PART = 250_000


def write_line_files(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write ``(file_name, line_no, line_text)`` to a new directory, partitioned as ``file_name=<name>/``.

    A single task cannot write an arbitrarily large file, so long files are split into several parts in
    the same partition directory. Each part starts with the file's header (line 1).
    """
    parts_df = lines_df.withColumn("part", floor((col("line_no") - 1) / lines_per_part))
    extra_parts_df = (
        parts_df.filter(col("line_no") > lines_per_part)
        .select("file_name", "part")
        .distinct()
    )
    headers_df = extra_parts_df.join(lines_df.filter(col("line_no") == 1), "file_name")
    (
        parts_df.unionByName(headers_df)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .text(folder)
    )


def read_lines(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Read a directory of plain text files, or ``write_line_files`` output, as a batch or streaming DataFrame.

    Each row has ``file_name``, ``line_text``, ``file_path`` and ``in_first_split``, which flags lines from
    the file's first input split. Line order is preserved within a split.
    """
    reader = spark.readStream if stream else spark.read
    if glob_paths(spark, folder, "file_name=*"):
        lines_df = reader.schema("line_text string, file_name string").text(folder)
        file_name_expr = "file_name"
    else:
        # Spark percent-encodes file names but not plus signs, so escape those before decoding.
        file_name_expr = (
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
        )
        lines_df = reader.schema("line_text string").text(folder)
    return lines_df.selectExpr(
        file_name_expr,
        "line_text",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start = 0 AS in_first_split",
    )
