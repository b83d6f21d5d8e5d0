"""Helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np

NAN, INF = math.nan, math.inf


def run_sql(data_dir, query):
    """Run a DuckDB query over views of the Parquet tables in ``data_dir`` and return an Arrow table.

    Spilling is disabled so that a runaway query fails fast instead of filling the disk.
    """
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def create_points_df(spark, points):
    """Create an ``(id, x, y)`` DataFrame with ids starting at 1 in input order."""
    rows = [
        (point_id, *[None if value is None else float(value) for value in point])
        for point_id, point in enumerate(points, 1)
    ]
    return spark.createDataFrame(rows, "id int, x double, y double")


def matrix_to_df(spark, matrix):
    """Return the matrix as an ``(id, f0, f1, ...)`` DataFrame with ids starting at 0, plus the feature names."""
    features = [f"f{axis}" for axis in range(matrix.shape[1])]
    schema = ", ".join(["id long", *[f"{name} double" for name in features]])
    return (
        spark.createDataFrame(
            [(row_id, *row) for row_id, row in enumerate(matrix.tolist())], schema
        ),
        features,
    )


def make_blobs(seed, n_samples, n_features, n_clusters, decimals=2):
    """Generate Gaussian blobs around random centres, rounded to produce occasional distance ties."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(scale=6, size=(n_clusters, n_features))
    return (
        centres[rng.integers(n_clusters, size=n_samples)]
        + rng.normal(size=(n_samples, n_features))
    ).round(decimals)


def collect_matrix(df, columns, order_by=None):
    """Collect the given DataFrame columns into a NumPy matrix."""
    arrow_table = (
        (df.orderBy(order_by) if order_by else df).select(list(columns)).toArrow()
    )
    return np.column_stack([column.to_numpy() for column in arrow_table.columns])


def collect_rows(data):
    """Return the rows of a DataFrame, an Arrow table or a list as a list of tuples."""
    data = data.toArrow() if hasattr(data, "toArrow") else data
    return (
        list(zip(*(column.to_pylist() for column in data.columns)))
        if hasattr(data, "columns")
        else list(data)
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(data), key=_sort_key) for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _values_match(actual_row, expected_row, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:2]}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def write_files(directory, lines_by_file):
    """Write each list of lines to a UTF-8 file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (directory / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(directory)


@contextmanager
def session_settings(spark, settings):
    """Temporarily set Spark configs. They are unset on exit, so use only keys the test session leaves at their defaults."""
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def _sort_key(row):
    non_float_key = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
