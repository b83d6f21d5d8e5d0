"""Predefined jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
contain equivalent DuckDB SQL queries, which the tests compare against the Spark results.
"""
