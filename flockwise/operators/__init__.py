"""Clustering operators on DataFrames, independent of table names and storage paths."""
