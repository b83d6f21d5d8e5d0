"""Readers and writers: delimited files, input tables and stored results."""
