"""Incremental processing of streams and scheduled batches."""
