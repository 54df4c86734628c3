"""Batch jobs that connect operators to storage, with data quality checks, manifests and restart support."""
