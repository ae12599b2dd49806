"""Helpers for comparing a Spark result with a DuckDB result."""
