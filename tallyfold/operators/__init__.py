"""Reusable ``DataFrame -> DataFrame`` transforms that depend on columns, not tables or paths."""
