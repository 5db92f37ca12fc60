"""Extraction planning, API extraction and bronze ingestion."""
