"""Continuous ingestion of arrival records and continuously maintained counts."""
