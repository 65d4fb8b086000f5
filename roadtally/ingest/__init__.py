"""Ingest delivered CSV bulletins into the raw tables."""
