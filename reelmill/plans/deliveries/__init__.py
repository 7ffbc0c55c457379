"""Inspect supplier catalog files with varying schemas and ingest them into a single table."""
