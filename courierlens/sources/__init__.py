"""Declared schemas, table readers and ingest jobs."""
