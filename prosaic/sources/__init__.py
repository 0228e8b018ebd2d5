"""Readers with explicit schemas, ingest jobs and file loaders."""

from prosaic.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
