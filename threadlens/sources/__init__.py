"""Readers for the raw forum tables and the fixed resource tables."""

from threadlens.sources.tables import ForumTables, read_table

__all__ = ["ForumTables", "read_table"]
