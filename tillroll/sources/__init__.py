"""Readers: stored tables, landed API payloads, exported files and the raw zone."""

from tillroll.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
