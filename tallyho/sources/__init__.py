"""Readers for the raw input tables."""

from tallyho.sources.tables import read_lines, read_table

__all__ = ["read_lines", "read_table"]
