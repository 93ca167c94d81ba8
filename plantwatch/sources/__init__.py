"""Readers and writers: landed tables, delimited/JSON files, station sources, sinks."""

from plantwatch.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
