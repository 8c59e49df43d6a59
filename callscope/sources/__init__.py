"""Readers and writers: Parquet folders, JDBC databases and report tables."""

from callscope.sources.tables import SupportTables

__all__ = ["SupportTables"]
