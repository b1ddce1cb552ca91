"""Readers: the stored grid tables and landed source files."""

from gridspark.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["TABLE_SCHEMAS", "read_table"]
