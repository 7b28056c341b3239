"""Readers and writers: typed raw tables, files, JDBC, request documents, sinks."""

from taxlens.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
