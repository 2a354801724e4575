"""Declared schemas, readers and sinks."""

from shelfcast.sources.tables import SCHEMAS, read_table, table_path
from shelfcast.sources.sinks import read_csv, write_csv, write_parquet

__all__ = ["SCHEMAS", "read_table", "table_path", "read_csv", "write_csv", "write_parquet"]
