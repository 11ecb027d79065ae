"""Readers and writers: Parquet extracts, CSV files and catalog tables."""

from mercato.sources.tables import (
    RAW_TABLES,
    SOURCE_TABLES,
    Marketplace,
    read_table,
    read_tables,
)

__all__ = ["RAW_TABLES", "SOURCE_TABLES", "Marketplace", "read_table", "read_tables"]
