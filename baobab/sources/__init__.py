"""Readers and writers: raw text extracts in, typed tables out."""

from baobab.sources.raw import (
    BASE_TABLES,
    CombinedExtracts,
    NEXT_EXTRACT,
    RAW_COLUMNS,
    RawSource,
    land_extracts,
    raw_schema,
    read_raw_csv,
)
from baobab.sources.warehouse import SchemaDriftError, Warehouse, storage_root

__all__ = [
    "BASE_TABLES",
    "CombinedExtracts",
    "NEXT_EXTRACT",
    "RAW_COLUMNS",
    "RawSource",
    "land_extracts",
    "raw_schema",
    "read_raw_csv",
    "SchemaDriftError",
    "Warehouse",
    "storage_root",
]
