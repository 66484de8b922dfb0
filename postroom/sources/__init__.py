"""Scans, literal tables, listings and sinks."""

from postroom.sources.files import extract_xml, list_files
from postroom.sources.tables import (
    from_rows,
    load_table,
    preview,
    read_table,
    same_or_nested,
    write_parquet,
)

__all__ = [
    "extract_xml",
    "list_files",
    "from_rows",
    "load_table",
    "preview",
    "read_table",
    "same_or_nested",
    "write_parquet",
]
