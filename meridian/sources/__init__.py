"""Readers: Parquet tables, CSV, JSON lines, JSON documents and file trees."""

from meridian.sources.tables import (
    CITY_COLUMNS,
    READING_SCHEMA,
    READING_FIELDS,
    read_table,
)
from meridian.sources.readers import (
    bind_schema,
    cached,
    read_csv,
    read_documents,
    read_files,
    read_json,
    sql,
)
from meridian.sources.trees import list_files, read_tree, write_tree

__all__ = [
    "CITY_COLUMNS",
    "READING_FIELDS",
    "READING_SCHEMA",
    "bind_schema",
    "cached",
    "list_files",
    "read_csv",
    "read_documents",
    "read_files",
    "read_json",
    "read_table",
    "read_tree",
    "sql",
    "write_tree",
]
