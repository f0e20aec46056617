"""Readers for the rental tables: Parquet folders and JDBC databases."""

from rentlens.sources.tables import (
    RENTAL_TABLES,
    TABLE_COLUMNS,
    Catalog,
    MissingColumnError,
    read_table,
    require_columns,
)
from rentlens.sources.jdbc import (
    JdbcSource,
    postgres_url,
    slice_options,
)
from rentlens.sources.published import PublishedTables

__all__ = [
    "RENTAL_TABLES",
    "TABLE_COLUMNS",
    "Catalog",
    "MissingColumnError",
    "read_table",
    "require_columns",
    "JdbcSource",
    "PublishedTables",
    "postgres_url",
    "slice_options",
]
