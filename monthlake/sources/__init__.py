"""Read system tables from a folder of extracts, a catalog or an exported lake."""

from monthlake.sources.tables import (
    LiveRows,
    Source,
    current,
    open_source,
    read_table,
    read_tables,
)

__all__ = ["LiveRows", "Source", "current", "open_source", "read_table", "read_tables"]
