"""Sources and sinks: raw tables, file exports and the typed warehouse."""

from claimwise.sources.tables import read_raw, table_path

__all__ = ["read_raw", "table_path"]
