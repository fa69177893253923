"""Reading and writing: raw tables, landed feed deliveries, CSV staging files and
the published snapshot store."""

from scarcity.sources.raw import RawTables, read_raw

__all__ = ["RawTables", "read_raw"]
