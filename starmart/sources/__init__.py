"""Source scans with declared schemas, and table sinks."""

from starmart.sources.tables import SchemaMismatch, SourceTables, read_source

__all__ = ["SchemaMismatch", "SourceTables", "read_source"]
