"""Raw table schemas, validated scans and table sinks."""

from shelfsight.sources.schemas import RAW_SCHEMAS, raw_schema
from shelfsight.sources.raw import RawTables, scan_raw_table, validate_schema, SchemaMismatch
from shelfsight.sources.sinks import overwrite_table, read_table, table_row_counts
from shelfsight.sources.keyed import BatchLog, KeyedTable

__all__ = [
    "RAW_SCHEMAS",
    "raw_schema",
    "RawTables",
    "scan_raw_table",
    "validate_schema",
    "SchemaMismatch",
    "overwrite_table",
    "read_table",
    "table_row_counts",
    "KeyedTable",
    "BatchLog",
]
