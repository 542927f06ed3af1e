"""Table scans under declared schemas, and table sinks."""

from casebook.sources.tables import RAW_SCHEMAS, lookup_table, scan_table, table_path, typed_load
from casebook.sources.sinks import materialize, merge_rows, read_merged, replace_partitions, replace_table

__all__ = [
    "RAW_SCHEMAS",
    "lookup_table",
    "scan_table",
    "table_path",
    "typed_load",
    "materialize",
    "merge_rows",
    "read_merged",
    "replace_partitions",
    "replace_table",
]
