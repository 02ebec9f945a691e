"""Sources and sinks: Parquet layers, landed CSV lines, the check-result log."""

from learnmart.sources.tables import (
    RAW_TABLES,
    TableSource,
    build_and_write,
    conform,
    drop_lineage,
    read_table,
    replace_scope,
    replace_table,
    replace_tables,
    table_path,
)

__all__ = [
    "RAW_TABLES",
    "TableSource",
    "build_and_write",
    "conform",
    "drop_lineage",
    "read_table",
    "replace_scope",
    "replace_table",
    "replace_tables",
    "table_path",
]
