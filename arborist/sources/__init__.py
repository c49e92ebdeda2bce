"""Table sources and sinks: declared schemas, reads and versioned writes."""

from arborist.sources.schemas import SCHEMAS, DEPENDENT_TABLES, REFERENCE_RULES
from arborist.sources.tables import conform, read_table, read_tables, write_tables

__all__ = [
    "SCHEMAS",
    "DEPENDENT_TABLES",
    "REFERENCE_RULES",
    "conform",
    "read_table",
    "read_tables",
    "write_tables",
]
