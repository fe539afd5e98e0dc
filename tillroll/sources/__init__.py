"""Sources and sinks: Parquet tables, landing rows and workbooks."""
from .tables import (
    create_raw_table,
    raw_append,
    read_fee_codes,
    read_landing_rows,
    read_raw_events,
    read_table,
    table_replace,
    table_replace_partitioned,
)

__all__ = [
    "create_raw_table",
    "read_fee_codes",
    "read_landing_rows",
    "read_raw_events",
    "read_table",
    "table_replace",
    "table_replace_partitioned",
]
