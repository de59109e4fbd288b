"""Sources and sinks: declarative reads and writes, and keyed table upkeep."""

from starforge.sources.readers import Source, read, read_date_range, read_or_empty, parse_json_lines
from starforge.sources.tables import append, compact, overwrite_partitions, read_table, upsert

__all__ = [
    "Source",
    "append",
    "compact",
    "overwrite_partitions",
    "parse_json_lines",
    "read",
    "read_date_range",
    "read_or_empty",
    "read_table",
    "upsert",
]
