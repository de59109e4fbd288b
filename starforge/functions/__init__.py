"""Column functions: surrogate keys, partition labels, validity flags, dates."""

from starforge.functions.keys import (
    OPEN_END,
    audit_timestamp,
    open_interval_flag,
    partition_label,
    surrogate_key,
    with_audit,
)
from starforge.functions.dates import date_reformat, date_spine, month_start, shift_days

__all__ = [
    "OPEN_END",
    "audit_timestamp",
    "date_reformat",
    "date_spine",
    "month_start",
    "open_interval_flag",
    "partition_label",
    "shift_days",
    "surrogate_key",
    "with_audit",
]
