"""Column expressions shared by the loaders, builders and reports.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
own functions, so it stays inside whole-stage code generation.
"""

from starling.functions.numeric import truncate_decimal, truncate_whole
from starling.functions.text import byte_length, listener_state, platform_of
from starling.functions.time import (
    calendar_parts,
    epoch_ms_to_timestamp,
    epoch_ms_to_date,
    month_start,
    week_start,
)

__all__ = [
    "byte_length",
    "calendar_parts",
    "epoch_ms_to_date",
    "epoch_ms_to_timestamp",
    "listener_state",
    "month_start",
    "platform_of",
    "truncate_decimal",
    "truncate_whole",
    "week_start",
]
