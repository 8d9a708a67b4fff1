"""Column expressions shared by the operators. All run inside the JVM except
``fingerprint64``, a vectorised pandas UDF for the split hash."""

from ebbflow.functions.events import (
    EVENT_ALIASES,
    alias_event_name,
    event_param,
    param_occurrences,
)
from ebbflow.functions.time import (
    DAY_MICROS,
    HOUR_MICROS,
    WEEK_MICROS,
    elapsed_days,
    floor_units,
    int_div,
    hour_start,
    is_valid_shard_date,
    utc_day,
    week_start,
)

__all__ = [
    "DAY_MICROS",
    "EVENT_ALIASES",
    "HOUR_MICROS",
    "WEEK_MICROS",
    "alias_event_name",
    "elapsed_days",
    "floor_units",
    "int_div",
    "event_param",
    "hour_start",
    "is_valid_shard_date",
    "param_occurrences",
    "utc_day",
    "week_start",
]
