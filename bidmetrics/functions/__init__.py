"""Column expressions shared by every operator."""

from bidmetrics.functions.calendar import (
    DEFAULT_TZ,
    local_day,
    local_midnight_ms,
    month_start,
    week_start,
)
from bidmetrics.functions.keys import (
    CONTROL_CHARS,
    KEY_ID_LENGTH,
    MAX_EVENT_MS,
    checked_event_ms,
    event_ms,
    has_event_time,
    key_class,
    key_id,
    key_suffix,
    parse_long,
    strip_control,
)

__all__ = [
    "CONTROL_CHARS",
    "DEFAULT_TZ",
    "KEY_ID_LENGTH",
    "MAX_EVENT_MS",
    "checked_event_ms",
    "event_ms",
    "has_event_time",
    "key_class",
    "key_id",
    "key_suffix",
    "local_day",
    "local_midnight_ms",
    "month_start",
    "parse_long",
    "strip_control",
    "week_start",
]
