"""Feed schemas and readers, cell import and dump, keyed report tables and serving sinks."""

from bidmetrics.sources.feeds import (
    AMAX,
    FEEDS,
    TANX,
    Feed,
    normalize,
    read_log,
    unified_requests,
    with_event_time,
)

__all__ = [
    "AMAX",
    "FEEDS",
    "TANX",
    "Feed",
    "normalize",
    "read_log",
    "unified_requests",
    "with_event_time",
]
