"""Local calendar buckets of epoch-millisecond event times.

Conversions shift instants by the zone's offset at that instant (``from_utc_timestamp`` and
``to_utc_timestamp`` with an explicit zone, which resolve the zone once per task) and then work on raw
microseconds, so the results never depend on the session time zone. A week starts on Monday (a
Sunday belongs to the preceding Monday); a month starts on its first day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feeds' local time: UTC+8.
DEFAULT_TZ = "Asia/Shanghai"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local date in ``tz`` of an epoch-millisecond instant."""
    local_wall = F.from_utc_timestamp(F.timestamp_millis(_col(ms)), tz)
    return F.date_from_unix_date(F.floor(F.unix_micros(local_wall) / _MICROS_PER_DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Monday on or before ``day``."""
    return F.trunc(_col(day), "week")


def month_start(day: Column | str) -> Column:
    """First day of ``day``'s month."""
    return F.trunc(_col(day), "month")


def local_midnight_ms(day: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Epoch milliseconds of local midnight in ``tz`` starting ``day``."""
    wall = F.timestamp_micros(F.unix_date(_col(day)).cast("bigint") * F.lit(_MICROS_PER_DAY))
    return F.unix_millis(F.to_utc_timestamp(wall, tz))
