"""Projections, filters and keyed lookups over wide tables.

All predicates are plain column expressions, so Catalyst pushes the key prefix, key range and
equals-or-NULL filters into the Parquet scan, and keyed lookups are semi or anti joins that adaptive
execution turns into broadcasts only when the runtime size of the key side is small.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ
from bidmetrics.operators.reports import matching_columns
from bidmetrics.sources.feeds import with_event_time


def select_columns_regex(df: DataFrame, pattern: str, key: str = "row_key") -> DataFrame:
    """Keep ``key`` and the columns whose name contains a match of ``pattern`` (case-sensitive).

    A row left with no cell in the kept columns disappears, as it would from a column-filtered scan;
    ``''`` is a cell. With no matching column every row disappears.
    """
    columns = matching_columns(df, pattern, key)
    if not columns:
        return df.select(key).where(F.lit(False))
    return df.select(key, *columns).where(F.coalesce(*[F.col(c) for c in columns]).isNotNull())


def equals_predicate(column: str, value: str, keep_missing: bool = True) -> Column:
    """``column = value``; with ``keep_missing`` rows lacking the cell pass as well."""
    hit = F.col(column).eqNullSafe(F.lit(value))
    return (hit | F.col(column).isNull()) if keep_missing else hit


def filter_column_equals(df: DataFrame, column: str, value: str, keep_missing: bool = True) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; rows without the cell pass too by default."""
    return df.where(equals_predicate(column, value, keep_missing))


def filter_any_equals(
    df: DataFrame, conditions: Iterable[tuple[str, str]], keep_missing: bool = True
) -> DataFrame:
    """Rows for which at least one ``(column, value)`` equality holds (OR of ``filter_column_equals``)."""
    predicates = [equals_predicate(c, v, keep_missing) for c, v in conditions]
    if not predicates:
        raise ValueError("filter_any_equals needs at least one condition")
    return df.where(reduce(operator.or_, predicates))


def _require_prefix(prefix: str) -> str:
    if not prefix:
        raise ValueError("an empty key prefix would select every row")
    return prefix


def filter_key_prefix(df: DataFrame, prefix: str, key: str = "row_key") -> DataFrame:
    """Rows whose key starts with the non-empty ``prefix``, compared character by character."""
    return df.where(F.col(key).startswith(_require_prefix(prefix)))


def filter_key_range(df: DataFrame, start: int | str, end: int | str, key: str = "row_key") -> DataFrame:
    """Rows of a time-first table with ``'<start>#' <= key < '<end>#'`` as strings.

    This is a key range, not a time filter: keys of another shape fall in or out by string order.
    """
    lo, hi = f"{start}#", f"{end}#"
    return df.where((F.col(key) >= F.lit(lo)) & (F.col(key) < F.lit(hi)))


def stamp_millis(stamp: Column | str) -> Column:
    """An 8-byte big-endian signed long stored as binary, NULL for any other length."""
    s = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.when(F.octet_length(s) == 8, F.conv(F.hex(s), 16, -10).cast("bigint"))


def flag_expiry(df: DataFrame, column: str, threshold: int) -> DataFrame:
    """Add ``expires``: the stored time is present and at or after ``threshold``."""
    stamp = F.col(column)
    as_long = stamp_millis(stamp) if dict(df.dtypes)[column] == "binary" else stamp.cast("bigint")
    return df.withColumn("expires", F.coalesce(as_long >= F.lit(threshold), F.lit(False)))


def lookup_by_keys(df: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``; a key asked for twice yields its row once."""
    return df.join(keys.select(key), on=key, how="left_semi")


def picked_keys(picks: DataFrame, action: str) -> DataFrame:
    """Keys of a pick table requested with exactly ``action``."""
    return picks.where(F.col("action") == F.lit(action)).select("row_key")


def requests_in_time_window(
    log: DataFrame, start_ms: int, end_ms: int, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Rows whose parsed event time lies in ``[start_ms, end_ms)``, with ``event_ms`` added."""
    timed = with_event_time(log, tz).drop("day")
    return timed.where((F.col("event_ms") >= F.lit(start_ms)) & (F.col("event_ms") < F.lit(end_ms)))
