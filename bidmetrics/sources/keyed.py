"""Keyed report tables: ``(row_key STRING, count STRING)`` with the group fields joined by ``;``.

Times in keys are the epoch milliseconds of local midnight. Writing refuses any field that contains
``;``, because such a key could not be read back; reading splits keys at every ``;`` keeping empty
fields, strips U+0000..U+0020 from each field and types times and counts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ, local_midnight_ms
from bidmetrics.functions.keys import parse_long, strip_control
from bidmetrics.session import stored_in_checkpoints

KEY_SEPARATOR = ";"


@dataclass(frozen=True)
class KeyLayout:
    """Fields of a keyed report, in key order; ``times`` are DATE columns stored as midnight millis."""

    name: str
    fields: tuple[str, ...]
    times: tuple[str, ...] = ()

    def key_parts(self, tz: str) -> list[Column]:
        return [
            local_midnight_ms(f, tz).cast("string") if f in self.times else F.col(f)
            for f in self.fields
        ]

    @property
    def text_fields(self) -> tuple[str, ...]:
        return tuple(f for f in self.fields if f not in self.times)


# app;category;package
CATEGORY_LAYOUT = KeyLayout("category", ("app_id", "category", "package"))
# day;app
DAILY_LAYOUT = KeyLayout("daily", ("day", "app_id"), times=("day",))
# start;grain;app
PERIOD_LAYOUT = KeyLayout("period", ("period_start", "grain", "app_id"), times=("period_start",))


class KeyFieldError(ValueError):
    """A report field contains the key separator and cannot be stored keyed."""


def bad_key_fields(layout: KeyLayout) -> Column:
    """Aggregate counting report rows with a text field that contains ``;``."""
    bad = F.lit(False)
    for f in layout.text_fields:
        bad = bad | F.coalesce(F.col(f).contains(KEY_SEPARATOR), F.lit(False))
    return F.count_if(bad)


def to_keyed(report: DataFrame, layout: KeyLayout, tz: str = DEFAULT_TZ, count: str = "count") -> DataFrame:
    """``row_key, count`` rows: fields joined by ``;`` and the count as decimal text."""
    parts = [F.coalesce(p, F.lit("")) for p in layout.key_parts(tz)]
    return report.select(
        F.concat_ws(KEY_SEPARATOR, *parts).alias("row_key"),
        F.col(count).cast("string").alias("count"),
    )


def write_keyed(
    report: DataFrame, layout: KeyLayout, path: str, mode: str = "overwrite", tz: str = DEFAULT_TZ
) -> DataFrame:
    """Validate and store a report keyed. ``overwrite`` replaces, so a re-run never adds to counts;
    ``ignore`` leaves an existing table. Returns the keyed rows as written.

    The report is computed once, into the checkpoint folder, and checked on the way; a refused report
    leaves the table at ``path`` as it was."""
    check = Observation(f"key_fields_{uuid.uuid4().hex[:8]}")
    staged = stored_in_checkpoints(report.observe(check, bad_key_fields(layout).alias("bad")), f"keyed-{layout.name}")
    if check.get["bad"]:
        raise KeyFieldError(f"{check.get['bad']} {layout.name} report rows have a field containing ';'")
    keyed = to_keyed(staged, layout, tz)
    keyed.write.mode(mode).parquet(path)
    return keyed.sparkSession.read.parquet(path)


def key_fields(keyed: DataFrame, n: int, key: str = "row_key") -> list[Column]:
    """The first ``n`` fields of a keyed row, stripped; a field beyond those present is NULL."""
    parts = F.split(F.col(key), KEY_SEPARATOR, -1)
    return [strip_control(F.get(parts, F.lit(i))) for i in range(n)]


def read_keyed(keyed: DataFrame, layout: KeyLayout) -> DataFrame:
    """Typed rows of a keyed table: one per stored row; time fields become ``<name>_ms`` integers."""
    fields = key_fields(keyed, len(layout.fields))
    out: list[Column] = []
    for name, value in zip(layout.fields, fields):
        if name in layout.times:
            out.append(parse_long(value).alias(_time_name(name)))
        else:
            out.append(value.alias(name))
    out.append(parse_long(strip_control("count")).alias("count"))
    return keyed.select(*out)


def _time_name(field: str) -> str:
    return {"period_start": "start_ms", "day": "day_ms"}.get(field, f"{field}_ms")
