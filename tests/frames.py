"""Order-insensitive comparison of query results with the results of their SQL statements."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "tanx_log",
    "amax_log",
    "log_cells",
    "row_picks",
    "bid_timeline",
    "expiry_marks",
    "campaign_windows",
    "category_report_rows",
    "daily_report_rows",
    "period_report_rows",
)


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        return value.date() if value == value.normalize() else value.to_pydatetime()
    if isinstance(value, dt.datetime) and value == dt.datetime.combine(value.date(), dt.time()):
        return value.date()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> Counter:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return Counter(tuple(_cell(v) for v in row) for row in frame.itertuples(index=False, name=None))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = rows_of(got, list(got.columns))
    e = rows_of(expected, list(expected.columns))
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )


def _measured(plan, metric: str, step: str = "") -> list[int]:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _measured(plan.executedPlan(), metric, step)
    if plan.nodeName().endswith("QueryStage"):
        return _measured(plan.plan(), metric, step)
    own, below = plan.metrics().get(metric), plan.children()
    found = own.get().value() if own.isDefined() and plan.nodeName().startswith(step) else 0
    return [found] + [n for i in range(below.size()) for n in _measured(below.apply(i), metric, step)]


def most_rows_of_a_step(df) -> int:
    """The most rows that any step of a DataFrame makes, once its rows have been collected."""
    return max(_measured(df._jdf.queryExecution().executedPlan(), "numOutputRows"))


def bytes_shuffled(df) -> int:
    """The bytes, before compression, that the shuffles of a DataFrame move, once its rows have been collected."""
    return sum(_measured(df._jdf.queryExecution().executedPlan(), "dataSize", "Exchange"))
