"""How apps fare over the days of a log: new levels of daily requests, and how long devices stay."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUSY_SHARE = 10  # a busy day has at least a tenth of the busiest day's requests
STOPPED_DAYS = 28
CHANGE = "array<struct<place: int, mean_before: double, mean_after: double>>"


def in_busy_days(rows: DataFrame, daily: DataFrame) -> DataFrame:
    """The ``rows`` from their feed's first to its last busy day, with these as ``first_day`` and ``last_day``.

    ``daily`` has ``feed, day, count``. Days before and after come from wrong clocks.
    """
    totals = daily.groupBy("feed", "day").agg(F.sum("count").alias("total"))
    most = F.max("total").over(Window.partitionBy("feed"))
    busy = totals.withColumn("most", most).where(F.col("total") * BUSY_SHARE >= F.col("most"))
    span = busy.groupBy("feed").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return rows.join(F.broadcast(span), "feed").where("day BETWEEN first_day AND last_day")  # one row per feed


def stretch_starts(counts: np.ndarray) -> list[int]:
    """Where the stretches of even level begin in a series of daily counts, 0 first.

    Of all ways to cut the series, this one has the least sum of squared deviations from each stretch's mean, plus
    ``3 * ln(days)`` per cut. Square roots make the noise of small and large counts alike. Of equally good ways it
    takes the one with the fewest cuts, then the earliest.
    """
    days = len(counts)
    level = 2 * np.sqrt(counts + 0.375)
    level -= level.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (level, level * level))
    rounding = 1e-12 * (1 + squares[-1])
    # From each day on: the cost of the best way, its cuts, and where its first stretch ends.
    cost, cuts, end = np.zeros(days + 1), np.full(days + 1, -1), np.full(days + 1, days)
    cost[days] = -3 * math.log(days)
    for day in range(days - 1, -1, -1):
        ends = np.arange(day + 1, days + 1)
        spread = squares[ends] - squares[day] - (sums[ends] - sums[day]) ** 2 / (ends - day)
        whole = spread + 3 * math.log(days) + cost[ends]
        equal = np.flatnonzero(whole <= whole.min() + rounding)
        best = equal[np.argmin(cuts[ends[equal]])]
        cost[day], cuts[day], end[day] = whole[best], cuts[ends[best]] + 1, ends[best]
    starts = [0]
    while end[starts[-1]] < days:
        starts.append(int(end[starts[-1]]))
    return starts


def _changes(days: pd.Series, places: pd.Series, counts: pd.Series) -> pd.Series:
    found = []
    for length, at, count in zip(days, places, counts):
        series = np.zeros(length)
        series[at] = count
        starts = stretch_starts(series)
        means = [part.mean() for part in np.split(series, starts[1:])]
        found.append([{"place": s, "mean_before": a, "mean_after": b} for s, a, b in zip(starts[1:], means, means[1:])])
    return pd.Series(found)


def traffic_changes(daily: DataFrame) -> DataFrame:
    """``feed, app_id, change_day, mean_before, mean_after`` for each day on which daily requests reach a new level.

    ``daily`` has ``feed, day, app_id, count``. Days without requests count as 0. An app's series is as long as the
    log has days.
    """
    placed = in_busy_days(daily, daily).withColumn("place", F.datediff("day", "first_day"))
    length = F.datediff("last_day", "first_day") + 1
    series = placed.groupBy("feed", "app_id", "first_day", length.alias("days")).agg(F.collect_list(F.struct("place", "count")).alias("s"))
    changes = series.select("feed", "app_id", "first_day", F.explode(F.pandas_udf(_changes, CHANGE)("days", "s.place", "s.count")).alias("c"))
    return changes.select("feed", "app_id", F.date_add("first_day", F.col("c.place")).alias("change_day"), "c.mean_before", "c.mean_after")


def lifetime_curves(dated: DataFrame, stopped_days: int = STOPPED_DAYS) -> DataFrame:
    """``feed, app_id, lifetime, at_risk, stopped, kept``: the share of devices kept beyond each lifetime.

    ``dated`` has ``feed, app_id, device_id, day``. A lifetime is the days from a device's first to its last in an
    app. Devices seen in the log's last ``stopped_days`` days may go on, so they count as at risk up to their lifetime but
    never as stopped (the Kaplan-Meier estimate).
    """
    used = in_busy_days(dated, dated.groupBy("feed", "day").count())
    devices = used.groupBy("feed", "app_id", "device_id", "last_day").agg(F.min("day").alias("start"), F.max("day").alias("end"))
    stopped = F.datediff("last_day", "end") > stopped_days
    lifetimes = devices.groupBy("feed", "app_id", F.datediff("end", "start").alias("lifetime")).agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(stopped).alias("stopped")
    )
    app = Window.partitionBy("feed", "app_id")
    at_risk = lifetimes.withColumn("at_risk", F.sum("devices").over(app.orderBy(F.desc("lifetime")))).where("stopped > 0")
    kept = F.product(1 - F.col("stopped") / F.col("at_risk")).over(app.orderBy("lifetime"))
    return at_risk.select("feed", "app_id", "lifetime", "at_risk", "stopped", kept.alias("kept"))
