"""Daily request forecasts per app: a linear trend on weekly totals times the app's weekday profile.

The model is fitted with grouped aggregates only, so it scales with the number of apps:

* The history is the log's *coverage*: the run of days around the request-weighted median day
  whose totals reach ``coverage_share`` of the median day's, with gaps of at most a week; this
  leaves out stray days produced by clock errors. It is cut into weeks that end on the last covered
  day; the oldest may have fewer days and weighs as much less. An app's missing days count as zero
  requests, and its requests on stray days count evenly over all weeks.
* Per app, an ordinary least-squares line through its weekly totals (week 0 is the oldest) gives
  the level of the last week; a damped share of its slope carries the level into future weeks. The
  sums over all weeks are closed forms, so absent weeks need no rows.
* Per app, the share of requests on each weekday, smoothed towards 1/7, splits a week's level into
  days.

A forecast is never negative.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HORIZON_DAYS = 14
DEFAULT_COVERAGE_SHARE = 0.01
# Days without coverage tolerated inside the history (sparse apps and quiet days).
DEFAULT_MAX_GAP_DAYS = 7
# Share of the fitted weekly slope carried into the future (0: flat level, 1: full trend).
DEFAULT_TREND_DAMPING = 0.5
# Pseudo-requests added to every weekday before the weekday shares are taken.
DEFAULT_WEEKDAY_SMOOTHING = 10.0


def coverage(
    daily: DataFrame, share: float = DEFAULT_COVERAGE_SHARE, max_gap_days: int = DEFAULT_MAX_GAP_DAYS
) -> tuple[dt.date, dt.date]:
    """The run of covered days holding the log's request-weighted median day.

    A day is covered when its total requests reach ``share`` of the median day's total; a run is
    a stretch of covered days with gaps of at most ``max_gap_days``. Runs start at covered days with
    no covered day among the ``max_gap_days + 1`` days before them and end at covered days with none
    among the days after them (both found by anti joins); the run chosen is the one around the day
    by which half of all requests have happened, so stray days produced by clock errors, early or
    late, stay out.
    """
    totals = daily.groupBy("day").agg(F.sum("count").alias("total"))
    stats = totals.agg(
        F.percentile_approx("total", 0.5).alias("median_total"),
        F.percentile(F.unix_date("day"), F.lit(0.5), F.col("total")).alias("median_day"),
    ).first()
    if stats["median_total"] is None:
        raise ValueError("no timed requests to forecast from")
    middle = dt.date(1970, 1, 1) + dt.timedelta(days=int(stats["median_day"]))
    covered = totals.where(F.col("total") >= F.lit(share * stats["median_total"])).select("day")
    reach = max_gap_days + 1
    after = covered.select(F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", reach))).alias("day"))
    before = covered.select(F.explode(F.sequence(F.date_sub("day", reach), F.date_sub("day", 1))).alias("day"))
    starts = covered.join(after, "day", "left_anti").where(F.col("day") <= F.lit(middle))
    ends = covered.join(before, "day", "left_anti").where(F.col("day") >= F.lit(middle))
    start = starts.agg(F.max("day")).first()[0]
    end = ends.agg(F.min("day")).first()[0]
    return start, end


def _ols_sums(weeks: int) -> tuple[float, float]:
    """Sum and sum of squares of week indexes 0..weeks-1."""
    return weeks * (weeks - 1) / 2.0, (weeks - 1) * weeks * (2 * weeks - 1) / 6.0


def forecast_daily_requests(
    daily: DataFrame,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    end: dt.date | None = None,
    coverage_share: float = DEFAULT_COVERAGE_SHARE,
    trend_damping: float = DEFAULT_TREND_DAMPING,
    weekday_smoothing: float = DEFAULT_WEEKDAY_SMOOTHING,
) -> DataFrame:
    """``app_id, day, forecast`` for the ``horizon_days`` days after the history.

    ``daily`` holds ``day, app_id, count``. The history spans the coverage up to ``end`` (default: the last
    covered day; later days are then left out). Every request of an app changes its forecast.
    """
    start, end_cov = coverage(daily, coverage_share)
    known = daily if end is None else daily.where(F.col("day") <= F.lit(end))
    end = end or end_cov
    days = max(1, (end - start).days + 1)
    weeks = -(-days // 7)
    sum_t, sum_tt = _ols_sums(weeks)
    n = days / 7  # the oldest week, number 0, weighs by its days
    inside = F.col("day").between(F.lit(start), F.lit(end))
    week = F.when(inside, weeks - 1 - F.floor(F.datediff(F.lit(end), "day") / 7)).otherwise(F.lit(sum_t / n))
    weekdays = [
        F.sum(F.when(F.dayofweek("day") == d, F.col("count")).otherwise(0)).cast("double").alias(f"dow{d}")
        for d in range(1, 8)
    ]
    per_app = known.groupBy("app_id").agg(
        F.sum("count").cast("double").alias("sum_y"), F.sum(F.col("count") * week).cast("double").alias("sum_ty"), *weekdays
    )
    denominator = n * sum_tt - sum_t * sum_t
    slope = (
        (F.lit(n) * F.col("sum_ty") - F.lit(sum_t) * F.col("sum_y")) / F.lit(denominator)
        if weeks > 1
        else F.lit(0.0)
    )
    model = per_app.select(
        "app_id",
        slope.alias("slope"),
        "sum_y",
        *[f"dow{d}" for d in range(1, 8)],
    ).withColumn("intercept", (F.col("sum_y") - F.col("slope") * F.lit(sum_t)) / F.lit(n))
    future = model.select(
        "*",
        F.explode(
            F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon_days)))
        ).alias("day"),
    )
    week_index = F.lit(weeks) + F.floor(F.datediff("day", F.lit(end + dt.timedelta(days=1))) / 7)
    last_level = F.col("intercept") + F.col("slope") * F.lit(weeks - 1)
    ahead = week_index - F.lit(weeks - 1)
    level = F.greatest(last_level + F.lit(trend_damping) * F.col("slope") * ahead, F.lit(0.0))
    share = _weekday_share(weekday_smoothing)
    return future.select("app_id", "day", (level * share).alias("forecast"))


def _weekday_share(smoothing: float) -> Column:
    total = sum((F.col(f"dow{d}") for d in range(2, 8)), F.col("dow1"))
    this_day = F.element_at(F.array(*[F.col(f"dow{d}") for d in range(1, 8)]), F.dayofweek("day"))
    return (this_day + F.lit(smoothing)) / (total + F.lit(7 * smoothing))
