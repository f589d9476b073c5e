"""Held-out accuracy of the daily request forecast: fitted on all but the last two weeks of the
log, it must predict those two weeks better than repeating the last week and than predicting zero."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidmetrics.operators import reports as R
from bidmetrics.operators.forecast import coverage, forecast_daily_requests
from bidmetrics.sources.feeds import TANX, read_log
from tests.conftest import data_folder


def weighted_error(prediction, actual, column):
    joined = prediction.join(actual, ["app_id", "day"], "full_outer").fillna(0, [column, "count"])
    return joined.agg(F.sum(F.abs(F.col(column) - F.col("count"))) / F.sum("count")).first()[0]


@pytest.fixture(scope="module")
def daily(spark):
    log = read_log(spark, data_folder("sf0.1") + "/tanx_log.parquet", TANX)
    return R.daily_app_requests(log, TANX).cache()


def test_coverage_skips_clock_errors(daily):
    start, end = coverage(daily)
    assert (end - start).days + 1 >= 28
    assert start.year >= 2000


def test_forecast_beats_repeating_last_week(daily):
    _, end = coverage(daily)
    cut = end - dt.timedelta(days=14)
    actual = daily.where((F.col("day") > F.lit(cut)) & (F.col("day") <= F.lit(end)))
    forecast = forecast_daily_requests(daily, end=cut)
    last_week = daily.where((F.col("day") > F.lit(cut - dt.timedelta(days=7))) & (F.col("day") <= F.lit(cut)))
    naive = last_week.select("app_id", F.date_add("day", 7).alias("day"), F.col("count").alias("n")).unionByName(
        last_week.select("app_id", F.date_add("day", 14).alias("day"), F.col("count").alias("n"))
    )
    ours = weighted_error(forecast, actual, "forecast")
    assert ours < weighted_error(naive, actual, "n")
    assert ours < 1.0


def test_forecast_rows_cover_the_horizon(daily):
    _, end = coverage(daily)
    forecast = forecast_daily_requests(daily, horizon_days=14)
    days = {r.day for r in forecast.select("day").distinct().collect()}
    assert days == {end + dt.timedelta(days=i) for i in range(1, 15)}
    assert forecast.where(F.col("forecast") < 0).count() == 0
    assert forecast.select("app_id").distinct().count() * 14 == forecast.count()


def test_coverage_ignores_stray_days_at_both_ends_and_short_gaps(spark):
    # Made-up daily counts: 13 busy weeks with a three-day outage, plus stray clock-error days.
    first = dt.date(2025, 11, 24)
    rows = [(first + dt.timedelta(days=i), "app", 10) for i in range(91) if i not in (40, 41, 42)]
    rows += [(dt.date(1970, 1, 1), "app", 3), (dt.date(2026, 7, 22), "app", 2), (dt.date(2027, 1, 1), "app", 9)]
    daily = spark.createDataFrame(rows, "day DATE, app_id STRING, count BIGINT")
    assert coverage(daily) == (first, first + dt.timedelta(days=90))


def test_every_app_is_forecast(spark):
    # Made-up counts: a busy app, one seen on the first day only, and one seen on a stray day.
    first = dt.date(2025, 11, 24)
    rows = [(first + dt.timedelta(days=i), "busy", 100) for i in range(93)]
    rows += [(first, "early", 3), (dt.date(1970, 1, 1), "stray", 2)]
    daily = spark.createDataFrame(rows, "day DATE, app_id STRING, count BIGINT")
    forecast = forecast_daily_requests(daily, horizon_days=7)
    assert {(r.app_id, r["count"]) for r in forecast.groupBy("app_id").count().collect()} == {("busy", 7), ("early", 7), ("stray", 7)}


def test_requests_of_any_day_change_the_forecast(spark):
    # Made-up counts of 20 days, and one day in turn with a thousand requests more.
    first = dt.date(2025, 11, 24)

    def total(extra=None):
        rows = [(first + dt.timedelta(days=i), "app", 1100 if i == extra else 100) for i in range(20)]
        daily = spark.createDataFrame(rows, "day DATE, app_id STRING, count BIGINT")
        return forecast_daily_requests(daily).agg(F.sum("forecast")).first()[0]

    usual = total()
    assert usual == pytest.approx(1400, rel=1e-6)
    assert all(abs(total(day) - usual) > 1 for day in (0, 3, 12, 19))
