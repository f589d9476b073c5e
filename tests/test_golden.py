"""The five reports on the 13-row golden log, for both feeds, batch and all-in-one."""

from __future__ import annotations

import os

import pytest

from bidmetrics.operators import reports as R
from bidmetrics.plans.reports import run_all_reports
from bidmetrics.sources.feeds import FEEDS
from tests.golden import EXPECTED, MIDNIGHTS, golden_log

COMPUTE = {
    "app_category_counts": lambda log, feed: R.app_category_counts(log, feed),
    "daily_app_requests": R.daily_app_requests,
    "daily_active_devices": R.daily_active_devices,
    "period_active_devices": R.period_active_devices,
    "period_device_days": R.period_device_days,
}


def as_groups(df):
    out = {}
    for row in df.collect():
        values = [v.isoformat() if hasattr(v, "isoformat") else v for v in row]
        out[tuple(values[:-1])] = values[-1]
    return out


@pytest.mark.parametrize("feed_index, feed_name", [(0, "tanx"), (1, "amax")])
@pytest.mark.parametrize("report", sorted(EXPECTED))
def test_golden_report(spark, report, feed_index, feed_name):
    feed = FEEDS[feed_name]
    got = as_groups(COMPUTE[report](golden_log(spark, feed_name), feed))
    expected = {group: counts[feed_index] for group, counts in EXPECTED[report].items()}
    assert got == expected


ALL_REPORT_NAMES = {
    "app_category": "app_category_counts",
    "daily_requests": "daily_app_requests",
    "daily_active_devices": "daily_active_devices",
    "period_active_devices": "period_active_devices",
    "period_device_days": "period_device_days",
}


@pytest.mark.parametrize("feed_index, feed_name", [(0, "tanx"), (1, "amax")])
def test_all_reports_from_one_scan(spark, tmp_path, feed_index, feed_name):
    log_path = os.path.join(tmp_path, "log")
    golden_log(spark, feed_name).write.parquet(log_path)
    out = os.path.join(tmp_path, "out")
    result = run_all_reports(spark, log_path, FEEDS[feed_name], out)
    for stored_name, report in ALL_REPORT_NAMES.items():
        rows = result.where(result.report == stored_name).collect()
        got = {}
        for r in rows:
            if stored_name == "app_category":
                got[(r.app_id, r.category, r.package)] = r["count"]
            elif r.grain == "day":
                got[(r.period_start.isoformat(), r.app_id)] = r["count"]
            else:
                got[(r.period_start.isoformat(), r.grain, r.app_id)] = r["count"]
        expected = {g: c[feed_index] for g, c in EXPECTED[report].items()}
        assert got == expected, stored_name
    # exported month rows carry local-midnight times
    month = spark.read.parquet(os.path.join(out, "serving", "report=period_active_devices", "target=month"))
    times = {r.time for r in month.collect()}
    assert times == {MIDNIGHTS["2014-12-01"], MIDNIGHTS["2015-01-01"]}
    week = spark.read.parquet(os.path.join(out, "serving", "report=period_active_devices", "target=week"))
    assert MIDNIGHTS["2014-12-29"] in {r.time for r in week.collect()}
    keyed = spark.read.parquet(os.path.join(out, "keyed", "report=app_category"))
    assert ("A;c2;", "1") in {(r.row_key, r["count"]) for r in keyed.collect()}


def test_rerun_replaces_counts(spark, tmp_path):
    log_path = os.path.join(tmp_path, "log")
    golden_log(spark, "tanx").write.parquet(log_path)
    out = os.path.join(tmp_path, "out")
    first = sorted(map(tuple, run_all_reports(spark, log_path, FEEDS["tanx"], out).collect()))
    second = sorted(map(tuple, run_all_reports(spark, log_path, FEEDS["tanx"], out).collect()))
    assert first == second
    keyed = spark.read.parquet(os.path.join(out, "keyed", "report=daily_requests"))
    assert keyed.count() == len(EXPECTED["daily_app_requests"])


def test_report_exports_to_jdbc_tables(spark, tmp_path):
    from bidmetrics.plans.reports import PERIOD_ACTIVE_DEVICES, run_report
    from bidmetrics.sources.serving import JdbcTarget

    log_path = os.path.join(tmp_path, "log")
    golden_log(spark, "amax").write.parquet(log_path)
    url = "jdbc:derby:memory:period_export;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "createTableColumnTypes": "appId VARCHAR(64)"}
    targets = {"month": JdbcTarget(url, "MONTH_ACTIVE", props), "week": JdbcTarget(url, "WEEK_ACTIVE", props)}
    run_report(spark, log_path, FEEDS["amax"], PERIOD_ACTIVE_DEVICES, os.path.join(tmp_path, "out"), targets)
    read = {"driver": props["driver"]}
    month = {(r.appId, r.time): r["count"] for r in spark.read.jdbc(url, "MONTH_ACTIVE", properties=read).collect()}
    week = {(r.appId, r.time): r["count"] for r in spark.read.jdbc(url, "WEEK_ACTIVE", properties=read).collect()}
    assert month == {
        ("A", MIDNIGHTS["2014-12-01"]): 1,
        ("A", MIDNIGHTS["2015-01-01"]): 3,
        ("B", MIDNIGHTS["2015-01-01"]): 1,
        ("", MIDNIGHTS["2015-01-01"]): 1,
    }
    assert week[("A", MIDNIGHTS["2014-12-29"])] == 3
    assert len(week) == 4
