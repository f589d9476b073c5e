"""Plan and session checks: no Python in the hot path, pushed-down filters, pruned scans, and results
that do not depend on the session time zone."""

from __future__ import annotations

import pytest

from bidmetrics.plans import views
from bidmetrics.plans.catalog import BATCH_JOBS
from tests.conftest import data_folder

LAZY_JOBS = [
    "distinct_device_days",
    "calendar_buckets",
    "unified_period_active_devices",
    "tanx_period_stickiness",
    "approx_tanx_period_device_days",
    "explode_request_categories",
    "log_key_audit",
    "filter_device_equals",
    "cells_to_wide_rows",
    "wide_rows_to_cells",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, name):
    plan = plan_text(BATCH_JOBS[name](spark, data_folder("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_equality_filter_reaches_the_scan(spark):
    plan = plan_text(views.filter_device_equals(spark, data_folder("sf0.001")))
    assert "PushedFilters: [Or(EqualNullSafe(mdid" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(views.distinct_device_days(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<row_key:string,pid:string,mdid:string>" in plan


@pytest.mark.parametrize("name", ["calendar_buckets", "distinct_period_devices", "tanx_period_stickiness"])
def test_results_ignore_session_time_zone(spark, name):
    folder = data_folder("sf0.01")
    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in BATCH_JOBS[name](spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]


def test_stored_reports_go_to_a_database_and_are_replaced(spark):
    from bidmetrics.plans import tables
    from bidmetrics.sources.serving import JdbcTarget

    url, driver = "jdbc:derby:memory:stored_reports;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    path = data_folder("sf0.001")
    for _ in range(2):  # a second replacing run leaves the same rows
        tables.export_daily_report_rows(spark, path, JdbcTarget(url, "DAILY", driver))
        tables.export_period_report_by_grain(spark, path, JdbcTarget(url, "MONTHLY", driver), JdbcTarget(url, "WEEKLY", driver))

    def count(table):
        return spark.read.jdbc(url, table, properties=driver).count()

    assert count("DAILY") == spark.read.parquet(path + "/daily_report_rows.parquet").count()
    assert count("MONTHLY") + count("WEEKLY") == spark.read.parquet(path + "/period_report_rows.parquet").count()
