"""Jobs over a folder of tables that mostly read: normalised and unified requests, time parsing and
calendar buckets, intermediate distinct tables, windowed and approximate reports, filters, counts,
audits, forecasts and category predictions.

Each function takes ``(spark, folder)`` and returns a DataFrame. Only the unified request table is
written (it is a table other jobs read); the others are lazy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ
from bidmetrics.functions.keys import key_class
from bidmetrics.operators import filters as FL
from bidmetrics.operators import reports as R
from bidmetrics.session import cut_lineage
from bidmetrics.sources.feeds import AMAX, TANX, Feed, normalize, read_log, unified_requests
from bidmetrics.sources.tables import log_table, read_table, table_path

log = logging.getLogger(__name__)

# Local December 2025 in Asia/Shanghai, as epoch milliseconds: [2025-12-01, 2026-01-01).
DECEMBER_2025_START_MS = 1764518400000
DECEMBER_2025_END_MS = 1767196800000

# All-zero device id shared by many devices that hide their real id.
ZERO_DEVICE_ID = "00000000-0000-0000-0000-000000000000"

# Expiry threshold: 2026-01-01 00:00 local time in epoch milliseconds.
EXPIRY_THRESHOLD_MS = 1767196800000


def _log(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return read_log(spark, table_path(folder, log_table(feed.name)), feed)


# ---------------------------------------------------------------------------------------------------
# Canonical requests
# ---------------------------------------------------------------------------------------------------


def normalize_tanx_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The Tanx log mapped onto the canonical request table."""
    return normalize(_log(spark, folder, TANX), TANX)


def normalize_amax_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The Amax log mapped onto the canonical request table, MAC winning over device id."""
    return normalize(_log(spark, folder, AMAX), AMAX)


def unified_request_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds in one canonical request table tagged by feed, written partitioned by feed."""
    from bidmetrics.session import job_dir

    inputs = [table_path(folder, log_table(f.name)) for f in (TANX, AMAX)]
    out = job_dir(spark, "unified_requests", *inputs) + "/requests"
    table = unified_requests(_log(spark, folder, TANX), _log(spark, folder, AMAX))
    table.write.mode("overwrite").partitionBy("feed").parquet(out)
    return spark.read.parquet(out).select(*table.columns)


def _unified_device_rows(spark: SparkSession, folder: str, tz: str) -> DataFrame:
    parts = [
        R.device_rows(_log(spark, folder, feed), feed, tz).select(F.lit(feed.name).alias("feed"), "*")
        for feed in (TANX, AMAX)
    ]
    return parts[0].unionByName(parts[1])


def unified_daily_active_devices(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct devices per feed, app and local day over both feeds."""
    rows = _unified_device_rows(spark, folder, tz).distinct()
    return rows.groupBy("feed", "day", "app_id").agg(F.count(F.lit(1)).alias("count"))


def unified_period_active_devices(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct devices per feed, app, week and month over both feeds."""
    days = _unified_device_rows(spark, folder, tz).distinct()
    distinct = R.expand_grains(days).select("feed", *R.PERIOD_KEY, "device_id").distinct()
    return distinct.groupBy("feed", *R.PERIOD_KEY).agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------------------------------------------
# Time, calendar and intermediate tables
# ---------------------------------------------------------------------------------------------------


def extract_request_time(spark: SparkSession, folder: str) -> DataFrame:
    """``row_key, event_ms`` of every Tanx row whose key carries a usable event time."""
    return R.calendar_buckets(_log(spark, folder, TANX)).select("row_key", "event_ms")


def calendar_buckets(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local day, week start and month start of every timed Tanx request."""
    return R.calendar_buckets(_log(spark, folder, TANX), tz)


def expand_request_grains(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every timed Tanx request twice: for its week and for its month."""
    days = R.calendar_buckets(_log(spark, folder, TANX), tz).select("row_key", "day")
    return R.expand_grains(days).select("row_key", "grain", "period_start")


def explode_request_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept category item of each Tanx request."""
    return R.explode_categories(_log(spark, folder, TANX), TANX)


def distinct_device_days(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The distinct Tanx ``(day, app_id, device_id)`` table."""
    return R.distinct_device_days(_log(spark, folder, TANX), TANX, tz)


def distinct_period_devices(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The distinct Tanx ``(period_start, grain, app_id, device_id)`` table."""
    return R.distinct_period_devices(_log(spark, folder, TANX), TANX, tz)


def tanx_period_stickiness(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Tanx active devices, device-days and days per device, per app, week and month."""
    return R.period_stickiness(_log(spark, folder, TANX), TANX, tz)


def amax_period_stickiness(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Amax active devices, device-days and days per device, per app, week and month."""
    return R.period_stickiness(_log(spark, folder, AMAX), AMAX, tz)


def tanx_daily_active_devices_in_window(
    spark: SparkSession, folder: str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Tanx daily active devices counting only requests of local December 2025."""
    return R.daily_active_devices_in_window(
        _log(spark, folder, TANX), TANX, DECEMBER_2025_START_MS, DECEMBER_2025_END_MS, tz
    )


def tanx_requests_in_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Tanx requests of local December 2025 by parsed event time, with ``event_ms``."""
    return FL.requests_in_time_window(
        _log(spark, folder, TANX), DECEMBER_2025_START_MS, DECEMBER_2025_END_MS
    )


# ---------------------------------------------------------------------------------------------------
# Approximate reports
# ---------------------------------------------------------------------------------------------------


def approx_tanx_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Tanx distinct devices per app per local day."""
    return R.approx_daily_active_devices(_log(spark, folder, TANX), TANX)


def approx_amax_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Amax distinct devices per app per local day."""
    return R.approx_daily_active_devices(_log(spark, folder, AMAX), AMAX)


def approx_tanx_period_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Tanx distinct devices per app per week and month."""
    return R.approx_period_active_devices(_log(spark, folder, TANX), TANX)


def approx_amax_period_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Amax distinct devices per app per week and month."""
    return R.approx_period_active_devices(_log(spark, folder, AMAX), AMAX)


def approx_tanx_period_device_days(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Tanx device-days per app per week and month."""
    return R.approx_period_device_days(_log(spark, folder, TANX), TANX)


def approx_amax_period_device_days(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Amax device-days per app per week and month."""
    return R.approx_period_device_days(_log(spark, folder, AMAX), AMAX)


# ---------------------------------------------------------------------------------------------------
# Filters, counts and audits
# ---------------------------------------------------------------------------------------------------


def select_columns_by_pattern(spark: SparkSession, folder: str, pattern: str = "did") -> DataFrame:
    """The key and the Tanx columns whose name contains ``pattern``; rows with no cell left vanish."""
    return FL.select_columns_regex(_log(spark, folder, TANX), pattern)


def filter_device_equals(spark: SparkSession, folder: str, value: str = ZERO_DEVICE_ID) -> DataFrame:
    """Tanx rows whose device equals ``value``, or that have no device cell."""
    return FL.filter_column_equals(_log(spark, folder, TANX), "mdid", value)


# Campaign-window conditions: name 'test', end 2026-01-01 or start 2025-12-01.
WINDOW_CONDITIONS = (("name", "test"), ("end", "2026-01-01"), ("start", "2025-12-01"))


def filter_windows_any_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign windows matching any of ``WINDOW_CONDITIONS``; a missing tested cell passes."""
    return FL.filter_any_equals(read_table(spark, folder, "campaign_windows"), WINDOW_CONDITIONS)


def timeline_key_range(
    spark: SparkSession,
    folder: str,
    start_ms: int = DECEMBER_2025_START_MS,
    end_ms: int = DECEMBER_2025_END_MS,
) -> DataFrame:
    """Rows of the time-first index in the key range ``['<start>#', '<end>#')``."""
    return FL.filter_key_range(read_table(spark, folder, "bid_timeline"), start_ms, end_ms)


def flag_expired_marks(
    spark: SparkSession, folder: str, threshold: int = EXPIRY_THRESHOLD_MS
) -> DataFrame:
    """Each expiry mark with ``expires``: an 8-byte stamp at or after ``threshold``."""
    return FL.flag_expiry(read_table(spark, folder, "expiry_marks"), "stamp", threshold)


def count_log_rows_by_pattern(spark: SparkSession, folder: str, pattern: str = "id") -> DataFrame:
    """Tanx rows with a cell in some column whose name matches ``pattern``."""
    return R.count_rows(_log(spark, folder, TANX), pattern)


REPORT_TABLES = ("category_report_rows", "daily_report_rows", "period_report_rows")


def count_report_rows(spark: SparkSession, folder: str, pattern: str = "count") -> DataFrame:
    """Rows of each stored keyed report having a cell in a column matching ``pattern``; logged."""
    parts = [
        R.count_rows(read_table(spark, folder, name), pattern).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in REPORT_TABLES
    ]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    rows = counts.collect()
    for row in rows:
        log.info("%s has %d rows with a '%s' cell", row["table_name"], row["row_count"], pattern)
    return spark.createDataFrame(rows, counts.schema)


def log_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of both feeds by the shape of their row key: junk, short, timed, padded or bad."""
    parts = [
        _log(spark, folder, feed).select(F.lit(feed.name).alias("feed"), key_class("row_key").alias("key_class"))
        for feed in (TANX, AMAX)
    ]
    return (
        parts[0]
        .unionByName(parts[1])
        .groupBy("feed", "key_class")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------------------------------------------
# Forecasts
# ---------------------------------------------------------------------------------------------------


def daily_requests_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each Tanx app's daily requests forecast for the two weeks after the log's coverage."""
    from bidmetrics.operators.forecast import forecast_daily_requests
    from bidmetrics.session import cut_lineage

    # The daily counts are small (apps x days) and read several times while fitting.
    daily = cut_lineage(R.daily_app_requests(_log(spark, folder, TANX), TANX))
    return forecast_daily_requests(daily)


# ---------------------------------------------------------------------------------------------------
# Category prediction
# ---------------------------------------------------------------------------------------------------


def app_category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and app: the observed main category, or a predicted one for apps whose requests
    never carry categories."""
    from bidmetrics.operators.categories import category_predictions

    parts = [
        category_predictions(_log(spark, folder, feed), feed).select(F.lit(feed.name).alias("feed"), "*")
        for feed in (TANX, AMAX)
    ]
    return parts[0].unionByName(parts[1])


def category_prediction_check(spark: SparkSession, folder: str) -> DataFrame:
    """How well categories are learned from store listings: each listed app's actual and predicted category.

    The model never sees the categories of the apps that it is asked about. The share of right predictions is
    logged per feed.
    """
    from bidmetrics.operators.categories import cross_predictions, listing_words, main_categories

    listings = read_table(spark, folder, "app_listings")
    words = cut_lineage(listing_words(listings))
    parts = []
    for feed in (TANX, AMAX):
        listed = main_categories(_log(spark, folder, feed), feed).join(listings.select("app_id"), "app_id", "left_semi")
        parts.append(cross_predictions(cut_lineage(listed), words).select(F.lit(feed.name).alias("feed"), "*"))
    checked = cut_lineage(parts[0].unionByName(parts[1]))
    right = F.avg(F.col("actual").eqNullSafe(F.col("predicted")).cast("double")).alias("right")
    for row in checked.groupBy("feed").agg(F.count(F.lit(1)).alias("apps"), right).collect():
        log.info("%s: %.1f %% of %d apps predicted right", row["feed"], 100 * row["right"], row["apps"])
    return checked
