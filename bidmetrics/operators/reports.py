"""The five usage reports, their shared intermediate tables and approximate variants.

Every count is exact unless the function name says ``approx``. Distinct counts are always derived
from a distinct table on the full tuple - ``(day, app_id, device_id)`` or
``(period_start, grain, app_id, device_id)`` - so the first shuffle is hashed on the whole tuple and a
very popular app is spread over many partitions; the second shuffle carries only partial counts.
Periods are derived from days, never by adding up daily or weekly distinct counts, except for
device-days, which are additive by definition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ, month_start, week_start
from bidmetrics.functions.keys import strip_control
from bidmetrics.session import keep_sketches_hashed
from bidmetrics.sources.feeds import Feed, with_event_time

# U+0001 separates the items of a category list.
CATEGORY_SEPARATOR = "\x01"

PERIOD_KEY = ("period_start", "grain", "app_id")
DAY_KEY = ("day", "app_id")


# ---------------------------------------------------------------------------------------------------
# Row shaping
# ---------------------------------------------------------------------------------------------------


def explode_categories(log: DataFrame, feed: Feed) -> DataFrame:
    """One row per kept category item: ``row_key, item_index, app_id, package, category``.

    The list is split at every U+0001 and items are numbered from 1, empty ones included. Items made
    only of characters up to U+0020 are dropped; the rest stay untrimmed, repeats included.
    """
    items = log.select(
        "row_key",
        F.coalesce(F.col(feed.app), F.lit("")).alias("app_id"),
        F.coalesce(F.col(feed.package), F.lit("")).alias("package"),
        F.posexplode(F.split(F.col(feed.categories), CATEGORY_SEPARATOR, -1)).alias("pos", "category"),
    )
    return items.where(strip_control("category") != F.lit("")).select(
        "row_key",
        (F.col("pos") + 1).cast("int").alias("item_index"),
        "app_id",
        "package",
        "category",
    )


def calendar_buckets(log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``row_key, event_ms, day, week_start, month_start`` of every row with a usable event time."""
    timed = with_event_time(log.select("row_key"), tz)
    return timed.select(
        "row_key",
        "event_ms",
        "day",
        week_start("day").alias("week_start"),
        month_start("day").alias("month_start"),
    )


def expand_grains(df: DataFrame, day: str = "day") -> DataFrame:
    """Emit each row twice: grain ``week`` with its Monday, grain ``month`` with its first day."""
    periods = F.array(
        F.struct(F.lit("week").alias("grain"), week_start(day).alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start(day).alias("period_start")),
    )
    return df.select("*", F.inline(periods))


def device_rows(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """``day, app_id, device_id`` per timed request that has an app or a device cell (not distinct)."""
    rows = log.where(feed.device_columns_present()).select(
        "row_key",
        F.coalesce(F.col(feed.app), F.lit("")).alias("app_id"),
        feed.device().alias("device_id"),
    )
    return with_event_time(rows, tz).select("day", "app_id", "device_id")


# ---------------------------------------------------------------------------------------------------
# Exact reports
# ---------------------------------------------------------------------------------------------------


def app_category_counts(log: DataFrame, feed: Feed) -> DataFrame:
    """Requests per ``(app_id, category, package)`` over all time; row keys are not looked at."""
    present = log.where(feed.category_columns_present())
    return (
        explode_categories(present, feed)
        .groupBy("app_id", "category", "package")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_app_requests(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """Requests per ``(day, app_id)``; the key's time suffix may be padded with control characters."""
    rows = log.where(F.col(feed.app).isNotNull()).select("row_key", F.col(feed.app).alias("app_id"))
    return (
        with_event_time(rows, tz, strip=True)
        .groupBy(*DAY_KEY)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def distinct_device_days(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """The distinct ``(day, app_id, device_id)`` table behind every device report."""
    return device_rows(log, feed, tz).distinct()


def daily_active_devices_from(device_days: DataFrame) -> DataFrame:
    """Distinct devices per ``(day, app_id)`` from a distinct device-day table."""
    return device_days.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("count"))


def daily_active_devices(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct devices per app per local day; ``''`` is one device."""
    return daily_active_devices_from(distinct_device_days(log, feed, tz))


def distinct_period_devices_from(rows: DataFrame) -> DataFrame:
    """Distinct ``(period_start, grain, app_id, device_id)`` from rows carrying ``day``."""
    return expand_grains(rows).select(*PERIOD_KEY, "device_id").distinct()


def distinct_period_devices(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """The distinct ``(period_start, grain, app_id, device_id)`` table of weekly and monthly actives.

    Requests are first reduced to distinct device-days, so the week and month rows are generated
    from that smaller table rather than from every request.
    """
    return distinct_period_devices_from(distinct_device_days(log, feed, tz))


def period_active_devices_from(rows: DataFrame) -> DataFrame:
    """Distinct devices per app, week and month from rows carrying ``day, app_id, device_id``."""
    return distinct_period_devices_from(rows).groupBy(*PERIOD_KEY).agg(F.count(F.lit(1)).alias("count"))


def day_bit(day: str) -> Column:
    """The bit that stands for a day among the ``days`` of its month."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(day))


def _days_of_month() -> Column:
    """The dates whose bits are set in ``days`` of ``month``."""
    dates = F.transform(F.sequence(F.lit(0), F.lit(30)), lambda i: F.date_add("month", i))
    return F.filter(dates, lambda date, i: F.call_function("shiftright", F.col("days"), i + 1).bitwiseAND(F.lit(1)) == 1)


def device_days_from_months(device_months: DataFrame) -> DataFrame:
    """The distinct ``(day, app_id, device_id)`` table from distinct ``month, app_id, device_id`` rows with ``days``."""
    return device_months.select(F.explode(_days_of_month()).alias("day"), "app_id", "device_id")


def period_active_devices_from_months(device_months: DataFrame) -> DataFrame:
    """Distinct devices per app, week and month from distinct ``month, app_id, device_id`` rows with ``days``.

    A month and each week inside it have one row per device already. Only weeks that lie in two months can have
    two, so only their devices are shuffled to be told apart.
    """
    starts = F.array_distinct(F.transform(_days_of_month(), week_start))
    weeks = device_months.select(F.explode(starts).alias("period_start"), F.lit("week").alias("grain"), "app_id", "device_id")
    inside = month_start("period_start") == month_start(F.date_add("period_start", 6))
    months = device_months.select(F.col("month").alias("period_start"), F.lit("month").alias("grain"), "app_id")
    found = [months, weeks.where(inside).select(*PERIOD_KEY), weeks.where(~inside).distinct().select(*PERIOD_KEY)]
    # Counted apart first, so that each part sends partial counts only.
    counts = [part.groupBy(*PERIOD_KEY).agg(F.count(F.lit(1)).alias("count")) for part in found]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def period_active_devices(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct devices per app per week and per month, from the distinct device-day table."""
    return period_active_devices_from(distinct_device_days(log, feed, tz))


def period_device_days_from(device_days: DataFrame) -> DataFrame:
    """Distinct ``(day, device)`` pairs per app, week and month from a distinct device-day table."""
    return expand_grains(device_days).groupBy(*PERIOD_KEY).agg(F.count(F.lit(1)).alias("count"))


def period_device_days(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """Device-days per app per week and per month; equals the sum of daily actives over the period."""
    return period_device_days_from(distinct_device_days(log, feed, tz))


def period_stickiness_from(device_days: DataFrame) -> DataFrame:
    """Active devices, device-days and average active days per device, per app, week and month."""
    stats = (
        expand_grains(device_days)
        .groupBy(*PERIOD_KEY)
        .agg(
            F.count_distinct("device_id").alias("active_devices"),
            F.count(F.lit(1)).alias("device_days"),
        )
    )
    return stats.withColumn(
        "days_per_device", F.col("device_days").cast("double") / F.col("active_devices")
    )


def period_stickiness(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """Stickiness of each app per week and month: device-days divided by active devices."""
    return period_stickiness_from(distinct_device_days(log, feed, tz))


def daily_active_devices_in_window(
    log: DataFrame, feed: Feed, start_ms: int, end_ms: int, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Daily active devices counting only requests with ``start_ms <= event_ms < end_ms``."""
    rows = log.where(feed.device_columns_present()).select(
        "row_key",
        F.coalesce(F.col(feed.app), F.lit("")).alias("app_id"),
        feed.device().alias("device_id"),
    )
    timed = with_event_time(rows, tz).where(
        (F.col("event_ms") >= F.lit(start_ms)) & (F.col("event_ms") < F.lit(end_ms))
    )
    return daily_active_devices_from(timed.select("day", "app_id", "device_id").distinct())


# ---------------------------------------------------------------------------------------------------
# Approximate reports: mergeable HyperLogLog sketches per app and day
#
# One sketch per (day, app_id) is built with partial aggregation before the shuffle, so only sketches
# cross the network. Small sets are held as exact lists of hash coupons inside the sketch, so small
# counts come out exact; large ones have a relative standard error of 1.04 / sqrt(2 ** lg_k), 1.6 %
# at the default lg_k of 12. Weekly and monthly estimates merge the daily sketches instead of
# rescanning requests, and device-days add up daily estimates, which is exact arithmetic on
# estimates because device-days are additive over days.
#
# Sketch aggregation is object based, and Spark sorts all rows once a task passes 128 groups by default. The
# functions below raise that limit in the session, unless it names one (session.keep_sketches_hashed).
# ---------------------------------------------------------------------------------------------------

# log2 of the sketch's register count; 12 keeps the relative standard error at 1.6 %.
DEFAULT_LG_K = 12


def daily_device_sketches(
    log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """``day, app_id, sketch``: a distinct-device sketch per app and local day.

    Devices are hashed to 64 bits first so that the empty device ``''`` is counted like any other.
    """
    keep_sketches_hashed(log.sparkSession)
    return (
        device_rows(log, feed, tz)
        .groupBy(*DAY_KEY)
        .agg(F.hll_sketch_agg(F.xxhash64("device_id"), lg_k).alias("sketch"))
    )


# log2 of the devices that an audience sketch holds; smaller audiences are exact.
AUDIENCE_LG_K = 13


def monthly_audience_sketches(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """``month, app_id, sketch``: a sketch of each month's devices per app that can be intersected and subtracted."""
    keep_sketches_hashed(log.sparkSession)
    rows = device_rows(log, feed, tz).select(month_start("day").alias("month"), "app_id", "device_id")
    return rows.groupBy("month", "app_id").agg(F.theta_sketch_agg(F.xxhash64("device_id"), AUDIENCE_LG_K).alias("sketch"))


def audience_change(sketches: DataFrame) -> DataFrame:
    """``app_id, month, active, kept, gained, lost`` of each month against the one before, from ``month, app_id, sketch``.

    An app has a row for the month after its last one too, in which it lost all devices.
    """
    now = sketches.select("app_id", "month", F.col("sketch").alias("now"))
    before = sketches.where(F.col("month") < F.lit("9999-12-01").cast("date")).select(
        "app_id", F.add_months("month", 1).alias("month"), F.col("sketch").alias("before")
    )

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    def left(one: str, other: str) -> Column:
        return F.when(F.col(other).isNull(), size(F.col(one))).otherwise(size(F.theta_difference(one, other)))

    return now.join(before, ["app_id", "month"], "full_outer").select(
        "app_id", "month", size(F.col("now")).alias("active"), size(F.theta_intersection("now", "before")).alias("kept"),
        left("now", "before").alias("gained"), left("before", "now").alias("lost"),
    )


def approx_daily_active_devices(
    log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """Estimated distinct devices per app per local day."""
    sketches = daily_device_sketches(log, feed, tz, lg_k)
    return sketches.select(*DAY_KEY, F.hll_sketch_estimate("sketch").alias("count"))


def approx_period_active_devices_from(sketches: DataFrame) -> DataFrame:
    """Estimated distinct devices per app, week and month by merging daily sketches."""
    merged = expand_grains(sketches).groupBy(*PERIOD_KEY).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*PERIOD_KEY, F.hll_sketch_estimate("sketch").alias("count"))


def approx_period_active_devices(
    log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """Estimated distinct devices per app per week and per month."""
    return approx_period_active_devices_from(daily_device_sketches(log, feed, tz, lg_k))


def approx_period_device_days(
    log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """Estimated distinct ``(day, device)`` pairs per app per week and per month."""
    daily = approx_daily_active_devices(log, feed, tz, lg_k)
    return expand_grains(daily).groupBy(*PERIOD_KEY).agg(F.sum("count").cast("bigint").alias("count"))


# ---------------------------------------------------------------------------------------------------
# Row counts
# ---------------------------------------------------------------------------------------------------


def matching_columns(df: DataFrame, pattern: str, key: str = "row_key") -> list[str]:
    """Columns other than ``key`` whose name contains a case-sensitive match of ``pattern``."""
    regex = re.compile(pattern)
    return [c for c in df.columns if c != key and regex.search(c)]


def count_rows(df: DataFrame, pattern: str = "count", key: str = "row_key") -> DataFrame:
    """One row, ``row_count``: rows with a cell (``''`` included) in a column matching ``pattern``."""
    columns = matching_columns(df, pattern, key)
    present = F.coalesce(*[F.col(c) for c in columns]).isNotNull() if columns else F.lit(False)
    return df.agg(F.count_if(present).alias("row_count"))
