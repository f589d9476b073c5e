"""Jobs on audiences and on the stored reports' trustworthiness, over both feeds: retention, the reach of
campaign windows, period estimates from stored sketches, and an audit of the keyed reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ, week_start
from bidmetrics.functions.keys import parse_long, strip_control
from bidmetrics.operators import reports as R
from bidmetrics.plans.reports import store_daily_sketches, store_monthly_audiences
from bidmetrics.session import cut_lineage, job_dir, keep_sketches_hashed
from bidmetrics.sources.feeds import AMAX, TANX, Feed, read_log, with_event_time
from bidmetrics.sources.keyed import CATEGORY_LAYOUT, DAILY_LAYOUT, KEY_SEPARATOR, PERIOD_LAYOUT, KeyLayout, to_keyed
from bidmetrics.sources.tables import log_table, read_table, table_path


def _log(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return read_log(spark, table_path(folder, log_table(feed.name)), feed)


def weekly_device_retention(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Of the devices that first used an app in a week, how many came back in each later week.

    A device's weeks are gathered per app, a set as short as the log is long, so its first week and all
    later ones come from one shuffle.
    """
    rows = [R.device_rows(_log(spark, folder, f), f, tz).withColumn("feed", F.lit(f.name)) for f in (TANX, AMAX)]
    weeks = rows[0].unionByName(rows[1]).select("feed", "app_id", "device_id", week_start("day").alias("week"))
    devices = weeks.groupBy("feed", "app_id", "device_id").agg(F.collect_set("week").alias("weeks"))
    seen = devices.select("feed", "app_id", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = cut_lineage(
        seen.groupBy("feed", "app_id", "cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("devices"))
    )
    sizes = counts.where("weeks_later = 0").select("feed", "app_id", "cohort_week", F.col("devices").alias("cohort_size"))
    return counts.join(sizes, ["feed", "app_id", "cohort_week"]).select(
        "feed", "app_id", "cohort_week", "weeks_later", "cohort_size", "devices", (F.col("devices") / F.col("cohort_size")).alias("retention")
    )


def _date(text: str) -> Column:
    """A calendar date written ``YYYY-MM-DD`` or ``YYYYMMDD``, padding ignored, else NULL."""
    dashed = F.regexp_replace(strip_control(text), r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")
    return F.when(dashed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), dashed.try_cast("date"))


def campaign_window_reach(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Requests and distinct devices that each campaign window could reach in either feed.

    The calendar is cut where windows begin or end. A window reaches a device once, in the first of its pieces that
    has the device, so devices are counted by the piece they are in and the last one before it that had them. Sums
    over these counts answer every window, and no device is repeated for the windows that it falls in. What
    is summed has a row for every two pieces, however many windows and devices there are.
    """
    log = reduce(DataFrame.unionByName, [
        with_event_time(_log(spark, folder, f).select("row_key", f.device().alias("device_id")), tz)
        .select(F.lit(f.name).alias("feed"), "day", "device_id")
        for f in (TANX, AMAX)
    ])
    daily = cut_lineage(log.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("n")))
    windows = read_table(spark, folder, "campaign_windows").select("row_key", "name", _date("start").alias("start"), _date("end").alias("end"))
    cuts = windows.where("start <= end").select(F.explode(F.array("start", F.date_add("end", 1))).alias("day")).distinct().withColumn("cut", F.lit(1))
    calendar = daily.select("day").distinct().join(cuts, "day", "full_outer")
    pieces = cut_lineage(calendar.select("day", "cut", F.sum(F.coalesce("cut", F.lit(0))).over(Window.orderBy("day")).cast("int").alias("piece")))
    inside = F.broadcast(pieces.where("piece > 0").select("day", "piece"))  # days alone, however long the log is

    keep_sketches_hashed(spark)
    seen = log.join(inside, "day").groupBy("feed", "device_id").agg(F.sort_array(F.collect_set("piece")).alias("last"))
    after = F.transform("last", lambda piece, i: F.when(i > 0, F.get("last", i - 1)).otherwise(0) + 1)
    first = seen.select("feed", F.explode(F.arrays_zip(after.alias("first"), "last")).alias("p")).groupBy("feed", "p.first", "p.last").agg(F.count(F.lit(1)).alias("devices"))
    # A row for every two pieces: a window may begin at ``first`` and go on past ``last``.
    feeds = F.explode(F.array(F.lit(TANX.name), F.lit(AMAX.name))).alias("feed")
    every = pieces.where("cut = 1").select(feeds, F.col("piece").alias("last")).select("*", F.explode(F.sequence(F.lit(1), "last")).alias("first"))
    requests = daily.join(inside, "day").groupBy("feed", F.col("piece").alias("last")).agg(F.sum("n").alias("requests"))
    both = every.join(first, ["feed", "first", "last"], "left").join(requests, ["feed", "last"], "left").na.fill(0)
    new = both.withColumn("devices", F.sum("devices").over(Window.partitionBy("feed", "last").orderBy("first")))
    onward = Window.partitionBy("feed", "first").orderBy("last")
    reached = new.select("feed", "first", "last", *[F.sum(c).over(onward).alias(c) for c in ("requests", "devices")])

    begins = pieces.where("cut = 1").select(F.col("day").alias("start"), F.col("piece").alias("first"))
    ends = pieces.where("cut = 1").select(F.date_sub("day", 1).alias("end"), (F.col("piece") - 1).alias("last"))
    by_feed = windows.join(begins, "start", "left").join(ends, "end", "left").select("*", feeds)
    known = F.col("start").isNotNull() & F.col("end").isNotNull()
    return by_feed.join(reached, ["feed", "first", "last"], "left").select(
        "row_key", "feed", "name", *[F.when(known, F.coalesce(c, F.lit(0))).alias(c) for c in ("requests", "devices")]
    )


def approx_period_from_stored_sketches(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Estimated weekly and monthly active devices per feed and app, from stored daily sketches.

    Each log is stored as sketches per app and day first; weeks and months are merged from these alone.
    """
    found = []
    for feed in (TANX, AMAX):
        path = table_path(folder, log_table(feed.name))
        stored = store_daily_sketches(spark, path, feed, job_dir(spark, f"{feed.name}_daily_sketches", path), tz)
        found.append(R.approx_period_active_devices_from(stored).select(F.lit(feed.name).alias("feed"), "*"))
    return found[0].unionByName(found[1])


def monthly_audience_change(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Estimated devices that each app kept, gained and lost from month to month, in either feed.

    Each log is stored as sketches per app and month first, which later loads add to; the answer comes from these
    alone.
    """
    found = []
    for feed in (TANX, AMAX):
        path = table_path(folder, log_table(feed.name))
        stored = store_monthly_audiences(spark, path, feed, job_dir(spark, f"{feed.name}_monthly_audiences", path), tz)
        found.append(R.audience_change(stored).select(F.lit(feed.name).alias("feed"), "*"))
    return found[0].unionByName(found[1])


def _disagreements(name: str, report: DataFrame, layout: KeyLayout, stored: DataFrame, tz: str) -> DataFrame:
    for field in layout.text_fields:
        report = report.where(~F.coalesce(F.col(field).contains(KEY_SEPARATOR), F.lit(False)))
    fresh = to_keyed(report, layout, tz).select("row_key", F.col("count").cast("bigint").alias("log_count"))
    both = stored.select("row_key", F.col("count").alias("stored_count")).join(fresh, "row_key", "full_outer")
    read = parse_long(strip_control("stored_count"))
    status = (
        F.when(F.col("stored_count").isNull(), "missing")
        .when(F.col("log_count").isNull(), "orphan")
        .when(~read.eqNullSafe(F.col("log_count")), "different")
    )
    return both.select(F.lit(name).alias("report"), "row_key", status.alias("status"), "stored_count", "log_count").where("status IS NOT NULL")


def audit_stored_reports(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every count of the stored keyed reports that the Tanx log contradicts, lacks or adds."""
    log = _log(spark, folder, TANX)
    parts = [
        _disagreements("app_category", R.app_category_counts(log, TANX), CATEGORY_LAYOUT, read_table(spark, folder, "category_report_rows"), tz),
        _disagreements("daily_requests", R.daily_app_requests(log, TANX, tz), DAILY_LAYOUT, read_table(spark, folder, "daily_report_rows"), tz),
        _disagreements(
            "period_active_devices", R.period_active_devices(log, TANX, tz), PERIOD_LAYOUT, read_table(spark, folder, "period_report_rows"), tz
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
