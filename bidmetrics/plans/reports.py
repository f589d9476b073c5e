"""Report jobs: compute a usage report, store it typed and keyed, and export its serving rows.

A job writes, under its output folder ``out``:

* ``report``  - the typed result; the returned DataFrame reads it back, so callers never recompute;
* ``keyed``   - the keyed result table (``row_key, count``), replaced on every run so a re-run
  replaces counts and never adds to them;
* serving rows - ``serving`` for one-table reports, ``serving_month`` and ``serving_week`` for
  period reports, unless JDBC targets are given.

Every write uses ``overwrite`` by default, so a restarted job leaves the same tables. Any failure
raises and fails the job.

``run_all_reports`` runs the five reports of a feed from one scan of the log. Each request becomes a few
narrow rows, one for each thing that is counted, so categories and packages never travel together with
devices. One shuffle counts them; the five reports are then written together, partitioned by report.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ, local_day, local_midnight_ms, month_start
from bidmetrics.functions.keys import event_ms, strip_control
from bidmetrics.operators import reports as R
from bidmetrics.sources.feeds import AMAX, TANX, Feed, read_log
from bidmetrics.sources.keyed import (
    CATEGORY_LAYOUT,
    DAILY_LAYOUT,
    KEY_SEPARATOR,
    PERIOD_LAYOUT,
    KeyFieldError,
    KeyLayout,
    bad_key_fields,
    to_keyed,
)
from bidmetrics.sources.serving import (
    ServingTarget,
    category_serving_rows,
    timed_serving_rows,
    write_serving,
)
from bidmetrics.sources.tables import log_table, table_path
from bidmetrics.session import job_dir, source_tag, stored_in_checkpoints

Compute = Callable[[DataFrame, Feed, str], DataFrame]


@dataclass(frozen=True)
class ReportSpec:
    """One report: its name, key layout, output columns and how it is computed from a wide log."""

    name: str
    layout: KeyLayout
    columns: tuple[str, ...]
    compute: Compute

    @property
    def by_grain(self) -> bool:
        return "grain" in self.columns

    @property
    def time_column(self) -> str | None:
        return self.layout.times[0] if self.layout.times else None


APP_CATEGORY = ReportSpec(
    "app_category",
    CATEGORY_LAYOUT,
    ("app_id", "category", "package", "count"),
    lambda log, feed, tz: R.app_category_counts(log, feed),
)
DAILY_REQUESTS = ReportSpec(
    "daily_requests", DAILY_LAYOUT, ("day", "app_id", "count"), R.daily_app_requests
)
DAILY_ACTIVE_DEVICES = ReportSpec(
    "daily_active_devices", DAILY_LAYOUT, ("day", "app_id", "count"), R.daily_active_devices
)
PERIOD_ACTIVE_DEVICES = ReportSpec(
    "period_active_devices",
    PERIOD_LAYOUT,
    ("period_start", "grain", "app_id", "count"),
    R.period_active_devices,
)
PERIOD_DEVICE_DAYS = ReportSpec(
    "period_device_days",
    PERIOD_LAYOUT,
    ("period_start", "grain", "app_id", "count"),
    R.period_device_days,
)

REPORTS: tuple[ReportSpec, ...] = (
    APP_CATEGORY,
    DAILY_REQUESTS,
    DAILY_ACTIVE_DEVICES,
    PERIOD_ACTIVE_DEVICES,
    PERIOD_DEVICE_DAYS,
)

ALL_REPORTS_COLUMNS = ("report", "period_start", "grain", "app_id", "category", "package", "count")


def _store(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def serving_targets(spec: ReportSpec, out: str) -> dict[str, ServingTarget]:
    """Default serving targets of a report: Parquet folders under the job's output folder."""
    if spec.by_grain:
        return {"month": f"{out}/serving_month", "week": f"{out}/serving_week"}
    return {"serving": f"{out}/serving"}


def export_report(
    stored: DataFrame,
    spec: ReportSpec,
    targets: Mapping[str, ServingTarget],
    mode: str = "overwrite",
    tz: str = DEFAULT_TZ,
) -> None:
    """Write the serving rows of a stored typed report."""
    if spec.layout is CATEGORY_LAYOUT:
        write_serving(category_serving_rows(stored), targets["serving"], mode)
        return
    if spec.by_grain:
        is_month = F.col("grain").eqNullSafe(F.lit("month"))
        grained = timed_serving_rows(stored.where(is_month), spec.time_column, tz)
        write_serving(grained, targets["month"], mode)
        grained = timed_serving_rows(stored.where(~is_month), spec.time_column, tz)
        write_serving(grained, targets["week"], mode)
    else:
        write_serving(timed_serving_rows(stored, spec.time_column, tz), targets["serving"], mode)


def store_and_export(
    report: DataFrame,
    spec: ReportSpec,
    out: str,
    targets: Mapping[str, ServingTarget] | None = None,
    mode: str = "overwrite",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Store a computed report typed and keyed, export its serving rows, return the stored report.

    The report is computed once, into the checkpoint folder, and its key fields are checked for ``;`` on the
    way (an observed metric, not a separate pass). A refused report leaves all earlier tables as they were.
    """
    check = Observation(f"{spec.name}_key_fields_{uuid.uuid4().hex}")
    typed = report.select(*spec.columns).observe(check, bad_key_fields(spec.layout).alias("bad"))
    staged = stored_in_checkpoints(typed, f"report-{spec.name}")
    if check.get["bad"]:
        raise KeyFieldError(f"{check.get['bad']} {spec.name} rows have a key field containing ';'")
    stored = _store(staged, f"{out}/report", mode)
    to_keyed(staged, spec.layout, tz).write.mode(mode).parquet(f"{out}/keyed")
    export_report(staged, spec, targets or serving_targets(spec, out), mode, tz)
    return stored


def run_report(
    spark: SparkSession,
    log_path: str,
    feed: Feed,
    spec: ReportSpec,
    out: str,
    targets: Mapping[str, ServingTarget] | None = None,
    mode: str = "overwrite",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Read a feed's log, compute one report, store and export it; returns the stored report."""
    report = spec.compute(read_log(spark, log_path, feed), feed, tz)
    return store_and_export(report, spec, out, targets, mode, tz)


# ---------------------------------------------------------------------------------------------------
# All five reports from one scan
# ---------------------------------------------------------------------------------------------------


def request_counts(log: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """Everything the five reports count, from one scan: ``part, day, app_id, category, package, device_id, n, days``.

    A request gives one narrow row for its day (part ``request``), one for its device's month (``device``)
    and one for each category item (``category``), each with only the columns that its reports group by.
    ``day`` is the first of the month in ``device`` rows, and bit ``i`` of ``days`` says that the device was active
    on day ``i`` of it, so that periods are counted without sorting devices again. Partial counts are made before the shuffle. ``request`` days come from the key suffix stripped of control
    characters, ``device`` days from the strict suffix.
    """
    items = F.when(feed.category_columns_present(), F.split(F.col(feed.categories), R.CATEGORY_SEPARATOR, -1))
    none = F.lit(None).cast("string")
    rows = log.select(
        F.col(feed.app).isNotNull().alias("has_app"),
        F.coalesce(F.col(feed.app), F.lit("")).alias("app_id"),
        F.coalesce(F.col(feed.package), F.lit("")).alias("package"),
        F.when(feed.device_columns_present(), feed.device()).alias("device_id"),
        local_day(event_ms("row_key"), tz).alias("strict_day"),
        local_day(event_ms("row_key", strip=True), tz).alias("loose_day"),
        # The first two places stand for the request and its device, the others for its categories.
        F.concat(F.array(none, none), F.coalesce(items, F.array().cast("array<string>"))).alias("items"),
    ).select("*", F.posexplode("items").alias("place", "category"))
    is_request, is_device = F.col("place") == 0, F.col("place") == 1
    counted = (
        F.when(is_request, F.col("has_app") & F.col("loose_day").isNotNull())
        .when(is_device, F.col("device_id").isNotNull() & F.col("strict_day").isNotNull())
        .otherwise(strip_control("category") != F.lit(""))
    )
    narrow = rows.where(counted).select(
        F.when(is_request, "request").when(is_device, "device").otherwise("category").alias("part"),
        F.when(is_request, F.col("loose_day")).when(is_device, month_start("strict_day")).alias("day"),
        "app_id",
        "category",
        F.when(F.col("place") > 1, F.col("package")).alias("package"),
        F.when(is_device, F.col("device_id")).alias("device_id"),
        F.when(is_device, R.day_bit("strict_day")).alias("bit"),
    )
    group = [c for c in narrow.columns if c != "bit"]
    return narrow.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.bit_or("bit").alias("days"))


def reports_from_counts(counts: DataFrame) -> dict[str, DataFrame]:
    """The five reports from the stored rows of ``request_counts``."""
    device_months = counts.where("part = 'device'").select(F.col("day").alias("month"), "app_id", "device_id", "days")
    device_days = R.device_days_from_months(device_months)
    count = F.col("n").alias("count")
    return {
        APP_CATEGORY.name: counts.where("part = 'category'").select("app_id", "category", "package", count),
        DAILY_REQUESTS.name: counts.where("part = 'request'").select("day", "app_id", count),
        DAILY_ACTIVE_DEVICES.name: R.daily_active_devices_from(device_days),
        PERIOD_ACTIVE_DEVICES.name: R.period_active_devices_from_months(device_months),
        PERIOD_DEVICE_DAYS.name: R.period_device_days_from(device_days),
    }


def as_all_reports_rows(name: str, report: DataFrame) -> DataFrame:
    """A report in the common layout of ``run_all_reports``' output."""
    cols = set(report.columns)
    start = "period_start" if "period_start" in cols else ("day" if "day" in cols else None)
    if "grain" in cols:
        grain = F.col("grain")
    elif start == "day":
        grain = F.lit("day")
    else:
        grain = F.lit(None).cast("string")
    return report.select(
        F.lit(name).alias("report"),
        (F.col(start) if start else F.lit(None).cast("date")).alias("period_start"),
        grain.alias("grain"),
        "app_id",
        (F.col("category") if "category" in cols else F.lit(None).cast("string")).alias("category"),
        (F.col("package") if "package" in cols else F.lit(None).cast("string")).alias("package"),
        F.col("count").cast("bigint").alias("count"),
    )


def all_reports_rows(counts: DataFrame) -> DataFrame:
    """The five reports in their common layout, from the stored rows of ``request_counts``."""
    return reduce(DataFrame.unionByName, [as_all_reports_rows(*named) for named in reports_from_counts(counts).items()])


def report_view(stored: DataFrame, spec: ReportSpec) -> DataFrame:
    """One report's rows of a stored all-reports table, in the report's own columns."""
    rows = stored.where(F.col("report") == F.lit(spec.name))
    if spec.layout is CATEGORY_LAYOUT:
        return rows.select("app_id", "category", "package", "count")
    if spec.by_grain:
        return rows.select("period_start", "grain", "app_id", "count")
    return rows.select(F.col("period_start").alias("day"), "app_id", "count")


def run_all_reports(
    spark: SparkSession,
    log_path: str,
    feed: Feed,
    out: str,
    targets: Mapping[str, Mapping[str, ServingTarget]] | None = None,
    mode: str = "overwrite",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Run the five reports of a feed from one scan of its log, storing and exporting each.

    The scan is stored as narrow counts in the checkpoint folder and checked for ``;`` in key fields on the
    way, so refused reports leave all earlier tables as they were. The five reports are then written
    together: typed rows to ``reports``, keyed
    rows to ``keyed`` and timed serving rows to ``serving``, each partitioned by ``report`` (and the
    serving rows by ``target``, ``day``, ``week`` or ``month``), plus category serving rows to
    ``serving_category``. Each report's tables are its partition folders, e.g. ``keyed/report=
    daily_requests``. With ``targets`` (report name to serving targets, e.g. JDBC tables) each report
    is exported to its own targets instead.

    Returns the stored reports in the layout of ``ALL_REPORTS_COLUMNS``. Period device-days equal the
    sum of daily active devices over the period's days.
    """
    counts = request_counts(read_log(spark, log_path, feed), feed, tz)
    bad = F.lit(False)
    for field in ("app_id", "category", "package"):
        bad = bad | F.coalesce(F.col(field).contains(KEY_SEPARATOR), F.lit(False))
    check = Observation(f"all_reports_key_fields_{uuid.uuid4().hex}")
    stored_counts = stored_in_checkpoints(
        counts.observe(check, F.count_if(bad).alias("bad")), f"{feed.name}-request-counts", partition_by=("part",)
    )
    if check.get["bad"]:
        raise KeyFieldError(f"{check.get['bad']} counted rows have a key field containing ';'")
    all_reports_rows(stored_counts).write.mode(mode).partitionBy("report").parquet(f"{out}/reports")
    stored = spark.read.parquet(f"{out}/reports").select(*ALL_REPORTS_COLUMNS)

    keyed = None
    for spec in REPORTS:
        part = to_keyed(report_view(stored, spec), spec.layout, tz).withColumn("report", F.lit(spec.name))
        keyed = part if keyed is None else keyed.unionByName(part)
    keyed.write.mode(mode).partitionBy("report").parquet(f"{out}/keyed")

    if targets:
        for spec in REPORTS:
            if spec.name in targets:
                export_report(report_view(stored, spec), spec, targets[spec.name], mode, tz)
        return stored
    write_serving(category_serving_rows(report_view(stored, APP_CATEGORY)), f"{out}/serving_category", mode)
    timed = None
    for spec in REPORTS[1:]:
        view = report_view(stored, spec)
        if spec.by_grain:
            target = F.when(F.col("grain").eqNullSafe(F.lit("month")), F.lit("month")).otherwise(F.lit("week"))
        else:
            target = F.lit("day")
        part = view.select(
            F.lit(spec.name).alias("report"),
            target.alias("target"),
            strip_control("app_id").alias("appId"),
            local_midnight_ms(spec.time_column, tz).alias("time"),
            F.col("count").cast("bigint").alias("count"),
        )
        timed = part if timed is None else timed.unionByName(part)
    timed.write.mode(mode).partitionBy("report", "target").parquet(f"{out}/serving")
    return stored


# ---------------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------------


def _feed_report(spark: SparkSession, folder: str, feed: Feed, spec: ReportSpec, job: str) -> DataFrame:
    log_path = table_path(folder, log_table(feed.name))
    return run_report(spark, log_path, feed, spec, job_dir(spark, job, log_path))


def tanx_app_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tanx requests per app, category and package over all time; stored keyed and served."""
    return _feed_report(spark, folder, TANX, APP_CATEGORY, "tanx_app_category_report")


def tanx_daily_requests_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tanx requests per app per local day; stored keyed and served with local-midnight times."""
    return _feed_report(spark, folder, TANX, DAILY_REQUESTS, "tanx_daily_requests_report")


def tanx_daily_active_devices_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tanx distinct devices per app per local day; stored keyed and served."""
    return _feed_report(spark, folder, TANX, DAILY_ACTIVE_DEVICES, "tanx_daily_active_devices_report")


def tanx_period_active_devices_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tanx distinct devices per app per week and month; stored keyed and served by grain."""
    return _feed_report(spark, folder, TANX, PERIOD_ACTIVE_DEVICES, "tanx_period_active_devices_report")


def tanx_period_device_days_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tanx device-days per app per week and month; stored keyed and served by grain."""
    return _feed_report(spark, folder, TANX, PERIOD_DEVICE_DAYS, "tanx_period_device_days_report")


def amax_app_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Amax requests per app, category and package over all time; stored keyed and served."""
    return _feed_report(spark, folder, AMAX, APP_CATEGORY, "amax_app_category_report")


def amax_daily_requests_report(spark: SparkSession, folder: str) -> DataFrame:
    """Amax requests per app per local day; stored keyed and served with local-midnight times."""
    return _feed_report(spark, folder, AMAX, DAILY_REQUESTS, "amax_daily_requests_report")


def amax_daily_active_devices_report(spark: SparkSession, folder: str) -> DataFrame:
    """Amax distinct devices per app per local day (MAC before device id); stored keyed and served."""
    return _feed_report(spark, folder, AMAX, DAILY_ACTIVE_DEVICES, "amax_daily_active_devices_report")


def amax_period_active_devices_report(spark: SparkSession, folder: str) -> DataFrame:
    """Amax distinct devices per app per week and month; stored keyed and served by grain."""
    return _feed_report(spark, folder, AMAX, PERIOD_ACTIVE_DEVICES, "amax_period_active_devices_report")


def amax_period_device_days_report(spark: SparkSession, folder: str) -> DataFrame:
    """Amax device-days per app per week and month; stored keyed and served by grain."""
    return _feed_report(spark, folder, AMAX, PERIOD_DEVICE_DAYS, "amax_period_device_days_report")


def _all_reports(spark: SparkSession, folder: str, feed: Feed, job: str) -> DataFrame:
    log_path = table_path(folder, log_table(feed.name))
    return run_all_reports(spark, log_path, feed, job_dir(spark, job, log_path))


def all_tanx_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All five Tanx reports from one scan of the log, each stored and exported."""
    return _all_reports(spark, folder, TANX, "all_tanx_reports")


def all_amax_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All five Amax reports from one scan of the log, each stored and exported."""
    return _all_reports(spark, folder, AMAX, "all_amax_reports")


# ---------------------------------------------------------------------------------------------------
# Stored daily sketches
# ---------------------------------------------------------------------------------------------------


def store_load(sketches: DataFrame, log: DataFrame, out: str, partition_by: str) -> DataFrame:
    """Store the sketches of one load of a log beside those of earlier loads, and return all that are stored.

    A load is known by what its rows hold. So storing the same rows again replaces the same files, whatever path
    they come from, and a load with other rows adds to what is stored.
    """
    hashed = F.xxhash64(*log.columns)
    held = log.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(F.pmod(hashed, F.lit(1 << 32)))).first()
    load = f"{out}/load={source_tag(*map(str, held))}"
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(load)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(out)


def store_daily_sketches(
    spark: SparkSession, log_path: str, feed: Feed, out: str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Store one distinct-device sketch per app and local day of a log, and return those of all loads.

    Sketches of one app and day from several loads are merged on reading, so late rows add to earlier days, and
    a later load at the same path adds too. Weekly and monthly estimates are merged from the result with
    ``operators.reports.approx_period_active_devices_from`` without reading requests again.
    """
    log = read_log(spark, log_path, feed)
    stored = store_load(R.daily_device_sketches(log, feed, tz), log, out, "day")
    return stored.groupBy("day", "app_id").agg(F.hll_union_agg("sketch").alias("sketch"))


def store_monthly_audiences(spark: SparkSession, log_path: str, feed: Feed, out: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Store one sketch of devices per app and month that can be intersected, and return those of all loads."""
    log = read_log(spark, log_path, feed)
    stored = store_load(R.monthly_audience_sketches(log, feed, tz), log, out, "month")
    return stored.groupBy("month", "app_id").agg(F.theta_union_agg("sketch", R.AUDIENCE_LG_K).alias("sketch"))
