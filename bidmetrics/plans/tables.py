"""Jobs that maintain stored tables: purges, deletes, lookups, cell merges, report refreshes,
ingestion into a day-partitioned request table and the time-first index.

Each job writes its result to a folder of its own and returns a DataFrame reading what it wrote, so
a re-run after a failure replaces the same folder and leaves the same table. Inputs are never
changed in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ
from bidmetrics.functions.keys import JUNK_PREFIX, event_ms, key_id
from bidmetrics.operators import filters as FL
from bidmetrics.operators import maintenance as M
from bidmetrics.operators import reports as R
from bidmetrics.plans.reports import ALL_REPORTS_COLUMNS, all_reports_rows, request_counts, run_all_reports
from bidmetrics.sources.cells import cells_to_rows, rows_to_cells
from bidmetrics.sources.feeds import AMAX, TANX, Feed, normalize, read_log, with_event_time
from bidmetrics.sources.keyed import (
    CATEGORY_LAYOUT,
    DAILY_LAYOUT,
    PERIOD_LAYOUT,
    read_keyed,
    to_keyed,
    write_keyed,
)
from bidmetrics.sources.serving import (
    ServingTarget,
    keyed_category_serving_rows,
    keyed_daily_serving_rows,
    keyed_period_serving_rows,
    write_serving,
    write_serving_by_grain,
)
from bidmetrics.sources.tables import log_table, read_table, table_path
from bidmetrics.session import job_dir, source_tag, stored_in_checkpoints

LOG_COLUMNS = TANX.stored_columns


def _store(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _log(spark: SparkSession, folder: str, feed: Feed) -> tuple[str, DataFrame]:
    path = table_path(folder, log_table(feed.name))
    return path, read_log(spark, path, feed)


# ---------------------------------------------------------------------------------------------------
# Purges, deletes and lookups
# ---------------------------------------------------------------------------------------------------


def purge_prefix(log: DataFrame, prefix: str, out: str, mode: str = "overwrite") -> DataFrame:
    """Store the rows whose key does not start with ``prefix`` (non-empty) in a new location."""
    return _store(M.delete_by_prefix(log, prefix), out, mode)


def purge_junk_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The Tanx log without junk rows, whose key starts with U+0002, stored in a new location."""
    path, log = _log(spark, folder, TANX)
    return purge_prefix(log, JUNK_PREFIX, job_dir(spark, "purge_junk_key_rows", path) + "/log")


def purge_amax_junk_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The Amax log without junk rows, whose key starts with U+0002, stored in a new location."""
    path, log = _log(spark, folder, AMAX)
    return purge_prefix(log, JUNK_PREFIX, job_dir(spark, "purge_amax_junk_key_rows", path) + "/log")


def rows_with_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Tanx rows whose key starts with U+0002: exactly the rows the junk purge removes."""
    _, log = _log(spark, folder, TANX)
    return FL.filter_key_prefix(log, JUNK_PREFIX)


def delete_picked_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The Tanx log without the rows whose keys are picked with action 'delete', stored anew."""
    path, log = _log(spark, folder, TANX)
    keys = FL.picked_keys(read_table(spark, folder, "row_picks"), "delete")
    out = job_dir(spark, "delete_picked_rows", path, table_path(folder, "row_picks")) + "/log"
    return _store(M.delete_by_keys(log, keys), out)


def lookup_picked_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tanx rows whose keys are picked with action 'get', each once."""
    _, log = _log(spark, folder, TANX)
    keys = FL.picked_keys(read_table(spark, folder, "row_picks"), "get")
    return FL.lookup_by_keys(log, keys)


# ---------------------------------------------------------------------------------------------------
# Cells
# ---------------------------------------------------------------------------------------------------


def cells_to_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Wide Tanx rows from raw cell writes, newest version of each cell winning."""
    return cells_to_rows(read_table(spark, folder, "log_cells"), LOG_COLUMNS)


def wide_rows_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The Tanx log as one row per present cell."""
    _, log = _log(spark, folder, TANX)
    return rows_to_cells(log, LOG_COLUMNS)


def merge_cell_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw cell writes into the Tanx log and store the merged table.

    The newest cell versions are stored first, because the upsert reads them twice (for the join
    with the log and for the new keys).
    """
    path, log = _log(spark, folder, TANX)
    cells = read_table(spark, folder, "log_cells")
    out = job_dir(spark, "merge_cell_writes", path, table_path(folder, "log_cells"))
    winners = _store(cells_to_rows(cells, LOG_COLUMNS), out + "/newest_cells")
    return _store(M.upsert_rows(log, winners), out + "/log")


def tanx_reports_after_corrections(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every count of the five Tanx reports that changes once all waiting corrections are applied to the log.

    Cell writes are merged first, then picked rows are deleted, then junk rows. The updated log is stored, and its
    reports are stored and exported as ``plans.reports.run_all_reports`` does. A count that exists on one side only
    is NULL on the other.
    """
    path, log = _log(spark, folder, TANX)
    picks = read_table(spark, folder, "row_picks")
    out = job_dir(spark, "tanx_reports_after_corrections", path, table_path(folder, "log_cells"), table_path(folder, "row_picks"))
    winners = _store(cells_to_rows(read_table(spark, folder, "log_cells"), LOG_COLUMNS), out + "/newest_cells")
    kept = M.delete_by_keys(M.upsert_rows(log, winners), FL.picked_keys(picks, "delete"))
    _store(M.delete_by_prefix(kept, JUNK_PREFIX), out + "/log")
    after = run_all_reports(spark, out + "/log", TANX, out + "/reports", tz=tz)
    before = all_reports_rows(stored_in_checkpoints(request_counts(log, TANX, tz), "tanx-counts-before", ("part",)))
    none = F.lit(None).cast("bigint")
    both = before.withColumnRenamed("count", "old_count").withColumn("new_count", none).unionByName(
        after.withColumnRenamed("count", "new_count").withColumn("old_count", none)
    )
    group = [c for c in ALL_REPORTS_COLUMNS if c != "count"]
    counts = both.groupBy(*group).agg(F.max("old_count").alias("old_count"), F.max("new_count").alias("new_count"))
    return counts.where(~F.col("old_count").eqNullSafe(F.col("new_count")))


# ---------------------------------------------------------------------------------------------------
# Keyed reports: refresh, read back, export
# ---------------------------------------------------------------------------------------------------


def refresh_keyed(stored: DataFrame, fresh_keyed: DataFrame, out: str) -> DataFrame:
    """Merge freshly computed keyed rows into a stored keyed table: recomputed keys take the new
    count, new keys are added, other rows stay as they are. Running it twice gives the same table.

    The fresh rows are stored first (``<out>_fresh``), because the merge reads them twice - for the
    anti join and for the union - and recomputing them would scan the log twice.
    """
    fresh = _store(fresh_keyed, out + "_fresh")
    return _store(M.replace_rows(stored.select("row_key", "count"), fresh), out)


def refresh_daily_report_rows(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Recompute Tanx daily requests and merge them into the stored keyed daily report."""
    path, log = _log(spark, folder, TANX)
    fresh = to_keyed(R.daily_app_requests(log, TANX, tz), DAILY_LAYOUT, tz)
    stored = read_table(spark, folder, "daily_report_rows")
    out = job_dir(spark, "refresh_daily_report_rows", path, table_path(folder, "daily_report_rows"))
    return refresh_keyed(stored, fresh, out + "/keyed")


def refresh_period_report_rows(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Recompute Tanx weekly and monthly active devices and merge them into the stored period report."""
    path, log = _log(spark, folder, TANX)
    fresh = to_keyed(R.period_active_devices(log, TANX, tz), PERIOD_LAYOUT, tz)
    stored = read_table(spark, folder, "period_report_rows")
    out = job_dir(spark, "refresh_period_report_rows", path, table_path(folder, "period_report_rows"))
    return refresh_keyed(stored, fresh, out + "/keyed")


def read_keyed_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored keyed app-category report as typed columns."""
    return read_keyed(read_table(spark, folder, "category_report_rows"), CATEGORY_LAYOUT)


def read_keyed_period_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored keyed weekly and monthly report as typed columns."""
    return read_keyed(read_table(spark, folder, "period_report_rows"), PERIOD_LAYOUT)


def export_category_report_rows(
    spark: SparkSession, folder: str, target: ServingTarget | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Serving rows ``appId, catcode, apppackage`` of the stored keyed category report.

    They go to ``target``, a database table or a path, by default to a Parquet folder of the job.
    """
    name = "category_report_rows"
    rows = keyed_category_serving_rows(read_table(spark, folder, name))
    out = job_dir(spark, "export_category_report_rows", table_path(folder, name)) + "/serving"
    write_serving(rows, target or out, mode)
    return rows if target else spark.read.parquet(out)


def export_daily_report_rows(
    spark: SparkSession, folder: str, target: ServingTarget | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Serving rows ``appId, time, count`` of the stored keyed daily report.

    They go to ``target``, a database table or a path, by default to a Parquet folder of the job.
    """
    name = "daily_report_rows"
    rows = keyed_daily_serving_rows(read_table(spark, folder, name))
    out = job_dir(spark, "export_daily_report_rows", table_path(folder, name)) + "/serving"
    write_serving(rows, target or out, mode)
    return rows if target else spark.read.parquet(out)


def export_period_report_by_grain(
    spark: SparkSession,
    folder: str,
    month_target: ServingTarget | None = None,
    week_target: ServingTarget | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Rows of the stored keyed period report for a month and a week serving table.

    The rows are staged once with their ``target``; the two serving tables are written from the
    staged copy and the staged copy is returned.
    """
    name = "period_report_rows"
    out = job_dir(spark, "export_period_report_by_grain", table_path(folder, name))
    staged = _store(keyed_period_serving_rows(read_table(spark, folder, name)), out + "/staged")
    write_serving_by_grain(staged, month_target or out + "/serving_month", week_target or out + "/serving_week", mode)
    return staged


def write_keyed_category_report(
    spark: SparkSession, folder: str, mode: str = "overwrite", tz: str = DEFAULT_TZ
) -> DataFrame:
    """Tanx app-category counts stored in the keyed layout ``app;category;package``."""
    path, log = _log(spark, folder, TANX)
    out = job_dir(spark, "write_keyed_category_report", path) + "/keyed"
    return write_keyed(R.app_category_counts(log, TANX), CATEGORY_LAYOUT, out, mode, tz)


# ---------------------------------------------------------------------------------------------------
# Ingestion and the time-first index
# ---------------------------------------------------------------------------------------------------


def ingest_requests(
    spark: SparkSession, log_path: str, feed: Feed, out: str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Ingest a feed's log into a canonical request table partitioned by load and day.

    Rows with a usable event time go to ``<out>/requests``; the others go, unchanged, to the side table
    ``<out>/untimed``. Together they hold every input row once. Each log path is a load of its own and is
    replaced as a whole when ingested again, so late rows of a later file add to earlier days, and a
    re-run neither duplicates nor leaves rows behind. Returns the requests of all loads.
    """
    load = f"load={source_tag(log_path)}"
    log = read_log(spark, log_path, feed)
    requests = with_event_time(normalize(log, feed), tz)
    # By day, so that the number of files follows the data; large days are split.
    by_day = requests.hint("rebalance", F.col("day"))
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{out}/requests/{load}")
    untimed = log.where(event_ms("row_key").isNull())
    untimed.write.mode("overwrite").parquet(f"{out}/untimed/{load}")
    columns = ["row_key", "app_id", "categories", "package", "device_id", "event_ms", "day"]
    stored = requests.select(*columns).schema
    return spark.read.schema(stored).parquet(f"{out}/requests").select(*columns)


def ingest_tanx_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The Tanx log ingested into a day-partitioned request table; untimed rows set aside."""
    path = table_path(folder, log_table(TANX.name))
    return ingest_requests(spark, path, TANX, job_dir(spark, "tanx_request_loads", path))


def ingest_amax_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The Amax log ingested into a day-partitioned request table; untimed rows set aside."""
    path = table_path(folder, log_table(AMAX.name))
    return ingest_requests(spark, path, AMAX, job_dir(spark, "amax_request_loads", path))


def time_first_rows(log: DataFrame) -> DataFrame:
    """Re-key timed rows as ``'<event ms>#<32-character id>'``; rows whose new keys coincide stay."""
    timed = log.withColumn("event_ms", event_ms("row_key")).where(F.col("event_ms").isNotNull())
    return timed.select(
        F.concat(F.col("event_ms").cast("string"), F.lit("#"), key_id("row_key")).alias("row_key"),
        "pid",
        "mdid",
    )


def build_time_first_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Tanx log re-keyed time-first and globally sorted by key, so that Parquet row-group
    statistics let a key range read only the files and row groups it covers."""
    path, log = _log(spark, folder, TANX)
    out = job_dir(spark, "build_time_first_index", path) + "/index"
    return _store(time_first_rows(log).orderBy("row_key"), out)

