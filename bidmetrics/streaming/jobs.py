"""Streaming jobs: reports, cell merges, purges and request tables kept current as logs stream in.

Each job takes ``(spark, folder)``, streams the folder's log with ``availableNow`` so that all files
present are consumed, and returns the current table as a batch DataFrame. Progress, state and output live
under ``spark.checkpoint.dir`` in one folder named for the job and its inputs, so a later run resumes where the
previous one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ
from bidmetrics.functions.keys import JUNK_PREFIX
from bidmetrics.operators import behaviour as B
from bidmetrics.operators import bursts as BU
from bidmetrics.operators import maintenance as M
from bidmetrics.operators import reports as R
from bidmetrics.session import cut_lineage, stream_dir
from bidmetrics.sources.cells import LOG_FAMILY
from bidmetrics.sources.feeds import AMAX, TANX, Feed, normalize, with_event_time
from bidmetrics.sources.keyed import DAILY_LAYOUT, to_keyed
from bidmetrics.sources.tables import log_table, read_table, schema_of, table_path
from bidmetrics.streaming.io import newest_rows, read_batches, read_stream, run_append_stream, run_stream, write_batch

LOG_COLUMNS = TANX.stored_columns

# Files per micro-batch: a large backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def _stream_log(spark: SparkSession, folder: str, feed: Feed) -> tuple[str, DataFrame]:
    path = table_path(folder, log_table(feed.name))
    return path, read_stream(spark, path, feed.schema, MAX_FILES_PER_TRIGGER)


def _run_report_stream(
    spark: SparkSession, job: str, inputs: tuple[str, ...], aggregated: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    out = stream_dir(spark, job, *inputs)
    run_stream(aggregated, lambda batch, batch_id: write_batch(batch, batch_id, out + "/changes"), out + "/progress")
    return newest_rows(read_batches(spark, out + "/changes", aggregated.schema), key)


# ---------------------------------------------------------------------------------------------------
# Stream operators: the batch reports' logic on streaming DataFrames
# ---------------------------------------------------------------------------------------------------


def streaming_daily_active_devices(stream: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct devices per app and day: deduplicate device-days in state, then count."""
    rows = R.device_rows(stream, feed, tz).dropDuplicates(["day", "app_id", "device_id"])
    return rows.groupBy(*R.DAY_KEY).agg(F.count(F.lit(1)).alias("count"))


def streaming_period_device_days(stream: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct ``(day, device)`` pairs per app, week and month."""
    rows = R.device_rows(stream, feed, tz).dropDuplicates(["day", "app_id", "device_id"])
    return R.expand_grains(rows).groupBy(*R.PERIOD_KEY).agg(F.count(F.lit(1)).alias("count"))


def streaming_period_active_devices(stream: DataFrame, feed: Feed, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct devices per app, week and month: deduplicate period-devices in state, then count."""
    rows = R.expand_grains(R.device_rows(stream, feed, tz)).select(*R.PERIOD_KEY, "device_id")
    rows = rows.dropDuplicates([*R.PERIOD_KEY, "device_id"])
    return rows.groupBy(*R.PERIOD_KEY).agg(F.count(F.lit(1)).alias("count"))


def streaming_cell_winners(cells: DataFrame, family: str = LOG_FAMILY) -> DataFrame:
    """Newest version per ``(row_key, qualifier)`` of the log's cells, kept in state."""
    counted = cells.where((F.col("family") == F.lit(family)) & F.col("qualifier").isin(list(LOG_COLUMNS)))
    newest = F.max(F.struct(F.col("cell_ts"), F.col("value")))
    return (
        counted.groupBy("row_key", "qualifier")
        .agg(newest.alias("winner"))
        .select("row_key", "qualifier", F.col("winner.cell_ts").alias("cell_ts"), F.col("winner.value").alias("value"))
    )


# ---------------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------------


def stream_tanx_daily_requests(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Tanx daily requests per app kept current; changed counts are also upserted keyed ``day;app``."""
    job = "stream_tanx_daily_requests"
    path, stream = _stream_log(spark, folder, TANX)
    aggregated = R.daily_app_requests(stream, TANX, tz)
    out = stream_dir(spark, job, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, batch_id, out + "/changes")
        write_batch(to_keyed(batch, DAILY_LAYOUT, tz), batch_id, out + "/keyed_changes")
        batch.unpersist()

    run_stream(aggregated, write, out + "/progress")
    return newest_rows(read_batches(spark, out + "/changes", aggregated.schema), R.DAY_KEY)


def stream_tanx_daily_active_devices(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Tanx distinct devices per app per local day kept current."""
    path, stream = _stream_log(spark, folder, TANX)
    return _run_report_stream(
        spark,
        "stream_tanx_daily_active_devices",
        (path,),
        streaming_daily_active_devices(stream, TANX, tz),
        R.DAY_KEY,
    )


def stream_tanx_period_device_days(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Tanx device-days per app per week and month kept current."""
    path, stream = _stream_log(spark, folder, TANX)
    return _run_report_stream(
        spark,
        "stream_tanx_period_device_days",
        (path,),
        streaming_period_device_days(stream, TANX, tz),
        R.PERIOD_KEY,
    )


def stream_amax_period_active_devices(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Amax distinct devices per app per week and month kept current."""
    path, stream = _stream_log(spark, folder, AMAX)
    return _run_report_stream(
        spark,
        "stream_amax_period_active_devices",
        (path,),
        streaming_period_active_devices(stream, AMAX, tz),
        R.PERIOD_KEY,
    )


def stream_amax_app_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Amax requests per app, category and package kept current."""
    path, stream = _stream_log(spark, folder, AMAX)
    return _run_report_stream(
        spark,
        "stream_amax_app_category_counts",
        (path,),
        R.app_category_counts(stream, AMAX),
        ("app_id", "category", "package"),
    )


def stream_cell_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed cell writes applied to the wide Tanx log, newest version per cell winning.

    The newest version of each cell is kept in streaming state and stored beside the log. The two are merged on
    reading, so new writes never rewrite the log.
    """
    job = "stream_cell_merge"
    log_path = table_path(folder, log_table(TANX.name))
    cells_path = table_path(folder, "log_cells")
    cells = read_stream(spark, cells_path, schema_of("log_cells"), MAX_FILES_PER_TRIGGER)
    winners = _run_report_stream(
        spark, job, (log_path, cells_path), streaming_cell_winners(cells), ("row_key", "qualifier")
    )
    wide = winners.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == F.lit(q), F.col("value"))).alias(q) for q in LOG_COLUMNS]
    )
    base = spark.read.schema(TANX.schema).parquet(log_path)
    return M.upsert_rows(base, cut_lineage(wide))


def stream_purge_junk_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed Tanx log copied to a clean table without rows whose key starts with U+0002."""
    job = "stream_purge_junk_keys"
    path, stream = _stream_log(spark, folder, TANX)
    out = stream_dir(spark, job, path)
    run_append_stream(M.delete_by_prefix(stream, JUNK_PREFIX), out + "/log", out + "/progress")
    return spark.read.schema(TANX.schema).parquet(out + "/log")


UNIFIED_STREAM_COLUMNS = (
    "feed", "row_key", "app_id", "categories", "package", "device_id", "event_ms", "day",
)


def stream_unified_requests(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Both feeds streamed into one canonical request table with event time, partitioned by day."""
    job = "stream_unified_requests"
    parts, paths = [], []
    for feed in (TANX, AMAX):
        path, stream = _stream_log(spark, folder, feed)
        paths.append(path)
        timed = with_event_time(normalize(stream, feed), tz)
        parts.append(timed.select(F.lit(feed.name).alias("feed"), *UNIFIED_STREAM_COLUMNS[1:]))
    out = stream_dir(spark, job, *paths)
    unified = parts[0].unionByName(parts[1])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Rows of a day meet in as many tasks as their size asks for, so files follow days and not tasks times days.
        write_batch(batch.hint("rebalance", "day"), batch_id, out + "/requests", ("day",))

    run_stream(unified, write, out + "/progress", "append")
    return read_batches(spark, out + "/requests", unified.schema).select(*UNIFIED_STREAM_COLUMNS)


def stream_refresh_daily_report_rows(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The stored keyed daily report kept current from the streamed Tanx log.

    Keys recomputed from the stream take their running count; other stored rows stay unchanged.
    """
    job = "stream_refresh_daily_report_rows"
    path, stream = _stream_log(spark, folder, TANX)
    stored_path = table_path(folder, "daily_report_rows")
    keyed = to_keyed(R.daily_app_requests(stream, TANX, tz), DAILY_LAYOUT, tz)
    current = _run_report_stream(spark, job, (path, stored_path), keyed, ("row_key",))
    stored = read_table(spark, folder, "daily_report_rows")
    return M.replace_rows(stored, cut_lineage(current))  # the counts are read twice


def stream_device_sessions(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sessions of each device in either feed, split after 30 idle minutes, kept current.

    The state holds a device's half-hours, which requests join in any order. Sessions are put together from
    these on reading, so a late request may extend one or join two.
    """
    parts, paths = [], []
    for feed in (TANX, AMAX):
        path, stream = _stream_log(spark, folder, feed)
        paths.append(path)
        parts.append(with_event_time(B.requests_of_devices(stream, feed), tz))
    stretches = B.device_stretches(parts[0].unionByName(parts[1]))
    current = _run_report_stream(spark, "stream_device_sessions", tuple(paths), stretches, ("feed", "device_id", "stretch"))
    columns = ["feed", "device_id", "start_ms", "end_ms", "requests"]
    return B.device_sessions(current).select(*columns, F.size("apps").cast("bigint").alias("apps"))


def stream_suspicious_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of requests from one device in either feed, each once, kept current.

    Each micro-batch is thinned to the few points of a device's hours that bursts depend on. Bursts are put
    together from these on reading, so a late request may complete one, extend it or join two.
    """
    parts, paths = [], []
    for feed in (TANX, AMAX):
        path, stream = _stream_log(spark, folder, feed)
        paths.append(path)
        parts.append(with_event_time(B.requests_of_devices(stream, feed)).select("feed", "device_id", "event_ms"))
    points = parts[0].unionByName(parts[1]).withColumn("requests", F.lit(1).cast("bigint"))
    out = stream_dir(spark, "stream_suspicious_devices", *paths)
    run_stream(points, lambda batch, batch_id: write_batch(BU.thinned(batch), batch_id, out + "/points"), out + "/progress", "append")
    return BU.bursts(read_batches(spark, out + "/points", points.schema))
