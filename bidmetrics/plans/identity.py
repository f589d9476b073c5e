"""Jobs over Amax device identity clusters: the clusters themselves and daily, weekly and monthly
actives counted by cluster, so that a device id and a MAC of one device count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ
from bidmetrics.operators import reports as R
from bidmetrics.operators.identity import device_clusters, identifier
from bidmetrics.plans.reports import ReportSpec, run_report
from bidmetrics.session import cut_lineage, job_dir
from bidmetrics.sources.feeds import AMAX, read_log, with_event_time
from bidmetrics.sources.keyed import DAILY_LAYOUT
from bidmetrics.sources.tables import log_table, table_path

# Identifier kinds of the Amax feed and the columns holding them.
AMAX_IDENTITY_KINDS = {"did": "did", "mac": "mac"}


def _amax(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, table_path(folder, log_table(AMAX.name)), AMAX)


def device_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """One row per Amax identifier: its cluster's smallest value and the cluster's size."""
    clusters = device_clusters(_amax(spark, folder), AMAX_IDENTITY_KINDS)
    return clusters.select("kind", "value", "cluster_id", "cluster_size")


def clustered_device_days(log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct ``(day, app_id, device_id)`` of an Amax log, a device being an identity cluster.

    A row's device is the cluster of its MAC when that identifies a device, else of its device id,
    else ``''``. Rows are reduced to distinct ``(day, app_id, identifier)`` before the join with the
    cluster table, so the join carries one row per identifier and day rather than per request.
    """
    clusters = cut_lineage(
        device_clusters(log, AMAX_IDENTITY_KINDS).select(
            F.struct("value", "kind").alias("node"), "label"
        )
    )
    mac, did = identifier("mac"), identifier("did")
    node = (
        F.when(mac.isNotNull(), F.struct(mac.alias("value"), F.lit("mac").alias("kind")))
        .when(did.isNotNull(), F.struct(did.alias("value"), F.lit("did").alias("kind")))
    )
    rows = log.where(AMAX.device_columns_present()).select(
        "row_key", F.coalesce(F.col(AMAX.app), F.lit("")).alias("app_id"), node.alias("node")
    )
    seen = with_event_time(rows, tz).select("day", "app_id", "node").distinct()
    no_device = F.struct(F.lit("").alias("value"), F.lit("").alias("kind"))
    devices = seen.join(clusters, "node", "left").select(
        "day", "app_id", F.coalesce(F.col("label"), no_device).alias("device_id")
    )
    return devices.distinct()


def clustered_daily_active_devices(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Amax distinct devices per app per local day, a device being an identity cluster."""
    return R.daily_active_devices_from(clustered_device_days(_amax(spark, folder), tz))


def clustered_period_active_devices(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Amax distinct devices per app per week and month, a device being an identity cluster."""
    return R.period_active_devices_from(clustered_device_days(_amax(spark, folder), tz))


# The clustered daily report: stored keyed 'day;app' and served like the other daily reports.
CLUSTERED_DAILY_ACTIVE_DEVICES = ReportSpec(
    "clustered_daily_active_devices",
    DAILY_LAYOUT,
    ("day", "app_id", "count"),
    lambda log, feed, tz: R.daily_active_devices_from(clustered_device_days(log, tz)),
)


def clustered_daily_active_devices_report(spark: SparkSession, folder: str) -> DataFrame:
    """Amax daily active identity clusters per app, stored keyed and exported as serving rows."""
    log_path = table_path(folder, log_table(AMAX.name))
    out = job_dir(spark, "clustered_daily_active_devices_report", log_path)
    return run_report(spark, log_path, AMAX, CLUSTERED_DAILY_ACTIVE_DEVICES, out)
