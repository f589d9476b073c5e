"""Jobs on the traffic of both feeds over time: new request levels, and the packages behind most requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ
from bidmetrics.operators import history as H
from bidmetrics.operators import packages as P
from bidmetrics.operators import reports as R
from bidmetrics.session import cut_lineage, job_dir
from bidmetrics.sources.feeds import AMAX, TANX, with_event_time
from bidmetrics.sources.tables import log_table, read_table, table_path


def app_traffic_changes(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The days on which an app's daily requests moved to a new level: outages, releases, broken integrations."""
    tanx, amax = (
        R.daily_app_requests(read_table(spark, folder, log_table(f.name)), f, tz).withColumn("feed", F.lit(f.name)) for f in (TANX, AMAX)
    )
    return H.traffic_changes(cut_lineage(tanx.unionByName(amax)))  # the counts are read twice


def frequent_packages(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The packages behind most requests of each week and month, answered from stored daily summaries alone."""
    tanx, amax = (
        with_event_time(read_table(spark, folder, log_table(f.name)).select("row_key", F.col(f.package).alias("package")), tz)
        .where("package != ''").withColumn("feed", F.lit(f.name))
        for f in (TANX, AMAX)
    )
    out = job_dir(spark, "frequent_packages", *[table_path(folder, log_table(f.name)) for f in (TANX, AMAX)]) + "/daily"
    P.daily_package_summaries(tanx.unionByName(amax)).write.mode("overwrite").parquet(out)
    return P.frequent_packages_from(spark.read.parquet(out))
