"""Declared schemas and readers for the tables jobs read.

Every read names its schema, so no file is sampled for inference and a column missing from a file
reads as NULL. A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidmetrics.sources.feeds import FEEDS

SCHEMAS: dict[str, str] = {
    "log_cells": "row_key STRING, family STRING, qualifier STRING, cell_ts BIGINT, value STRING",
    "row_picks": "row_key STRING, action STRING",
    "bid_timeline": "row_key STRING, pid STRING, mdid STRING",
    "expiry_marks": "row_key STRING, stamp BINARY",
    "campaign_windows": "row_key STRING, name STRING, start STRING, end STRING",
    "app_listings": "app_id STRING, title STRING, publisher STRING, description STRING",
    "category_report_rows": "row_key STRING, count STRING",
    "daily_report_rows": "row_key STRING, count STRING",
    "period_report_rows": "row_key STRING, count STRING",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def log_table(feed_name: str) -> str:
    """Table name of a feed's wide log."""
    return f"{feed_name}_log"


def schema_of(name: str) -> StructType | str:
    for feed in FEEDS.values():
        if name == log_table(feed.name):
            return feed.schema
    return SCHEMAS[name]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))
