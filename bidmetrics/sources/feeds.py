"""The two bid-request feeds and their canonical request table.

A feed is a column mapping, not a code path: every report is written once against the canonical
columns ``app_id``, ``categories``, ``package`` and ``device_id``. An absent cell is NULL in the
wide log and becomes ``''`` in the canonical table, so requests without a device count as one device.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bidmetrics.functions.calendar import DEFAULT_TZ, local_day
from bidmetrics.functions.keys import checked_event_ms, has_event_time

CANONICAL_COLUMNS = ("app_id", "categories", "package", "device_id")


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), n != "row_key") for n in names])


@dataclass(frozen=True)
class Feed:
    """Column mapping of one log feed onto the canonical request table."""

    name: str
    app: str
    categories: str
    package: str
    devices: tuple[str, ...]
    stored_columns: tuple[str, ...]

    @property
    def value_columns(self) -> tuple[str, ...]:
        return (self.app, self.categories, self.package, *self.devices)

    @property
    def schema(self) -> StructType:
        """Declared schema of the wide log: the key and nullable string columns."""
        return _string_schema("row_key", *self.stored_columns)

    def device(self) -> Column:
        """The request's device: the first non-NULL device column (even ``''``), else ``''``."""
        return F.coalesce(*[F.col(d) for d in self.devices], F.lit(""))

    def any_present(self, *columns: str) -> Column:
        """True when at least one of the named columns holds a cell."""
        return F.coalesce(*[F.col(c) for c in columns]).isNotNull()

    def device_columns_present(self) -> Column:
        """Row filter of the device reports: the app or some device column holds a cell."""
        return self.any_present(self.app, *self.devices)

    def category_columns_present(self) -> Column:
        """Row filter of the category report: app, categories or package holds a cell."""
        return self.any_present(self.app, self.categories, self.package)


# Tanx: pid app id, cg categories, mpn package, mdid device id.
TANX = Feed(
    name="tanx",
    app="pid",
    categories="cg",
    package="mpn",
    devices=("mdid",),
    stored_columns=("pid", "cg", "mpn", "mdid"),
)

# Amax: aid app id, acat categories, abundle package; the device is mac when present, else did.
AMAX = Feed(
    name="amax",
    app="aid",
    categories="acat",
    package="abundle",
    devices=("mac", "did"),
    stored_columns=("aid", "acat", "abundle", "did", "mac"),
)

FEEDS = {TANX.name: TANX, AMAX.name: AMAX}


def read_log(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Parallel scan of a wide log with the feed's declared schema; a missing column reads as NULL."""
    return spark.read.schema(feed.schema).parquet(path)


def normalize(log: DataFrame, feed: Feed) -> DataFrame:
    """Map a wide log onto ``row_key, app_id, categories, package, device_id``; NULL becomes ``''``."""
    return log.select(
        "row_key",
        F.coalesce(F.col(feed.app), F.lit("")).alias("app_id"),
        F.coalesce(F.col(feed.categories), F.lit("")).alias("categories"),
        F.coalesce(F.col(feed.package), F.lit("")).alias("package"),
        feed.device().alias("device_id"),
    )


def with_event_time(df: DataFrame, tz: str = DEFAULT_TZ, strip: bool = False) -> DataFrame:
    """Add ``event_ms`` and local ``day`` from ``row_key``, dropping rows whose key has no usable time."""
    return (
        df.where(has_event_time("row_key", strip=strip))
        .withColumn("event_ms", checked_event_ms("row_key", strip=strip))
        .withColumn("day", local_day("event_ms", tz))
    )


def unified_requests(tanx_log: DataFrame, amax_log: DataFrame) -> DataFrame:
    """Both feeds in one canonical request table tagged by ``feed``; keys may repeat across feeds."""
    parts = [
        normalize(log, feed).select(F.lit(feed.name).alias("feed"), "*")
        for log, feed in ((tanx_log, TANX), (amax_log, AMAX))
    ]
    return parts[0].unionByName(parts[1])
