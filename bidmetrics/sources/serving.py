"""Serving sinks: the rows an application database serves, written over JDBC or as Parquet.

Serving rows are ``(appId, catcode, apppackage)`` for categories (no count) and
``(appId, time, count)`` otherwise, with text fields stripped of U+0000..U+0020 and ``time`` the epoch
milliseconds of local midnight. Writes use an explicit save mode and let errors propagate. A JDBC write
is batched, one transaction per partition; it is not atomic across partitions, so a failed
``append`` should be retried with ``overwrite``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ, local_midnight_ms
from bidmetrics.functions.keys import parse_long, strip_control
from bidmetrics.sources.keyed import key_fields


@dataclass(frozen=True)
class JdbcTarget:
    """A table in a database reached over JDBC; the caller supplies every connection detail."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    batchsize: int = 10000
    num_partitions: int | None = None


ServingTarget = JdbcTarget | str


def write_serving(rows: DataFrame, target: ServingTarget, mode: str = "overwrite") -> None:
    """Store serving rows in a JDBC table or, given a path, as Parquet."""
    if isinstance(target, JdbcTarget):
        # Replace rows, not the table, so that its indexes and grants stay.
        writer = rows.write.mode(mode).option("truncate", "true").option("batchsize", str(target.batchsize))
        if target.num_partitions:
            writer = writer.option("numPartitions", str(target.num_partitions))
        writer.jdbc(target.url, target.table, properties=dict(target.properties))
    else:
        rows.write.mode(mode).parquet(target)


def category_serving_rows(report: DataFrame) -> DataFrame:
    """``appId, catcode, apppackage`` from a typed app-category report; the count is not served."""
    return report.select(
        strip_control("app_id").alias("appId"),
        strip_control("category").alias("catcode"),
        strip_control("package").alias("apppackage"),
    )


def timed_serving_rows(report: DataFrame, time_column: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """``appId, time, count`` from a typed daily or period report."""
    return report.select(
        strip_control("app_id").alias("appId"),
        local_midnight_ms(time_column, tz).alias("time"),
        F.col("count").cast("bigint").alias("count"),
    )


def keyed_category_serving_rows(keyed: DataFrame) -> DataFrame:
    """Serving rows of a stored ``app;category;package`` table, one per stored row."""
    app, category, package = key_fields(keyed, 3)
    return keyed.select(app.alias("appId"), category.alias("catcode"), package.alias("apppackage"))


def keyed_daily_serving_rows(keyed: DataFrame) -> DataFrame:
    """Serving rows of a stored ``day;app`` table, one per stored row."""
    day, app = key_fields(keyed, 2)
    return keyed.select(
        app.alias("appId"),
        parse_long(day).alias("time"),
        parse_long(strip_control("count")).alias("count"),
    )


def keyed_period_serving_rows(keyed: DataFrame) -> DataFrame:
    """``target, appId, time, count`` of a stored ``start;grain;app`` table.

    ``target`` is ``month`` when the stripped grain is exactly ``month``, else ``week`` - other
    values, ``''`` and a missing grain included.
    """
    start, grain, app = key_fields(keyed, 3)
    target = F.when(grain.eqNullSafe(F.lit("month")), F.lit("month")).otherwise(F.lit("week"))
    return keyed.select(
        target.alias("target"),
        app.alias("appId"),
        parse_long(start).alias("time"),
        parse_long(strip_control("count")).alias("count"),
    )


def write_serving_by_grain(
    rows: DataFrame,
    month_target: ServingTarget,
    week_target: ServingTarget,
    mode: str = "overwrite",
    grain: str = "target",
) -> None:
    """Month rows to the month table and every other row to the week table, the grain dropped.

    ``rows`` should be a stored table, so that the two complementary filters each scan it once.
    """
    is_month = F.col(grain).eqNullSafe(F.lit("month"))
    write_serving(rows.where(is_month).drop(grain), month_target, mode)
    write_serving(rows.where(~is_month).drop(grain), week_target, mode)
