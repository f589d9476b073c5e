"""Bursts: many requests of one device in a short time, as invalid traffic sends them.

Any ``least`` requests of a device form a crowd if the last comes less than ``span_ms`` after the first, and
crowds with a request in common are one burst. Points stand for requests: ``feed, device_id, event_ms, requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_REQUESTS = 3
SPAN_MS = 3_600_000


def thinned(points: DataFrame, least: int = LEAST_REQUESTS, span_ms: int = SPAN_MS) -> DataFrame:
    """Fewer points with the same bursts: at most ``2 * least - 1`` of a device in one ``span_ms`` of the clock.

    All requests in one such stretch are less than ``span_ms`` apart. If there are ``least`` or more, they belong
    together, and only the outermost can reach requests of other stretches. One point stands for all others.
    Points may be thinned in parts and again together.
    """
    stretch = ["feed", "device_id", F.floor(F.col("event_ms") / span_ms).alias("stretch")]
    times = points.groupBy(*stretch, "event_ms").agg(F.sum("requests").alias("requests"))
    within = Window.partitionBy("feed", "device_id", "stretch")
    places = [F.row_number().over(within.orderBy(order)) for order in (F.asc("event_ms"), F.desc("event_ms"))]
    placed = times.withColumn("place", F.least(*places))
    outermost = F.when(F.col("place") < least, F.col("event_ms"))
    kept = placed.groupBy("feed", "device_id", "stretch", outermost.alias("own")).agg(
        F.min("event_ms").alias("event_ms"), F.sum("requests").alias("requests")
    )
    return kept.select("feed", "device_id", "event_ms", "requests")


def bursts(points: DataFrame, least: int = LEAST_REQUESTS, span_ms: int = SPAN_MS) -> DataFrame:
    """``feed, device_id, start_ms, end_ms, requests`` of each burst, from points in any order."""
    # A crowd never needs more than ``least`` requests of one time; the first carries the number of all.
    copies = points.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("requests", F.lit(least)).cast("int"))))
    in_time = Window.partitionBy("feed", "device_id").orderBy("event_ms")
    crowd = F.coalesce(F.lead("event_ms", least - 1).over(in_time) - F.col("event_ms") < span_ms, F.lit(False))
    # A request follows the one before in the same burst if some crowd holds both.
    follows = F.coalesce(F.max("crowd").over(in_time.rowsBetween(1 - least, -1)), F.lit(False))
    number = F.sum((~F.col("follows")).cast("int")).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    numbered = copies.withColumn("crowd", crowd).withColumn("follows", follows).withColumn("number", number)
    found = numbered.groupBy("feed", "device_id", "number").agg(
        F.min("event_ms").alias("start_ms"),
        F.max("event_ms").alias("end_ms"),
        F.sum(F.when(F.col("copy") == 1, F.col("requests"))).alias("requests"),
        F.max("crowd").alias("crowded"),
    )
    return found.where("crowded").select("feed", "device_id", "start_ms", "end_ms", "requests")
