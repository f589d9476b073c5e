"""The most frequent packages of weeks and months, from one small summary per feed and day.

A summary tracks the packages with most requests and forgets rare ones, so its size has a bound whatever the
number of packages. Summaries merge, and their counts are too high by at most ``3.5 / 4096`` of all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidmetrics.operators.reports import expand_grains

TRACKED = 3000  # Spark keeps up to 4096 counters for this many tracked items
LISTED_SHARE = 0.0075
MOST_LISTED = 200  # more than can have such a share


def daily_package_summaries(dated: DataFrame) -> DataFrame:
    """``feed, day, requests, packages`` with a summary of the packages, from rows of ``feed, day, package``."""
    return dated.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.expr(f"approx_top_k_accumulate(package, {TRACKED})").alias("packages")
    )


def frequent_packages_from(summaries: DataFrame) -> DataFrame:
    """``feed, period_start, grain, package, requests, total`` of each week's and month's frequent packages.

    A package with 1 % of a period's requests is always listed, one with less than 0.5 % never.
    """
    periods = expand_grains(summaries).groupBy("feed", "period_start", "grain").agg(
        F.sum("requests").alias("total"), F.expr(f"approx_top_k_combine(packages, {TRACKED})").alias("packages")
    )
    top = F.explode(F.expr(f"approx_top_k_estimate(packages, {MOST_LISTED})"))
    listed = periods.select("feed", "period_start", "grain", "total", top.alias("top"))
    return listed.where(F.col("top.count") >= LISTED_SHARE * F.col("total")).select(
        "feed", "period_start", "grain", F.col("top.item").alias("package"), F.col("top.count").alias("requests"), "total"
    )
