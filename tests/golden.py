"""A 13-row log covering calendar edges, missing values and malformed keys, in both feed layouts.

The rows are made up for the tests. Time zone Asia/Shanghai: 1420041600000 is 2015-01-01 00:00
local, a Thursday; 1420387200000 is Monday 2015-01-05 00:00 local.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidmetrics.sources.feeds import AMAX, TANX

# (n, suffix, app, categories, package, device, mac)
ROWS = [
    (1, "1420041599999", "A", "c1", "pa", "d1", None),
    (2, "1420041600000", "A", "c1", "pa", "d1", None),
    (3, "1420089560000", "A", "c1\x01c2", "pa", "d1", "m1"),
    (4, "1420089560000", "A", " ", "pa", "d2", None),
    (5, "1420387199999", "A", None, "pa", "d2", None),
    (6, "1420387200000", "A", "c2", None, "d1", None),
    (7, "1420089560000", "B", "c3", "pb", None, None),
    (8, "1420089560000", "B", "c3", "pb", "d3", ""),
    (9, "1420089560000", None, "c1", None, "d1", None),
    (10, "1420089560000 ", "B", "c3", "pb", "d4", None),
    (11, "abc", "B", "c3", "pb", "d5", None),
    (12, "1418628093267", "B", "c3", "pb", "d6", None),
    (13, "1420089560000", "B", None, "pb", None, None),
]


def key_of(n: int, suffix: str) -> str:
    if n == 12:
        return "\x02" + suffix
    if n == 13:
        return "2" * 32 + suffix
    return str(n).zfill(32) + suffix


def golden_log(spark: SparkSession, feed_name: str) -> DataFrame:
    if feed_name == "tanx":
        data = [(key_of(n, s), a, c, p, d) for n, s, a, c, p, d, _ in ROWS]
        return spark.createDataFrame(data, TANX.schema)
    data = [(key_of(n, s), a, c, p, d, m) for n, s, a, c, p, d, m in ROWS]
    return spark.createDataFrame(data, AMAX.schema)


# Expected results: {report: {group: (tanx, amax)}}; days and period starts as ISO text.
EXPECTED = {
    "app_category_counts": {
        ("A", "c1", "pa"): (3, 3),
        ("A", "c2", "pa"): (1, 1),
        ("A", "c2", ""): (1, 1),
        ("B", "c3", "pb"): (5, 5),
        ("", "c1", ""): (1, 1),
    },
    "daily_app_requests": {
        ("2014-12-31", "A"): (1, 1),
        ("2015-01-01", "A"): (3, 3),
        ("2015-01-01", "B"): (4, 4),
        ("2015-01-04", "A"): (1, 1),
        ("2015-01-05", "A"): (1, 1),
    },
    "daily_active_devices": {
        ("2014-12-31", "A"): (1, 1),
        ("2015-01-01", "A"): (2, 3),
        ("2015-01-01", "B"): (2, 1),
        ("2015-01-01", ""): (1, 1),
        ("2015-01-04", "A"): (1, 1),
        ("2015-01-05", "A"): (1, 1),
    },
    "period_active_devices": {
        ("2014-12-29", "week", "A"): (2, 3),
        ("2014-12-29", "week", "B"): (2, 1),
        ("2014-12-29", "week", ""): (1, 1),
        ("2015-01-05", "week", "A"): (1, 1),
        ("2014-12-01", "month", "A"): (1, 1),
        ("2015-01-01", "month", "A"): (2, 3),
        ("2015-01-01", "month", "B"): (2, 1),
        ("2015-01-01", "month", ""): (1, 1),
    },
    "period_device_days": {
        ("2014-12-29", "week", "A"): (4, 5),
        ("2014-12-29", "week", "B"): (2, 1),
        ("2014-12-29", "week", ""): (1, 1),
        ("2015-01-05", "week", "A"): (1, 1),
        ("2014-12-01", "month", "A"): (1, 1),
        ("2015-01-01", "month", "A"): (4, 5),
        ("2015-01-01", "month", "B"): (2, 1),
        ("2015-01-01", "month", ""): (1, 1),
    },
}

# Exported local-midnight times.
MIDNIGHTS = {"2014-12-01": 1417363200000, "2014-12-29": 1419782400000, "2015-01-01": 1420041600000}
