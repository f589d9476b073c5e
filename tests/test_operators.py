"""Small hand-made cases for the filters, cells, keyed tables, maintenance and time parsing; every
row here is made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bidmetrics.functions.keys import event_ms, key_class
from bidmetrics.operators import filters as FL
from bidmetrics.operators import maintenance as M
from bidmetrics.sources.cells import cells_to_rows, rows_to_cells
from bidmetrics.sources.feeds import TANX
from bidmetrics.sources.keyed import (
    CATEGORY_LAYOUT,
    KeyFieldError,
    read_keyed,
    write_keyed,
)
from bidmetrics.sources.serving import JdbcTarget, write_serving
from tests.golden import golden_log, key_of

CELLS = "row_key STRING, family STRING, qualifier STRING, cell_ts BIGINT, value STRING"


def keys(df):
    return sorted(r.row_key for r in df.select("row_key").collect())


def golden_keys(*numbers):
    from tests.golden import ROWS

    suffix = {n: s for n, s, *_ in ROWS}
    return sorted(key_of(n, suffix[n]) for n in numbers)


def test_newest_cell_version_wins(spark):
    cells = spark.createDataFrame(
        [("k", "br", "pid", 1, "old"), ("k", "br", "pid", 2, "new"), ("k", "br", "pid", 2, "new")], CELLS
    )
    assert cells_to_rows(cells, ["pid"]).collect()[0].pid == "new"


def test_equal_timestamps_go_to_greatest_value(spark):
    cells = spark.createDataFrame(
        [("k", "br", "cg", 5, "a"), ("k", "br", "cg", 5, "b"), ("k", "xx", "cg", 9, "z")], CELLS
    )
    row = cells_to_rows(cells, ["pid", "cg"]).collect()[0]
    assert (row.pid, row.cg) == (None, "b")


def test_cells_round_trip(spark):
    log = golden_log(spark, "tanx")
    cells = rows_to_cells(log, TANX.stored_columns).withColumn("cell_ts", F.lit(1).cast("bigint"))
    back = cells_to_rows(cells, TANX.stored_columns)
    present = log.where(F.coalesce(*[F.col(c) for c in TANX.stored_columns]).isNotNull())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, present.collect()))


def test_select_columns_regex_drops_rows_without_cells(spark):
    out = FL.select_columns_regex(golden_log(spark, "tanx"), "did")
    assert out.columns == ["row_key", "mdid"]
    assert keys(out) == sorted(set(golden_keys(*range(1, 14))) - set(golden_keys(7, 13)))


def test_select_columns_regex_without_match(spark):
    assert FL.select_columns_regex(golden_log(spark, "tanx"), "nothing").count() == 0


def test_filter_column_equals_keeps_missing(spark):
    log = golden_log(spark, "tanx")
    assert keys(FL.filter_column_equals(log, "mdid", "d2")) == golden_keys(4, 5, 7, 13)
    assert keys(FL.filter_column_equals(log, "mdid", "d2", keep_missing=False)) == golden_keys(4, 5)


def test_filter_any_equals(spark):
    log = golden_log(spark, "tanx")
    out = FL.filter_any_equals(log, [("mdid", "d2"), ("cg", "c2")], keep_missing=False)
    assert keys(out) == golden_keys(4, 5, 6)
    out = FL.filter_any_equals(log, [("mdid", "d2"), ("cg", "c2")])
    assert keys(out) == golden_keys(4, 5, 6, 7, 13)


def test_filter_key_range(spark):
    df = spark.createDataFrame([(k,) for k in ["100", "100#a", "1500#a", "199#z", "200#a"]], "row_key STRING")
    assert keys(FL.filter_key_range(df, 100, 200)) == ["100#a", "1500#a", "199#z"]


def test_flag_expiry_on_binary_stamps(spark):
    def stamp(v):
        return None if v is None else int(v).to_bytes(8, "big", signed=True)

    rows = [("a", stamp(9)), ("b", stamp(10)), ("c", stamp(11)), ("d", None), ("e", b"\x00\x00\x00\x0b"),
            ("f", stamp(-1)), ("g", stamp(2**63 - 1)), ("h", b"")]
    df = spark.createDataFrame(rows, "row_key STRING, stamp BINARY")
    got = {r.row_key: r.expires for r in FL.flag_expiry(df, "stamp", 10).collect()}
    assert got == {"a": False, "b": True, "c": True, "d": False, "e": False, "f": False, "g": True, "h": False}


@pytest.mark.parametrize(
    "suffix", ["", "-5", "+5", "12\n", " 12", "9" * 18, "9" * 20, "253402214400000", "1e5"]
)
def test_unusable_event_times_are_dropped(spark, suffix):
    df = spark.createDataFrame([("0" * 32 + suffix,)], "row_key STRING")
    assert df.select(event_ms("row_key").alias("t")).collect()[0].t is None


def test_usable_event_times(spark):
    df = spark.createDataFrame([("0" * 32 + "0001420041600000",), ("x" * 32 + "0",)], "row_key STRING")
    assert [r.t for r in df.select(event_ms("row_key").alias("t")).collect()] == [1420041600000, 0]


def test_padded_suffix_is_usable_only_when_stripped(spark):
    df = spark.createDataFrame([("0" * 32 + "\t1420041600000 \x00",)], "row_key STRING")
    row = df.select(event_ms("row_key").alias("a"), event_ms("row_key", strip=True).alias("b")).collect()[0]
    assert (row.a, row.b) == (None, 1420041600000)


def test_key_classes(spark):
    df = spark.createDataFrame(
        [("\x021418628093267",), ("short",), ("0" * 32 + "1",), ("0" * 32 + " 1",), ("0" * 32 + "x",)],
        "row_key STRING",
    )
    assert [r.c for r in df.select(key_class("row_key").alias("c")).collect()] == [
        "junk", "short", "timed", "padded", "bad",
    ]


def test_read_keyed_keeps_empty_fields_and_strips(spark):
    df = spark.createDataFrame(
        [("A;c2;", "1"), (" A\t;c1\x00;p;extra", " 7 "), ("A", "x"), ("A;b;c", "99999999999999999999")],
        "row_key STRING, count STRING",
    )
    got = [tuple(r) for r in read_keyed(df, CATEGORY_LAYOUT).collect()]
    assert got == [("A", "c2", "", 1), ("A", "c1", "p", 7), ("A", None, None, None), ("A", "b", "c", None)]


def test_keyed_write_refuses_separator(spark, tmp_path):
    report = spark.createDataFrame([("a;b", "c", "p", 1)], "app_id STRING, category STRING, package STRING, count BIGINT")
    with pytest.raises(KeyFieldError):
        write_keyed(report, CATEGORY_LAYOUT, os.path.join(tmp_path, "k"))
    assert not os.path.exists(os.path.join(tmp_path, "k"))


def test_keyed_write_modes(spark, tmp_path):
    path = os.path.join(tmp_path, "k")
    schema = "app_id STRING, category STRING, package STRING, count BIGINT"
    write_keyed(spark.createDataFrame([("a", "c", "p", 1)], schema), CATEGORY_LAYOUT, path)
    write_keyed(spark.createDataFrame([("a", "c", "p", 2)], schema), CATEGORY_LAYOUT, path, mode="ignore")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("a;c;p", "1")]
    write_keyed(spark.createDataFrame([("a", "c", "p", 2)], schema), CATEGORY_LAYOUT, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("a;c;p", "2")]


def test_upsert_keeps_untouched_cells(spark):
    base = spark.createDataFrame([("k", "A", "c1")], "row_key STRING, pid STRING, cg STRING")
    updates = spark.createDataFrame([("k", None, "c2"), ("n", "B", None)], "row_key STRING, pid STRING, cg STRING")
    merged = M.upsert_rows(base, updates)
    assert sorted(map(tuple, merged.collect())) == [("k", "A", "c2"), ("n", "B", None)]
    again = M.upsert_rows(merged, updates)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_delete_by_prefix_removes_only_junk(spark):
    log = golden_log(spark, "tanx")
    kept = M.delete_by_prefix(log, "\x02")
    removed = FL.filter_key_prefix(log, "\x02")
    assert keys(removed) == golden_keys(12)
    assert sorted(keys(kept) + keys(removed)) == keys(log)
    assert keys(M.delete_by_prefix(kept, "\x02")) == keys(kept)
    with pytest.raises(ValueError):
        M.delete_by_prefix(log, "")


def test_delete_by_keys_is_idempotent(spark):
    log = golden_log(spark, "tanx")
    picks = spark.createDataFrame([(golden_keys(1)[0],), (golden_keys(1)[0],), ("nope",)], "row_key STRING")
    once = M.delete_by_keys(log, picks)
    assert once.count() == 12
    assert keys(M.delete_by_keys(once, picks)) == keys(once)


def test_jdbc_serving_round_trip(spark):
    rows = spark.createDataFrame([("A", 1420041600000, 3)], "appId STRING, time BIGINT, count BIGINT")
    url = "jdbc:derby:memory:serving_test;create=true"
    target = JdbcTarget(
        url,
        "APP_USED_COUNT",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "createTableColumnTypes": "appId VARCHAR(64)"},
    )
    write_serving(rows, target, "overwrite")
    back = spark.read.jdbc(url, "APP_USED_COUNT", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert [tuple(r) for r in back.collect()] == [("A", 1420041600000, 3)]


def test_serving_by_grain_over_jdbc(spark):
    rows = spark.createDataFrame(
        [("month", "A", 1, 3), ("week", "A", 2, 4), ("day", "B", 3, 5), (None, "C", 4, 6)],
        "target STRING, appId STRING, time BIGINT, count BIGINT",
    )
    url = "jdbc:derby:memory:grain_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    from bidmetrics.sources.serving import write_serving_by_grain

    write_serving_by_grain(rows, JdbcTarget(url, "MONTHLY", props), JdbcTarget(url, "WEEKLY", props))
    month = spark.read.jdbc(url, "MONTHLY", properties=props)
    week = spark.read.jdbc(url, "WEEKLY", properties=props)
    assert month.columns == ["appId", "time", "count"]
    assert sorted(r.appId for r in month.collect()) == ["A"]
    assert sorted(r.appId for r in week.collect()) == ["A", "B", "C"]


def test_keyed_round_trip(spark, tmp_path):
    from bidmetrics.sources.keyed import PERIOD_LAYOUT
    import datetime as dt

    report = spark.createDataFrame(
        [(dt.date(2014, 12, 29), "week", "A", 4), (dt.date(2015, 1, 1), "month", "", 2**40)],
        "period_start DATE, grain STRING, app_id STRING, count BIGINT",
    )
    keyed = write_keyed(report, PERIOD_LAYOUT, os.path.join(tmp_path, "k"))
    back = sorted(tuple(r) for r in read_keyed(keyed, PERIOD_LAYOUT).collect())
    assert back == [(1419782400000, "week", "A", 4), (1420041600000, "month", "", 2**40)]


def test_recommended_settings_scale_with_input():
    from bidmetrics.session import recommended_settings

    small = recommended_settings(1)
    large = recommended_settings(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "1"
    assert large["spark.sql.shuffle.partitions"] == str(100 * 2**40 // (256 * 2**20))
    assert large["spark.sql.autoBroadcastJoinThreshold"] == "-1"
