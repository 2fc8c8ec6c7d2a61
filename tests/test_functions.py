"""Column expressions: SAS dates, calendar parts, epoch seconds, text dates and keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.dates import (
    calendar_parts,
    epoch_seconds,
    iso_text,
    parse_mmddyyyy,
    parse_month_text,
    sas_to_date,
    week_start,
)
from starmart.functions.keys import fact_record_id, surrogate_key
from starmart.functions.numbers import to_int

NAN = float("nan")

# SAS day, date, day of month, ISO week, month, calendar year, weekday (1 = Sunday).
CALENDAR_CASES = [
    (20545.0, dt.date(2016, 4, 1), 1, 13, 4, 2016, 6),
    (20547.0, dt.date(2016, 4, 3), 3, 13, 4, 2016, 1),
    (20574.0, dt.date(2016, 4, 30), 30, 17, 4, 2016, 7),
    (20513.0, dt.date(2016, 2, 29), 29, 9, 2, 2016, 2),
    (20454.0, dt.date(2016, 1, 1), 1, 53, 1, 2016, 6),
    (21549.0, dt.date(2018, 12, 31), 31, 1, 12, 2018, 2),
    (1.9, dt.date(1960, 1, 2), 2, 53, 1, 1960, 7),
    (-0.5, dt.date(1959, 12, 31), 31, 53, 12, 1959, 5),
]


def test_sas_dates_and_calendar_parts(spark):
    df = spark.createDataFrame([(c[0],) for c in CALENDAR_CASES], "x double")
    d = sas_to_date("x")
    parts = calendar_parts(d)
    rows = df.select("x", d.alias("d"), *[parts[p].alias(p) for p in ("day", "week", "month", "year", "weekday")])
    got = {r.x: tuple(r)[1:] for r in rows.collect()}
    for case in CALENDAR_CASES:
        assert got[case[0]] == case[1:]


def test_missing_and_zero_sas_days_give_null(spark):
    df = spark.createDataFrame([(0.0,), (None,), (NAN,)], "x double")
    d = sas_to_date("x")
    assert [r.d for r in df.select(d.alias("d")).collect()] == [None, None, None]
    parts = calendar_parts(d)
    assert all(v is None for r in df.select(*parts.values()).collect() for v in r)


def test_positive_only_rejects_negative_days(spark):
    df = spark.createDataFrame([(-3.0,), (5.0,)], "x double")
    got = [r.d for r in df.select(sas_to_date("x", positive_only=True).alias("d")).collect()]
    assert got == [None, dt.date(1960, 1, 6)]


def test_iso_text(spark):
    df = spark.createDataFrame([(dt.date(2016, 4, 1),), (None,)], "d date")
    assert [r.t for r in df.select(iso_text("d").alias("t")).collect()] == ["2016-04-01", None]


def test_epoch_seconds_exact_and_zone_free(spark):
    df = spark.createDataFrame([(dt.date(1743, 11, 1),), (dt.date(1970, 1, 2),)], "d date")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r.s for r in df.select(epoch_seconds("d").alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [-7137158400, 86400]


def test_month_text_formats(spark):
    texts = ["10/01/2016", "1/1/2016", "2016-03-01", "n/a", None, "13/01/2016", "02/30/2016", "10/01/16", ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_month_text("s").alias("d")).collect()]
    assert got == [dt.date(2016, 10, 1), dt.date(2016, 1, 1), dt.date(2016, 3, 1), None, None, None, None, None, None]


def test_admitted_until_text(spark):
    df = spark.createDataFrame([("12312017",), ("D/S",), (None,), ("garbage",)], "s string")
    got = [r.d for r in df.select(parse_mmddyyyy("s").alias("d")).collect()]
    assert got == [dt.date(2017, 12, 31), None, None, None]


def test_week_start_is_monday(spark):
    days = [dt.date(2016, 1, 1), dt.date(2016, 1, 3), dt.date(2016, 1, 4), dt.date(2018, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_start("d").alias("w")).collect()]
    assert got == [dt.date(2015, 12, 28), dt.date(2015, 12, 28), dt.date(2016, 1, 4), dt.date(2018, 12, 31)]


def test_to_int_truncates_and_nulls_nan(spark):
    df = spark.createDataFrame([(3.7,), (-3.7,), (NAN,), (None,), (1e20,)], "x double")
    assert [r.i for r in df.select(to_int("x").alias("i")).collect()] == [3, -3, None, None, None]


def test_surrogate_key_known_values_and_separation(spark):
    df = spark.createDataFrame([("B2",), (None,)], "v string")
    got = [r.k for r in df.select(surrogate_key("v").alias("k")).collect()]
    assert got == [701178108493849840, 344351586125878915]
    d = spark.createDataFrame([(dt.date(2016, 4, 1),)], "d date")
    assert d.select(surrogate_key("d")).first()[0] == 659312541951751292
    pairs = spark.createDataFrame([("a", None), (None, "a"), ("", None), (None, None), ("ab", "c"), ("a", "bc")],
                                  "x string, y string")
    keys = [r.k for r in pairs.select(surrogate_key("x", "y").alias("k")).collect()]
    assert len(set(keys)) == len(keys)
    assert all(k is not None and k >= 0 for k in keys)


def test_surrogate_key_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("v"))
    a = {r.v: r.k for r in df.repartition(7).select("v", surrogate_key("v").alias("k")).collect()}
    b = {r.v: r.k for r in df.coalesce(1).select("v", surrogate_key("v").alias("k")).collect()}
    assert a == b and len(set(a.values())) == 2000


def test_fact_record_id(spark):
    rows = [(2016.0, 4.0, 15031.0), (2016.0, 4.0, 15031.0), (2016.0, 5.0, 15031.0), (None, 4.0, 1.0),
            (2016.0, 4.0, NAN), (2016.0, 4.0, 1.5)]
    df = spark.createDataFrame(rows, "y double, m double, c double")
    ids = [r.i for r in df.select(fact_record_id(F.col("y"), F.col("m"), F.col("c")).alias("i")).collect()]
    assert ids[0] == ids[1] == 201604 * 10**10 + 15031
    assert ids[2] == 201605 * 10**10 + 15031
    assert all(i < 0 for i in ids[3:]) and len(set(ids[2:])) == 4


def test_float32_epoch_loses_seconds_far_back(spark):
    df = spark.createDataFrame([(dt.date(1743, 11, 1),)], "d date")
    exact, rounded = df.select(epoch_seconds("d"), epoch_seconds("d", as_float32=True)).first()
    assert exact == -7137158400 and abs(rounded - exact) == 256
