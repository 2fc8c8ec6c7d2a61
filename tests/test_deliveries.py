"""Repeated deliveries: merged records, history and the dashboard. The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from starmart.sources.published import current_version, is_published, publish, read_published, versions
from tests import rows as R

def at(day):
    return dt.datetime(2016, 5, day, 8)


def record(cicid, day, month=4.0, **values):
    return {"cicid": cicid, "i94yr": 2016.0, "i94mon": month, "arrdate": 20545.0, "i94port": "NYC", "visatype": "B2", "delivered_at": at(day), **values}


ROWS = [
    record(1.0, 1), record(1.0, 1), record(1.0, 3, depdate=20550.0, matflag="M"), record(1.0, 5, depdate=20550.0, matflag="M"),
    # One delivery with two rows that agree in departure and admission number: the larger port counts.
    record(2.0, 2, i94port="ATL", gender="M"), record(2.0, 2, i94port="MIA", gender="F"),
    record(3.0, 2, i94port=None, visatype=None), record(3.0, 4, i94port="LOS", visatype=None),
    record(4.0, 1, month=3.0), {"cicid": None, "delivered_at": at(1)},
]


def fresh():
    return tempfile.mkdtemp(prefix="starmart-deliveries-") + "/table"


def days(spark, *wanted):
    return R.arrivals(spark, [r for r in ROWS if r["delivered_at"].day in wanted])


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_failed_write_leaves_the_published_table(spark):
    path = fresh()
    assert not is_published(spark, path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(5), path, inputs="first")
    with pytest.raises(Exception, match="made to fail"):
        publish(spark.range(9).select(F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id")), path)
    assert read_published(spark, path).count() == 5 and is_published(spark, path, "first") and not is_published(spark, path, "second")
    publish(spark.range(0), path)
    assert read_published(spark, path).collect() == [] and read_published(spark, path, current_version(spark, path, 1)).count() == 5


def test_partitions_are_replaced_or_added_to(spark):
    path = fresh()
    rows = lambda *pairs: spark.createDataFrame(pairs, "month int, value string")
    publish(rows((1, "a"), (2, "b"), (None, "c")), path, ["month"])
    publish(rows((2, "B"), (3, "d")), path, ["month"], mode="replace_parts")
    publish(rows((1, "e")), path, ["month"], mode="append")
    assert collected(read_published(spark, path)) == sorted([(1, "a"), (1, "e"), (2, "B"), (3, "d"), (None, "c")], key=repr)
    assert versions(spark, path).count() == 3


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
