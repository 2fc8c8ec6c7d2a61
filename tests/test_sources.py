"""Readers and the table sink: CSV with declared schemas, Parquet round trips, views."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.sources.readers import read_csv, read_demographics_csv, read_source
from starmart.sources.schemas import CITY_DEMOGRAPHICS, COUNTRY_CODES, FLIGHT_TRAFFIC
from starmart.sources.tables import is_complete, read_table, stage, write_table
from starmart.sources.views import run_sql


def _scratch():
    return tempfile.mkdtemp(prefix="starmart-test-sources-")


def test_csv_with_declared_schema_and_quoted_commas(spark):
    path = os.path.join(_scratch(), "codes.csv")
    with open(path, "w") as f:
        f.write('code,Name\n101,"KOREA, REP"\n102,FRANCE\n')
    df = read_csv(spark, path, COUNTRY_CODES)
    assert [tuple(r) for r in df.orderBy("code").collect()] == [(101, "KOREA, REP"), (102, "FRANCE")]
    assert dict(df.dtypes)["code"] == "bigint"


def test_csv_type_mismatch_fails(spark):
    path = os.path.join(_scratch(), "codes.csv")
    with open(path, "w") as f:
        f.write("code,Name\nabc,FRANCE\n")
    with pytest.raises(Exception):
        read_csv(spark, path, COUNTRY_CODES).collect()


def test_semicolon_demographics_file_with_spaced_headers(spark):
    path = os.path.join(_scratch(), "demographics.csv")
    header = ("City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
              "Foreign-born;Average Household Size;State Code;Race;Count\n")
    with open(path, "w") as f:
        f.write(header)
        f.write("Springfield;Illinois;35.5;55000;60000;115000;4000;9000;2.4;IL;Asian;1200\n")
        f.write("Springfield;Illinois;35.5;;60000;115000;4000;9000;2.4;IL;White;90000\n")
    df = read_demographics_csv(spark, path)
    assert df.columns == CITY_DEMOGRAPHICS.fieldNames()
    rows = df.orderBy("race").collect()
    assert rows[0].male_population == 55000 and rows[1].male_population is None


def test_csv_round_trip_of_a_source(spark, small_dir):
    src = read_source(spark, small_dir, "flight_traffic")
    path = os.path.join(_scratch(), "traffic")
    src.write.option("header", True).csv(path)
    back = read_csv(spark, path, FLIGHT_TRAFFIC)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_partitioned_round_trip_keeps_values_types_and_nulls(spark):
    rows = [(1, None, dt.date(1743, 11, 1)), (2, 2016, dt.date(2016, 1, 1)), (3, 2016, None)]
    df = spark.createDataFrame(rows, "id int, year int, d date")
    path = os.path.join(_scratch(), "t")
    write_table(df, path, ["year"])
    assert is_complete(spark, path)
    assert any(n.startswith("year=__HIVE_DEFAULT_PARTITION__") for n in os.listdir(path))
    back = read_table(spark, path, df.schema)
    assert back.columns == df.columns
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])
    write_table(df.where("id = 1"), path, ["year"], dynamic_partitions=True)
    assert read_table(spark, path, df.schema).count() == 3
    assert not is_complete(spark, os.path.join(_scratch(), "missing"))


def test_stage_and_views(spark):
    df = spark.range(10).withColumn("k", F.col("id") % 3)
    staged = stage(df, "test-stage")
    assert staged.count() == 10
    out = run_sql(spark, {"numbers": staged}, "SELECT k, count(*) AS n FROM numbers GROUP BY k ORDER BY k")
    assert [tuple(r) for r in out.collect()] == [(0, 4), (1, 3), (2, 3)]


def test_declared_schema_rejects_a_parquet_type_mismatch(spark):
    folder = _scratch()
    # A register whose record id arrives as text instead of a number.
    spark.createDataFrame([("12",)], "cicid string").write.parquet(f"{folder}/arrivals.parquet")
    with pytest.raises(Exception):
        read_source(spark, folder, "arrivals").select("cicid").collect()
