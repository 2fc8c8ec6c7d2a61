"""Source cleaners, dimensions, roll-ups and fact links on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.model import cleaners
from starmart.model import dimensions as dims
from starmart.model.fact import arrival_facts, decode_countries, linked_facts
from starmart.model.incremental import file_month_rows
from starmart.operators.copies import number_rows
from tests import rows as R

NAN = float("nan")


def test_clean_arrivals_drops_columns_first_and_keeps_repeats(spark):
    df = R.arrivals(spark, [
        {"occup": "STU"},
        {"entdepu": "U", "insnum": "1"},
        {"arrdate": NAN},
        {"cicid": 1.0, "visatype": "B2"},
        {"cicid": 1.0, "visatype": "B2"},
        {"fltno": ""},
    ])
    out = cleaners.clean_arrivals(df)
    assert out.count() == 3
    assert "occup" not in out.columns and out.columns[-1] == "delivered_at" and len(out.columns) == 26
    assert cleaners.clean_arrivals(out).count() == 3


def test_clean_flights_drops_report_totals_first(spark):
    df = R.flights(spark, [{"Year": 2016, "Month": 1, "Total": 5}, {"Year": 2016, "Month": 1, "Total": 5, "carrier": "AA"},
                           {"Year": 2016, "Month": 1, "Total": 5, "carrier": "AA"}])
    out = cleaners.clean_flights(df)
    assert out.count() == 2 and len(out.columns) == 13


def test_clean_temperatures_survivor(spark):
    d = dt.date(1850, 1, 1)
    df = R.temperatures(spark, [
        {"dt": d, "City": "A", "Country": "X", "AverageTemperature": None, "AverageTemperatureUncertainty": 1.0,
         "Latitude": "1N", "Longitude": "1E"},
        {"dt": d, "City": "A", "Country": "X", "AverageTemperature": 5.0, "AverageTemperatureUncertainty": 1.0,
         "Latitude": "2N", "Longitude": "1E"},
        {"dt": d, "City": "A", "Country": "X", "AverageTemperature": 3.0, "AverageTemperatureUncertainty": 2.0,
         "Latitude": "3N", "Longitude": "1E"},
        {"dt": d, "City": "B", "Country": "X", "AverageTemperature": NAN, "AverageTemperatureUncertainty": 1.0,
         "Latitude": "1N", "Longitude": "1E"},
        {"dt": d, "City": "C", "Country": "X", "AverageTemperature": 1.0, "AverageTemperatureUncertainty": 1.0,
         "Latitude": "1N", "Longitude": "1E"},
        {"dt": d, "City": "C", "Country": "X", "AverageTemperature": 1.0, "AverageTemperatureUncertainty": 1.0,
         "Latitude": "1N", "Longitude": "1E"},
    ])
    out = {r.City: r.AverageTemperature for r in cleaners.clean_temperatures(df).collect()}
    assert out == {"A": 3.0, "C": 1.0}
    audit = cleaners.audit_temperatures(df).first()
    assert (audit.rows_in, audit.dropped_missing, audit.dropped_duplicate, audit.rows_out) == (6, 2, 2, 2)


def test_clean_demographics_required_and_survivor(spark):
    df = R.demographics(spark, [
        R.city("A", "R1", 50), R.city("A", "R1", 40), R.city("A", "R2", 10, median_age=None),
        R.city("A", "R3", 10, foreign_born=None), R.city("A ", "R1", 7),
    ])
    out = {(r.city, r.race): r["count"] for r in cleaners.clean_demographics(df).collect()}
    assert out == {("A", "R1"): 40, ("A", "R2"): 10, ("A ", "R1"): 7}


def test_calendar_and_visa_dimensions_keep_null_members(spark):
    df = R.arrivals(spark, [
        {"cicid": 1.0, "arrdate": 20545.0, "visatype": "B2"},
        {"cicid": 2.0, "arrdate": 20545.7, "visatype": None},
        {"cicid": 3.0, "arrdate": 0.0, "visatype": "B2"},
        {"cicid": 4.0, "arrdate": None, "visatype": "WT"},
    ])
    clean = cleaners.clean_arrivals(df)
    cal = {r.arrdate: r for r in dims.dim_calendar(clean).collect()}
    assert set(cal) == {dt.date(2016, 4, 1), None}
    assert cal[None].arrival_year is None and cal[None].id is not None
    visa = {r.visatype: r.visa_type_key for r in dims.dim_visa(clean).collect()}
    assert set(visa) == {"B2", None, "WT"} and len(set(visa.values())) == 3
    facts = arrival_facts(clean).collect()
    assert {f.arrival_date_id for f in facts} <= {c.id for c in cal.values()}
    assert all(f.visa_type_key == visa[f.visatype] for f in facts)


def test_state_rollup_counts_each_city_once_and_link_never_grows(spark):
    demo = R.demographics(spark, [R.city("A", f"R{i}", 10) for i in range(5)]
                          + [R.city("B", f"R{i}", 10, total_population=1000) for i in range(5)]
                          + [R.city("C", "R1", 10, state_code="CA")])
    state = {r.state_code: r for r in dims.dim_state(cleaners.clean_demographics(demo)).collect()}
    assert state["NY"].cities == 2 and state["NY"].total_population == 1210
    arrivals = R.arrivals(spark, [{"cicid": 1.0, "i94addr": "NY"}, {"cicid": 2.0, "i94addr": "ny"},
                                  {"cicid": 3.0, "i94addr": None}])
    codes = R.country_codes(spark, [{"code": 100, "Name": "X"}])
    temps = R.temperatures(spark, [])
    flights = R.flights(spark, [])
    fact = linked_facts(cleaners.clean_arrivals(arrivals), dims.dim_state(cleaners.clean_demographics(demo)),
                        dims.dim_carrier_month(cleaners.clean_flights(flights)), dims.dim_country(codes, temps))
    got = {r.record_id: r.demographics_id for r in fact.collect()}
    assert len(got) == 3 and got[1] == state["NY"].id and got[2] is None and got[3] is None


def test_carrier_month_rollup_and_link(spark):
    flights = R.flights(spark, [
        {"data_dte": "04/01/2016", "carrier": "AA", "usg_apt_id": 1, "fg_apt_id": 2, "Scheduled": 10, "Charter": 1},
        {"data_dte": "4/1/2016", "carrier": "AA", "usg_apt_id": 1, "fg_apt_id": 2, "Scheduled": 10, "Charter": None},
        {"data_dte": "2016-04-01", "carrier": "AA", "usg_apt_id": 1, "fg_apt_id": 3, "Scheduled": 5, "Charter": 2},
        {"data_dte": "n/a", "carrier": "AA", "usg_apt_id": 1, "fg_apt_id": 3, "Scheduled": 5},
        {"data_dte": "04/01/2016", "carrier": None, "usg_apt_id": 1, "fg_apt_id": 3, "Scheduled": 5},
    ])
    rows = dims.dim_carrier_month(cleaners.clean_flights(flights)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.carrier, r.year, r.month, r.routes, r.report_rows, r.scheduled, r.charter) == ("AA", 2016, 4, 2, 3, 25, 3)


def test_country_dimension_and_decoding(spark):
    codes = R.country_codes(spark, [{"code": 100, "Name": "FRANCE"}, {"code": 101, "Name": "INVALID: X"},
                                    {"code": 102, "Name": "FRANCE"}, {"code": 103, "Name": "No Country Code (103)"}])
    temps = R.temperatures(spark, [
        {"dt": dt.date(2000, 1, 1), "City": "P", "Country": " France", "AverageTemperature": 4.0,
         "AverageTemperatureUncertainty": 1.0, "Latitude": "1N", "Longitude": "1E"},
        {"dt": dt.date(2000, 2, 1), "City": "P", "Country": "France", "AverageTemperature": 6.0,
         "AverageTemperatureUncertainty": 1.0, "Latitude": "1N", "Longitude": "1E"},
    ])
    country = {r.code: r for r in dims.dim_country(codes, cleaners.clean_temperatures(temps)).collect()}
    assert country[100].average_temperature == 5.0 == country[102].average_temperature
    assert [country[c].is_valid for c in (100, 101, 103)] == [True, False, False]
    arrivals = R.arrivals(spark, [{"cicid": 1.0, "i94res": 100.0, "i94cit": 999.0}, {"i94res": NAN}])
    got = sorted(decode_countries(arrivals, codes).collect(), key=lambda r: r.cicid or 0)
    assert (got[0].residence_code, got[0].residence_name, got[0].residence_valid, got[0].birth_name) == (None, None, None, None)
    assert (got[1].residence_name, got[1].residence_valid, got[1].birth_code, got[1].birth_name) == ("FRANCE", True, 999, None)


def test_flight_dimension_keys_every_copy(spark):
    row = {"data_dte": "04/01/2016", "usg_apt": "JFK", "fg_apt": "LHR", "carrier": "AA", "type": "Passengers"}
    df = R.flights(spark, [row, row, {**row, "fg_apt": "CDG"}])
    dim = dims.dim_flight(cleaners.clean_flights(df)).collect()
    assert len({r.flight_key for r in dim}) == 3
    assert {(r.us_airport_code, r.foreign_airport_code) for r in dim} == {("JFK", "LHR"), ("JFK", "CDG")}
    again = {r.flight_key for r in dims.dim_flight(cleaners.clean_flights(df.repartition(3))).collect()}
    assert again == {r.flight_key for r in dim}
    assert dim[0].flight_date == dt.date(2016, 4, 1)


def test_numbered_rows_cover_one_to_the_row_count(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 3 > 0, F.col("id") % 11).alias("b"))
    numbered = [tuple(r) for r in number_rows(df, "n", chunk_rows=5).orderBy("n").collect()]
    assert [n for *_, n in numbered] == list(range(1, 1001))
    assert [r[:2] for r in numbered] == [tuple(r) for r in df.orderBy("a", "b").collect()]


def test_month_load_filters_the_scan(spark, small_dir):
    rows = file_month_rows(spark.read.parquet(f"{small_dir}/arrivals.parquet"), 2016, 4)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(i94yr,2016.0)" in pushed and "LessThan(i94mon,5.0)" in pushed


def test_demographics_and_temperature_dimension_columns(spark):
    demo = dims.dim_demographics(cleaners.clean_demographics(R.demographics(spark, [R.city("A", "R1", 5)])))
    assert demo.columns[:5] == ["id", "city", "state", "race", "count"] and demo.columns[-1] == "state_code"
    temps = R.temperatures(spark, [{"dt": dt.date(1743, 11, 1), "City": "A", "Country": "X",
                                    "AverageTemperature": 1.0, "AverageTemperatureUncertainty": 1.0,
                                    "Latitude": "1N", "Longitude": "1E"}])
    t = dims.dim_temperature(cleaners.clean_temperatures(temps)).first()
    assert t.date == dt.date(1743, 11, 1) and t.id is not None


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_fact_row_count_equals_cleaned_arrivals(spark, request, sample):
    from starmart.plans import inputs

    data_dir = request.getfixturevalue(sample)
    clean = inputs.clean_arrivals(spark, data_dir)
    state = dims.dim_state(inputs.clean_demographics(spark, data_dir))
    months = dims.dim_carrier_month(inputs.clean_flights(spark, data_dir))
    country = dims.dim_country(inputs.source(spark, data_dir, "country_codes"), inputs.clean_temperatures(spark, data_dir))
    fact = linked_facts(clean, state, months, country)
    assert fact.count() == clean.count()
    assert fact.where(F.col("visa_type_key").isNull() | F.col("arrival_date_id").isNull()).count() == 0
