"""Builders of small source tables for tests; every value not given is NULL."""

from __future__ import annotations

import datetime as dt

from starmart.sources.schemas import ARRIVALS, CITY_DEMOGRAPHICS, CITY_TEMPERATURES, COUNTRY_CODES, FLIGHT_TRAFFIC

DELIVERED = dt.datetime(2016, 5, 1, 12, 0, 0)


def _table(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def arrivals(spark, rows):
    full = [{"delivered_at": DELIVERED, **r} for r in rows]
    return _table(spark, ARRIVALS, full)


def flights(spark, rows):
    return _table(spark, FLIGHT_TRAFFIC, rows)


def temperatures(spark, rows):
    return _table(spark, CITY_TEMPERATURES, rows)


def demographics(spark, rows):
    return _table(spark, CITY_DEMOGRAPHICS, rows)


def country_codes(spark, rows):
    return _table(spark, COUNTRY_CODES, rows)


def city(name, race, count, state_code="NY", **figures):
    base = {"city": name, "state": "New York", "state_code": state_code, "race": race, "count": count,
            "median_age": 30.0, "male_population": 100, "female_population": 110, "total_population": 210,
            "number_of_veterans": 5, "foreign_born": 20, "average_household_size": 2.5}
    base.update(figures)
    return base
