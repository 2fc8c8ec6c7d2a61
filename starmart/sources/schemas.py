"""Declared schemas of the five raw sources, so reads never infer types and a wrong type fails."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Monthly arrivals register, as exported from its statistical-file format (numbers are doubles).
ARRIVALS = _schema(
    ("cicid", DoubleType()), ("i94yr", DoubleType()), ("i94mon", DoubleType()), ("i94cit", DoubleType()),
    ("i94res", DoubleType()), ("i94port", StringType()), ("arrdate", DoubleType()), ("i94mode", DoubleType()),
    ("i94addr", StringType()), ("depdate", DoubleType()), ("i94bir", DoubleType()), ("i94visa", DoubleType()),
    ("count", DoubleType()), ("dtadfile", StringType()), ("visapost", StringType()), ("occup", StringType()),
    ("entdepa", StringType()), ("entdepd", StringType()), ("entdepu", StringType()), ("matflag", StringType()),
    ("biryear", DoubleType()), ("dtaddto", StringType()), ("gender", StringType()), ("insnum", StringType()),
    ("airline", StringType()), ("admnum", DoubleType()), ("fltno", StringType()), ("visatype", StringType()),
    ("delivered_at", TimestampType()),
)

# Monthly passenger traffic per US gateway, foreign gateway and carrier.
FLIGHT_TRAFFIC = _schema(
    ("data_dte", StringType()), ("Year", IntegerType()), ("Month", IntegerType()),
    ("usg_apt_id", IntegerType()), ("usg_apt", StringType()), ("usg_wac", IntegerType()),
    ("fg_apt_id", IntegerType()), ("fg_apt", StringType()), ("fg_wac", IntegerType()),
    ("airlineid", IntegerType()), ("carrier", StringType()), ("carriergroup", IntegerType()),
    ("type", StringType()), ("Scheduled", IntegerType()), ("Charter", IntegerType()), ("Total", IntegerType()),
)

# Monthly mean land temperature per city.
CITY_TEMPERATURES = _schema(
    ("dt", DateType()), ("AverageTemperature", DoubleType()), ("AverageTemperatureUncertainty", DoubleType()),
    ("City", StringType()), ("Country", StringType()), ("Latitude", StringType()), ("Longitude", StringType()),
)

# City demographics, one row per city and race; city-level figures repeat on each race row.
CITY_DEMOGRAPHICS = _schema(
    ("city", StringType()), ("state", StringType()), ("median_age", DoubleType()),
    ("male_population", IntegerType()), ("female_population", IntegerType()),
    ("total_population", IntegerType()), ("number_of_veterans", IntegerType()),
    ("foreign_born", IntegerType()), ("average_household_size", DoubleType()),
    ("state_code", StringType()), ("race", StringType()), ("count", IntegerType()),
)

# Country code lookup of the arrivals register.
COUNTRY_CODES = _schema(("code", LongType()), ("Name", StringType()))

SOURCES = {
    "arrivals": ARRIVALS,
    "flight_traffic": FLIGHT_TRAFFIC,
    "city_temperatures": CITY_TEMPERATURES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "country_codes": COUNTRY_CODES,
}

# Column names of the demographics file as published (semicolon separated, with spaces).
DEMOGRAPHICS_CSV_HEADERS = {
    "City": "city", "State": "state", "Median Age": "median_age", "Male Population": "male_population",
    "Female Population": "female_population", "Total Population": "total_population",
    "Number of Veterans": "number_of_veterans", "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size", "State Code": "state_code", "Race": "race",
    "Count": "count",
}
