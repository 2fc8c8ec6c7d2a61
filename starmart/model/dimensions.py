"""Dimensions and roll-ups of the arrivals warehouse.

Every key but that of flights is a deterministic hash of the member's natural key (see
:mod:`starmart.functions.keys`), so reruns, incremental loads and streams produce the same keys,
and the fact can compute its visa and calendar keys without a join.

Three documented fact links cannot be resolved at their dimension's own grain without
multiplying fact rows: arrivals carry a state but demographics are city by race; arrivals carry
an airline and a month but traffic rows are routes; arrivals carry a country code but
temperatures are per city. Those links point at roll-ups (:func:`dim_state`,
:func:`dim_carrier_month`, :func:`dim_country`) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_parts, parse_month_text, sas_to_date
from starmart.functions.keys import surrogate_key
from starmart.operators.copies import number_rows

# Prefixes of lookup labels that are placeholders rather than countries.
PLACEHOLDER_PREFIXES = ("INVALID:", "Collapsed", "No Country Code")

# City-level demographics figures that repeat on each race row of a city.
CITY_FIGURES = ("male_population", "female_population", "total_population", "number_of_veterans", "foreign_born")

# Renames from the traffic report to the flight dimension.
FLIGHT_RENAMES = {
    "usg_apt": "us_airport_code",
    "fg_apt": "foreign_airport_code",
    "carrier": "air_carrier_code",
    "type": "flight_type",
    "Scheduled": "scheduled",
    "Charter": "charter",
}


def normalised_country(c) -> F.Column:
    """Country names compare trimmed and upper-cased."""
    return F.upper(F.trim(c))


def dim_visa(clean_arrivals: DataFrame) -> DataFrame:
    """Each admission class in cleaned arrivals (NULL is one member) with its stable key."""
    members = clean_arrivals.select("visatype").distinct()
    return members.select("visatype", surrogate_key(F.col("visatype")).alias("visa_type_key"))


def dim_calendar(clean_arrivals: DataFrame) -> DataFrame:
    """Observed arrival dates (gaps not filled; NULL is one member with NULL parts), with day,
    ISO week, month, calendar year, weekday (1 = Sunday) and a key of the date."""
    return calendar_members(clean_arrivals.select(sas_to_date("arrdate").alias("arrdate")))


def calendar_members(dates: DataFrame) -> DataFrame:
    """Calendar rows for the distinct values of the single date column ``arrdate``."""
    dates = dates.select("arrdate").distinct()
    parts = calendar_parts(F.col("arrdate"), "arrival_")
    return dates.select(
        "arrdate",
        *[parts[f"arrival_{p}"].alias(f"arrival_{p}") for p in ("day", "week", "month", "year", "weekday")],
        surrogate_key(F.col("arrdate")).alias("id"),
    )


def dim_demographics(clean_demographics: DataFrame) -> DataFrame:
    """Cleaned demographics, descriptive columns first, keyed by (city, state, state_code, race)."""
    return clean_demographics.select(
        surrogate_key("city", "state", "state_code", "race").alias("id"),
        "city", "state", "race", "count", "median_age", "male_population", "female_population",
        "total_population", "number_of_veterans", "foreign_born", "average_household_size", "state_code",
    )


def dim_flight(clean_flights: DataFrame) -> DataFrame:
    """Cleaned traffic rows with readable names and a parsed ``flight_date``.

    Repeated rows stay and no column tells them apart, so the key is the row's number in the order
    of all columns: distinct on every row, and the same whenever the same report is loaded.
    """
    return number_rows(clean_flights, "flight_key").select(
        "flight_key",
        parse_month_text("data_dte").alias("flight_date"),
        "usg_apt_id",
        F.col("usg_apt").alias("us_airport_code"),
        "fg_apt_id",
        F.col("fg_apt").alias("foreign_airport_code"),
        "airlineid",
        F.col("carrier").alias("air_carrier_code"),
        F.col("type").alias("flight_type"),
        F.col("Scheduled").alias("scheduled"),
        F.col("Charter").alias("charter"),
    )


def dim_temperature(clean_temperatures: DataFrame) -> DataFrame:
    """Cleaned temperatures with warehouse names, keyed by (dt, City, Country)."""
    return clean_temperatures.select(
        surrogate_key("dt", "City", "Country").alias("id"),
        F.col("dt").alias("date"),
        F.col("AverageTemperature").alias("average_temperature"),
        F.col("AverageTemperatureUncertainty").alias("average_temperature_uncertainty"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    )


def country_temperatures(clean_temperatures: DataFrame) -> DataFrame:
    """Mean temperature per normalised country name (one pre-aggregated pass)."""
    return clean_temperatures.groupBy(normalised_country(F.col("Country")).alias("country_key")).agg(
        F.avg("AverageTemperature").alias("average_temperature"))


def is_valid_label(name) -> F.Column:
    """False for placeholder lookup labels, true for country names."""
    bad = None
    for prefix in PLACEHOLDER_PREFIXES:
        cond = name.startswith(prefix)
        bad = cond if bad is None else bad | cond
    return ~bad


def dim_country(country_codes: DataFrame, clean_temperatures: DataFrame) -> DataFrame:
    """Every lookup code with its name, a validity flag and the mean temperature of cleaned
    temperature rows whose country matches the name (trimmed, upper-cased); codes sharing a
    name share the mean."""
    means = country_temperatures(clean_temperatures)
    codes = country_codes.withColumn("country_key", normalised_country(F.col("Name")))
    joined = codes.join(means, "country_key", "left")
    return joined.select(
        surrogate_key(F.col("code")).alias("id"),
        F.col("code").cast("bigint").alias("code"),
        F.col("Name").alias("name"),
        is_valid_label(F.col("Name")).alias("is_valid"),
        "average_temperature",
    )


def dim_state(clean_demographics: DataFrame) -> DataFrame:
    """State roll-up of listed cities: a city's figure is the maximum over its race rows, and
    each state sums its cities."""
    cities = clean_demographics.groupBy("city", "state", "state_code").agg(
        *[F.max(c).alias(c) for c in CITY_FIGURES])
    states = cities.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"), *[F.sum(c).cast("bigint").alias(c) for c in CITY_FIGURES])
    return states.select(surrogate_key(F.col("state_code")).alias("id"), "state_code", "cities", *CITY_FIGURES)


def dim_carrier_month(clean_flights: DataFrame) -> DataFrame:
    """Carrier and month roll-up of the traffic report: distinct routes, report rows and
    scheduled and charter sums, for rows with a carrier and a readable month."""
    return carrier_months(clean_flights.select(
        "carrier", parse_month_text("data_dte").alias("flight_date"), "usg_apt_id", "fg_apt_id", "Scheduled", "Charter"))


def carrier_months(flights: DataFrame) -> DataFrame:
    """The roll-up of :func:`dim_carrier_month` over rows that have their month as a date in ``flight_date``."""
    dated = flights.where(F.col("carrier").isNotNull() & F.col("flight_date").isNotNull())
    keyed = dated.select(
        "carrier", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"),
        "usg_apt_id", "fg_apt_id", "Scheduled", "Charter",
    )
    # Two pre-aggregated levels: routes first, then carrier months.
    routes = keyed.groupBy("carrier", "year", "month", "usg_apt_id", "fg_apt_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Scheduled").alias("s"),
        F.sum("Charter").alias("c"),
    )
    months = routes.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("n").alias("report_rows"),
        F.sum("s").cast("bigint").alias("scheduled"),
        F.sum("c").cast("bigint").alias("charter"),
    )
    return months.select(
        surrogate_key("carrier", "year", "month").alias("id"),
        "carrier", "year", "month", "routes", "report_rows", "scheduled", "charter",
    )
